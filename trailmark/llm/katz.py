"""Log probability of texts by a Katz backoff model of word pairs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import fold_of, portions, read_documents, stored

# The token that ends every text; no word is empty.
END = b""
# Counts up to this are discounted.
DISCOUNTED = 5
# Frequent words are numbered by rank.  Others are 48 bits of a hash, marked as
# a word; a pair that has one of them is marked as a pair.
HASH_BITS = (1 << 48) - 1
WORD_MARK = -(1 << 63)
PAIR_MARK = -(1 << 62)


def tokens(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's discount for counts 1 to 5 by the Good-Turing estimate.

    A count whose estimate lies outside (0, 1], as happens in small corpora,
    isn't discounted.
    """
    n = [0, *(counts_of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        estimate = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest) if n[r] and rest < 1 else 1.0
        found.append(estimate if 0 < estimate <= 1 else 1.0)
    return found


def _discounted(counts: np.ndarray, by: list[float]) -> np.ndarray:
    return counts * np.array([1.0, *by, 1.0])[np.minimum(counts, DISCOUNTED + 1)]


@dataclass
class WordModel:
    """Counts of single words.  Tasks hold only frequent ones, by rank: those
    above a share of all tokens, of which there can't be more than one over
    that share."""

    total: int
    distinct: int
    discounts: list[float]
    unknown: float
    ranks: dict[bytes, int]
    counts: np.ndarray

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words counted so often; 0 stands for all unknown ones."""
        return np.where(counts > 0, _discounted(counts, self.discounts) / (self.total + 1), self.unknown)

    def log_base(self, counts: np.ndarray) -> np.ndarray:
        """The plain estimate, with half a count added to every word."""
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for _, texts in portions(batch.column(0)):
            for text in texts:
                found.update(tokens(text))
            if len(found) > 250_000:
                yield rows()
                found.clear()
    yield rows()


def fit_words(texts: DataFrame, share: float) -> WordModel:
    """Count the words of all ``texts`` (one binary column)."""
    words = stored(texts.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    total = total or 0
    rare = dict(map(tuple, words.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()))
    by = discounts(rare)
    # One more than was counted, so that something is left for the unknown.
    unknown = (1 + sum(rare.get(r, 0) * r * (1 - d) for r, d in enumerate(by, 1))) / (total + 1)
    top = words.filter(F.col("n") >= total * share).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return WordModel(total, distinct, by, unknown, {word: i for i, word in enumerate(top["word"].to_pylist())}, top["n"].to_numpy())


def _numbered(texts: list[bytes], ranks: dict[bytes, int], hashed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens of the texts in a row, those of the tokens before
    them, and the text of each.  An end stands before a text.  Words without a
    rank are -1, or their hash if ``hashed``."""
    each = list(map(tokens, texts))
    row = [word for words in each for word in words]
    own = np.fromiter(map(ranks.get, row, repeat(-1)), np.int64, len(row))
    if hashed:
        rare = np.flatnonzero(own < 0)
        hashes = np.fromiter((xxhash.xxh64_intdigest(row[i], 42) for i in rare.tolist()), np.uint64, len(rare))
        own[rare] = hashes.view(np.int64) & HASH_BITS | WORD_MARK
    return own, np.roll(own, 1), np.repeat(np.arange(len(texts)), list(map(len, each)))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair: both ranks side by side, or a marked mix of hashes."""
    return (first << 32 | first >> 32 & 0xFFFFFFFF) ^ second | (first | second) >> 63 & PAIR_MARK


def _frequent_pairs(texts: DataFrame, words: WordModel, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and counts of the pairs above a share of all tokens that
    are too frequent to be discounted.  Both of their words are as frequent."""
    least = max(words.total * share, DISCOUNTED + 2)
    ranks, limit = words.ranks, int((words.counts >= least).sum())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), ["pair", "n"])

        for batch in batches:
            for _, some in portions(batch.column(0)):
                own, before, _ = _numbered(some, ranks, hashed=False)
                both = (own >= 0) & (own < limit) & (before >= 0) & (before < limit)
                held.append(_pair_keys(before[both], own[both]))
                size += len(held[-1])
                if size > 1_000_000:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    if not limit:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).toArrow().sort_by("pair")
    return found["pair"].to_numpy(), found["n"].to_numpy()


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """The numbers of all rows in a row, and where each but the first begins."""
    each = [np.frombuffer(zstandard.decompress(x.as_py()), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for x in column]
    return np.concatenate([np.zeros(0, np.int64), *each]), np.cumsum(list(map(len, each)), dtype=int)[:-1].tolist()


def _cumulated(column: pa.ChunkedArray) -> np.ndarray:
    """Numbers packed as differences, which start anew in every row."""
    steps, cuts = _unpacked(column)
    return np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, np.split(steps, cuts))])


def _lists(first: pa.Array, rows: int) -> pa.Array:
    """A column of lists: ``first``, then empty ones."""
    return pa.ListArray.from_arrays(pa.array([0, *[len(first)] * rows], pa.int32()), first)


def score_texts(docs: DataFrame, trained: Column, word_share: float = 2e-6, pair_share: float = 5e-5, part_tokens: int = 750_000) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens in the texts learnt from),
    ``base_score`` (words alone, with half a count added), ``score``, the
    model's log10 probability of the text, and ``train_tokens``.

    The model learns from the rows for which ``trained`` holds and scores all.
    The probability of a word after another is the pair's discounted share; of
    a pair never seen, the first word's backoff weight times the probability of
    the second alone; and of an unknown word, what the known ones leave.

    Every pair is counted, however rare its words.  The shares of all tokens
    only choose which words and pairs the tasks hold in memory.  All others are
    sent once, to the part of the pair table that their second word (or the
    pair, if that word is frequent) belongs to.  There they are counted, and the
    counts go back to the texts.  A part has about ``part_tokens`` pairs, so the
    number of parts grows with the corpus, and no key is above ``pair_share``.

    A null or empty text is an end alone.  Rows that repeat a ``doc_id`` are
    scored as one document, and so are those without one.  ``docs`` must give
    its rows in the same order when a part is read again, as stored tables do.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    known_texts = texts.filter("trained").select("text")
    words = fit_words(known_texts, word_share)
    often, often_n = _frequent_pairs(known_texts, words, pair_share)
    ranks, known = words.ranks, np.append(words.counts, 0)
    parts = words.total // part_tokens + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each portion of texts a row with their ids and the sums that the
        task knows, and one for each part of the table with the pairs to count there."""
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            learn = batch.column(2).to_numpy(zero_copy_only=False)
            for start, some in portions(batch.column(1), 4 << 20):
                own, before, text = _numbered(some, ranks, hashed=True)
                pair, ranked = _pair_keys(before, own), own >= 0
                at = np.searchsorted(often, pair)
                held = at < len(often)
                held[held] = often[at[held]] == pair[held]
                add = lambda of, x=None: np.bincount(text[of], weights=x, minlength=len(some)).astype(float)
                # Every token also stands before another, so a rare word's share is taken where it is counted.
                share = np.where(before >= 0, -np.log10(known[before.clip(-1)] + 1), 0.0)
                share[held] += np.log10(often_n[at[held]])
                sums = [add(slice(None)), add(ranked), add(ranked, words.log_base(known[own[ranked]])), add(slice(None), share)]

                rest = np.flatnonzero(~held)
                mixed = np.where(ranked, pair, own)[rest].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
                part = (mixed % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, rest = part[order], rest[order]
                cuts = np.flatnonzero(np.diff(part)) + 1
                rows = [x for x in np.split(rest, cuts) if len(x)]
                label = text * 2 + learn[start:start + len(some)][text]
                yield pa.RecordBatch.from_arrays([
                    pa.array([portion] * (len(rows) + 1), pa.int64()),
                    pa.array([portion % parts, *(part[np.append(0, cuts)].tolist() if rows else [])], pa.int64()),
                    _lists(batch.column(0).slice(start, len(some)), len(rows) + 1), _lists(pa.array(np.concatenate(sums)), len(rows) + 1),
                    pa.array([None, *(_packed(np.diff(label[x], prepend=0)) for x in rows)], pa.binary()),
                    pa.array([None, *(_packed(before[x]) for x in rows)], pa.binary()),
                    pa.array([None, *(_packed(own[x]) for x in rows)], pa.binary()),
                ], ["portion", "part", "docs", "sums", "texts", "first", "second"])
                portion += 1

    def answer(asked: pa.Table) -> pa.Table:
        """Count the pairs of one part of the table.  Each row gets back how often
        its pairs were seen, and the count of a second word and the number of a
        first one where the text's task needs them.  One more row has what
        the part adds to the backoff weight of each first word."""
        heads, asked = asked.filter(pc.is_null(asked["texts"])), asked.filter(pc.is_valid(asked["texts"]))
        label = _cumulated(asked["texts"])
        first, cuts = _unpacked(asked["first"])
        second, _ = _unpacked(asked["second"])
        learn, rare = label & 1, second < 0
        _, at, pair = np.unique(_pair_keys(first, second), return_index=True, return_inverse=True)
        n = np.bincount(pair, weights=learn).astype(np.int64)
        own = np.zeros(len(second), np.int64)
        own[~rare] = known[second[~rare]]
        _, word = np.unique(second[rare], return_inverse=True)
        own[rare] = np.bincount(word, weights=learn[rare])[word]

        at, seen = at[n > 0], n[n > 0]
        starts, begun = np.unique(first[at], return_inverse=True)
        sum_of = lambda x: np.bincount(begun, weights=x, minlength=len(starts))
        discounted = [sum_of(seen == r) for r in range(1, DISCOUNTED + 1)]

        n = n[pair]
        split = lambda x: np.split(x, cuts) if len(asked) else []
        chosen = lambda x, which: [_packed(a[b]) for a, b in zip(split(x), split(which))]
        return pa.concat_tables([
            heads.select(["portion", "docs", "sums"]),
            pa.table({"portion": asked["portion"],
                      "texts": pa.array([_packed(np.diff(x, prepend=0)) for x in split(label >> 1 << 1 | rare)], pa.binary()),
                      "pairs": pa.array(map(_packed, split(n)), pa.binary()),
                      "words": pa.array(chosen(own, rare | (n == 0)), pa.binary()),
                      "first": pa.array(chosen(first, n == 0), pa.binary())}),
            pa.table({"sums": pa.array([sum_of(words.probability(own[at]))], pa.list_(pa.float64())),
                      "pairs": [_packed(np.concatenate(discounted))], "first": [_packed(starts)],
                      "tallies": pa.array([np.bincount(seen, minlength=DISCOUNTED + 2)[:DISCOUNTED + 2]], pa.list_(pa.int64()))}),
        ], promote_options="default").select(["portion", "docs", "sums", "texts", "pairs", "words", "first", "tallies"])

    asked = texts.mapInArrow(ask, f"portion bigint, part bigint, docs array<{id_type}>, sums array<double>, texts binary, first binary, second binary")
    answers = stored(asked.groupBy("part").applyInArrow(
        answer, f"portion bigint, docs array<{id_type}>, sums array<double>, texts binary, pairs binary, words binary, first binary, tallies array<bigint>"), "word-pairs")

    tallies = answers.agg(*(F.sum(F.get("tallies", F.lit(r))) for r in range(DISCOUNTED + 2))).first()
    by = discounts({r: n or 0 for r, n in enumerate(tallies)})
    weights = _backoff_weights(answers.filter("portion IS NULL"), by, words, often)
    held = weights.filter("first >= 0").toArrow()
    log_weights = np.zeros(len(known))
    log_weights[held["first"].to_numpy()] = held["weight"].to_numpy()

    def add_up(found: pa.Table) -> pa.Table:
        """Sums of each text of a portion, and the rare first words of its unseen pairs."""
        head, found = found.filter(pc.is_valid(found["docs"])), found.filter(pc.is_null(found["docs"]))
        docs = head["docs"].combine_chunks().flatten()
        n_tokens, n_known, base, score = np.array(head["sums"][0].as_py()).reshape(4, -1)
        label = _cumulated(found["texts"])
        text, rare = label >> 1, label & 1 > 0
        n, first, own = _unpacked(found["pairs"])[0], np.full(len(label), -1), np.zeros(len(label), np.int64)
        new = n == 0
        own[rare | new], first[new] = _unpacked(found["words"])[0], _unpacked(found["first"])[0]
        add = lambda of, x=None: np.bincount(text[of], weights=x, minlength=len(docs))
        n = n[~new]
        n_known += add(rare & (own > 0))
        base += add(rare, words.log_base(own[rare]))
        score += add(~new, np.log10(_discounted(n, by))) - add(rare, np.log10(own[rare] + 1))
        score += add(new, np.log10(words.probability(own[new])) + log_weights[first[new].clip(-1)])
        ask = np.flatnonzero(new & (first < 0))
        return pa.table({
            "doc_id": pa.concat_arrays([docs, docs.take(pa.array(text[ask]))]),
            # Sums need no weight; other numbers than those of rare words spread them.
            "first": np.concatenate([np.arange(len(docs)), first[ask]]),
            **{name: np.concatenate([x, np.zeros(len(ask))]) for name, x in
               {"n_tokens": n_tokens, "n_known": n_known, "base_score": base, "score": score}.items()},
        })

    sums = answers.filter("portion IS NOT NULL").groupBy("portion").applyInArrow(
        add_up, f"doc_id {id_type}, first bigint, n_tokens double, n_known double, base_score double, score double")
    return sums.join(weights.filter("first < 0"), "first", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").cast("bigint").alias("n_tokens"), F.sum("n_known").cast("bigint").alias("n_known"), F.sum("base_score").alias("base_score"),
        F.sum(F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"), F.lit(words.total).cast("bigint").alias("train_tokens"))


def _backoff_weights(parts: DataFrame, by: list[float], words: WordModel, often: np.ndarray) -> DataFrame:
    """``first`` word and ``weight``: log10 of what the discounts of its pairs
    leave to the words not seen after it, over the probability that these have
    alone.  It isn't yet divided by the first word's count, as the sums of each
    text have that division for every token."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = pa.Table.from_batches([batch.slice(row, 1)])
                left = (1 - np.array(by)) * np.arange(1, DISCOUNTED + 1) @ _unpacked(one["pairs"])[0].reshape(DISCOUNTED, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked(one["first"])[0]), pa.array(one["sums"][0].values), pa.array(left)], ["first", "seen", "freed"])

    held = parts.sparkSession.createDataFrame(pa.table({
        "first": often >> 32, "seen": words.probability(words.counts[often & 0xFFFFFFFF]), "freed": np.zeros(len(often))}))
    found = parts.select("pairs", "first", "sums").mapInArrow(unpack, "first bigint, seen double, freed double").unionByName(held)
    return stored(found.groupBy("first").agg(F.log10((1 + F.sum("freed")) / (1 - F.sum("seen"))).alias("weight")), "backoff-weights")


def text_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model that never saw the held-out ones."""
    held_out = fold_of(F.col("doc_id")) == 1
    return score_texts(read_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
