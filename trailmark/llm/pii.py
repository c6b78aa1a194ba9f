"""Personal data by patterns and a skip-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents
from trailmark.llm.spans import SPANS, Span, as_arrow, count_of, ordered, overlapping, redact, written

KINDS = ("email", "ip", "card", "phone")
LABELS = (None, *KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run's later digits can't start a match where its first one doesn't.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
# What may be personal data: words with an at sign, and long runs of digits and their marks.
CANDIDATE = re.compile(r"(?<!\S)[^\s@]*+@\S*|(?<![0-9+(])[+(]*[0-9][0-9\x20().+-]{5,}[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
NO_WORD = re.compile(r"[\W_]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns of the four kinds find, leftmost first and without
    overlaps within a kind, but for matches that fail the kind's check."""
    if not TELLING.search(text):
        return []
    found = []
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        floor = at + 1
        if start < at and domain:
            floor = domain.end()
            found.append(("email", start, floor))
        at = text.find("@", floor)
    for m in ADDRESS.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return ordered(found, KINDS)


def _shape(token: str) -> str:
    """What a candidate looks like, in a few hundred forms at most."""
    digits = NO_DIGIT.sub("", token)
    size = sum(len(digits) >= n for n in (1, 7, 10, 14, 20))
    checked = "=" if 14 <= len(digits) < 20 and passes_luhn(digits) else ""
    return f"{checked}{'@' * (token.count('@') > 0)}{'.' * min(token.count('.'), 4)}{'+' * ('+' in token)}{'(' * ('(' in token)}{'-' * ('-' in token)}{size}"


def _alike(token: str) -> str:
    """Equal for repeated and similar candidates: addresses that differ in
    case or marks, numbers that differ in marks or in their country code."""
    return NO_WORD.sub("", token).lower() if "@" in token else NO_DIGIT.sub("", token)[-9:]


@dataclass
class Graph:
    """Candidates of some texts, their labels by pattern (0: none) and links.

    Each candidate is linked to the one before it.  Candidates alike in a text
    are all linked to one node that stands for what they have in common.  Such
    nodes follow the candidates in ``labels``, and have the first label that a
    pattern gave to one of theirs, so it reaches each of them however many
    there are.
    """

    spans: list[tuple[int, int, int]]
    shapes: list[str]
    labels: np.ndarray
    links: np.ndarray
    kinds: np.ndarray


def candidate_graph(texts: list[str], base: list[list[Span]]) -> Graph:
    spans, shapes, labels, links, groups = [], [], [], [], []
    for k, text in enumerate(texts):
        if not TELLING.search(text):
            continue
        alike, previous, at = {}, None, 0
        for m in CANDIDATE.finditer(text):
            node, (start, end) = len(spans), m.span()
            while at < len(base[k]) and base[k][at][2] <= start:
                at += 1
            label = KINDS.index(base[k][at][0]) + 1 if at < len(base[k]) and base[k][at][1] < end else 0
            spans.append((k, start, end))
            shapes.append(_shape(m[0]))
            labels.append(label)
            if previous is not None:
                links.append((previous, node, 0))
            alike.setdefault(_alike(m[0]), []).append(node)
            previous = node
        groups += [nodes for nodes in alike.values() if len(nodes) > 1]
    for shared, nodes in enumerate(groups, len(spans)):
        links += [(node, shared, 1) for node in nodes]
        labels.append(next((labels[node] for node in nodes if labels[node]), 0))
    table = np.array(links, dtype=np.int64).reshape(-1, 3)
    return Graph(spans, shapes, np.array(labels, dtype=np.int64), table[:, :2], table[:, 2])


@dataclass
class SkipChainCrf:
    """Log potentials: of each label for a shape, and of equal labels for a
    link to the neighbour (0) or to what tokens alike have in common (1)."""

    shapes: dict[str, np.ndarray]
    agreement: np.ndarray

    def marginals(self, graph: Graph, rounds: int = 1000) -> np.ndarray:
        """Label probabilities of the candidates by loopy sum-product messages.

        What a pattern has labelled stays so and speaks for the tokens linked
        to it.  Messages are sent until they settle, mostly within some tens
        of rounds; ``rounds`` only ends a case that never does.
        """
        n, n_labels = len(graph.labels), len(LABELS)
        unknown = np.where(np.arange(n_labels) == 0, 0.0, -7.0)
        own = np.zeros((n, n_labels))
        own[:len(graph.shapes)] = np.array([self.shapes.get(x, unknown) for x in graph.shapes]).reshape(-1, n_labels)
        given = graph.labels > 0
        own[given] = np.where(np.eye(n_labels, dtype=bool)[graph.labels[given]], 0.0, -1e9)
        # Every link carries a message each way.
        source = np.concatenate([graph.links[:, 0], graph.links[:, 1]])
        target = np.concatenate([graph.links[:, 1], graph.links[:, 0]])
        pairs = np.tile(self.agreement[graph.kinds], 2)[:, None, None] * np.eye(n_labels)
        back = np.roll(np.arange(len(source)), len(graph.links))
        messages = np.zeros((len(source), n_labels))
        for _ in range(rounds if len(source) else 0):
            belief = own + self._gathered(target, messages, n)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pairs, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            change, messages = np.abs(sent - messages).max(), (messages + sent) / 2
            if change < 1e-3:
                break
        belief = (own + self._gathered(target, messages, n))[:len(graph.spans)]
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)) if n else belief

    @staticmethod
    def _gathered(target: np.ndarray, messages: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(target, weights=messages[:, k], minlength=n) for k in range(messages.shape[1])], axis=1)

    def find(self, texts: list[str], threshold: float = 0.5) -> list[tuple[list[Span], list[Span]]]:
        """Of each text the spans by pattern, and all spans: those and the
        candidates that the field labels with a probability over ``threshold``."""
        base = [pattern_spans(text) for text in texts]
        graph = candidate_graph(texts, base)
        chances = self.marginals(graph)
        found: dict[int, list[Span]] = {}
        for node in np.flatnonzero((graph.labels[:len(graph.spans)] == 0) & (chances[:, 1:].sum(axis=1) > threshold)):
            k, start, end = graph.spans[node]
            found.setdefault(k, []).append((KINDS[int(chances[node, 1:].argmax())], start, end))
        every = [list(spans) for spans in base]
        for k, spans in found.items():
            every[k] += [span for span, near in zip(spans, overlapping([span[1:] for span in spans], base[k])) if not near]
        return [(b, ordered(e, KINDS)) for b, e in zip(base, every)]


def fit_crf(docs: DataFrame, missed: float = 0.1) -> SkipChainCrf:
    """Learn the field's potentials from what the patterns label in all ``docs``.

    Each factor is fitted by itself.  Labels are counted by shape, and spread
    a little (``missed``), as the patterns don't know every form.  Linked
    pairs are counted by whether they agree: neighbours if either has a label,
    tokens alike if they have one and an earlier one has, too.  The log odds of agreement is what a link adds
    to equal labels.  Only the counts, some thousand rows, leave the tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            texts = [x or "" for x in batch.column(0).to_pylist()]
            graph = candidate_graph(texts, [pattern_spans(x) for x in texts])
            found.update(zip(graph.shapes, graph.labels[:len(graph.shapes)].tolist(), [-1] * len(graph.shapes)))
            one, other = graph.labels[graph.links].T
            telling = np.where(graph.kinds == 0, one + other > 0, one * other > 0)
            found.update(("", int(same), kind) for same, kind in zip((one == other)[telling], graph.kinds[telling].tolist()))
            # The first token with a label gave it to the shared node, so that they agree tells nothing.
            found["", 1, 1] -= int((graph.labels[len(graph.spans):] > 0).sum())
        shapes, labels, kinds = map(list, zip(*found)) if found else ([], [], [])
        yield pa.RecordBatch.from_pydict({"shape": pa.array(shapes, pa.string()), "label": pa.array(labels, pa.int32()),
                                          "link": pa.array(kinds, pa.int32()), "n": pa.array(list(found.values()), pa.int64())})

    counts = (docs.select("text").mapInArrow(count, "shape string, label int, link int, n bigint")
              .groupBy("shape", "label", "link").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    pairs = np.ones((2, 2))
    for r in counts:
        if r["link"] < 0:
            shapes.setdefault(r["shape"], np.ones(len(LABELS)))[r["label"]] += r["n"]
        else:
            pairs[r["link"], r["label"]] += r["n"]
    shares = {shape: n / n.sum() * (1 - missed) + missed / len(LABELS) for shape, n in shapes.items()}
    return SkipChainCrf({shape: np.log(x) for shape, x in shares.items()}, np.maximum(np.log(pairs[:, 1] / pairs[:, 0]), 0))


def find_personal_data(docs: DataFrame, crf: SkipChainCrf) -> DataFrame:
    """``doc_id``, ``base`` (spans by pattern) and ``spans`` (all) of every row.

    A null or empty text has no spans; repeated rows have the same ones.
    """
    names = ["doc_id", "base", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = crf.find([x or "" for x in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), as_arrow([b for b, _ in found]), as_arrow([s for _, s in found])], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, base {SPANS}, spans {SPANS}")


def redact_personal_data(docs: DataFrame, crf: SkipChainCrf) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    All rows and columns stay; ``n_chars``, where there is one, follows the
    new text.  Null texts stay null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = crf.find([x or "" for x in values])
        return pa.array([None if x is None else redact(x, spans) for x, (_, spans) in zip(values, found)], pa.string())

    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_documents(spark, data_dir)
    found = find_personal_data(docs, fit_crf(docs))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
