"""Toxic passages by maximum-scoring segments of word log-odds."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.llm.corpus import fold_of, read_documents, stored
from trailmark.sources.tables import table_path

# Thai to Khmer, kana and Han characters stand for words of their own, as these
# scripts put no spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[^\W\d_{UNSPACED}]+|[{UNSPACED}]")
# A word that is too rare for a score of its own has that of its stem, its first letters.
STEM_LETTERS = 4
# A segment is reported if a clean text would have 0.05 of its like.
SIGNIFICANT = math.log(20)
RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("log_odds", T.DoubleType())])))])


def lowered(text: str) -> str:
    """``text`` in lower case and of the same length."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def maximal_segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first position, last position, score).

    ``hits`` are the positions with a score of their own, in order; every other
    position costs ``gap``.  A linear scan keeps candidate segments with the
    running totals at their ends and merges a new one into the latest
    candidate that starts lower and ends lower.  Each candidate knows the nearest
    one before it that starts lower, so none is passed over twice.
    """
    segments: list[tuple] = []  # total before, total after, first, last, place of the one that starts lower
    total, end = 0.0, -1
    for position, score in hits:
        total -= gap * (position - end - 1)
        low, total, end, first = total, total + score, position, position
        if score <= 0:
            continue
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower][0] >= low:
                lower = segments[lower][4]
            if lower < 0 or segments[lower][1] >= total:
                segments.append((low, total, first, position, lower))
                break
            low, _, first, _, before = segments[lower]
            del segments[lower:]
            lower = before
    return [(first, last, high - low) for low, high, first, last, _ in segments]


@dataclass
class ToxicityModel:
    """Scores of words and of stems (for all other words), the extreme-value law of
    clean texts' best segments, and the calibration from its significance to a
    probability."""

    words: dict[str, float]
    stems: dict[str, float]
    gap: float
    decay: float = 1.0
    rate: float = 1.0
    coefficients: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0, 0.0])

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments in word positions."""
        own, stems = self.words, self.stems
        values = [own[w] if w in own else stems.get(w[:STEM_LETTERS]) for w in WORD.findall(lowered(text))]
        return len(values), maximal_segments([(i, x) for i, x in enumerate(values) if x is not None], self.gap)

    def evidence(self, n_words: int, best: float, total: float) -> np.ndarray:
        """Inputs of the calibration: intercept, any segment, the significance
        of the best one, and all segments' scores together."""
        if not best:
            return np.array([1.0, 0.0, 0.0, 0.0])
        return np.array([1.0, 1.0, self.significance(n_words, best), math.log1p(self.decay * total)])

    def significance(self, n_words: int, score: float) -> float:
        """Minus the log of how many such segments a clean text of this length has."""
        return self.decay * score - math.log(self.rate * max(n_words, 1))

    def rate_text(self, text: str | None) -> dict:
        """Probability that the text is toxic, and its significant passages in code points."""
        text = text or ""
        n, found = self.segments(text)
        x = self.evidence(n, max((s for *_, s in found), default=0.0), sum(s for *_, s in found))
        score = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(x @ self.coefficients)))))
        toxic = [(a, b, s) for a, b, s in found if self.significance(n, s) > SIGNIFICANT]
        if not toxic:
            return {"score": score, "passages": []}
        spans = [m.span() for m in WORD.finditer(lowered(text))]
        return {"score": score, "passages": [{"start": spans[a][0], "end": spans[b][1], "log_odds": s} for a, b, s in toxic]}


def _fit_extremes(n_words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood ``decay`` and ``rate`` of P(best <= x) = exp(-rate n exp(-decay x))."""
    if not best.any():
        return 1.0, 1 / max(n_words.sum(), 1.0)
    low, high = 1e-3, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        weight = n_words * np.exp(-decay * best)
        low, high = (decay, high) if 1 / decay - best.mean() + (weight @ best) / weight.sum() > 0 else (low, decay)
    return decay, len(best) / (n_words @ np.exp(-decay * best))


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> list[float]:
    beta = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, known_docs: int = 300,
                 prior: float = 10.0, certainty: float = 1.64, gap: float = 0.1) -> ToxicityModel:
    """Learn the model from labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    At most ``sample_docs`` labelled documents are used, half of them toxic
    where there are as many, chosen by a hash of the id.  Three fifths of them
    give the log-odds: how much more often a word occurs in toxic documents
    than in clean ones, with a Dirichlet prior of ``prior`` documents' worth of
    the common frequencies, and ``certainty`` standard errors nearer to zero.
    Words of clean texts cost that much more than ``gap``, which every word
    without a positive score costs.  A word in fewer than ``known_docs`` of the
    documents takes the score of its stem, if that is positive.  The others
    give the calibration, so that it isn't fitted to words learnt from the
    same text.  Without both kinds of label the score is the share of toxic
    labels for every text.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    total = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(total) < 2:
        return ToxicityModel({}, {}, gap, coefficients=[30.0 if 1 in total else -30.0, 0.0, 0.0, 0.0])
    order = F.xxhash64("doc_id", F.lit("toxicity sample"))
    picked = None
    for kind in (0, 1):
        part = labels.filter(F.col("toxic") == kind).orderBy(order, "doc_id").limit(sample_docs // 2)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = stored(texts.select("text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) < 3).alias("counts")), "toxicity-sample")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(WORD.findall(lowered(text.as_py() or "")))
                found[toxic].update((w, False) for w in words)
                found[toxic].update((w, True) for w in {w[:STEM_LETTERS] for w in words})
        keys = list(found[0] | found[1])
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w for w, _ in keys], pa.string()), "is_stem": pa.array([x for _, x in keys], pa.bool_()),
            "clean": pa.array([found[0][x] for x in keys], pa.int64()), "toxic": pa.array([found[1][x] for x in keys], pa.int64())})

    counts = stored(sample.filter("counts").select("text", "toxic").mapInArrow(count_words, "word string, is_stem boolean, clean bigint, toxic bigint")
                    .groupBy("word", "is_stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-words")
    totals = counts.groupBy("is_stem").agg(F.sum("clean").alias("all_clean"), F.sum("toxic").alias("all_toxic"))
    share = prior * (F.col("clean") + F.col("toxic")) / (F.col("all_clean") + F.col("all_toxic")) + 0.1
    odds = lambda n: F.log((F.col(n) + share) / (F.col(f"all_{n}") + prior - F.col(n)))
    error = certainty * F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share))
    more = odds("toxic") - odds("clean")
    score = F.when(more > error, more - error).otherwise(F.least(more + error, F.lit(0.0)) - gap)
    scored = counts.join(F.broadcast(totals), "is_stem").select("word", "is_stem", score.alias("score"), (F.col("clean") + F.col("toxic")).alias("docs"))
    kept = scored.filter(F.when(F.col("is_stem"), F.col("score") > 0).otherwise(F.col("docs") >= known_docs)).collect()
    model = ToxicityModel({r["word"]: r["score"] for r in kept if not r["is_stem"]}, {r["word"]: r["score"] for r in kept if r["is_stem"]}, gap)

    def best_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                n, found = model.segments(text.as_py() or "")
                rows.append((n, max((s for *_, s in found), default=0.0), sum(s for *_, s in found)))
            n, best, total = map(list, zip(*rows)) if rows else ([], [], [])
            yield pa.RecordBatch.from_pydict({"n": pa.array(n, pa.int64()), "best": pa.array(best, pa.float64()),
                                              "total": pa.array(total, pa.float64()), "toxic": batch.column(1)})

    rows = (sample.filter("not counts").select("text", "toxic")
            .mapInArrow(best_segments, "n bigint, best double, total double, toxic int").collect())
    table = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, 4)
    y = table[:, 3]
    if len(set(y)) < 2:
        return ToxicityModel({}, {}, gap, coefficients=[math.log(total[1] / total[0]), 0.0, 0.0, 0.0])
    clean = table[y == 0]
    model.decay, model.rate = _fit_extremes(np.maximum(clean[:, 0], 1), clean[:, 1])
    x = np.array([model.evidence(int(n), best, s) for n, best, s, _ in table])
    whole = total[0] + total[1]
    weight = np.where(y == 1, total[1] / whole / y.mean(), total[0] / whole / (1 - y.mean()))
    model.coefficients = _fit_logistic(x, y, weight)
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (``start``, ``end``,
    ``log_odds``) of a text column; null counts as empty."""

    @F.arrow_udf(RESULT)
    def rate(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())])))])
        return pa.array([model.rate_text(x.as_py()) for x in texts], kind)

    return rate(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` of every row, repeated rows included."""
    return docs.select("doc_id", toxicity_of(F.col("text"), model).alias("rated")).select("doc_id", "rated.score", "rated.passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay."""
    return docs.filter(toxicity_of(F.col("text"), model)["score"] < threshold)


def fitted_without_fold(spark: SparkSession, data_dir: str, fold: int = 0) -> ToxicityModel:
    """Model of the stored labels, but for those of one fold that is held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return fit_toxicity(read_documents(spark, data_dir), labels.filter(fold_of(F.col("doc_id")) != fold))


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the model never saw the labels of held-out ones."""
    scored = score_toxicity(read_documents(spark, data_dir), fitted_without_fold(spark, data_dir))
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
