"""Secrets by patterns and a small convolutional network over characters."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents, stored
from trailmark.llm.spans import SPANS, Span, as_arrow, count_of, ordered, overlapping, written

KINDS = ("assign", "access", "hex", "learned")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# What the network judges: long unbroken strings with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}+")
DIGIT = re.compile(r"[0-9]")

# A candidate is seen through windows: some of its characters with some before
# and after them, each as its ASCII code (0: none, 127: not ASCII).  A long
# candidate has several, each a step further, and the last one ends with it.
BEFORE, INSIDE, BEHIND = 20, 40, 8
STEP = 20
# So much of a secret, or all of a shorter one, makes a window an example of secrets.
TELLING = 16
SYMBOLS = 128


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlaps within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return ordered(found + [("hex", *m.span()) for m in HEX.finditer(text)], KINDS)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """The parts of a candidate that its windows show; together they cover it."""
    last = max(end - INSIDE, start)
    return [(at, min(at + INSIDE, end)) for at in (*range(start, last, STEP), last)]


def shows_secret(start: int, end: int, base: list[Span]) -> bool:
    return any(min(end, b) - max(start, a) >= min(TELLING, b - a) for _, a, b in base)


def window(text: str, start: int, end: int) -> bytes:
    parts = (text[max(start - BEFORE, 0):start].rjust(BEFORE, "\0"), text[start:end].ljust(INSIDE, "\0"),
             text[end:end + BEHIND].ljust(BEHIND, "\0"))
    return "".join(parts).encode("ascii", "replace").replace(b"?", b"\x7f")


@dataclass
class SecretNetwork:
    """Character embedding, one convolution, the maximum of each filter over
    the window, and a logistic output; ``threshold`` is on its probability."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0

    @classmethod
    def random(cls, seed: int = 42, channels: int = 8, width: int = 5, n_filters: int = 24) -> SecretNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(rng.normal(0, 0.5, (SYMBOLS, channels)).astype(np.float32), draw(width * channels, n_filters),
                   np.zeros(n_filters, np.float32), np.append(draw(n_filters), np.float32(0)))

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convolution inputs, place and value of each filter's maximum, and the output before the logistic."""
        channels = self.embedding.shape[1]
        width = len(self.filters) // channels
        embedded = self.embedding[windows].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(embedded, width * channels, axis=1)[:, ::channels]
        found = patches @ self.filters + self.bias
        place = found.argmax(axis=1)
        value = np.maximum(np.take_along_axis(found, place[:, None], axis=1)[:, 0], 0)
        return patches, place, value, value @ self.output[:-1] + self.output[-1]

    def probability(self, windows: np.ndarray) -> np.ndarray:
        raw = [self.forward(windows[i:i + 1000])[3] for i in range(0, len(windows), 1000)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([*raw, []]) + self.offset, -30, 30)))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
        """Gradient descent with Adam; the gradient of a maximum goes to where it was found."""
        rng = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.output]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        channels, step = self.embedding.shape[1], 0
        for _ in range(epochs):
            shuffled = rng.permutation(len(windows))
            for rows in np.split(shuffled, range(batch, len(shuffled), batch)):
                patches, place, value, raw = self.forward(windows[rows])
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
                inner = error[:, None] * self.output[:-1] * (value > 0)
                chosen = patches[np.arange(len(rows))[:, None], place]
                at_patch = inner[:, :, None] * self.filters.T
                letters = windows[rows][np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(len(self.filters) // channels)]
                embedding = np.zeros_like(self.embedding)
                np.add.at(embedding, letters.ravel(), at_patch.reshape(-1, channels))
                gradients = [embedding, np.einsum("nf,nfc->cf", inner, chosen), inner.sum(axis=0), np.append(error @ value, error.sum())]
                step += 1
                for weight, (mean, square), gradient in zip(weights, moments, gradients):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, windows: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the probability to findings not trained on, and take the highest
        threshold that still finds a share ``recall`` of the secrets."""
        raw = np.concatenate([self.forward(windows[i:i + 1000])[3] for i in range(0, len(windows), 1000)]).astype(float)
        beta, x = np.array([1.0, 0.0]), np.stack([raw, np.ones(len(raw))], axis=1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            beta += np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), x.T @ (labels - p) - 0.01 * (beta - [1, 0])), -2, 2)
        self.slope, self.offset = map(float, beta)
        self.threshold = float(np.quantile(self.probability(windows)[labels == 1], 1 - recall, method="lower"))

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Of each text the spans by pattern, and all spans: those and the
        candidates beside them of which any window reaches the threshold."""
        base = [pattern_spans(text) for text in texts]
        found = [candidates(text) for text in texts]
        others = [(k, *span) for k, spans in enumerate(found) for span, near in zip(spans, overlapping(spans, base[k])) if not near]
        every = [list(spans) for spans in base]
        if others:
            parts = [pieces(a, b) for _, a, b in others]
            chances = self.probability(as_codes([window(texts[k], *part) for (k, _, _), each in zip(others, parts) for part in each]))
            first = np.cumsum([0, *map(len, parts[:-1])])
            for (k, a, b), chance in zip(others, np.maximum.reduceat(chances, first)):
                if chance >= self.threshold:
                    every[k].append(("learned", a, b))
        return [(b, ordered(e, KINDS)) for b, e in zip(base, every)]


def as_codes(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + INSIDE + BEHIND)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Every ``window`` of every candidate, and whether it ``is_secret``: whether a pattern finds one in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = candidates(text)
                base = pattern_spans(text) if spans else []
                parts = [part for span in spans for part in pieces(*span)]
                rows += [(window(text, *part), shows_secret(*part, near)) for part, near in zip(parts, overlapping(parts, base))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["window", "is_secret"])

    return docs.select("text").mapInArrow(run, "window binary, is_secret boolean")


def fit_secrets(docs: DataFrame, findings: DataFrame | None = None, sample: int = 4_000, recall: float = 0.95) -> SecretNetwork:
    """Train the network on labelled ``findings`` (by default those of
    :func:`labelled_findings` in ``docs``).

    At most ``sample`` different findings of each kind are used, chosen by a
    hash; a quarter of them only for the calibration.  With fewer than ten of
    either kind there is nothing to learn, and nothing is added to the patterns.
    """
    found = stored((findings if findings is not None else labelled_findings(docs)).distinct(), "findings")
    chosen = [found.filter(F.col("is_secret") == kind).orderBy(F.xxhash64("window"), "window").limit(sample).select("window").collect() for kind in (False, True)]
    network = SecretNetwork.random()
    if min(map(len, chosen)) < 10:
        return network
    windows = as_codes([bytes(r["window"]) for rows in chosen for r in rows])
    labels = np.repeat([0, 1], [len(rows) for rows in chosen])
    held = np.arange(len(labels)) % 4 == 0
    network.train(windows[~held], labels[~held])
    network.calibrate(windows[held], labels[held], recall)
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """``doc_id``, ``base`` (spans by pattern) and ``spans`` (all) of every row.

    A null or empty text has no spans; repeated rows have the same ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.find([x.as_py() or "" for x in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), as_arrow([b for b, _ in found]), as_arrow([s for _, s in found])], ["doc_id", "base", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, base {SPANS}, spans {SPANS}")


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_documents(spark, data_dir)
    found = find_secrets(docs, fit_secrets(docs))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
