"""Stretches of text that repeat themselves."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.corpus import portions

# A run repeats its period so often, and has so many words, at least.  The search
# relies on four repeats.
REPEATS, WORDS = 4, 6
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))
LAST = np.uint64(2**64 - 1)


def window_names(words: np.ndarray) -> list[np.ndarray]:
    """Names of all windows of 1, 2, 4, ... words: equal ones have one name.

    A window found once only has a negative name.  Ends with the size of which
    no window repeats; a window that reaches over the end counts as unique."""
    n = len(words)
    unique = -1 - np.arange(n)
    sizes, names = [], words
    where = np.arange(n)
    while True:
        _, found, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = counts[found] > 1
        sizes.append(unique.copy())
        sizes[-1][where[again]] = found[again]
        if not again.any():
            return sizes
        now, size = sizes[-1], 1 << (len(sizes) - 1)
        where = where[again]
        where = where[where + size < n]
        where = where[now[where + size] >= 0]
        names = now[where] * n + now[where + size]


def _scattered(names: np.ndarray) -> np.ndarray:
    """A hash of each name; different names never share one."""
    x = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _marked(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in some interval."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def synchronising_set(sizes: list[np.ndarray], scale: int, periodic: np.ndarray) -> np.ndarray:
    """Places where a window of ``2**scale`` words has the smallest hash among
    those that begin at most that far to one side of it.

    The choice depends only on the ``2 * 2**scale`` words that follow, so equal
    contexts agree on it.  One of any ``2**scale`` neighbours is chosen, unless
    they lie in a region marked as ``periodic``, which has none.  Only places
    whose context occurs again are looked at."""
    width = 1 << scale
    hashes = np.where(periodic, LAST, _scattered(sizes[scale]))
    least = hashes
    for step in range(scale):
        least = np.minimum(least, np.append(least[1 << step:], np.full(1 << step, LAST)))
    at = np.flatnonzero(sizes[scale + 1] >= 0)
    far = hashes[at + width]
    least = np.minimum(least[at], far)
    return at[(least < LAST) & ((hashes[at] == least) | (far == least))]


def _extended(sizes: list[np.ndarray], left: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whole stretches around ``left`` whose words equal those ``shift`` further on."""
    n = len(sizes[0])
    start, end = left.copy(), left.copy()
    for scale in reversed(range(len(sizes) - 1)):
        width, names = 1 << scale, sizes[scale]
        at = np.minimum(end + shift, n - 1)
        end += np.where((end + shift < n) & (names[np.minimum(end, n - 1)] == names[at]), width, 0)
        at = np.maximum(start - width, 0)
        start -= np.where((start >= width) & (names[at] == names[at + shift]), width, 0)
    return start, end


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs among numbered words, as rows of start, length and smallest
    period, by start and then period.

    Periods of up to three words are found by comparing neighbours.  Longer ones
    are looked for by scale: of a run whose period has ``w`` to ``2 w`` words,
    some places are in the synchronising set for ``w``, and each of them has its
    context again one period later.  So the distances between equal contexts
    propose the periods.  Regions of much smaller periods, which the earlier
    scales have found, are left out."""
    n = len(words)
    sizes = window_names(words)
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(4, n)):
        same = np.diff(np.concatenate([[False], words[period:] == words[:-period], [False]]).astype(np.int8))
        start, end = np.flatnonzero(same == 1), np.flatnonzero(same == -1)
        long = end - start >= (REPEATS - 1) * period
        start, end = start[long], end[long]
        if period > 1:
            own = (words[start] != words[start + 1]) | (words[start + 1] != words[start + period - 1])
            start, end = start[own], end[own]
        found.append(np.stack([start, end - start + period, np.full(len(start), period)], axis=1))
    for scale in range(2, len(sizes) - 1):
        width = 1 << scale
        runs = np.concatenate(found)
        inner = runs[(runs[:, 2] * 4 <= width) & (runs[:, 1] >= width)]
        at = synchronising_set(sizes, scale, _marked(inner[:, 0], inner[:, 0] + inner[:, 1] - width + 1, n))
        context = sizes[scale + 1][at]
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        shift = np.diff(at)
        near = np.flatnonzero((context[1:] == context[:-1]) & (shift >= width) & (shift < 2 * width))
        left, shift = at[near], shift[near]
        start, end = _extended(sizes, left, shift)
        runs = np.stack([start, end - start + shift, shift], axis=1)
        found.append(np.unique(runs[runs[:, 1] >= REPEATS * shift], axis=0))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every row.

    A run is a stretch of words that repeats a period of one or more words four
    times or more and has six words at least.  ``runs`` has the first word
    (``start``, counted from 0), ``length`` and smallest ``period`` of each, by
    start and period.  ``collapsed`` has all words, with single spaces, that no
    run repeats: of each run, the first period stays.

    A null or empty text has no runs and collapses to nothing.  Repeated rows are
    handled each, other columns are ignored, and texts may be of any length.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in portions(batch.column(1)):
                runs, collapsed = _of_texts(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), runs, collapsed], ["doc_id", "runs", "collapsed"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, runs array<struct<start: int, length: int, period: int>>, collapsed string")


def _of_texts(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Searches all texts at once, side by side; no two share a word's number."""
    rows = [text.split() for text in texts]
    first = np.cumsum([0, *(len(row) + 1 for row in rows)])
    numbers: dict[bytes, int] = {}
    words = np.arange(-len(rows), 0).repeat(np.diff(first))
    inside = np.ones(len(words), bool)
    inside[first[1:] - 1] = False
    own = np.fromiter((numbers.setdefault(word, len(numbers)) for row in rows for word in row), np.int64, int(inside.sum()))
    words[inside] = own * len(rows) - words[inside]
    runs = find_runs(words)
    kept = ~_marked(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words))
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    runs[:, 0] -= first[text]
    values = pa.StructArray.from_arrays([pa.array(runs[:, i].astype(np.int32)) for i in range(3)], fields=list(RUNS.value_type))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)), values)
    collapsed = [b" ".join(row if kept[a:b].all() else compress(row, kept[a:b].tolist())) for row, a, b in zip(rows, first, first[1:])]
    return lists, pa.array(collapsed, pa.binary()).cast(pa.string())


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut to its first period, see :func:`repeated_runs`.

    Texts without a run stay as they are, white space included."""

    @F.arrow_udf("string")
    def collapsed(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in portions(texts):
            runs, short = _of_texts(part)
            found += [new.as_py() if len(r) else old.decode() for r, new, old in zip(runs, short, part)]
        return pa.array(found, pa.string())

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), collapsed(F.col("text").cast("binary"))))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (the first, then the one of
    the smallest period, if several are) with its exponent, and digests of all
    runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = repeated_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length").cast("bigint"), -F.col("longest.period").cast("bigint")
    return rows.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).cast("bigint").alias("start"), length.alias("length"),
                       period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"), F.sha2(written, 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
