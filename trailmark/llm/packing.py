"""Batches of texts of similar length, with as little padding as possible."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents, stored

EXACT_BITS = 12
ROWS_PER_SHARD = 20_000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for a null or empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _size_class(length: Column) -> Column:
    """``length`` rounded up to its ``EXACT_BITS`` leading bits: exact up to
    4,095 and less than 0.05 % too long beyond, so that the histogram has some
    thousand entries at most for each doubling of the length."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - (EXACT_BITS - 1), F.lit(0)))
    return (F.ceil(length / step) * step).cast("bigint")


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least padding in all.

    ``lengths`` ascend.  Dynamic programming over the last bucket's first
    length: for each further bucket the cost of a split is a line in the
    bound, and as the slopes fall while the bounds rise, a queue of the lowest
    lines gives every best split in constant time.
    """
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(lengths)
    if not n:
        return []
    # Without the texts' own total, which no choice changes, cost = bound x rows.
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    splits = []
    for _ in range(min(n_buckets, n)):
        best, split, queue, head = np.full(n + 1, np.inf), np.zeros(n + 1, int), [], 0
        for j in range(1, n + 1):
            i = j - 1
            if np.isfinite(cost[i]):
                while len(queue) - head >= 2:
                    a, b = queue[-2], queue[-1]
                    if (cost[i] - cost[a]) * (rows[b] - rows[a]) <= (cost[b] - cost[a]) * (rows[i] - rows[a]):
                        queue.pop()
                    else:
                        break
                queue.append(i)
            bound = float(lengths[j - 1])
            value = lambda k: cost[k] + bound * (rows[j] - rows[k])
            while len(queue) - head >= 2 and value(queue[head + 1]) <= value(queue[head]):
                head += 1
            if len(queue) > head:
                best[j], split[j] = value(queue[head]), queue[head]
        splits.append(split)
        cost = best
    bounds, j = [], n
    for split in reversed(splits):
        bounds.append(int(lengths[j - 1]))
        j = split[j]
    return bounds[::-1]


@dataclass(frozen=True)
class PackingPlan:
    """Upper length bounds of the buckets, and how many tokens a batch may hold, padding included."""

    bounds: tuple[int, ...]
    token_budget: int


def plan_buckets(lengths: DataFrame, n_buckets: int = 16, token_budget: int = 65_536) -> PackingPlan:
    """Best bucket bounds for the histogram of all rows' ``n_tokens``."""
    histogram = lengths.groupBy(_size_class(F.col("n_tokens")).alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    histogram.sort()
    table = np.array([tuple(r) for r in histogram], dtype=np.int64).reshape(-1, 2)
    return PackingPlan(tuple(optimal_bounds(table[:, 0], table[:, 1], n_buckets)), token_budget)


def pack_by_length(docs: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, length: Column | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Assign every document to a batch of texts of similar length.

    Takes ``doc_id`` and ``text``; ``length`` is the column to count tokens by
    (words by default).  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``padded_tokens`` (the bucket's bound), ``bucket_id``,
    ``batch_id`` (unique within the bucket), ``position`` in the batch, and the
    columns of ``docs`` that ``keep`` names.
    Every batch of a bucket is full but for the last one.  A text longer than
    the budget is a batch of its own.  Null and empty texts have length 0;
    repeated rows are packed like others; no documents give no rows.

    Rows are numbered without bringing a bucket to one task: they are dealt to
    shards at random, numbered within each, and shifted by the sizes of the
    shards before.
    """
    counted = length if length is not None else word_count(F.col("text"))
    kept = [F.struct(*keep).alias("kept")] if keep else []
    lengths = stored(docs.select("doc_id", F.coalesce(counted, F.lit(0)).cast("bigint").alias("n_tokens"), *kept), "lengths")
    plan = plan_buckets(lengths, n_buckets, token_budget)
    n_shards = 1 + lengths.count() // ROWS_PER_SHARD
    bounds = F.array(*map(F.lit, plan.bounds)).cast("array<bigint>")
    bucket = F.size(F.filter(bounds, lambda x: x < F.col("n_tokens")))
    rows = lengths.select("doc_id", "n_tokens", bucket.alias("bucket_id"), F.get(bounds, bucket).alias("padded_tokens"),
                          F.floor(F.rand(7) * n_shards).alias("shard"), *(["kept"] if keep else []))
    rows = stored(rows, "packed-lengths")
    sizes = rows.groupBy("bucket_id", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("bucket_id").orderBy("shard")) - F.col("n")
    starts = sizes.select("bucket_id", "shard", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket_id", "shard").orderBy("doc_id", "n_tokens")) - 1
    per_batch = F.greatest(F.floor(F.lit(plan.token_budget) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    numbered = (rows.withColumn("place", place).join(starts, ["bucket_id", "shard"])
                .withColumn("number", F.col("place") + F.col("before")).withColumn("per_batch", per_batch))
    return numbered.select("doc_id", "n_tokens", "padded_tokens", "bucket_id",
                           F.floor(F.col("number") / F.col("per_batch")).alias("batch_id"),
                           F.pmod("number", "per_batch").cast("int").alias("position"), *(["kept.*"] if keep else []))


def length_batches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch of every document: 16 length buckets, at most 65,536 padded words a batch."""
    return pack_by_length(read_documents(spark, data_dir))
