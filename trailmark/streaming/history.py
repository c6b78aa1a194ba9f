"""What each visitor's session looked like at any time, kept beside the sessions.

A conversion sees its session as it stood on arrival.  Looking that up in the page
hits means to read them all, so the sessions stream also keeps two small tables:

* ``hours``: one row per visitor and hour, with the first hit and the last value
  of each click id.  It answers for all hours before the request's own.
* ``clicks``: the hits that carry a click id.  Of these, only the hours in which
  a visitor sent a request are read.

Each batch of hits adds a part of its own.  A merge turns the parts since the merge
before it into one, divided so that readers skip most of it: ``hours`` by visitor
and ``clicks`` by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.text import present
from trailmark.sources.tables import numbered_parts

HOUR_MS = 3_600_000
BUCKETS = 64
CLICK_IDS = ("fbc", "fbclid")
VALUE = "struct<ts_ms: bigint, hit_id: bigint, value: string>"
SCHEMAS = {
    "clicks": "session_id string, ts_ms bigint, hit_id bigint, fbc string, fbclid string, hour bigint, day int",
    "hours": "session_id string, hour bigint, first_hit struct<ts_ms: bigint, hit_id: bigint, external_id: string, fbp: string>, "
             f"last_fbc {VALUE}, last_fbclid {VALUE}, bucket int",
}
DIVIDED_BY = {"clicks": "day", "hours": "bucket"}


def _hour(time: str) -> F.Column:
    return F.floor(F.col(time) / HOUR_MS)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(BUCKETS)).cast("int")


def _combined(hours: DataFrame) -> DataFrame:
    return hours.groupBy("session_id", "hour").agg(
        F.min("first_hit").alias("first_hit"), *(F.max(f"last_{c}").alias(f"last_{c}") for c in CLICK_IDS)).withColumn("bucket", _bucket())


def store_history(hit_rows: DataFrame, table: str, batch_id: int) -> None:
    """Add a batch of tracked hits.  ``hours`` goes last, as readers go by its parts."""
    rows = hit_rows.withColumn("hour", _hour("ts_ms"))
    clicks = rows.filter(present(F.col("fbc")) | present(F.col("fbclid"))).withColumn("day", F.floor(F.col("hour") / 24).cast("int"))
    clicks.select("session_id", "ts_ms", "hit_id", *CLICK_IDS, "hour", "day").write.mode("overwrite").parquet(f"{table}/clicks/batch={batch_id}")
    hours = rows.select(
        "session_id", "hour", F.struct("ts_ms", "hit_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("external_id", "fbp"))).alias("first_hit"),
        *(F.when(present(F.col(c)), F.struct("ts_ms", "hit_id", F.col(c).alias("value"))).alias(f"last_{c}") for c in CLICK_IDS))
    _combined(hours).write.mode("overwrite").parquet(f"{table}/hours/batch={batch_id}")


def merge_history(spark: SparkSession, table: str, batch_id: int) -> None:
    """Turn the parts since the last merge, up to batch ``batch_id``, into one."""
    last = max((n for n in numbered_parts(spark, f"{table}/hours", "merged") if n < batch_id), default=-1)
    parts = [n for n in numbered_parts(spark, f"{table}/hours", "batch") if last < n <= batch_id]
    for name, by in DIVIDED_BY.items():
        rows = spark.read.schema(SCHEMAS[name]).parquet(*(f"{table}/{name}/batch={n}" for n in parts))
        rows = _combined(rows) if name == "hours" else rows
        rows.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(f"{table}/{name}/merged={batch_id}")


def _read(spark: SparkSession, table: str, name: str, merged: list[int], parts: list[int]) -> DataFrame:
    schema = SCHEMAS[name]
    found = spark.createDataFrame([], schema)
    for kind, numbers in (("merged", merged), ("batch", parts)):
        if numbers:
            reader = spark.read.schema(schema).option("basePath", f"{table}/{name}")
            found = found.unionByName(reader.parquet(*(f"{table}/{name}/{kind}={n}" for n in numbers)).drop(kind))
    return found


def history_of(spark: SparkSession, table: str, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All that :func:`trailmark.operators.sessions.session_at_arrival` needs to know
    of the visitors of ``events`` (``session_id``, ``received_ms``): hits and states.

    The hits are those of which the answer can depend, not all that there were."""
    events = events.filter(present(F.col("session_id"))).select("session_id", _hour("received_ms").alias("hour")).distinct().checkpoint()
    # At most BUCKETS numbers and two hours come to the driver, whatever the batch's size.
    seen = events.agg(F.collect_set(_bucket()).alias("buckets"), F.min("hour").alias("begin"), F.max("hour").alias("end")).first()
    begin, end = seen["begin"] or 0, seen["end"] or 0
    merged = numbered_parts(spark, f"{table}/hours", "merged")
    parts = [n for n in numbered_parts(spark, f"{table}/hours", "batch") if n > max(merged, default=-1)]
    hours = _read(spark, table, "hours", merged, parts).filter(F.col("bucket").isin(seen["buckets"]) & (F.col("hour") <= end))
    hours = hours.join(events.select("session_id").distinct(), "session_id", "left_semi").checkpoint()
    clicks = _read(spark, table, "clicks", merged, parts).filter(F.col("day").between(begin // 24, end // 24) & F.col("hour").between(begin, end))
    hits = clicks.join(events, ["session_id", "hour"], "left_semi").select("session_id", "ts_ms", "hit_id", *CLICK_IDS)
    for c in CLICK_IDS:
        last = F.col(f"last_{c}")
        hits = hits.unionByName(hours.filter(last.isNotNull()).select("session_id", last["ts_ms"].alias("ts_ms"), last["hit_id"].alias("hit_id"),
                                                                      last["value"].alias(c)), allowMissingColumns=True)
    return hits.checkpoint(), hours.groupBy("session_id").agg(F.min("first_hit").alias("first_hit"))
