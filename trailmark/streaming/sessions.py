"""The sessions table, kept up to date from files of page hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark import schemas
from trailmark.config import DEFAULT_SITE, SiteConfig
from trailmark.operators import hits as H
from trailmark.operators import sessions as S
from trailmark.sources.tables import numbered_parts
from trailmark.streaming.history import merge_history, store_history


def file_stream(spark: SparkSession, path_glob: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``path_glob`` with the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path_glob)


def run_stream(query_builder, checkpoint: str, once: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def sessions_stream(spark: SparkSession, hits_glob: str, table: str, checkpoint: str,
                    site: SiteConfig = DEFAULT_SITE, merge_every: int = 200, once: bool = True,
                    max_files: int | None = None):
    """Maintain the sessions table from a stream of page-hit files.

    The stored states never expire, so a hit may come late by any time.  Every
    ``merge_every`` batches all states are stored anew as one.  Whatever is not
    newer than the merge before the last one is never read again and may be deleted.

    The same table keeps what :mod:`trailmark.streaming.history` needs to tell how a
    session stood at any time; :func:`conversions_stream` reads it.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        hits = H.tracked_hits(batch, site).persist()
        store_history(hits, table, batch_id)
        S.fold_sessions(hits).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        hits.unpersist()
        if batch_id % merge_every == merge_every - 1:
            merge_history(bs, table, batch_id)
            read_streamed_states(bs, table, before=batch_id).write.mode("overwrite").parquet(f"{table}/merged={batch_id}")

    return run_stream(file_stream(spark, hits_glob, "page_hits", max_files).writeStream.foreachBatch(store), checkpoint, once)


def read_streamed_states(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Session states of all batches that :func:`sessions_stream` has stored.

    Starts from the newest complete merge (of a batch ``before`` the given
    one) and adds the parts stored since."""
    merges = [n for n in numbered_parts(spark, table, "merged") if before is None or n < before]
    last = max(merges, default=-1)
    parts = [f"{table}/batch={n}" for n in numbered_parts(spark, table, "batch") if n > last]
    return S.combine_states(spark.read.parquet(*([f"{table}/merged={last}"] if merges else []), *parts))
