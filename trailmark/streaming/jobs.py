"""Continuous ingestion with Structured Streaming.

Every job reads landed files with a declared schema and keeps its progress in
a checkpoint folder.  What a micro-batch brings is written under the batch's
number, so a restart that replays a batch replaces what it wrote before, and
no batch rewrites what others have stored.  A checkpoint and the tables written
with it belong together.

* sessions: each micro-batch stores the fold states of its own hits, and
  readers combine them; now and then a batch stores the states of all.  It also
  keeps the history of each session.
* conversions: each micro-batch of requests is enriched with the sessions
  as they stood on arrival, by that history, and added to event_log and the
  outbox.
* receipts: receipts are kept in a table of their own and joined to the events
  on reading, so it makes no difference which of them arrives first, and both
  streams can run at the same time.  The parts of all these tables are merged now
  and then, see :mod:`trailmark.sources.parts`.
* spend: the rows of each landed page and chunk are kept apart and the tables
  derived on reading, so a run that fails late is left out as a whole.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark import schemas
from trailmark.config import DEFAULT_SITE, SiteConfig
from trailmark.operators import conversions as C
from trailmark.operators import sessions as S
from trailmark.operators import spend as P
from trailmark.plans import common
from trailmark.plans import conversions as CP
from trailmark.plans import spend as SP
from trailmark.sources import ads
from trailmark.sources.parts import PartTable
from trailmark.sources.tables import new_run_dir, read_path, workspace
from trailmark.sources.tracker import parse_tracker_requests, rejected_requests
from trailmark.streaming.history import history_of
from trailmark.streaming.sessions import file_stream, read_streamed_states, run_stream, sessions_stream


# ---- sessions ------------------------------------------------------------------------------------

def sessions_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sessions table from a restartable stream of page-hit files; return the sessions."""
    out = new_run_dir(spark, "sessions_stream")
    sessions_stream(spark, f"{data_dir}/page_hits*.parquet", f"{out}/sessions", f"{out}/_checkpoint")
    return S.finalize_sessions(read_streamed_states(spark, f"{out}/sessions"))


# ---- conversions ---------------------------------------------------------------------------------

# Requests are numbered as they arrive; tables keyed by request are divided into folders of so many numbers.
BLOCK = 1_000_000


def request_block(request_id: str) -> F.Column:
    return F.expr(f"{request_id} div {BLOCK}")


def streamed_tables(out_dir: str, merge_every: int = 100) -> dict[str, PartTable]:
    """The tables that the conversions and receipts streams keep under ``out_dir``."""
    blocks = {"outbox": schemas.OUTBOX, "rejects": schemas.REJECTED_REQUESTS, "receipts": schemas.DELIVERY_RECEIPTS}
    tables = {name: (columns, T.StructField("block", T.LongType())) for name, columns in blocks.items()}
    tables["event_log"] = schemas.EVENT_LOG, T.StructField("day", T.DateType())
    return {name: PartTable(f"{out_dir}/{name}", T.StructType([*columns.fields, by]), by.name, merge_every)
            for name, (columns, by) in tables.items()}


def conversions_stream(spark: SparkSession, requests_glob: str, sessions: str, out_dir: str, checkpoint: str,
                       site: SiteConfig = DEFAULT_SITE, once: bool = True, max_files: int | None = None, merge_every: int = 100):
    """Ingest conversion requests continuously into event_log, the outbox and
    the quarantine, each request seeing its session as of its arrival.

    ``sessions`` is the table that :func:`sessions_stream` keeps.  A batch reads
    the history of its own visitors there, and no page hits.  A request sees the
    hits stored by then, so the sessions stream has to run ahead of this one.
    """
    stream, tables = file_stream(spark, requests_glob, "tracker_requests", max_files), streamed_tables(out_dir, merge_every)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        workspace(bs)
        parsed = C.request_session_ids(parse_tracker_requests(batch), site).checkpoint()
        enriched = C.enrich_conversions(parsed, *history_of(bs, sessions, parsed.filter(F.col("is_object"))), site)
        # Without what is decoded by now, so that it is neither shuffled nor stored.
        enriched = enriched.drop("body", "cookie", "pairs").checkpoint()
        tables["event_log"].add(CP.with_day(C.event_log_rows(enriched)), batch_id)
        for name, rows in (("rejects", rejected_requests(parsed)), ("outbox", C.outbox_rows(enriched, site))):
            tables[name].add(rows.withColumn("block", request_block("request_id")), batch_id)

    return run_stream(stream.writeStream.foreachBatch(ingest), checkpoint, once)


def _stream_conversions(spark: SparkSession, data_dir: str, out: str, site: SiteConfig = DEFAULT_SITE) -> None:
    """Take in all page hits, then all requests."""
    sessions_stream(spark, f"{data_dir}/page_hits*.parquet", f"{out}/sessions", f"{out}/_checkpoint/hits", site)
    conversions_stream(spark, f"{data_dir}/tracker_requests*.parquet", f"{out}/sessions", out, f"{out}/_checkpoint/requests", site)


def conversions_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest conversion requests as a restartable stream into event_log and the outbox; return event_log."""
    out = new_run_dir(spark, "conversions_stream")
    _stream_conversions(spark, data_dir, out)
    return streamed_tables(out)["event_log"].read(spark).select(
        "id", "session_id", "event_name", "event_id", "timestamp", "is_bot", "fbp_source", "fbc_source",
        "fbclid_source", "pixel_was_blocked", "has_email")


# ---- receipts ------------------------------------------------------------------------------------

def receipts_stream(spark: SparkSession, receipts_glob: str, out_dir: str, checkpoint: str, once: bool = True,
                    max_files: int | None = None, merge_every: int = 100):
    """Keep delivery receipts as they arrive, for :func:`read_delivered_events`."""
    table = streamed_tables(out_dir, merge_every)["receipts"]

    def store(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.withColumn("block", request_block("request_id")), batch_id)

    return run_stream(file_stream(spark, receipts_glob, "delivery_receipts", max_files).writeStream.foreachBatch(store), checkpoint, once)


def with_outcomes(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """``event_log`` rows with what ``receipts`` tell of their delivery."""
    return C.apply_receipts(events.drop(*CP.DELIVERY_COLUMNS), receipts).select(*schemas.EVENT_LOG_COLUMNS)


def read_delivered_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed event_log with the outcome of every delivery known so far.

    The outcome doesn't depend on the receipts' order, and repeated ones change
    nothing; those of events not logged yet wait in their table."""
    tables = streamed_tables(out_dir)
    return with_outcomes(tables["event_log"].read(spark), tables["receipts"].read(spark))


# ---- feeds -----------------------------------------------------------------------------------------

# Session setting that names the folder where feeds keep the event log.
EVENTS_FOLDER = "spark.trailmark.events"


def stored_events(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> str | None:
    """The folder of the event log that feeds keep, None if they keep none.

    Requests, receipts and page hits that came since the last feed are taken in
    first.  A request sees the page hits that were there when it was taken in.  The
    folder belongs to one ``data_dir``, and one feed at a time may add to it."""
    folder = spark.conf.get(EVENTS_FOLDER, "")
    if not folder:
        return None
    _stream_conversions(spark, data_dir, folder, site)
    receipts_stream(spark, f"{data_dir}/delivery_receipts*.parquet", folder, f"{folder}/_checkpoint/receipts")
    return folder


def streamed_sessions(spark: SparkSession, out_dir: str, ids: DataFrame) -> DataFrame:
    """The sessions, as they stand now, of a page's few ``session_id``."""
    states = read_streamed_states(spark, f"{out_dir}/sessions")
    return S.finalize_sessions(states.join(F.broadcast(ids.distinct()), "session_id", "left_semi"))


def newest_events(spark: SparkSession, out_dir: str, wanted: F.Column, limit: int, offset: int = 0, first_day: date | None = None) -> DataFrame:
    """A page of the newest streamed events that are ``wanted``, with their outcomes.

    Days are read from the newest back, twice as many each time, until the page is
    full, and of the receipts only the blocks of its requests.  So what a page costs
    doesn't grow with the log.  ``first_day`` ends the search for pages that want
    nothing older."""
    tables = streamed_tables(out_dir)
    log = tables["event_log"]
    parts = log.parts(spark)
    days = sorted((day for day in log.values(spark, parts) if day != CP.UNDATED and (first_day is None or day >= first_day.isoformat())), reverse=True)
    newest, n = (F.desc("timestamp"), F.desc("id")), 1
    workspace(spark)
    while True:
        found = log.read(spark, parts, {*days[:n], CP.UNDATED}).filter(wanted)
        if n < len(days):  # Batches that aren't merged hold rows of days whose other rows haven't been read.
            found = found.filter(F.col("timestamp") >= F.unix_timestamp(F.lit(f"{days[n - 1]} 00:00:00")))
        page = found.orderBy(*newest).limit(offset + limit).checkpoint()
        if n >= len(days) or page.count() == offset + limit:
            break
        n *= 2
    page = page.orderBy(*newest).offset(offset).limit(limit).checkpoint()
    blocks = {str(row["block"]) for row in page.select(request_block("id").alias("block")).distinct().collect()}
    ids = page.select(F.col("id").alias("request_id"))
    receipts = tables["receipts"].read(spark, values=blocks).join(F.broadcast(ids), "request_id", "left_semi")
    return with_outcomes(page, receipts)


def receipts_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivery receipts, arriving as a restartable stream, to event_log; return its delivery columns."""
    out = new_run_dir(spark, "receipts_stream")
    receipts_stream(spark, f"{data_dir}/delivery_receipts*.parquet", out, f"{out}/_checkpoint/receipts")
    _stream_conversions(spark, data_dir, out)
    return read_delivered_events(spark, out).select("id", *CP.DELIVERY_COLUMNS)


# ---- spend ----------------------------------------------------------------------------------------

def spend_sync_stream(spark: SparkSession, pages_glob: str, chunks_glob: str, out_dir: str, checkpoint: str,
                      once: bool = True, max_files: int | None = None):
    """Keep the rows of landed Meta pages and Google chunks as they arrive.

    No batch changes ``ad_spend`` or ``keyword_stats``: the tables are derived from
    what was stored before and the rows of all runs that haven't failed, see
    :func:`read_streamed_spend`.  So a run can fail at its last page and leave no
    trace, and it makes no difference whether it arrives whole or in parts, late
    or twice.  Rows are written before the list of parts that counts them.
    """
    def store(platform: str, rows: dict[str, DataFrame], parts: DataFrame, batch_id: int) -> None:
        for name, found in (rows | {"parts": parts}).items():
            found.write.mode("overwrite").parquet(f"{out_dir}/loads/{name}/{platform}-{batch_id}")

    def meta_batch(batch: DataFrame, batch_id: int) -> None:
        store("meta", {"spend": ads.meta_spend_rows(batch).withColumnRenamed("page_no", "part_no")}, ads.meta_parts(batch), batch_id)

    def google_batch(batch: DataFrame, batch_id: int) -> None:
        rows = {"spend": ads.google_spend_rows(batch).withColumnRenamed("chunk_no", "part_no"), "keywords": ads.google_keyword_rows(batch)}
        store("google", rows, ads.google_parts(batch), batch_id)

    q1 = run_stream(file_stream(spark, pages_glob, "meta_insight_pages", max_files).writeStream.foreachBatch(meta_batch),
              f"{checkpoint}/meta", once)
    q2 = run_stream(file_stream(spark, chunks_glob, "google_ads_results", max_files).writeStream.foreachBatch(google_batch),
              f"{checkpoint}/google", once)
    return q1, q2


def _landed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/loads/{name}/*")


def streamed_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every page and chunk that has landed, once."""
    return _landed(spark, out_dir, "parts").dropDuplicates(["platform", "sync_run_id", "kind", "part_no"])


def incomplete_runs(parts: DataFrame) -> DataFrame:
    """Meta runs that lack a page: they end with a page that names no next one.
    Google's chunks don't tell which is the last, so each counts at once."""
    runs = parts.filter("platform = 'meta'").groupBy("platform", "sync_run_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("is_last"), F.col("part_no"))).alias("last"))
    return runs.filter(F.coalesce(F.col("n") <= F.col("last"), F.lit(True))).select("platform", "sync_run_id")


def read_streamed_spend(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``ad_spend`` and ``keyword_stats`` with all that :func:`spend_sync_stream` has stored.

    For each key, the row of the latest run counts.  A filter on ``date`` reads
    only the rows of those days."""
    parts, run = streamed_parts(spark, out_dir), ["platform", "sync_run_id"]
    failed = P.failed_runs(parts)
    spend = _landed(spark, out_dir, "spend").join(failed.unionByName(incomplete_runs(parts)), run, "left_anti")
    keywords = P.loadable(_landed(spark, out_dir, "keywords"), failed.filter("platform = 'google'"), P.failed_runs(parts, "keyword"))
    return (P.upsert_ad_spend(read_path(spark, f"{out_dir}/ad_spend", "ad_spend"), P.latest_spend_rows(spend, "part_no")),
            P.upsert_keyword_stats(read_path(spark, f"{out_dir}/keyword_stats", "keyword_stats"), P.latest_keyword_rows(keywords)))


def read_streamed_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sync_log row of every complete run."""
    parts = streamed_parts(spark, out_dir)
    return P.audit_rows(parts.join(incomplete_runs(parts), ["platform", "sync_run_id"], "left_anti"))


def spend_sync_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply landed Meta and Google sync files to ad_spend as a restartable stream; return ad_spend."""
    out = new_run_dir(spark, "spend_stream")
    SP.copy_stored(spark, data_dir, "ad_spend", f"{out}/ad_spend")
    SP.copy_stored(spark, data_dir, "keyword_stats", f"{out}/keyword_stats")
    spend_sync_stream(spark, f"{data_dir}/meta_insight_pages*.parquet", f"{data_dir}/google_ads_results*.parquet",
                      out, f"{out}/_checkpoint")
    return read_streamed_spend(spark, out)[0]
