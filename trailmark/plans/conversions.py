"""Conversion ingestion jobs: request parsing, identity resolution, the
event_log table, the delivery outbox and delivery receipts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.config import DEFAULT_SITE, SiteConfig
from trailmark.operators import conversions as C
from trailmark.plans import common
from trailmark.schemas import EVENT_LOG, EVENT_LOG_COLUMNS
from trailmark.sources.tables import new_run_dir, path_exists, read_path, replace_partitions, write_table
from trailmark.sources.tracker import parse_tracker_requests, rejected_requests, request_parse_report

DELIVERY_COLUMNS = (
    "sent_to_meta", "meta_status_code", "meta_response_ok", "meta_response_body",
    "sent_to_ga4", "ga4_status_code", "ga4_response_ok", "ga4_response_body",
)


# Partition of events whose client sent a time that no calendar has.
UNDATED = "0001-01-01"


def with_day(event_log: DataFrame) -> DataFrame:
    return event_log.withColumn("day", F.coalesce(common.day_of_seconds("timestamp"), F.lit(UNDATED).cast("date")))


# Beside the log, a small table tells on which days each block of so many event ids lies.
ID_BLOCK = 100_000


def _id_block(event_id: str) -> F.Column:
    return F.expr(f"{event_id} div {ID_BLOCK}").alias("block")


def append_event_log(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Add event_log rows, partitioned by UTC day of ``timestamp``.

    Rows are keyed by ``id`` (the request id): the touched days are rewritten
    with the stored rows and the new ones whose id isn't stored yet, so writing
    the same requests again (a retried batch, a restart) stores nothing twice
    and keeps the delivery outcomes stored since.  ``rows`` is read several
    times; pass it checkpointed if it's dear to compute.
    """
    new = with_day(rows.select(*EVENT_LOG_COLUMNS))
    # First the days of the ids, then the log: a day too many does no harm, one missing would hide its events from receipts.
    new.select("day", _id_block("id")).distinct().write.mode("append").parquet(f"{path}_ids")
    if not path_exists(spark, path):
        write_table(new, path, ["day"])
        return
    days = new.select("day").distinct()
    stored = spark.read.schema(new.schema).parquet(path).join(days, "day", "left_semi")
    merged = stored.unionByName(new.dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti"))
    replace_partitions(spark, merged, path, ["day"])


def days_of_events(spark: SparkSession, path: str, ids: DataFrame) -> list[date]:
    """Days of the stored event_log that can hold events with these ``id``."""
    blocks = ids.select(_id_block("id")).distinct()
    found = spark.read.schema("day date, block bigint").parquet(f"{path}_ids").join(blocks, "block", "left_semi")
    # One value for each folder of the log at most.
    return [row["day"] for row in found.select("day").distinct().collect()]


def apply_receipts_to_log(spark: SparkSession, path: str, receipts: DataFrame) -> None:
    """Fold delivery receipts into the stored event_log, rewriting only the
    days of events that have a receipt, and reading only days that can have one.

    ``receipts`` holds every receipt known so far of these days.  The outcome of
    each event is derived from all of them, so re-applying changes nothing.
    """
    ids = receipts.select(F.col("request_id").alias("id")).distinct()
    log = spark.read.schema(T.StructType([*EVENT_LOG.fields, T.StructField("day", T.DateType())])).parquet(path)
    log = log.filter(F.col("day").isin(days_of_events(spark, path, ids)))
    days = log.join(ids, "id", "left_semi").select("day").distinct()
    touched = log.join(days, "day", "left_semi")
    updated = C.apply_receipts(touched.drop(*DELIVERY_COLUMNS), receipts)
    replace_partitions(spark, updated.select(*EVENT_LOG_COLUMNS, "day"), path, ["day"])


def write_outbox(spark: SparkSession, path: str, outbox: DataFrame) -> None:
    """Write the outbox keyed by (request_id, destination), rewriting only
    the touched request buckets; reruns replace rather than duplicate."""
    rows = outbox.withColumn("bucket", F.pmod(F.col("request_id"), F.lit(64)).cast("int"))
    if not path_exists(spark, path):
        write_table(rows, path, ["bucket"])
        return
    buckets = rows.select("bucket").distinct()
    stored = spark.read.schema(rows.schema).parquet(path).join(buckets, "bucket", "left_semi")
    merged = stored.unionByName(rows).dropDuplicates(["request_id", "destination"])
    replace_partitions(spark, merged, path, ["bucket"])


def ingest_conversions(spark: SparkSession, data_dir: str, out_dir: str, site: SiteConfig = DEFAULT_SITE) -> dict:
    """Batch ingest: parse requests, quarantine rejects, append event_log
    partitioned by day and write the outbox.  Returns the table paths."""
    paths = {"event_log": f"{out_dir}/event_log", "outbox": f"{out_dir}/outbox", "rejects": f"{out_dir}/rejects"}
    parsed = common.parsed_requests(spark, data_dir, site)
    # The enriched rows feed both the event log and the outbox: checkpoint them
    # so the session fold and as-of scan run once for the two writes.
    enriched = common.enriched_conversions(spark, data_dir, site, parsed).checkpoint()
    write_table(rejected_requests(parsed), paths["rejects"])
    append_event_log(spark, paths["event_log"], C.event_log_rows(enriched))
    write_outbox(spark, paths["outbox"], C.outbox_rows(enriched, site))
    return paths


# ---- (spark, data_dir) entry points --------------------------------------------------------

def tracker_request_parse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversion request decoded, accepted or rejected with a reason, with its client address."""
    return request_parse_report(parse_tracker_requests(common.table(spark, data_dir, "tracker_requests")))


def bot_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot flag and reason of every conversion request by ordered user-agent rules."""
    return C.bot_flags(common.table(spark, data_dir, "tracker_requests"))


def device_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser, browser version, operating system and mobility of every conversion request."""
    return C.device_classes(common.table(spark, data_dir, "tracker_requests"))


def session_asof_enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted conversion with its visitor session as it stood when the request arrived."""
    return C.session_asof(common.enriched_conversions(spark, data_dir))


def meta_id_resolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion's Meta browser id, click id and external id by source priority, with their provenance."""
    return C.meta_id_resolution(common.enriched_conversions(spark, data_dir))


def ga_id_resolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion's analytics client and session ids from both cookie formats, with fallbacks."""
    requests = parse_tracker_requests(common.table(spark, data_dir, "tracker_requests"))
    return C.ga_id_resolution(C.enrich_requests(requests))


def contact_match_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion's normalised contact fields as SHA-256 match keys, with coverage flags."""
    return C.contact_match_keys(common.enriched_conversions(spark, data_dir, click_ids=False))


def conversion_event_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ingest into a fresh folder and return the stored event_log."""
    paths = ingest_conversions(spark, data_dir, new_run_dir(spark, "conversions"))
    return read_path(spark, paths["event_log"], "event_log")


def conversion_outbox_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta and GA4 payloads for every non-bot parsed conversion, with skip reasons, as the outbox table."""
    out = new_run_dir(spark, "outbox") + "/outbox"
    write_outbox(spark, out, C.outbox_rows(common.enriched_conversions(spark, data_dir)))
    return spark.read.parquet(out).select("request_id", "destination", "skip_reason", "payload")


def event_log_with_receipts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event_log, fold the receipts into its days, and return its delivery columns."""
    path = new_run_dir(spark, "conversions") + "/event_log"
    append_event_log(spark, path, common.kept(common.conversion_event_log(spark, data_dir), "events"))
    apply_receipts_to_log(spark, path, common.table(spark, data_dir, "delivery_receipts"))
    return read_path(spark, path, "event_log").select("id", *DELIVERY_COLUMNS)


def undelivered_conversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversion events that never reached Meta or GA4, with the payloads to send again, and return them."""
    # Without what is decoded by now, so that it is neither shuffled nor stored.
    enriched = common.enriched_conversions(spark, data_dir).drop("body", "cookie", "pairs").checkpoint()
    resend = C.undelivered_events(enriched, common.table(spark, data_dir, "delivery_receipts"))
    path = new_run_dir(spark, "resend")
    write_table(resend, path, ["destination"])
    return spark.read.schema(resend.schema).parquet(path).select(*resend.columns)
