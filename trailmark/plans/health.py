"""Tracking-health reports: lead and event feeds, delivery summaries,
server-side signal recovery, browsers, sync health and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, DEFAULT_WINDOW, FeedPage, ReportWindow, SiteConfig
from trailmark.operators import conversions as C
from trailmark.operators.joins import left_join_present
from trailmark.plans import common
from trailmark.schemas import UTM_COLUMNS
from trailmark.streaming import jobs as streams

LEAD = "Lead"

LEAD_FEED_EVENT_COLUMNS = (
    "id", "event_id", "timestamp", "session_id", "raw_email", "browser", "os", "is_mobile", "is_bot",
    "bot_reason", "meta_status_code", "meta_response_ok", "meta_response_body", "ga4_status_code",
    "ga4_response_ok", "ga4_response_body", "fbp_source", "fbc_source", "fbclid_source",
)
LEAD_FEED_SESSION_COLUMNS = (*UTM_COLUMNS, "fbclid", "gclid", "referrer", "landing_url")
EVENT_FEED_COLUMNS = (
    "session_id", "event_name", "event_id", "timestamp", "browser", "os", "is_mobile", "pixel_was_blocked",
    "fbp_source", "fbc_source", "fbclid_source", "is_bot", "bot_reason", "sent_to_meta", "meta_response_ok",
    "has_email", "raw_email", "meta_response_body",
)


def lead_feed(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW, limit: int = 100,
              include_bots: bool = False, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Newest Lead events of the window with their delivery outcomes and the
    current campaign context of their session.

    The page is cut first, and only its events are enriched.  Where feeds keep an
    event log, it is read from the newest day back until the page is full.
    """
    page = FeedPage(limit=limit, max_limit=500)
    wanted = (F.col("event_name") == LEAD) & common.since("timestamp", window)
    if not include_bots:
        wanted = wanted & (F.col("is_bot") == 0)
    kept = streams.stored_events(spark, data_dir, site)
    if kept:
        top = streams.newest_events(spark, kept, wanted, page.limit, first_day=window.start_date).select(*LEAD_FEED_EVENT_COLUMNS)
        sess = streams.streamed_sessions(spark, kept, top.select("session_id"))
    else:
        top = common.light_event_log(spark, data_dir, site).filter(wanted).orderBy(F.desc("timestamp"), F.desc("id")).limit(page.limit)
        top = common.event_page(spark, data_dir, top, site).select(*LEAD_FEED_EVENT_COLUMNS)
        sess = common.sessions(spark, data_dir, site, only_sessions=top.select("session_id"))
    joined = top.join(F.broadcast(sess.select("session_id", *LEAD_FEED_SESSION_COLUMNS)), "session_id", "left")
    return joined.orderBy(F.desc("timestamp"), F.desc("id")).select(*LEAD_FEED_EVENT_COLUMNS, *LEAD_FEED_SESSION_COLUMNS)


def leads_by_source(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                    site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    events = common.light_event_log(spark, data_dir, site).filter(
        (F.col("event_name") == LEAD) & (F.col("is_bot") == 0) & common.since("timestamp", window))
    sess = common.sessions(spark, data_dir, site, only_sessions=events.select("session_id"))
    src = left_join_present(events, sess.select("session_id", "utm_source"), "session_id")
    label = F.when(F.coalesce(F.col("utm_source"), F.lit("")) != "", F.col("utm_source")).otherwise("(direct)")
    return (src.groupBy(label.alias("utm_source")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("utm_source")))


def event_feed(spark: SparkSession, data_dir: str, event: str = "", limit: int = 100, offset: int = 0,
               site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """A page of the newest logged events; it is cut first, and only its events are enriched."""
    page = FeedPage(limit=limit, offset=offset, max_limit=500)
    newest = F.desc("timestamp"), F.desc("id")
    wanted = F.col("event_name") == F.lit(event) if event else F.lit(True)
    kept = streams.stored_events(spark, data_dir, site)
    if kept:
        found = streams.newest_events(spark, kept, wanted, page.limit, page.offset)
    else:
        df = common.light_event_log(spark, data_dir, site).filter(wanted).orderBy(*newest)
        if page.offset:
            df = df.offset(page.offset)
        found = common.event_page(spark, data_dir, df.limit(page.limit), site)
    return found.orderBy(*newest).select(F.col("id").alias("rowid"), *EVENT_FEED_COLUMNS)


def lead_delivery_summary(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("event_name") == LEAD).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("meta_response_ok") == 1).alias("meta_ok"),
        F.count_if(F.col("meta_response_ok") == 0).alias("meta_fail"),
        F.count_if(F.col("is_bot") == 1).alias("bots")))


def recovery_stats(log: DataFrame) -> DataFrame:
    """Browser-id signal recovered server-side, over all Lead events.

    Counters are NULL when there is no Lead row and 0 when all are bots.
    """
    leads = log.filter(F.col("event_name") == LEAD)
    human = F.col("is_bot") == 0

    def n(cond=None):
        c = human if cond is None else (human & cond)
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return leads.agg(
        F.count(F.lit(1)).alias("total_events"),
        n().alias("real_events"),
        n(F.col("pixel_was_blocked") == 1).alias("adblock_recovered"),
        n(F.col("fbp_source") == "middleware_http").alias("itp_recovered"),
        n(F.col("fbp_source") == "pixel_js").alias("fbp_from_pixel"),
        n(F.col("fbp_source") == "middleware_http").alias("fbp_from_middleware"),
        n(F.col("fbp_source") == "tracker_http").alias("fbp_from_session"),
        n(F.col("fbp_source") == "none").alias("fbp_none"),
        n(F.col("fbc_source") == "middleware_http").alias("fbc_from_middleware"),
        n(F.col("fbclid_source") == "server_middleware").alias("fbclid_from_server"),
    )


def browser_breakdown(log: DataFrame) -> DataFrame:
    return (log.filter((F.col("event_name") == LEAD) & (F.col("is_bot") == 0)).groupBy("browser").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("pixel_was_blocked") == 1).alias("blocked"),
        F.count_if(F.col("fbp_source") == "middleware_http").alias("itp_recovered"),
    ).orderBy(F.desc("total"), F.asc("browser")))


def repeated_event_ids(log: DataFrame) -> DataFrame:
    return (log.groupBy("event_name", "event_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    ).filter(F.col("n_rows") > 1))


def delivery_outcomes_daily(log_with_receipts: DataFrame) -> DataFrame:
    """Per UTC day and destination: human events, delivered, failed, pending."""
    df = log_with_receipts.filter(F.col("is_bot") == 0)
    per_dest = df.select(
        common.day_of_seconds("timestamp").alias("day"),
        F.explode(F.array(*(
            F.struct(F.lit(d).alias("destination"), F.col(f"{d}_response_ok").alias("ok"),
                     F.col(f"{d}_has_receipt").alias("has_receipt"))
            for d in C.DESTINATIONS))).alias("o"),
    ).select("day", "o.*")
    agg = per_dest.groupBy("day", "destination").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ok") == 1).alias("delivered"),
        F.count_if(~F.col("has_receipt")).alias("pending"),
    )
    return agg.select("day", "destination", "events", "delivered",
                      (F.col("events") - F.col("delivered") - F.col("pending")).alias("failed"),
                      "pending").orderBy("day", "destination")


def last_successful_sync(sync_log: DataFrame) -> DataFrame:
    spark = sync_log.sparkSession
    platforms = spark.createDataFrame([(0, "meta"), (1, "google")], "pos int, platform string")
    last = sync_log.filter(F.col("status") == "ok").groupBy("platform").agg(F.max("run_at").alias("last_synced_at"))
    return platforms.join(last, "platform", "left").orderBy("pos").select("platform", "last_synced_at")


def sync_health_daily(sync_log: DataFrame) -> DataFrame:
    err = F.col("status") == "error"
    return (sync_log.groupBy("platform", F.to_date(F.timestamp_seconds("run_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(err).alias("errors"),
        F.sum(F.coalesce(F.col("rows_upserted"), F.lit(0))).cast("bigint").alias("rows_upserted"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max_by(F.col("error_message"), F.when(err, F.struct("run_at", "id"))).alias("last_error"),
    ).orderBy("platform", "day"))


# ---- (spark, data_dir) entry points --------------------------------------------------------

def _delivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their delivery outcomes, without anything from page hits."""
    return C.apply_receipts(common.event_log_of_requests(spark, data_dir), common.table(spark, data_dir, "delivery_receipts"))


def lead_feed_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW, limit: int = 100,
                    include_bots: bool = False) -> DataFrame:
    """The newest human Lead events of the window with delivery outcomes and their session's campaign context."""
    return lead_feed(spark, data_dir, window, limit, include_bots)


def leads_by_source_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Human Lead events of the window per campaign source of their visitor session."""
    return leads_by_source(spark, data_dir, window)


def event_feed_query(spark: SparkSession, data_dir: str, event: str = "", limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of the newest logged conversion events, optionally of one name, with tracking-health columns."""
    return event_feed(spark, data_dir, event, limit, offset)


def lead_delivery_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time Lead events with Meta delivery successes, failures and bots."""
    return lead_delivery_summary(_delivered_requests(spark, data_dir))


def recovery_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much browser-id signal server-side tracking recovered over all Lead events."""
    leads = common.parsed_requests(spark, data_dir).filter(F.col("event_name") == LEAD)
    return recovery_stats(common.conversion_event_log(spark, data_dir, parsed=leads))


def browser_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time human Lead events per browser with pixel blocking and cookie-extension counts."""
    return browser_breakdown(common.event_log_of_requests(spark, data_dir))


def repeated_event_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion event ids logged more than once (the log and its reports count them twice)."""
    return repeated_event_ids(common.light_event_log(spark, data_dir))


def delivery_outcomes_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery per destination: delivered, failed and still pending events."""
    return delivery_outcomes_daily(_delivered_requests(spark, data_dir))


def last_successful_sync_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of the latest successful sync per ad platform (NULL when none), for stale-data warnings."""
    return last_successful_sync(common.table(spark, data_dir, "sync_log"))


def sync_health_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync runs per platform and UTC day: runs, failures, rows loaded, mean duration and the last error."""
    return sync_health_daily(common.table(spark, data_dir, "sync_log"))
