"""Shared building blocks of the report plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, SiteConfig
from trailmark.functions import agents
from trailmark.operators import conversions as C
from trailmark.operators import hits as H
from trailmark.operators import sessions as S
from trailmark.schemas import TABLES
from trailmark.sources.tables import new_run_dir, path_exists, read_table, table_path, workspace, write_table
from trailmark.sources.tracker import parse_tracker_requests
from trailmark.streaming.sessions import read_streamed_states, sessions_stream


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of one input table."""
    return read_table(spark, data_dir, name)


def tracked_hit_rows(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE,
                     only_sessions: DataFrame | None = None) -> DataFrame:
    """Tracked hits, optionally restricted to the sessions in ``only_sessions``
    (a one-column ``session_id`` frame) before any fold, so that reports about
    a few visitors never fold the whole hit log."""
    rows = H.tracked_hits(table(spark, data_dir, "page_hits"), site)
    if only_sessions is not None:
        rows = rows.join(only_sessions.select("session_id").distinct(), "session_id", "left_semi")
    return rows


# Session setting that names the folder where reports keep their sessions table.
SESSIONS_FOLDER = "spark.trailmark.sessions"


def stored_sessions(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame | None:
    """Fold states of all sessions from the table that reports keep, None if they keep none.

    Files of page hits that came since the last report are added first, and no
    others are read; hits may be late by any time.  The folder belongs to one
    ``data_dir``, and one report at a time may add to it."""
    folder = spark.conf.get(SESSIONS_FOLDER, "")
    if not folder:
        return None
    sessions_stream(spark, f"{data_dir}/page_hits*.parquet", f"{folder}/sessions", f"{folder}/checkpoint", site)
    return read_streamed_states(spark, f"{folder}/sessions")


def sessions(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE,
             only_sessions: DataFrame | None = None) -> DataFrame:
    """Final sessions (public columns) of all hits, or of the given sessions.

    Hits are folded before the given sessions are picked: each task then sends
    one row per visitor, however many hits a visitor has, and the join reuses
    the fold's partitioning.
    """
    folded = stored_sessions(spark, data_dir, site)
    if folded is None:
        folded = S.fold_sessions(tracked_hit_rows(spark, data_dir, site))
    if only_sessions is not None:
        folded = folded.join(only_sessions.select("session_id").distinct(), "session_id", "left_semi")
    return S.finalize_sessions(folded)


def kept(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` computed once and stored as a table, of which each later step reads only the columns it needs."""
    path = new_run_dir(rows.sparkSession, label)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parsed_requests(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Every conversion request, its body and cookies decoded once and stored for reuse."""
    return kept(C.request_session_ids(parse_tracker_requests(table(spark, data_dir, "tracker_requests")), site), "requests")


def stored_hit_ids(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE, only_sessions: DataFrame | None = None) -> DataFrame:
    """Visitor, time and resolved ids of every tracked hit, parsed once and stored for reuse.

    ``only_sessions`` restricts them to few visitors.  It is broadcast: shuffled,
    all hits of a monitoring probe would meet in one task."""
    rows = tracked_hit_rows(spark, data_dir, site).select("session_id", "ts_ms", "hit_id", *C.SESSION_IDS)
    if only_sessions is not None:
        rows = rows.join(F.broadcast(only_sessions.select("session_id").distinct()), "session_id", "left_semi")
    return kept(rows, "hit-ids")


def enriched_conversions(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE, parsed: DataFrame | None = None,
    few: bool = False, click_ids: bool = True,
) -> DataFrame:
    """All JSON-object conversion requests with identity, keys, bot and device columns.

    The parsed requests and the ids of the hits each feed several branches of
    the plan (session lookup, as-of scan, enrichment), so both are stored:
    request bodies and hit headers are parsed once, not once per branch.  Hits
    are folded before they meet the requests, so a visitor with very many
    costs one row per task.  Callers that also need the rejected requests pass
    their own ``parsed_requests``; with ``few`` of them, only the hits of their
    visitors are kept.  ``click_ids=False`` is for callers that need no Meta
    click ids, see :func:`trailmark.operators.conversions.enrich_conversions`.
    """
    if parsed is None:
        parsed = parsed_requests(spark, data_dir, site)
    visitors = C.request_session_ids(parsed.filter(F.col("is_object")), site) if few else None
    rows = stored_hit_ids(spark, data_dir, site, visitors)
    return C.enrich_conversions(parsed, rows, S.first_hits(rows), site, click_ids=click_ids)


def conversion_event_log(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE,
                         parsed: DataFrame | None = None) -> DataFrame:
    """``event_log`` rows before any receipt."""
    return C.event_log_rows(enriched_conversions(spark, data_dir, site, parsed))


def event_log_with_receipts(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE,
                            parsed: DataFrame | None = None) -> DataFrame:
    """``event_log`` rows with delivery receipts folded in (plus ``*_has_receipt``)."""
    return C.apply_receipts(conversion_event_log(spark, data_dir, site, parsed), table(spark, data_dir, "delivery_receipts"))


def event_log_of_requests(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``event_log`` rows for reports that need nothing from page hits (see ``enrich_requests``)."""
    return C.event_log_rows(C.enrich_requests(parse_tracker_requests(table(spark, data_dir, "tracker_requests")), site))


def event_page(spark: SparkSession, data_dir: str, page: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``event_log_with_receipts`` of the few events whose ``id`` is in ``page``;
    only their requests are enriched."""
    workspace(spark)
    ids = page.select(F.col("id").alias("request_id"))
    requests = table(spark, data_dir, "tracker_requests").join(F.broadcast(ids), "request_id", "left_semi")
    events = C.event_log_rows(enriched_conversions(spark, data_dir, site, parse_tracker_requests(requests).checkpoint(), few=True))
    return C.apply_receipts(events, table(spark, data_dir, "delivery_receipts"))


def window_leads(leads: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window: not deleted, first seen within [start, now] (ms)."""
    return leads.filter(
        F.col("deleted_at").isNull() & F.col("first_seen_at").between(window.start_ms, window.end_ms)
    )


def crm_leads(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window; none where no CRM table is stored."""
    if not has_crm(spark, data_dir):
        return no_crm_leads(spark)
    return window_leads(table(spark, data_dir, "crm_leads"), window)


def has_crm(spark: SparkSession, data_dir: str) -> bool:
    return path_exists(spark, table_path(data_dir, "crm_leads"))


def no_crm_leads(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TABLES["crm_leads"])


def since(column: str, window: ReportWindow) -> F.Column:
    """Epoch seconds from the window's start on.  Only a window of given days ends
    such a report: up to now, whatever is stored counts."""
    begun = F.col(column) >= F.lit(window.start_s)
    return begun if window.start is None else begun & (F.col(column) <= F.lit(window.now))


def dated_since(column: str, window: ReportWindow) -> F.Column:
    """The same for calendar days."""
    begun = F.col(column) >= F.lit(window.start_date)
    return begun if window.start is None else begun & (F.col(column) <= F.lit(window.end_date))


def spend_in_window(spend: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily rows dated from the window's start date to ``now``'s date, inclusive."""
    return spend.filter(F.col("date").between(F.lit(window.start_date), F.lit(window.end_date)))


def day_of_seconds(col: str) -> F.Column:
    """UTC day of epoch seconds; NULL outside the years 1 to 9999, which
    clients with a broken clock send."""
    return F.when(F.col(col).between(-62_135_596_800, 253_402_300_799), F.to_date(F.timestamp_seconds(F.col(col))))


def day_of_millis(col: str) -> F.Column:
    return F.to_date(F.timestamp_millis(F.col(col)))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregation, so exactly one row by construction;
    it is broadcast and joined on a constant key.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner").drop(key))


def light_event_log(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The identity-free columns of ``event_log`` rows: ``id``, ``session_id``,
    ``event_name``, ``event_id``, ``timestamp``, ``is_bot``, ``received_ms``.

    They depend only on the request itself, so reports that need no resolved
    ids skip the session enrichment entirely.
    """
    parsed = parse_tracker_requests(table(spark, data_dir, "tracker_requests"))
    df = C.request_session_ids(parsed.filter(F.col("accepted")), site)
    df = df.filter(~C.is_page_view(F.col("event_name")))
    return df.select(
        F.col("request_id").alias("id"), "session_id", "event_name", "event_id",
        F.col("event_time").alias("timestamp"), agents.is_bot(agents.bot_reason(F.col("user_agent"))).alias("is_bot"),
        "received_ms",
    )
