"""Web-traffic jobs and reports: enriched hits, the sessions table and its
incremental merge, visitor counts, traffic quality, identity clusters and
channel conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.config import DEFAULT_SITE, DEFAULT_WINDOW, ReportWindow, SiteConfig
from trailmark.functions import agents
from trailmark.functions.text import blank_as, present
from trailmark.operators import hits as H
from trailmark.operators import sessions as S
from trailmark.operators.identity import identity_clusters
from trailmark.operators.joins import left_join_present
from trailmark.plans import common
from trailmark.sources.tables import new_run_dir, path_exists, replace_partitions, workspace

LEAD_EVENT = "Lead"
NO_CHANNEL = "(none)"


# ---- sessions table ----------------------------------------------------------------------------

def with_bucket(states: DataFrame, n_buckets: int) -> DataFrame:
    """Add the storage bucket (hash of ``session_id``) the session lives in."""
    return states.withColumn("bucket", F.pmod(F.xxhash64("session_id"), F.lit(n_buckets)).cast("int"))


def write_sessions(states: DataFrame, path: str, n_buckets: int = 256) -> None:
    """Write session states as the sessions table, partitioned by key bucket.

    The stored form keeps each column's order key, which is what lets a later
    slice of hits (late hits included) merge correctly.  Rows are rebalanced
    by bucket first, so each bucket is written by few tasks instead of every
    task writing a file into every bucket.
    """
    (with_bucket(states, n_buckets).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def read_session_states(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read the stored session states; ``like`` (states of the same shape)
    supplies the schema, so a table written from no hits reads as empty."""
    if like is None:
        return spark.read.parquet(path)
    schema = with_bucket(like, 1).schema
    return spark.read.schema(schema).parquet(path)


def merge_sessions(spark: SparkSession, path: str, increment_rows: DataFrame, n_buckets: int = 256) -> None:
    """Merge a later slice of tracked hits into the stored sessions table.

    Only the buckets holding touched sessions are read and rewritten; the
    merge is the session monoid, so applying the same slice twice changes
    nothing.
    """
    inc = with_bucket(S.fold_sessions(increment_rows), n_buckets)
    touched = [r["bucket"] for r in inc.select("bucket").distinct().collect()]
    if not path_exists(spark, path):
        write_sessions(inc.drop("bucket"), path, n_buckets)
        return
    if not touched:
        return
    stored = read_session_states(spark, path, inc.drop("bucket")).filter(F.col("bucket").isin(touched))
    merged = with_bucket(S.merge_states(stored.drop("bucket"), inc.drop("bucket")), n_buckets)
    replace_partitions(spark, merged, path, ["bucket"])


def sessions_from_page_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold all page hits into the sessions table, write it, return its rows."""
    path = new_run_dir(spark, "sessions") + "/sessions"
    states = S.fold_sessions(common.tracked_hit_rows(spark, data_dir))
    write_sessions(states, path, _buckets(spark))
    return S.finalize_sessions(read_session_states(spark, path, states))


def merge_sessions_increment_query(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Store the sessions of hits up to ``cutoff`` (a hit_id; by default the
    70th percentile), merge the later hits in, and return the stored table."""
    rows = common.tracked_hit_rows(spark, data_dir)
    if cutoff is None:
        cutoff = common.table(spark, data_dir, "page_hits").agg(
            F.percentile_approx("hit_id", 0.7).alias("c")).first()["c"]
    path = new_run_dir(spark, "sessions") + "/sessions"
    n = _buckets(spark)
    before = S.fold_sessions(rows.filter(F.col("hit_id") <= cutoff))
    write_sessions(before, path, n)
    merge_sessions(spark, path, rows.filter(F.col("hit_id") > cutoff), n)
    return S.finalize_sessions(read_session_states(spark, path, before))


def _buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# ---- per-hit reports ---------------------------------------------------------------------------

def hit_enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page hit classified for tracking, with its raw click ids and decoded campaign tags."""
    return H.hit_enrichment(common.table(spark, data_dir, "page_hits"))


def cookie_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor, Meta and analytics cookie values of every page hit's Cookie header."""
    return H.cookie_values(common.table(spark, data_dir, "page_hits"))


def visitor_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page hit's visitor session id and external id, from its cookies or the ids the server issued."""
    return H.visitor_ids(common.table(spark, data_dir, "page_hits"))


def meta_cookie_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's Meta cookie domain index, whether its click cookie was rebuilt, and the cookie actually issued."""
    return H.meta_cookie_ids(common.table(spark, data_dir, "page_hits"))


def session_channel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor session with its marketing channel from click ids and campaign tags."""
    return S.session_channel(common.sessions(spark, data_dir))


# ---- daily traffic -----------------------------------------------------------------------------

def approx_daily_visitors(hit_rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct visitors with tracked hits per UTC day, estimated with
    HyperLogLog++ (partial sketches merge on the map side, so neither a hot
    visitor nor a busy day concentrates work)."""
    return (hit_rows.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("date"))
            .agg(F.approx_count_distinct("session_id", relative_error).cast("double").alias("visitors"))
            .orderBy("date"))


def approx_daily_visitors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors with tracked hits per day (a HyperLogLog++ sketch, no distinct shuffle)."""
    return approx_daily_visitors(common.tracked_hit_rows(spark, data_dir))


def hit_bot_share_daily(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    df = H.enrich_hits(H.distinct_hits(hits), site).withColumn(
        "bot", agents.bot_reason(F.col("user_agent")) != F.lit(""))
    d = F.col("disposition")
    return (df.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(d == "tracked").alias("tracked"),
        F.count_if(d == "ignored").alias("ignored"),
        F.count_if(d == "gone").alias("gone"),
        F.count_if(d == "redirect").alias("redirect"),
        F.count_if(F.col("bot")).alias("bot_hits"),
        F.count_if(F.col("bot") & (d == "tracked")).alias("tracked_bot_hits"),
    ).orderBy("date"))


def hit_bot_share_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page traffic quality: hits by disposition and hits from bot or tool user agents."""
    return hit_bot_share_daily(common.table(spark, data_dir, "page_hits"))


def lead_times(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``timestamp`` of every human Lead event."""
    events = common.light_event_log(spark, data_dir, site)
    return events.filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0)).select("timestamp")


def session_times(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``created_at`` of every visitor session.

    A session's creation time is its first hit, so only ``min(ts_ms)`` per
    visitor is needed, not the full session fold.
    """
    stored = common.stored_sessions(spark, data_dir, site)
    if stored is not None:
        return stored.select(F.floor(F.col("first_hit.ts_ms") / 1000).alias("created_at"))
    return common.tracked_hit_rows(spark, data_dir, site).groupBy("session_id").agg(
        F.floor(F.min("ts_ms") / 1000).alias("created_at")).select("created_at")


def web_traffic_counts(leads: DataFrame, sessions: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Human Lead events and newly created visitor sessions in [start, now]."""
    count = lambda df, at, name: df.filter(F.col(at).between(window.start_s, window.now)).agg(F.count(F.lit(1)).alias(name))
    return common.with_scalars(count(leads, "timestamp", "web_leads"), count(sessions, "created_at", "lp_views"))


def web_traffic_counts_df(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                          site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    return web_traffic_counts(lead_times(spark, data_dir, site), session_times(spark, data_dir, site), window)


def web_traffic_counts_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Human Lead events and newly created visitor sessions in the report window."""
    return web_traffic_counts_df(spark, data_dir, window)


# ---- identity and channels ---------------------------------------------------------------------

def visitor_identity_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions grouped into people across lost cookies, linked by shared external or browser ids."""
    return identity_clusters(common.sessions(spark, data_dir))


def channel_conversion_rates(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Share of sessions per channel with at least one human Lead event."""
    leads = (events.filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0))
             .groupBy("session_id").agg(F.count(F.lit(1)).alias("leads")))
    ch = S.session_channel(sessions).join(leads, "session_id", "left")
    return (ch.groupBy(F.coalesce(F.col("channel"), F.lit(NO_CHANNEL)).alias("channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("leads").isNotNull()).alias("converted"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("leads"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("sessions")).orderBy("channel"))


def channel_conversion_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitor sessions per channel that produced at least one human Lead event."""
    return channel_conversion_rates(common.sessions(spark, data_dir), common.light_event_log(spark, data_dir))


NOT_SET = "(not set)"


def campaign_cost_per_lead(spend: DataFrame, tags: DataFrame, web_leads: DataFrame, crm_leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per campaign tag: investment, web leads, CRM leads and the cost of each.

    ``web_leads`` and ``crm_leads`` have the ``session_id`` they came from;
    spend finds its tag by platform and campaign.  What has no tag counts as
    not set, so the sums are those of all spend and all leads.
    """
    def counted(leads: DataFrame, name: str) -> DataFrame:
        found = left_join_present(leads.select("session_id"), sessions.select("session_id", "utm_campaign"), "session_id")
        return found.groupBy(blank_as(F.col("utm_campaign"), NOT_SET).alias("utm_campaign")).agg(F.count(F.lit(1)).alias(name))

    invest = (spend.join(tags, ["platform", "campaign_id"], "left").groupBy(blank_as(F.col("utm_campaign"), NOT_SET).alias("utm_campaign"))
              .agg((F.sum("spend_cents") / 100.0).alias("invest")))
    joined = invest.join(counted(web_leads, "web_leads"), "utm_campaign", "full").join(counted(crm_leads, "crm_leads"), "utm_campaign", "full")
    rows = joined.select("utm_campaign", F.coalesce("invest", F.lit(0.0)).alias("invest"),
                         *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("web_leads", "crm_leads")))
    cost = lambda n: F.when(F.col(n) > 0, F.col("invest") / F.col(n))
    return rows.select("*", cost("web_leads").alias("cost_per_web_lead"), cost("crm_leads").alias("cost_per_crm_lead"))


def campaign_cost_per_lead_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cost per web lead and per CRM lead of every campaign tag over the report window."""
    web = common.light_event_log(spark, data_dir).filter(
        (F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0) & F.col("timestamp").between(window.start_s, window.now))
    crm = common.crm_leads(spark, data_dir, window).select(F.col("web_ref").alias("session_id"))
    sessions = common.sessions(spark, data_dir, only_sessions=web.select("session_id").unionByName(crm))
    spend = common.spend_in_window(common.table(spark, data_dir, "ad_spend"), window)
    return campaign_cost_per_lead(spend, common.table(spark, data_dir, "campaign_tags"), web, crm, sessions)


def lead_reconciliation(web_leads: DataFrame, crm_leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Web leads and CRM leads of every visitor that has either.

    Leads without a visitor id share one row.  Deleted CRM leads count, as they
    did arrive.  Both kinds are counted in one pass, before any join, so a
    visitor with very many leads is one row by then."""
    none = F.lit(None).cast("bigint")
    web = web_leads.select(F.coalesce("session_id", F.lit("")).alias("visitor"), F.col("timestamp").alias("web_at"), none.alias("crm_at"), F.lit(1).alias("web"))
    crm = crm_leads.select(F.coalesce("web_ref", F.lit("")).alias("visitor"), none.alias("web_at"), F.expr("first_seen_at div 1000").alias("crm_at"), F.lit(0).alias("web"))
    counts = web.unionByName(crm).groupBy("visitor").agg(
        F.sum("web").alias("web_leads"), F.sum(1 - F.col("web")).alias("crm_leads"),
        F.min("web_at").alias("first_web_lead"), F.min("crm_at").alias("first_crm_lead"))
    ids = sessions.select(F.col("session_id").alias("visitor")).distinct().withColumn("known", F.lit(True))
    status = (F.when(F.col("visitor") == "", "no id").when(F.col("crm_leads") == 0, "missing in crm")
              .when(F.col("web_leads") == 0, "missing on web").otherwise("matched"))
    return counts.join(ids, "visitor", "left").select(
        "visitor", "web_leads", "crm_leads", "first_web_lead", "first_crm_lead", F.coalesce("known", F.lit(False)).alias("known"), status.alias("status"))


def lead_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose lead never reached the CRM, and CRM leads without a logged conversion, over all time."""
    events = common.light_event_log(spark, data_dir).filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0))
    kept = common.stored_sessions(spark, data_dir)
    return lead_reconciliation(events, common.table(spark, data_dir, "crm_leads"), common.tracked_hit_rows(spark, data_dir) if kept is None else kept)


VISIT_GAP_MS = 1_800_000


def visits(hits: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Tracked hits cut into visits: a visitor's first hit starts one, and so
    does each hit ``gap_ms`` or more after the one before.

    Hits of the same slot of ``gap_ms`` are always nearer than that, so a visit can
    only start with the first hit of a slot.  Hits are therefore summed up by slot
    first, and only slots, 48 a day at most, are put in order for each visitor.
    """
    first = F.min_by(F.struct("landing_url", "gclid", "fbclid", "utm_source", "utm_medium"), F.struct("ts_ms", "hit_id"))
    slots = hits.dropDuplicates(["hit_id"]).groupBy("session_id", F.floor(F.col("ts_ms") / gap_ms).alias("slot")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("hits"), first.alias("first"))
    in_order = Window.partitionBy("session_id").orderBy("slot")
    starts = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_order) >= gap_ms, F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).withColumn("visit_no", F.sum("starts").over(in_order))
    found = numbered.groupBy("session_id", "visit_no").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("hits").alias("hits"), F.min_by("first", "slot").alias("first"))
    channel = S.channel(F.col("first.gclid"), F.col("first.fbclid"), F.lit(""), F.col("first.utm_source"), F.col("first.utm_medium"))
    return found.select("session_id", "visit_no", "start_ms", "end_ms", "hits", "first.landing_url", channel.alias("channel"))


def visits_from_page_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's visits, ended by 30 minutes without a hit, with landing page and channel."""
    return visits(common.tracked_hit_rows(spark, data_dir))


def campaign_conversion(sessions: DataFrame, events: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per channel and campaign: visitor sessions created in the window, how
    many of them produced a human Lead event in the window, those events, and
    the share of sessions that converted.

    A session's campaign is its last non-empty ``utm_campaign`` (blank is
    ``(not set)``) and its channel the one :func:`session_channel` gives.
    Leads are first counted per session (partial aggregation, so a very
    active visitor is one row per task) and only then joined to the cohort.
    """
    cohort = sessions.filter(F.col("created_at").between(window.start_s, window.now)).select(
        "session_id",
        F.coalesce(S.channel(F.col("gclid"), F.col("fbclid"), F.col("fbc"), F.col("utm_source"), F.col("utm_medium")),
                   F.lit(NO_CHANNEL)).alias("channel"),
        F.when(present(F.col("utm_campaign")), F.col("utm_campaign")).otherwise(F.lit(NOT_SET)).alias("utm_campaign"),
    )
    leads = (events.filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0)
                           & F.col("timestamp").between(window.start_s, window.now) & present(F.col("session_id")))
             .groupBy("session_id").agg(F.count(F.lit(1)).alias("leads")))
    df = cohort.join(leads, "session_id", "left")
    return (df.groupBy("channel", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("leads").isNotNull()).alias("converted"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("leads"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
     .orderBy(F.desc("sessions"), F.asc("channel"), F.asc("utm_campaign")))


def campaign_conversion_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sessions created in the window per channel and campaign, with how many converted into human Leads."""
    return campaign_conversion(common.sessions(spark, data_dir), common.light_event_log(spark, data_dir), window)


PATH_SEPARATOR = " > "


def session_touch_paths(hit_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Each converting session's multi-touch path: the distinct channels of its
    tracked hits up to its first human Lead, in order of first touch.

    A hit's channel comes from its own click ids and campaign tags; an
    untagged hit is not a touch.  A hit counts when it arrived no later than
    the Lead (``ts_ms <= received_ms``); channels first touched at the same
    millisecond order by name.  A converting session with no tagged hit before its Lead has the path
    ``(none)``.  Returns ``session_id, lead_ms, path, touches``.

    Hits are first reduced to one first-touch row per (session, channel) with
    partial aggregation, so a visitor with a huge share of the hit log costs
    one row per task before any shuffle; the per-session path list is then
    bounded by the number of channels.
    """
    first_lead = (events.filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0)
                                & present(F.col("session_id")) & F.col("received_ms").isNotNull())
                  .groupBy("session_id").agg(F.min("received_ms").alias("lead_ms")))
    chan = S.channel(F.col("gclid"), F.col("fbclid"), F.col("fbc"), F.col("utm_source"), F.col("utm_medium"))
    touches = (hit_rows.filter(present(F.col("session_id")) & F.col("ts_ms").isNotNull())
               .select("session_id", chan.alias("channel"), "ts_ms")
               .filter(F.col("channel").isNotNull())
               .groupBy("session_id", "channel")
               .agg(F.min("ts_ms").alias("first_ms")))
    joined = first_lead.join(
        touches.withColumnRenamed("session_id", "touch_session"),
        (F.col("session_id") == F.col("touch_session")) & (F.col("first_ms") <= F.col("lead_ms")),
        "left",
    )
    touch = F.when(F.col("channel").isNotNull(),
                   F.struct(F.col("first_ms").alias("ts_ms"), F.col("channel").alias("channel")))
    per_session = joined.groupBy("session_id", "lead_ms").agg(F.sort_array(F.collect_list(touch)).alias("_touches"))
    return per_session.select(
        "session_id", "lead_ms",
        F.when(F.size("_touches") > 0, F.array_join(F.transform("_touches", lambda t: t["channel"]), PATH_SEPARATOR))
        .otherwise(F.lit(NO_CHANNEL)).alias("path"),
        F.size("_touches").alias("touches"),
    )


def touch_path_counts(paths: DataFrame) -> DataFrame:
    """Converting sessions per multi-touch path, with each path's share of
    all converting sessions, busiest path first.

    Paths are orderings of distinct channels, so the grouped result has at
    most a few dozen rows; the share's total is a window over that result.
    """
    counts = paths.groupBy("path", "touches").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())
    return (counts.select("path", "touches", "sessions", (F.col("sessions") / total).alias("share"))
            .orderBy(F.desc("sessions"), F.asc("path")))


def session_touch_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting sessions per ordered path of channels touched before the first human Lead."""
    return touch_path_counts(session_touch_paths(common.tracked_hit_rows(spark, data_dir),
                                                 common.light_event_log(spark, data_dir)))


DRIFT_COLUMNS = ("gclid", "fbclid", "fbc", "utm_source", "utm_medium")


def lead_channel_drift_query(spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each human Lead's channel at arrival versus its session's channel now."""
    leads = common.light_event_log(spark, data_dir, site).filter(
        (F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0) & present(F.col("session_id")))
    # Several steps read the leads; each would decode all requests anew.
    workspace(spark)
    events = leads.select("id", "session_id", "received_ms").checkpoint()
    # The hits of all visitors are stored: picking those with leads first would bring all hits of a visitor to one task.
    rows = common.kept(common.tracked_hit_rows(spark, data_dir, site), "hits")
    states = S.fold_sessions(rows)
    at = S.session_at_arrival(rows, S.first_hits(rows), events.select(F.col("id").alias("request_id"), "session_id", "received_ms"),
                              DRIFT_COLUMNS)
    then = S.channel(*(F.col(c) for c in DRIFT_COLUMNS)).alias("channel_then")
    now = S.session_channel(S.finalize_sessions(states)).withColumnRenamed("channel", "channel_now_raw")
    df = (events.select("id", "session_id")
          .join(at.select(F.col("request_id").alias("id"), "has_earlier_hit", then), "id", "left")
          .join(now, "session_id", "left"))
    arrival = F.when(F.col("has_earlier_hit"), F.coalesce(F.col("channel_then"), F.lit(NO_CHANNEL))).otherwise(NO_CHANNEL)
    current = F.coalesce(F.col("channel_now_raw"), F.lit(NO_CHANNEL))
    return df.select("id", "session_id", arrival.alias("channel_at_arrival"), current.alias("channel_now"),
                     (arrival != current).alias("changed"))
