"""Ad-spend reports and the cross-source dashboard figures.

Spend tables are daily series keyed by date, so the reporting window is a
date range (``days + 1`` dates) that prunes date partitions of the stored
tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, DEFAULT_WINDOW, MAY, ReportWindow, SiteConfig
from trailmark.functions.text import round_half_up
from trailmark.plans import common, crm, traffic
from trailmark.sources.tables import new_run_dir, workspace


def _cents(platform: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col("spend_cents"))), F.lit(0))


def spend_by_platform(spend: DataFrame) -> DataFrame:
    df = spend.agg(
        _cents("meta").alias("meta_cents"), _cents("google").alias("google_cents"),
        F.coalesce(F.sum(F.when(F.col("platform") == "meta", F.col("clicks"))), F.lit(0)).alias("meta_clicks"),
        F.coalesce(F.sum(F.when(F.col("platform") == "google", F.col("clicks"))), F.lit(0)).alias("google_clicks"),
    )
    return df.select(
        (F.col("meta_cents") / 100.0).alias("meta_invest"),
        (F.col("google_cents") / 100.0).alias("google_invest"),
        ((F.col("meta_cents") + F.col("google_cents")) / 100.0).alias("total_invest"),
        F.col("meta_clicks").cast("bigint").alias("meta_clicks"),
        F.col("google_clicks").cast("bigint").alias("google_clicks"),
    )


def spend_daily(spend: DataFrame) -> DataFrame:
    return spend.groupBy("date").agg((F.sum("spend_cents") / 100.0).alias("invest")).orderBy("date")


def top_ads(spend: DataFrame, k: int = 10) -> DataFrame:
    return (spend.filter(F.col("ad_name").isNotNull()).groupBy("ad_name")
            .agg(F.sum("spend_cents").alias("cents"), F.sum("impressions").alias("impr"), F.sum("clicks").alias("clk"))
            .filter(F.col("cents") > 0).orderBy(F.desc("cents"), F.asc("ad_name")).limit(k)
            .select(F.col("ad_name").alias("name"), (F.col("cents") / 100.0).alias("invest"), "impr", "clk"))


def top_keywords(keywords: DataFrame, k: int = 10) -> DataFrame:
    agg = (keywords.groupBy("keyword")
           .agg(F.sum("cost_cents").alias("cents"), F.sum("clicks").alias("clicks"),
                F.sum(F.col("conversions").cast("decimal(38,6)")).cast("double").alias("conv"))
           .filter((F.col("cents") > 0) | (F.col("clicks") > 0))
           .orderBy(F.desc("cents"), F.asc("keyword")).limit(k))
    leads = round_half_up(F.col("conv"))
    cost = F.col("cents") / 100.0
    return agg.select(
        F.col("keyword").alias("kw"), leads.alias("leads"), F.col("clicks").cast("bigint").alias("clicks"),
        cost.alias("cost"), F.when(leads > 0, cost / leads).otherwise(F.lit(0.0)).alias("cpl"))


def _origin_counts(by_origin: DataFrame) -> DataFrame:
    """One row: ``leads_meta`` and ``leads_google`` from the per-origin counts."""
    def count_of(origin: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("k") == origin, F.col("n"))), F.lit(0)).cast("bigint")
    return by_origin.agg(count_of("meta").alias("leads_meta"), count_of("google").alias("leads_google"))


def overview_kpis(spend_totals: DataFrame, traffic_counts: DataFrame, totals: DataFrame,
                  by_origin: DataFrame, deal_value: DataFrame) -> DataFrame:
    """One row: investment, blended cost per CRM lead, leads, landing views,
    clicks, attributed leads, qualified, sales and revenue."""
    df = spend_totals.select("total_invest", "meta_clicks", "google_clicks")
    for part in (traffic_counts.select("lp_views"), totals, _origin_counts(by_origin), deal_value):
        df = common.with_scalars(df, part)
    return df.select(
        "total_invest",
        F.when(F.col("total") > 0, F.col("total_invest") / F.col("total")).otherwise(F.lit(0.0)).alias("cpl"),
        "total", "lp_views", "meta_clicks", "google_clicks", "leads_meta", "leads_google",
        "qualified", "sales", "won_revenue", "pending_revenue",
    )


def daily_performance(daily_spend: DataFrame, daily_leads: DataFrame) -> DataFrame:
    df = daily_spend.join(daily_leads, "date", "full")
    invest = F.coalesce(F.col("invest"), F.lit(0.0))
    leads = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return df.select(
        "date", invest.alias("invest"), leads.alias("leads"),
        F.when(leads > 0, invest / leads).otherwise(F.lit(0.0)).alias("cpl"),
    ).orderBy("date")


def channel_cost_per_lead(spend_totals: DataFrame, by_origin: DataFrame) -> DataFrame:
    invest = spend_totals.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("pos"), F.lit("meta").alias("channel"), F.col("meta_invest").alias("invest"),
                     F.col("meta_clicks").alias("clicks")),
            F.struct(F.lit(1).alias("pos"), F.lit("google").alias("channel"), F.col("google_invest").alias("invest"),
                     F.col("google_clicks").alias("clicks")),
        )).alias("c")).select("c.*")
    leads = by_origin.select(F.col("k").alias("channel"), F.col("n").alias("leads"))
    df = invest.join(leads, "channel", "left").withColumn("leads", F.coalesce("leads", F.lit(0)).cast("bigint"))
    return df.orderBy("pos").select(
        "channel", "invest", "clicks", "leads",
        F.when(F.col("leads") > 0, F.col("invest") / F.col("leads")).alias("cpl"),
        F.when(F.col("clicks") > 0, F.col("leads") / F.col("clicks")).alias("click_to_lead"),
    )


# ---- report document -------------------------------------------------------------------------

def _collect_sorted(df: DataFrame, fields: list[str], order_cols: list[str], name: str) -> DataFrame:
    """One-row frame holding ``df`` as an array of structs in report order.

    Each input is a small, bounded report result (top-k lists, per-code or
    per-day counts), never a fact table.
    """
    keyed = df.select(F.struct(*order_cols).alias("_o"), F.struct(*fields).alias("_v"))
    return keyed.agg(F.sort_array(F.collect_list(F.struct("_o", "_v"))).alias("_a")).select(
        F.transform("_a", lambda x: x["_v"]).alias(name))


def _rank(df: DataFrame, order) -> DataFrame:
    """Number the rows of a small report result in report order."""
    return df.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))


@dataclass(frozen=True)
class ReportFacts:
    """What the documents of some windows take from large tables: times of Lead events
    and of new sessions, and the counts of CRM leads, None without a CRM."""

    windows: list[ReportWindow]
    leads: DataFrame
    sessions: DataFrame
    crm_counts: DataFrame | None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, windows: list[ReportWindow], site: SiteConfig = DEFAULT_SITE,
           with_crm: bool = True) -> "ReportFacts":
        """The CRM table is read once for all windows, and a lead counts in each that holds it."""
        workspace(spark)
        counts = None
        if with_crm and common.has_crm(spark, data_dir):
            seen = F.col("first_seen_at")
            held_by = F.array_compact(F.array(*(F.when(seen.between(w.start_ms, w.end_ms), n) for n, w in enumerate(windows))))
            leads = common.table(spark, data_dir, "crm_leads").filter(
                F.col("deleted_at").isNull() & seen.between(min(w.start_ms for w in windows), max(w.end_ms for w in windows)))
            leads = leads.withColumn("window", F.explode(held_by)).checkpoint()
            channels = crm.lead_session_channels(spark, data_dir, leads, site)
            counts = crm.lead_counts(crm.with_origins(leads, channels), "window").checkpoint()
        return cls(windows, traffic.lead_times(spark, data_dir, site), traffic.session_times(spark, data_dir, site), counts)

    def checkpoint(self) -> "ReportFacts":
        """The same, read from the shared folder, so that several documents don't read the logs again."""
        return ReportFacts(self.windows, self.leads.checkpoint(), self.sessions.checkpoint(), self.crm_counts)


def report_document(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                    site: SiteConfig = DEFAULT_SITE, with_crm: bool = True, facts: ReportFacts | None = None) -> DataFrame:
    """Every CRM and ads result of the window as one nested row (``crm`` and
    ``ads`` as JSON text), the document the dashboard renders.  Without a CRM
    (none stored, or ``with_crm`` off) ``crm`` is NULL."""
    facts = facts or ReportFacts.of(spark, data_dir, [window], site, with_crm)
    spend = common.spend_in_window(common.table(spark, data_dir, "ad_spend"), window)
    keywords = common.spend_in_window(common.table(spark, data_dir, "keyword_stats"), window)
    ads_parts = [
        spend_by_platform(spend), traffic.web_traffic_counts(facts.leads, facts.sessions, window),
        _collect_sorted(spend_daily(spend).select(F.date_format("date", "yyyy-MM-dd").alias("date"), "invest"),
                        ["date", "invest"], ["date"], "daily"),
        _collect_sorted(_rank(top_ads(spend), [F.desc("invest"), F.asc("name")]),
                        ["name", "invest", "impr", "clk"], ["_rank"], "top_ads"),
        _collect_sorted(_rank(top_keywords(keywords), [F.desc("cost"), F.asc("kw")]),
                        ["kw", "leads", "clicks", "cost", "cpl"], ["_rank"], "keywords"),
    ]
    ads = ads_parts[0]
    for p in ads_parts[1:]:
        ads = common.with_scalars(ads, p)
    ads_json = ads.select(F.to_json(F.struct(*ads.columns), {"ignoreNullFields": "false"}).alias("ads"))
    counts = facts.crm_counts
    head = spark.range(1).select(
        F.lit(window.start_date.isoformat()).alias("from"), F.lit(window.end_date.isoformat()).alias("to"),
        F.lit(counts is not None).alias("crm_bound"))
    crm_json = (spark.range(1).select(F.lit(None).cast("string").alias("crm")) if counts is None
                else _crm_section(counts.filter(F.col("window") == facts.windows.index(window))))
    return common.with_scalars(common.with_scalars(head, crm_json), ads_json)


def _crm_section(counts: DataFrame) -> DataFrame:
    """The CRM results of one window as one row of JSON text, from its ``crm.lead_counts``."""
    of = lambda segment: counts.filter(F.col("segment") == segment)
    most = [F.desc("n"), F.asc("k")]

    def as_map(segment: str, name: str) -> DataFrame:
        return of(segment).agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("k", "n")))).alias(name))

    def listed(df: DataFrame, name: str, fields: tuple[str, ...] = ("k", "n"), order: list | None = None) -> DataFrame:
        return _collect_sorted(_rank(df, order or most), list(fields), ["_rank"], name)

    by_city = [*most, F.asc_nulls_first("uf")]
    sums = {"pending_revenue": "pending", "won_revenue": "won", "total": "n", "qualified": "qualified", "sales": "sales",
            "attribution_resolved": "resolved", "web_refs_seen": "sessions"}
    crm_parts = [
        as_map("stage", "funnel"), as_map("day", "daily_leads"),
        listed(of("product"), "by_product", ("k", "n", "won")),
        listed(of("environment"), "by_environment"), listed(of("property"), "by_property"),
        listed(of("loss_reason"), "loss_reasons"), listed(of("uf"), "by_uf"),
        listed(of("city").orderBy(*by_city).limit(15), "top_cities", ("k", "uf", "n"), by_city),
        listed(of("origin"), "by_origin"),
        listed(of("origin").filter("sales > 0").select("k", "won", F.col("sales").alias("n")), "revenue_by_origin", ("k", "won", "n"),
               [F.desc("won"), F.asc("k")]),
        # One row at most; none if the window has no lead.
        of("all").agg(*(F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in sums.items())),
        _origin_counts(of("origin")),
    ]
    crm_row = crm_parts[0]
    for p in crm_parts[1:]:
        crm_row = common.with_scalars(crm_row, p)
    return crm_row.select(F.to_json(F.struct(*crm_row.columns), {"ignoreNullFields": "false"}).alias("crm"))


def headline(spark: SparkSession, data_dir: str, facts: ReportFacts, window: ReportWindow) -> DataFrame:
    """:func:`overview_kpis` of one of the windows of ``facts``."""
    counts = facts.crm_counts
    if counts is None:
        leads = common.no_crm_leads(spark)
        totals, deals, by_origin = crm.crm_totals(leads), crm.crm_deal_value(leads), leads.select(F.col("origin").alias("k"), F.lit(0).alias("n"))
    else:
        counts = counts.filter(F.col("window") == facts.windows.index(window))
        # One row at most; none if the window has no lead.
        sums = lambda **names: counts.filter("segment = 'all'").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in names.items()))
        totals, deals = sums(total="n", qualified="qualified", sales="sales"), sums(pending_revenue="pending", won_revenue="won")
        by_origin = counts.filter("segment = 'origin'")
    spend = common.spend_in_window(common.table(spark, data_dir, "ad_spend"), window)
    return overview_kpis(spend_by_platform(spend), traffic.web_traffic_counts(facts.leads, facts.sessions, window), totals, by_origin, deals)


def with_previous(window: ReportWindow) -> list[ReportWindow]:
    """``window`` as whole days up to its last one, and as many days before it."""
    last = window.end_date
    first = last - timedelta(days=window.days - 1) if window.start is None else window.start_date
    eve = first - timedelta(days=1)
    return [ReportWindow.between(a.isoformat(), b.isoformat()) for a, b in ((first, last), (eve - (last - first), eve))]


def period_comparison(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each column of two one-row frames as a row: both values and the relative
    change, NULL where the previous value is 0."""
    both = common.with_scalars(current.select(F.struct("*").alias("now")), previous.select(F.struct("*").alias("then")))
    figures = both.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("kpi"), F.col(f"now.{name}").cast("double").alias("current"), F.col(f"then.{name}").cast("double").alias("previous"))
        for name in current.columns))))
    return figures.withColumn("change", F.when(F.col("previous") != 0, F.col("current") / F.col("previous") - 1))


def write_report_document(doc: DataFrame, path: str) -> None:
    """Write the one-row document as a single JSON file (``crm``/``ads`` nested)."""
    row_json = doc.select(F.to_json(F.struct(
        F.col("from"), F.col("to"), F.col("crm_bound"),
        F.parse_json(F.col("crm")).alias("crm"), F.parse_json(F.col("ads")).alias("ads"))).alias("value"))
    row_json.coalesce(1).write.mode("overwrite").text(path)


def months(first: str, last: str) -> list[ReportWindow]:
    """The calendar months from ``first`` to ``last`` (as in 2026-03), both included."""
    start, end = (date.fromisoformat(f"{month}-01") for month in (first, last))
    found = []
    while start <= end:
        following = (start + timedelta(days=31)).replace(day=1)
        found.append(ReportWindow.between(start.isoformat(), (following - timedelta(days=1)).isoformat()))
        start = following
    return found


def write_report_documents(spark: SparkSession, data_dir: str, windows: list[ReportWindow], path: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Write the report document of each window as a JSON file under ``path``; return all of them.

    The CRM table and the logs of hits and requests are read once for all windows."""
    facts = ReportFacts.of(spark, data_dir, windows, site).checkpoint()
    documents = []
    for window in windows:
        documents.append(report_document(spark, data_dir, window, site, facts=facts).checkpoint())
        write_report_document(documents[-1], f"{path}/{window.start_date}_{window.end_date}.json")
    return reduce(DataFrame.unionByName, documents)


# ---- (spark, data_dir) entry points --------------------------------------------------------

def _spend(spark, data_dir, window):
    return common.spend_in_window(common.table(spark, data_dir, "ad_spend"), window)


def spend_by_platform_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Meta and Google investment and clicks over the report window."""
    return spend_by_platform(_spend(spark, data_dir, window))


def spend_daily_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Investment of all platforms per day over the report window."""
    return spend_daily(_spend(spark, data_dir, window))


def top_ads_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The ads with the most spend in the report window, with impressions and clicks."""
    return top_ads(_spend(spark, data_dir, window))


def top_keywords_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The keywords with the most cost in the report window, with leads and cost per lead."""
    return top_keywords(common.spend_in_window(common.table(spark, data_dir, "keyword_stats"), window))


def overview_kpis_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The dashboard's one-row headline: investment, leads, blended cost per lead, traffic, pipeline and revenue."""
    leads = common.crm_leads(spark, data_dir, window)
    attributed = crm.attributed_leads(spark, data_dir, window)
    return overview_kpis(spend_by_platform(_spend(spark, data_dir, window)),
                         traffic.web_traffic_counts_df(spark, data_dir, window), crm.crm_totals(leads),
                         crm.leads_by_origin(attributed), crm.crm_deal_value(leads))


def period_comparison_query(spark: SparkSession, data_dir: str, window: ReportWindow = MAY) -> DataFrame:
    """Every headline figure of the window beside that of the equally long range before it."""
    windows = with_previous(window)
    facts = ReportFacts.of(spark, data_dir, windows).checkpoint()
    return period_comparison(*(headline(spark, data_dir, facts, w) for w in windows))


def daily_performance_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily investment aligned with daily CRM leads, with cost per lead per day."""
    return daily_performance(spend_daily(_spend(spark, data_dir, window)),
                             crm.crm_daily_leads(common.crm_leads(spark, data_dir, window)))


def channel_cost_per_lead_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cost per attributed CRM lead for Meta and Google over the report window."""
    return channel_cost_per_lead(spend_by_platform(_spend(spark, data_dir, window)),
                                 crm.leads_by_origin(crm.attributed_leads(spark, data_dir, window)))


def report_document_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build the report document, write it as one JSON file, return the row."""
    doc = report_document(spark, data_dir, window)
    path = new_run_dir(spark, "report") + "/report.json"
    write_report_document(doc, path)
    return doc



def monthly_reports_query(spark: SparkSession, data_dir: str, first: str = "2026-01", last: str = "2026-06") -> DataFrame:
    """Write the report document of every calendar month from ``first`` to ``last`` as a JSON file; return them all."""
    return write_report_documents(spark, data_dir, months(first, last), new_run_dir(spark, "monthly-reports"))
