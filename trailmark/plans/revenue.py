"""Revenue and purchase-attribution reports over the purchase webhook log.

Purchases are always the de-duplicated log (webhook retries dropped);
attribution columns were copied onto each purchase at checkout, so no join
is needed to split revenue by campaign or click source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_WINDOW, FeedPage, ReportWindow
from trailmark.functions.text import blank_as, money_avg, money_sum, present
from trailmark.operators.purchases import dedup_purchases
from trailmark.plans import common
from trailmark.schemas import UTM_COLUMNS
from trailmark.sources.tables import new_run_dir, read_path, write_table

SOURCE_TYPES = ("meta", "google", "organic")


def purchases_since(purchases: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return purchases.filter(common.since("created_at", window))


def revenue_totals(purchases: DataFrame) -> DataFrame:
    return purchases.agg(
        F.coalesce(money_sum(F.col("value")), F.lit(0.0)).alias("gross"),
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(money_avg(F.col("value")), F.lit(0.0)).alias("aov"),
        F.coalesce(F.max("currency"), F.lit("BRL")).alias("currency"),
    )


def revenue_daily(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy(common.day_of_seconds("created_at").alias("date"))
            .agg(F.coalesce(money_sum(F.col("value")), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("sales"))
            .orderBy("date"))


def kept_items(items: DataFrame, kept_purchases: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Purchase lines of the window whose purchase survived de-duplication."""
    return (items.filter(common.since("created_at", window))
            .join(kept_purchases.select(F.col("id").alias("purchase_id")), "purchase_id", "left_semi"))


def product_ranking(items: DataFrame) -> DataFrame:
    return (items.groupBy("product_id").agg(
        F.coalesce(F.max("product_name"), F.col("product_id")).alias("product_name"),
        money_sum(F.col("value")).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        money_avg(F.col("value")).alias("aov"),
        F.coalesce(F.max("currency"), F.lit("BRL")).alias("currency"),
    ).orderBy(F.desc("revenue"), F.asc("product_id")))


def product_daily(items: DataFrame) -> DataFrame:
    return (items.groupBy(common.day_of_seconds("created_at").alias("date"), "product_id").agg(
        F.coalesce(F.max("product_name"), F.col("product_id")).alias("product_name"),
        F.count(F.lit(1)).alias("sales"),
        money_sum(F.col("value")).alias("revenue"),
    ).orderBy("date", "product_id"))


def utm_breakdown(purchases: DataFrame, dimension: str = "utm_source", filters: dict | None = None) -> DataFrame:
    """Revenue by one campaign tag, filtered by exact values of the others.

    Grouping is by the tag's label (blank as '(not set)'), never by money.
    """
    if dimension not in UTM_COLUMNS:
        raise ValueError(f"dimension must be one of {UTM_COLUMNS}")
    df = purchases
    for col, value in (filters or {}).items():
        if col not in UTM_COLUMNS or col == dimension:
            raise ValueError(f"cannot filter on {col!r}")
        if value:
            df = df.filter(F.col(col) == F.lit(value))
    return (df.groupBy(blank_as(F.col(dimension), "(not set)").alias("value")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(money_sum(F.col("value")), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_avg(F.col("value")), F.lit(0.0)).alias("aov"),
    ).orderBy(F.desc("revenue"), F.asc("value")))


def source_type(fbc, gclid, gbraid, wbraid) -> F.Column:
    """'meta' for a Meta click cookie, else 'google' for any Google click id, else 'organic'."""
    return (F.when(present(fbc), "meta")
            .when(present(gclid) | present(gbraid) | present(wbraid), "google").otherwise("organic"))


def purchase_attribution(purchases: DataFrame) -> DataFrame:
    spark = purchases.sparkSession
    agg = (purchases.groupBy(source_type(F.col("fbc"), F.col("gclid"), F.col("gbraid"), F.col("wbraid")).alias("source_type"))
           .agg(F.count(F.lit(1)).alias("sales"), money_sum(F.col("value")).alias("revenue")))
    types = spark.createDataFrame([(i, t) for i, t in enumerate(SOURCE_TYPES)], "pos int, source_type string")
    return (types.join(agg, "source_type", "left").orderBy("pos").select(
        "source_type", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def meta_efficiency(purchases: DataFrame, spend: DataFrame, sync_log: DataFrame,
                    window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Meta spend since the window's start date, cost per Meta sale, return on
    spend and the last successful Meta sync."""
    meta_spend = spend.filter((F.col("platform") == "meta") & common.dated_since("date", window)).agg(
        (F.coalesce(F.sum("spend_cents"), F.lit(0)) / F.lit(100.0)).alias("meta_spend"))
    meta_sales = purchase_attribution(purchases).filter(F.col("source_type") == "meta").select(
        F.col("sales").alias("meta_sales"), F.col("revenue").alias("meta_revenue"))
    last = sync_log.filter((F.col("platform") == "meta") & (F.col("status") == "ok")).agg(
        F.max("run_at").alias("last_synced_at"))
    df = common.with_scalars(common.with_scalars(meta_spend, meta_sales), last)
    return df.select(
        "meta_spend",
        F.when(F.col("meta_sales") > 0, F.col("meta_spend") / F.col("meta_sales")).alias("meta_cpa"),
        F.when(F.col("meta_spend") > 0, F.col("meta_revenue") / F.col("meta_spend")).alias("meta_roas"),
        "last_synced_at",
    )


def purchase_signal_coverage(purchases: DataFrame) -> DataFrame:
    def n(cond):
        return F.count_if(cond)
    return (purchases.groupBy(common.day_of_seconds("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        n(present(F.col("hashed_em"))).alias("with_email"),
        n(present(F.col("hashed_ph"))).alias("with_phone"),
        n(present(F.col("fbp"))).alias("with_fbp"),
        n(present(F.col("fbc"))).alias("with_fbc"),
        n(present(F.col("gclid")) | present(F.col("gbraid")) | present(F.col("wbraid"))).alias("with_google_click"),
    ).orderBy("date"))


PURCHASE_FEED_COLUMNS = (
    "id", "created_at", "event_time", "trk", "event_id", "raw_email", "value", "currency", "transaction_id",
    "product_id", "product_name", "gclid", "gbraid", "wbraid", "utm_source", "utm_medium", "utm_campaign",
    "meta_status_code", "meta_response_ok", "ga4_status_code", "ga4_response_ok", "google_ads_status_code",
    "google_ads_response_ok", "google_ads_response_body",
)


def purchase_feed(purchases: DataFrame, transaction_id: str = "", limit: int = 50, offset: int = 0) -> DataFrame:
    """Newest purchases (or one transaction), ``limit`` 1-200 from ``offset``."""
    page = FeedPage(limit=limit, offset=offset, max_limit=200)
    df = purchases
    if transaction_id:
        df = df.filter(F.col("transaction_id") == F.lit(transaction_id))
    df = df.orderBy(F.desc("created_at"), F.desc("id"))
    if page.offset:
        df = df.offset(page.offset)
    return df.limit(page.limit).select(*PURCHASE_FEED_COLUMNS)


def purchase_delivery_summary(purchases: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Delivery over the 24 hours before ``now`` (strictly after now - 1 day)."""
    recent = purchases.filter(F.col("created_at") > F.lit(window.now - 86_400))

    def total(cond):
        return F.sum(F.when(cond, 1).otherwise(0))
    return recent.agg(
        F.count(F.lit(1)).alias("total"),
        total(F.col("meta_response_ok") == 1).alias("meta_ok"),
        total(F.col("ga4_response_ok") == 1).alias("ga4_ok"),
        total(F.col("google_ads_response_ok") == 1).alias("gads_ok"),
        total(F.lower(F.col("google_ads_response_body")).startswith("skipped:")).alias("gads_skipped"),
    )


# ---- (spark, data_dir) entry points --------------------------------------------------------

def _kept(spark, data_dir):
    return dedup_purchases(common.table(spark, data_dir, "purchase_log"))


def _recent(spark, data_dir, window):
    return purchases_since(_kept(spark, data_dir), window)


def purchase_log_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated purchase log (all columns) and return key columns of it."""
    path = new_run_dir(spark, "purchase_log") + "/purchase_log"
    write_table(_kept(spark, data_dir), path)
    stored = read_path(spark, path, "purchase_log")
    return stored.select("id", "transaction_id", "created_at", "value", "currency", "product_id")


def revenue_totals_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Purchase revenue, sales and average order value over the window."""
    return revenue_totals(_recent(spark, data_dir, window))


def revenue_daily_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Purchase revenue and sales per UTC day over the window."""
    return revenue_daily(_recent(spark, data_dir, window))


def product_ranking_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Products ranked by revenue from purchase lines of the window."""
    return product_ranking(kept_items(common.table(spark, data_dir, "purchase_items"), _kept(spark, data_dir), window))


def product_daily_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sales and revenue per day and product from purchase lines of the window."""
    return product_daily(kept_items(common.table(spark, data_dir, "purchase_items"), _kept(spark, data_dir), window))


def utm_breakdown_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                        dimension: str = "utm_source", filters: dict | None = None) -> DataFrame:
    """Purchase revenue of the window drilled down one campaign tag, filtered by exact values of the others."""
    return utm_breakdown(_recent(spark, data_dir, window), dimension, filters)


def purchase_attribution_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Purchases of the window split into Meta, Google and organic by their click ids."""
    return purchase_attribution(_recent(spark, data_dir, window))


def meta_efficiency_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Meta spend, cost per sale and return on ad spend over the window, with the last successful Meta sync."""
    return meta_efficiency(_recent(spark, data_dir, window), common.table(spark, data_dir, "ad_spend"),
                           common.table(spark, data_dir, "sync_log"), window)


def purchase_signal_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many purchases carry each matching signal (email, phone, browser id, click ids)."""
    return purchase_signal_coverage(_kept(spark, data_dir))


def purchase_feed_query(spark: SparkSession, data_dir: str, transaction_id: str = "", limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of the newest purchases, or one transaction, with delivery outcomes per platform."""
    return purchase_feed(_kept(spark, data_dir), transaction_id, limit, offset)


def purchase_delivery_summary_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Purchase delivery to Meta, GA4 and Google Ads over the last 24 hours."""
    return purchase_delivery_summary(_kept(spark, data_dir), window)
