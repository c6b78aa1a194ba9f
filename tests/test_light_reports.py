"""Reports that enrich only what they need agree with the fully enriched event log."""

import pytest
from pyspark.sql import functions as F

from trailmark.compare import diff
from trailmark.config import DEFAULT_WINDOW
from trailmark.operators import conversions as C
from trailmark.plans import common, conversions, health


@pytest.fixture(scope="module")
def log(spark, sf001):
    return common.event_log_with_receipts(spark, sf001).checkpoint()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_without_page_hits(spark, sf001, log):
    for report in ("lead_delivery_summary", "browser_breakdown", "delivery_outcomes_daily"):
        got = getattr(health, f"{report}_query")(spark, sf001)
        assert "page_hits" not in got._jdf.queryExecution().toString()
        assert not diff(rows(got), rows(getattr(health, report)(log))), report
    got = conversions.ga_id_resolution_query(spark, sf001)
    assert "page_hits" not in got._jdf.queryExecution().toString()
    assert not diff(rows(got), rows(C.ga_id_resolution(common.enriched_conversions(spark, sf001))))


def test_recovery_stats_enrich_leads_alone(spark, sf001, log):
    got = health.recovery_stats_query(spark, sf001).first()
    assert got == health.recovery_stats(log).first() and got["fbclid_from_server"] > 0


def test_feeds_are_pages_of_the_log(spark, sf001, log):
    newest = log.orderBy(F.desc("timestamp"), F.desc("id"))
    want = newest.limit(130).select("id", *health.EVENT_FEED_COLUMNS).collect()
    assert [tuple(r) for r in want[:100]] == rows(health.event_feed_query(spark, sf001))
    assert [tuple(r) for r in want[120:]] == rows(health.event_feed(spark, sf001, limit=10, offset=120))
    leads = newest.filter((F.col("event_name") == "Lead") & (F.col("is_bot") == 0) & (F.col("timestamp") >= DEFAULT_WINDOW.start_s))
    n = len(health.LEAD_FEED_EVENT_COLUMNS)
    assert [r[:n] for r in rows(health.lead_feed_query(spark, sf001))] == rows(leads.limit(100).select(*health.LEAD_FEED_EVENT_COLUMNS))


def test_match_keys_need_no_scan_of_click_ids(spark, sf001):
    plan = conversions.contact_match_keys_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_conversions_keep_only_the_ids_of_hits(spark, sf001):
    plan = health.recovery_stats_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "fbclid" in plan and "landing_url" not in plan


def test_resend_table_stores_no_request_bodies(spark, sf001, monkeypatch):
    seen, undelivered = [], C.undelivered_events
    monkeypatch.setattr(C, "undelivered_events", lambda enriched, receipts: seen.extend(enriched.columns) or undelivered(enriched, receipts))
    assert conversions.undelivered_conversions_query(spark, sf001).count()
    assert "request_id" in seen and not {"body", "cookie", "pairs"} & set(seen)
