"""Visits, funnel moves and campaign costs against brute force."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_WINDOW
from trailmark.plans import ads, common, crm, traffic


def test_visits_end_after_half_an_hour(spark, sf001):
    hits = {r["hit_id"]: r for r in common.tracked_hit_rows(spark, sf001).select("session_id", "ts_ms", "hit_id", "landing_url").collect()}
    by_session = defaultdict(list)
    for r in hits.values():
        by_session[r["session_id"]].append((r["ts_ms"], r["hit_id"], r["landing_url"]))
    want = set()
    for session, rows in by_session.items():
        rows.sort()
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i][0] - rows[i - 1][0] >= 1_800_000), len(rows)]
        for n, (a, b) in enumerate(pairwise(cuts), 1):
            want.add((session, n, rows[a][0], rows[b - 1][0], b - a, rows[a][2]))
    got = [tuple(r)[:6] for r in traffic.visits_from_page_hits_query(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_visit_may_cross_slots(spark):
    """Made-up hits of one visitor, on both sides of slots of 10 ms and exactly 10 ms apart."""
    times = [0, 9, 10, 18, 27, 37, 37, 46, 70]
    hits = spark.createDataFrame([("a", t, n, f"page {n}") for n, t in enumerate(times)], "session_id string, ts_ms long, hit_id long, landing_url string")
    hits = hits.withColumns({c: F.lit("") for c in ("gclid", "fbclid", "utm_source", "utm_medium")})
    got = sorted(tuple(r)[1:6] for r in traffic.visits(hits.union(hits), gap_ms=10).collect())
    assert got == [(1, 0, 27, 5, "page 0"), (2, 37, 46, 3, "page 5"), (3, 70, 70, 1, "page 8")]


def test_funnel_moves_and_times(spark, sf001):
    live = {r["lead_id"] for r in common.table(spark, sf001, "crm_leads").filter("deleted_at is null").collect()}
    steps = defaultdict(list)
    for r in common.table(spark, sf001, "crm_stage_changes").collect():
        if r["lead_id"] in live and r["stage"]:
            steps[r["lead_id"]].append((r["changed_at"], r["change_id"], r["stage"]))
    moves = defaultdict(list)
    for lead, rows in steps.items():
        current = None
        for at, _, stage in sorted(rows):
            if current and current[1] != stage:
                moves[current[1], stage].append((lead, (at - current[0]) / 86_400_000))
            if not current or current[1] != stage:
                current = at, stage
    got = {(r["from_stage"], r["to_stage"]): r for r in crm.funnel_stage_times_query(spark, sf001).collect()}
    assert got.keys() == moves.keys() and len(got) > 5
    for key, found in moves.items():
        days = [d for _, d in found]
        assert (got[key]["moves"], got[key]["leads"]) == (len(days), len({x for x, _ in found}))
        assert (got[key]["mean_days"], got[key]["median_days"]) == pytest.approx((mean(days), median(days)))


def test_campaign_costs_add_up_to_the_other_reports(spark, sf001):
    rows = traffic.campaign_cost_per_lead_query(spark, sf001).collect()
    assert len({r["utm_campaign"] for r in rows}) == len(rows)
    assert sum(r["invest"] for r in rows) == pytest.approx(sum(r["invest"] for r in ads.spend_daily_query(spark, sf001).collect()))
    assert sum(r["web_leads"] for r in rows) == traffic.web_traffic_counts_query(spark, sf001).first()["web_leads"]
    assert sum(r["crm_leads"] for r in rows) == crm.crm_totals_query(spark, sf001).first()["total"]
    campaign = {r["session_id"]: r["utm_campaign"] for r in common.sessions(spark, sf001).select("session_id", "utm_campaign").collect()}
    refs = [r["web_ref"] for r in common.crm_leads(spark, sf001, DEFAULT_WINDOW).select("web_ref").collect()]
    want = Counter(campaign.get(x) or "(not set)" for x in refs)
    assert {r["utm_campaign"]: r["crm_leads"] for r in rows if r["crm_leads"]} == want
    tags = {(r["platform"], r["campaign_id"]): r["utm_campaign"] for r in common.table(spark, sf001, "campaign_tags").collect()}
    cents = Counter()
    for r in common.spend_in_window(common.table(spark, sf001, "ad_spend"), DEFAULT_WINDOW).filter(F.col("spend_cents") > 0).collect():
        cents[tags.get((r["platform"], r["campaign_id"])) or "(not set)"] += r["spend_cents"]
    assert {r["utm_campaign"]: round(r["invest"] * 100) for r in rows if r["invest"]} == cents
