"""Channels, visits and clicks before a lead or a sale, and what was not delivered, against brute force."""

import hashlib
import json
import tempfile
from collections import defaultdict
from datetime import date

import pytest

from trailmark.compare import diff
from trailmark.config import ReportWindow
from trailmark.operators import conversions as C
from trailmark.operators.purchases import dedup_purchases
from trailmark.plans import ads, common, conversions, journeys, traffic


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_channels_are_credited_with_the_leads_lost_without_them(spark):
    # Made up for the test: a visits google, then meta, and becomes a lead before the third visit;
    # b only visits google and c only meta, c as a lead; d's only visit is after its lead.
    visits = spark.createDataFrame([("a", 1, 10, "google"), ("a", 2, 20, "meta"), ("a", 3, 40, None), ("b", 1, 10, "google"), ("c", 1, 10, "meta"), ("d", 1, 50, None)],
                                   "session_id string, visit_no long, start_ms long, channel string")
    leads = spark.createDataFrame([("a", 30), ("c", 10), ("d", 49), ("x", 5)], "session_id string, lead_ms long")
    steps = rows(journeys.path_steps(visits, leads))
    assert sorted(steps) == [("google", "lost", 1), ("google", "meta", 1), ("meta", "lead", 2), ("start", "google", 2), ("start", "meta", 1)]
    # From the start, google leads on to meta half the time: 2/3 x 1/2 + 1/3 = 2/3; without google 1/3, without meta 0.
    got = {channel: values for channel, *values in journeys.removal_effects(steps)}
    assert got == {"google": pytest.approx([1 / 2, 1 / 3, 2 / 3]), "meta": pytest.approx([1, 2 / 3, 4 / 3])}
    assert journeys.removal_effects([("start", "google", 3), ("google", "lost", 3)]) == [("google", 0.0, 0.0, 0.0)]
    assert journeys.removal_effects([]) == []


def test_credited_leads_add_up(spark, data_dir):
    got = journeys.data_driven_attribution_query(spark, data_dir).collect()
    first = {r["session_id"]: r["start_ms"] for r in traffic.visits_from_page_hits_query(spark, data_dir).filter("visit_no = 1").collect()}
    leads = defaultdict(list)
    for r in common.light_event_log(spark, data_dir).filter("event_name = 'Lead' and is_bot = 0 and session_id <> ''").collect():
        leads[r["session_id"]].append(r["received_ms"])
    paths = sum(session in first and first[session] <= min(times) for session, times in leads.items())
    assert sum(r["leads"] for r in got) == pytest.approx(paths) and (not paths or sum(r["share"] for r in got) == pytest.approx(1))


def test_purchases_find_their_buyers_visits(spark, data_dir):
    buyers = defaultdict(list)
    channel_of = defaultdict(list)
    for r in traffic.visits_from_page_hits_query(spark, data_dir).collect():
        channel_of[r["session_id"]].append((r["start_ms"], r["session_id"], r["visit_no"], r["channel"] or "(none)"))
    for r in common.sessions(spark, data_dir).filter("external_id <> ''").collect():
        buyers[hashlib.sha256(r["external_id"].strip().lower().encode()).hexdigest()] += channel_of[r["session_id"]]
    want = []
    for r in dedup_purchases(common.table(spark, data_dir, "purchase_log")).collect():
        seen = sorted(v for v in buyers.get(r["hashed_external_id"], []) if r["created_at"] is not None and v[0] // 1000 <= r["created_at"])
        want.append((r["id"], r["value"], len(seen), *((seen[0][3], seen[-1][3], r["created_at"] - seen[0][0] // 1000) if seen else (None, None, None))))
    got = rows(journeys.purchase_journeys_query(spark, data_dir))
    assert any(r[2] > 1 for r in want) and not diff(got, want)


def test_won_leads_carry_the_click_before_the_win(spark, data_dir):
    clicks = defaultdict(list)
    for r in common.tracked_hit_rows(spark, data_dir).select("session_id", "ts_ms", "hit_id", "gclid", "fbc").collect():
        clicks[r["session_id"]].append(tuple(r)[1:])
    wins = defaultdict(list)
    for r in common.table(spark, data_dir, "crm_stage_changes").filter("stage = 'ganho'").collect():
        wins[r["lead_id"]].append(r["changed_at"])
    want = {}
    for r in common.table(spark, data_dir, "crm_leads").filter("deleted_at is null and stage = 'ganho'").collect():
        won_at = min(wins[r["lead_id"]], default=None)
        for i, destination in enumerate(("google", "meta")):
            found = [h[2 + i] for h in sorted(clicks.get(r["web_ref"], []), key=lambda h: h[:2]) if won_at is not None and h[0] <= won_at and h[2 + i]]
            click = found[-1] if found and r["web_ref"] else ""
            want[r["lead_id"], destination] = won_at, click, r["sale_value"], "no win time" if won_at is None else "" if click else "no click id"
    got = journeys.won_lead_conversions_query(spark, data_dir).collect()
    assert {(r["lead_id"], r["destination"]): (r["won_at"], r["click_id"], r["value"], r["skip_reason"]) for r in got} == want
    assert len(got) == len(want) > 0


def test_undelivered_events_are_sent_again_once(spark, data_dir):
    enriched = common.enriched_conversions(spark, data_dir).filter("accepted").checkpoint()
    names = {r["request_id"]: (r["event_name"], r["event_id"] or "") for r in enriched.select("request_id", "event_name", "event_id").collect()}
    receipts = defaultdict(list)
    for r in common.table(spark, data_dir, "delivery_receipts").collect():
        receipts[r["request_id"], r["destination"]].append(r["status_code"] or 0)
    events = defaultdict(dict)
    for r in C.outbox_rows(enriched).filter("payload is not null").collect():
        name, event = names[r["request_id"]]
        events[r["destination"], name, event, None if event else r["request_id"]][r["request_id"]] = r["payload"]
    want = {}
    for (destination, name, event, _), requests in events.items():
        codes = [c for request in requests for c in receipts[request, destination]]
        if not any(200 <= c < 300 for c in codes):
            outcome = "rejected" if any(400 <= c < 500 for c in codes) else "failed" if codes else "pending"
            want[destination, min(requests)] = name, event, len(requests), outcome, requests[min(requests)]
    got = conversions.undelivered_conversions_query(spark, data_dir).collect()
    assert {(r["destination"], r["request_id"]): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 0


def test_monthly_documents(spark, sf001):
    windows = ads.months("2025-12", "2026-02")
    assert [(str(w.start_date), str(w.end_date)) for w in windows] == [("2025-12-01", "2025-12-31"), ("2026-01-01", "2026-01-31"), ("2026-02-01", "2026-02-28")]
    path = tempfile.mkdtemp(prefix="reports-")
    got = ads.write_report_documents(spark, sf001, windows[::2], path).collect()
    alone = ads.report_document(spark, sf001, ReportWindow.between("2026-02-01", "2026-02-28")).first()
    assert got[1] == alone and json.loads(alone["ads"])["web_leads"] > 0
    empty_crm, empty_ads = json.loads(got[0]["crm"]), json.loads(got[0]["ads"])
    assert empty_crm["total"] == 0 and empty_crm["funnel"] == {} and empty_crm["top_cities"] == []
    assert empty_ads["total_invest"] == 0 and empty_ads["daily"] == [] and empty_ads["lp_views"] == 0
    written = spark.read.text(f"{path}/2026-02-01_2026-02-28.json").collect()
    assert len(written) == 1 and json.loads(written[0][0])["crm"] == json.loads(alone["crm"])
    without = ads.report_document(spark, sf001, windows[2], with_crm=False).first()
    assert (without["crm_bound"], without["crm"], without["ads"]) == (False, None, alone["ads"])
