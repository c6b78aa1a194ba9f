"""The combined reports (headline row, report document) must agree with the
individual reports they are assembled from."""

import json

from pyspark.sql import functions as F

from trailmark.plans import ads, crm, traffic


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def same_list(doc_items, report_rows, fields):
    assert len(doc_items) == len(report_rows)
    for d, r in zip(doc_items, report_rows):
        for f_doc, f_rep in fields:
            assert close(d[f_doc], r[f_rep]), (f_doc, d, r)


def test_overview_matches_its_parts(spark, sf001):
    kpi = ads.overview_kpis_query(spark, sf001).first().asDict()
    spend = ads.spend_by_platform_query(spark, sf001).first()
    totals = crm.crm_totals_query(spark, sf001).first()
    origin = {r["k"]: r["n"] for r in crm.leads_by_origin_query(spark, sf001).collect()}
    deal = crm.crm_deal_value_query(spark, sf001).first()
    lp = traffic.web_traffic_counts_query(spark, sf001).first()["lp_views"]
    assert close(kpi["total_invest"], spend["total_invest"])
    assert kpi["meta_clicks"] == spend["meta_clicks"] and kpi["google_clicks"] == spend["google_clicks"]
    assert (kpi["total"], kpi["qualified"], kpi["sales"]) == (totals["total"], totals["qualified"], totals["sales"])
    assert kpi["leads_meta"] == origin.get("meta", 0) and kpi["leads_google"] == origin.get("google", 0)
    assert close(kpi["won_revenue"], deal["won_revenue"]) and close(kpi["pending_revenue"], deal["pending_revenue"])
    assert kpi["lp_views"] == lp
    expected_cpl = spend["total_invest"] / totals["total"] if totals["total"] > 0 else 0.0
    assert close(kpi["cpl"], expected_cpl)


def test_report_document_matches_reports(spark, sf001):
    doc_rows = ads.report_document_query(spark, sf001).collect()
    assert len(doc_rows) == 1
    doc = doc_rows[0]
    assert (doc["from"], doc["to"], doc["crm_bound"]) == ("2026-06-01", "2026-07-01", True)
    c, a = json.loads(doc["crm"]), json.loads(doc["ads"])

    funnel = {("null" if r["stage"] is None else r["stage"]): r["n"] for r in crm.crm_funnel_query(spark, sf001).collect()}
    assert c["funnel"] == funnel
    daily = {r["date"].isoformat(): r["n"] for r in crm.crm_daily_leads_query(spark, sf001).collect()}
    assert c["daily_leads"] == daily

    kn = [("k", "k"), ("n", "n")]
    same_list(c["by_environment"], rows(crm.crm_by_environment_query(spark, sf001)), kn)
    same_list(c["by_property"], rows(crm.crm_by_property_query(spark, sf001)), kn)
    same_list(c["loss_reasons"], rows(crm.crm_loss_reasons_query(spark, sf001)), kn)
    by_uf = sorted(rows(crm.crm_by_state_query(spark, sf001)), key=lambda r: (-r["n"], r["k"]))
    same_list(c["by_uf"], by_uf, kn)
    same_list(c["by_origin"], rows(crm.leads_by_origin_query(spark, sf001)), kn)
    same_list(c["by_product"], rows(crm.crm_by_product_query(spark, sf001)), kn + [("won", "won")])
    same_list(c["top_cities"], rows(crm.crm_top_cities_query(spark, sf001)), kn + [("uf", "uf")])
    same_list(c["revenue_by_origin"], rows(crm.revenue_by_origin_query(spark, sf001)), kn + [("won", "won")])

    totals = crm.crm_totals_query(spark, sf001).first()
    deal = crm.crm_deal_value_query(spark, sf001).first()
    cov = crm.attribution_coverage_query(spark, sf001).first()
    for k in ("total", "qualified", "sales"):
        assert c[k] == totals[k]
    assert close(c["won_revenue"], deal["won_revenue"]) and close(c["pending_revenue"], deal["pending_revenue"])
    assert c["attribution_resolved"] == cov["attribution_resolved"] and c["web_refs_seen"] == cov["web_refs_seen"]

    spend = ads.spend_by_platform_query(spark, sf001).first().asDict()
    for k, v in spend.items():
        assert close(a[k], v), k
    counts = traffic.web_traffic_counts_query(spark, sf001).first().asDict()
    for k, v in counts.items():
        assert a[k] == v, k
    daily_spend = rows(ads.spend_daily_query(spark, sf001).withColumn("date", F.date_format("date", "yyyy-MM-dd")))
    same_list(a["daily"], daily_spend, [("date", "date"), ("invest", "invest")])
    same_list(a["top_ads"], rows(ads.top_ads_query(spark, sf001)),
              [("name", "name"), ("invest", "invest"), ("impr", "impr"), ("clk", "clk")])
    same_list(a["keywords"], rows(ads.top_keywords_query(spark, sf001)),
              [("kw", "kw"), ("leads", "leads"), ("clicks", "clicks"), ("cost", "cost"), ("cpl", "cpl")])


def test_campaign_conversion_brute_force(spark, sf001):
    from collections import defaultdict

    from trailmark.config import DEFAULT_WINDOW as W
    from trailmark.operators import sessions as S
    from trailmark.plans import common

    sessions = common.sessions(spark, sf001)
    events = common.light_event_log(spark, sf001)
    chan = {r["session_id"]: r["channel"] for r in S.session_channel(sessions).collect()}
    leads = defaultdict(int)
    for e in events.collect():
        if (e["event_name"] == "Lead" and e["is_bot"] == 0 and e["timestamp"] is not None
                and W.start_s <= e["timestamp"] <= W.now and e["session_id"]):
            leads[e["session_id"]] += 1
    want = defaultdict(lambda: [0, 0, 0])
    for s in sessions.collect():
        if s["created_at"] is None or not (W.start_s <= s["created_at"] <= W.now):
            continue
        key = (chan[s["session_id"]] or "(none)", s["utm_campaign"] or "(not set)")
        want[key][0] += 1
        want[key][1] += 1 if leads[s["session_id"]] else 0
        want[key][2] += leads[s["session_id"]]
    got = traffic.campaign_conversion_query(spark, sf001).collect()
    assert {(r["channel"], r["utm_campaign"]): [r["sessions"], r["converted"], r["leads"]] for r in got} == dict(want)
    for r in got:
        assert close(r["conversion_rate"], r["converted"] / r["sessions"])
    assert [r["sessions"] for r in got] == sorted((r["sessions"] for r in got), reverse=True)


def test_campaign_conversion_on_built_rows(spark):
    from trailmark.config import ReportWindow

    w = ReportWindow.ending("2026-07-01", days=1)
    # Made-up sessions and events for the test; NULL and '' tags, a session
    # outside the window and a lead without a session are included on purpose.
    cols = ("session_id", "created_at", "gclid", "fbclid", "fbc", "utm_source", "utm_medium", "utm_campaign")
    sess = spark.createDataFrame([
        ("a", w.now - 10, "g1", "", "", "", "", "spring"),
        ("b", w.now - 20, "", "", "", "", "", ""),
        ("c", w.now - 30, "", "", "", "", "", None),
        ("d", w.start_s - 1, "g2", "", "", "", "", "spring"),
    ], ",".join(f"{c} {'bigint' if c == 'created_at' else 'string'}" for c in cols))
    ev = spark.createDataFrame([
        ("a", "Lead", 0, w.now - 5), ("a", "Lead", 0, w.now - 4), ("a", "Lead", 1, w.now - 3),
        ("b", "Purchase", 0, w.now - 5), ("c", "Lead", 0, w.now + 100), ("d", "Lead", 0, w.now - 1),
        ("", "Lead", 0, w.now - 1),
    ], "session_id string, event_name string, is_bot int, timestamp bigint")
    got = {(r["channel"], r["utm_campaign"]): (r["sessions"], r["converted"], r["leads"])
           for r in traffic.campaign_conversion(sess, ev, w).collect()}
    assert got == {("google", "spring"): (1, 1, 2), ("(none)", "(not set)"): (2, 0, 0)}


def _touch_paths_by_hand(hits, events):
    """Paths computed row by row: channels of hits up to the first human
    Lead, ordered by first touch, then by name."""
    from collections import Counter

    lead = {}
    for e in events:
        if e["event_name"] == "Lead" and e["is_bot"] == 0 and e["session_id"] and e["received_ms"] is not None:
            lead[e["session_id"]] = min(lead.get(e["session_id"], e["received_ms"]), e["received_ms"])
    first = {}
    for h in hits:
        s, c = h["session_id"], h["channel"]
        if s in lead and c is not None and h["ts_ms"] is not None and h["ts_ms"] <= lead[s]:
            first[(s, c)] = min(first.get((s, c), h["ts_ms"]), h["ts_ms"])
    per = {s: [] for s in lead}
    for (s, c), t in first.items():
        per[s].append((t, c))
    return Counter(" > ".join(c for _, c in sorted(v)) or "(none)" for v in per.values())


def test_session_touch_paths_brute_force(spark, sf001):
    from trailmark.operators import sessions as S
    from trailmark.plans import common

    hit_rows = common.tracked_hit_rows(spark, sf001)
    events = common.light_event_log(spark, sf001)
    hits = hit_rows.select("session_id", "ts_ms", S.channel(
        F.col("gclid"), F.col("fbclid"), F.col("fbc"), F.col("utm_source"), F.col("utm_medium")).alias("channel")).collect()
    want = _touch_paths_by_hand(hits, events.collect())
    got = traffic.session_touch_paths_query(spark, sf001).collect()
    assert {r["path"]: r["sessions"] for r in got} == dict(want)
    total = sum(want.values())
    for r in got:
        assert close(r["share"], r["sessions"] / total)
        assert r["touches"] == (0 if r["path"] == "(none)" else len(r["path"].split(" > ")))
    assert [r["sessions"] for r in got] == sorted((r["sessions"] for r in got), reverse=True)


def test_session_touch_paths_on_built_rows(spark):
    # Made-up hits and events for the test: a session touched by three
    # channels (one repeated, one only after its Lead), untagged hits, a tie in
    # first-touch time, a bot Lead, a Lead without a session and a NULL time.
    cols = "session_id string, hit_id bigint, ts_ms bigint, gclid string, fbclid string, fbc string, " \
           "utm_source string, utm_medium string"
    hits = spark.createDataFrame([
        ("a", 1, 100, "", "", "", "newsletter", "email"),
        ("a", 2, 200, "g1", "", "", "", ""),
        ("a", 3, 300, "", "", "", "", ""),
        ("a", 4, 400, "", "", "", "newsletter", "email"),
        ("a", 5, 900, "", "f1", "", "", ""),
        ("b", 6, 100, "", "", "", "", ""),
        ("c", 7, 500, "", "f2", "", "", ""),
        ("c", 8, 500, "g2", "", "", "", ""),
        ("d", 9, 100, "g3", "", "", "", ""),
        ("e", 10, None, "g4", "", "", "", ""),
        ("e", 11, 50, "", "", "", "ig", "social"),
    ], cols)
    ev = spark.createDataFrame([
        ("a", "Lead", 0, 800), ("a", "Lead", 0, 1000), ("b", "Lead", 0, 150), ("c", "Lead", 0, 500),
        ("d", "Lead", 1, 200), ("d", "Purchase", 0, 200), ("", "Lead", 0, 1), (None, "Lead", 0, 1),
        ("e", "Lead", 0, 60),
    ], "session_id string, event_name string, is_bot int, received_ms bigint")
    per = {r["session_id"]: (r["path"], r["touches"]) for r in traffic.session_touch_paths(hits, ev).collect()}
    assert per == {
        "a": ("organico > google", 2),
        "b": ("(none)", 0),
        "c": ("google > meta", 2),
        "e": ("meta", 1),
    }
    counts = {r["path"]: (r["sessions"], r["share"]) for r in
              traffic.touch_path_counts(traffic.session_touch_paths(hits, ev)).collect()}
    assert counts == {"organico > google": (1, 0.25), "(none)": (1, 0.25), "google > meta": (1, 0.25),
                      "meta": (1, 0.25)}
