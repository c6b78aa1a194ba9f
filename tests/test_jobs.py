"""Job-level checks: brute-force equivalents, incremental and streaming runs
equal to batch, idempotent writes and reports that must reconcile."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trailmark import schemas
from trailmark.compare import diff
from trailmark.operators import conversions as C
from trailmark.operators import hits as H
from trailmark.operators import sessions as S
from trailmark.operators.identity import identity_clusters
from trailmark.plans import common, conversions as CP, crm, revenue, traffic
from trailmark.sources.tables import numbered_parts, read_path, table_path
from trailmark.streaming import jobs


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_sessions_of_requests_are_read_without_their_headers_and_bodies(spark, small):
    sessions = C.request_session_ids(common.parsed_requests(spark, small)).select("request_id", "session_id")
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,session_id:string>" in plan


def test_hits_of_a_visitor_are_folded_before_they_are_shuffled(spark, small):
    parsed = common.parsed_requests(spark, small).filter("event_name = 'Lead'")
    events = common.enriched_conversions(spark, small, parsed=parsed, click_ids=False).select("request_id", "session_fbp")
    plan = events._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "ts_ms" in line)
    above = [line for line in plan[:scan] if "Exchange" in line or "partial_min" in line]
    assert "partial_min" in above[-1]


def test_hits_behind_the_channel_drift_are_stored_without_a_shuffle(spark, small, monkeypatch):
    plans, kept = [], common.kept

    def spy(rows, label):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return kept(rows, label)

    monkeypatch.setattr(common, "kept", spy)
    assert traffic.lead_channel_drift_query(spark, small).count()
    assert len(plans) == 1 and "page_hits" in plans[0] and "Exchange" not in plans[0]


def test_requests_are_decoded_once_for_the_channel_drift(spark, small):
    plan = traffic.lead_channel_drift_query(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "tracker_requests" not in plan and "from_json" not in plan


def test_channel_drift_of_odd_requests_and_hits(spark):
    # Made-up visitors: v1 clicks an ad after the lead, v2 has no hit, and two requests have no visitor or no body.
    data = tempfile.mkdtemp(prefix="drift-")
    hits = [(1, 1_000, "https://www.x.test/?utm_source=news", "_vsid=v1"), (2, 9_000, "https://www.x.test/?gclid=g", "_vsid=v1"), (2, 9_000, "https://www.x.test/?gclid=g", "_vsid=v1")]
    body = '{"event_name": "Lead", "event_id": "e", "event_time": 5}'
    requests = [(1, 5_000, "_vsid=v1", body), (2, 5_000, "_vsid=v2", body), (3, 500, "_vsid=v1", body), (4, 5_000, None, body), (5, 5_000, "_vsid=v1", None)]
    for name, rows, columns in (("page_hits", hits, ("hit_id", "ts_ms", "url", "cookie")), ("tracker_requests", requests, ("request_id", "received_ms", "cookie", "body"))):
        kinds = {f.name: f.dataType.simpleString() for f in schemas.TABLES[name].fields}
        df = spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in columns))
        df.withColumns({c: F.lit("Mozilla/5.0 Firefox/130.0" if c == "user_agent" else None).cast(kinds[c]) for c in kinds if c not in columns}).write.parquet(table_path(data, name))
    assert sorted(rows_of(traffic.lead_channel_drift_query(spark, data))) == [
        (1, "v1", "organico", "google", True), (2, "v2", "(none)", "(none)", False), (3, "v1", "(none)", "google", True)]


def test_asof_enrichment_matches_brute_force(spark, small):
    hit_rows = H.tracked_hits(common.table(spark, small, "page_hits")).dropDuplicates(["hit_id"])
    hits = hit_rows.select("session_id", "ts_ms", "hit_id", "fbp", "external_id", "fbc", "fbclid").toPandas()
    enriched = common.enriched_conversions(spark, small)
    got = {r["request_id"]: tuple(r)[1:] for r in C.session_asof(enriched).collect()}
    reqs = enriched.filter("accepted").select("request_id", "session_id", "received_ms").toPandas()
    by_session = {k: g.sort_values(["ts_ms", "hit_id"]) for k, g in hits.groupby("session_id")}
    for r in reqs.itertuples():
        g = by_session.get(r.session_id)
        earlier = None if (g is None or r.session_id == "") else g[g.ts_ms <= r.received_ms]
        if earlier is None or earlier.empty:
            expected = (r.session_id, None, None, None, None)
        else:
            fbc = [v for v in earlier.fbc if v]
            fbclid = [v for v in earlier.fbclid if v]
            expected = (r.session_id, earlier.iloc[0].fbp, earlier.iloc[0].external_id,
                        fbc[-1] if fbc else "", fbclid[-1] if fbclid else "")
        assert got[r.request_id] == expected, r.request_id


def test_asof_values_of_odd_rows_come_from_one_shuffle_of_hits(spark):
    # Made-up hits and events: repeated and empty ones, without a visitor or a time, and in the hour of a click or long after.
    hour = 3_600_000
    hits = [("v1", 5, 1, "a"), ("v1", 5, 1, "a"), ("v1", hour + 5, 2, "b"), ("v1", hour + 9, 3, ""), ("v1", hour + 9, 4, None), (None, 5, 5, "c"), ("", 5, 6, "d"), ("v3", 5, 7, "")]
    events = [(1, "v1", 4), (2, "v1", 5), (3, "v1", hour + 4), (4, "v1", 9 * hour), (4, "v1", 9 * hour), (5, None, 9), (6, "", 9), (7, "v2", 9), (8, "v3", 9), (9, "v1", None)]
    path = tempfile.mkdtemp(prefix="asof-")
    spark.createDataFrame(hits, "session_id string, ts_ms bigint, hit_id bigint, fbc string").write.parquet(f"{path}/hits")
    spark.createDataFrame(events, "request_id bigint, session_id string, received_ms bigint").write.parquet(f"{path}/events")
    found = S.asof_last_values(spark.read.parquet(f"{path}/hits"), spark.read.parquet(f"{path}/events"), ("fbc",))
    assert sorted(rows_of(found)) == [(1, None), (2, "a"), (3, "a"), (4, "b"), (4, "b"), (7, None), (8, None), (9, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_asof_buckets_do_not_change_results(spark, small):
    rows = H.tracked_hits(common.table(spark, small, "page_hits"))
    states = S.fold_sessions(rows)
    parsed = common.parse_tracker_requests(common.table(spark, small, "tracker_requests"))
    ev = C.request_session_ids(parsed.filter("accepted")).select("request_id", "session_id", "received_ms")
    a = S.session_at_arrival(rows, states, ev, ("fbc", "utm_source"), bucket_ms=60_000)
    b = S.session_at_arrival(rows, states, ev, ("fbc", "utm_source"), bucket_ms=30 * 86_400_000)
    assert not diff(rows_of(a), rows_of(b))


def test_identity_clusters_match_union_find(spark, small):
    sessions = common.sessions(spark, small)
    got = {r[0]: (r[1], r[2]) for r in identity_clusters(sessions).collect()}
    nodes = sessions.select("session_id", "external_id", "fbp").collect()
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for sid, eid, fbp in nodes:
        for token in ((f"e:{eid}" if eid else None), (f"p:{fbp}" if fbp else None)):
            if token is None:
                continue
            if token in owner:
                a, b = find(sid), find(owner[token])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[token] = sid
    groups = {}
    for sid in parent:
        groups.setdefault(find(sid), []).append(sid)
    for members in groups.values():
        for sid in members:
            assert got[sid] == (min(members), len(members))


def test_identity_clusters_join_chains(spark):
    # Made-up sessions: a chain linked alternately by external id and browser id.
    rows = [("s5", "e1", ""), ("s4", "e1", "p1"), ("s3", "e2", "p1"), ("s2", "e2", "p2"), ("s1", "", "p2"),
            ("s9", "", ""), ("s8", "", "")]
    df = spark.createDataFrame(rows, "session_id string, external_id string, fbp string")
    got = {r[0]: (r[1], r[2]) for r in identity_clusters(df).collect()}
    assert all(got[s] == ("s1", 5) for s in ("s1", "s2", "s3", "s4", "s5"))
    assert got["s9"] == ("s9", 1) and got["s8"] == ("s8", 1)


def test_incremental_merge_equals_full_fold(spark, small):
    full = traffic.sessions_from_page_hits_query(spark, small)
    for cutoff in (0, 300, 900, 10**9):
        merged = traffic.merge_sessions_increment_query(spark, small, cutoff)
        assert not diff(rows_of(merged), rows_of(full)), cutoff


def test_merging_a_slice_twice_changes_nothing(spark, small):
    rows = common.tracked_hit_rows(spark, small)
    path = tempfile.mkdtemp(prefix="sessions-") + "/t"
    traffic.write_sessions(S.fold_sessions(rows.filter("hit_id <= 500")), path, 8)
    traffic.merge_sessions(spark, path, rows.filter("hit_id > 500"), 8)
    once = rows_of(S.finalize_sessions(traffic.read_session_states(spark, path)))
    traffic.merge_sessions(spark, path, rows.filter("hit_id > 500"), 8)
    twice = rows_of(S.finalize_sessions(traffic.read_session_states(spark, path)))
    assert not diff(once, twice)


def split_table(spark, data_dir, name, order_col, parts, out_dir):
    """Write a table as several files in ``order_col`` order (a landing folder for stream tests)."""
    df = spark.read.parquet(table_path(data_dir, name))
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = f"{out_dir}/{name}-{i:03d}.parquet"
        df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)) \
          .coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def test_sessions_stream_with_restarts_equals_batch(spark, small):
    source, land = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    # Each run continues from the checkpoint of the one before and sees one more file; every second batch merges.
    for part in split_table(spark, small, "page_hits", "hit_id", 5, source):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(f"{land}/hits")
        jobs.sessions_stream(spark, f"{land}/hits/*.parquet", f"{out}/sessions", f"{out}/cp", merge_every=2)
    assert (numbered_parts(spark, f"{out}/sessions", "batch"), numbered_parts(spark, f"{out}/sessions", "merged")) == ([0, 1, 2, 3, 4], [1, 3])
    got = S.finalize_sessions(jobs.read_streamed_states(spark, f"{out}/sessions"))
    assert not diff(rows_of(got), rows_of(common.sessions(spark, small)))


@pytest.fixture(scope="module")
def streamed_sessions(spark, small):
    """The sessions table after hits arrived in five files, with two merges and a part left over."""
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="sessions-")
    split_table(spark, small, "page_hits", "hit_id", 5, land)
    jobs.sessions_stream(spark, f"{land}/page_hits-*.parquet/*.parquet", f"{out}/sessions", f"{out}/cp", merge_every=2, max_files=1)
    assert numbered_parts(spark, f"{out}/sessions/hours", "merged") == [1, 3]
    return f"{out}/sessions"


def test_streamed_requests_have_their_cookies_decoded_once(spark, small, streamed_sessions, monkeypatch):
    plans, history_of = [], jobs.history_of

    def spy(session, table, events):
        plans.append(events.select("session_id")._jdf.queryExecution().optimizedPlan().toString())
        return history_of(session, table, events)

    monkeypatch.setattr(jobs, "history_of", spy)
    out = tempfile.mkdtemp(prefix="cookies-")
    jobs.conversions_stream(spark, f"{small}/tracker_requests*.parquet", streamed_sessions, out, f"{out}/cp")
    assert plans and not any("transform(" in plan for plan in plans)


def test_conversions_stream_equals_batch(spark, small, streamed_sessions):
    land = tempfile.mkdtemp(prefix="landing-")
    split_table(spark, small, "tracker_requests", "request_id", 3, land)
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.conversions_stream(spark, f"{land}/tracker_requests-*.parquet/*.parquet", streamed_sessions, out, f"{out}/cp", max_files=1)
    jobs.conversions_stream(spark, f"{land}/tracker_requests-*.parquet/*.parquet", streamed_sessions, out, f"{out}/cp", max_files=1)
    got = read_path(spark, f"{out}/event_log", "event_log")
    assert not diff(rows_of(got), rows_of(common.conversion_event_log(spark, small)))
    outbox = spark.read.parquet(f"{out}/outbox").select("request_id", "destination", "skip_reason", "payload")
    assert not diff(rows_of(outbox), rows_of(C.outbox_rows(common.enriched_conversions(spark, small))))


def test_receipts_before_and_after_events_converge(spark, small, streamed_sessions):
    out = tempfile.mkdtemp(prefix="receipts-")
    lands = {name: tempfile.mkdtemp(prefix="landing-") for name in ("delivery_receipts", "tracker_requests")}
    parts = {name: split_table(spark, small, name, "request_id", 2, tempfile.mkdtemp(prefix="source-")) for name in lands}

    def arrive(name, i):
        spark.read.parquet(parts[name][i]).coalesce(1).write.mode("append").parquet(f"{lands[name]}/t")
        if name == "delivery_receipts":
            jobs.receipts_stream(spark, f"{lands[name]}/t/*.parquet", out, f"{out}/cp/{name}")
        else:
            jobs.conversions_stream(spark, f"{lands[name]}/t/*.parquet", streamed_sessions, out, f"{out}/cp/{name}")

    # The second half of the receipts comes before its events, the first half after.
    for name, i in (("delivery_receipts", 1), ("tracker_requests", 0), ("tracker_requests", 1), ("delivery_receipts", 0)):
        arrive(name, i)
    got = jobs.read_delivered_events(spark, out).select("id", *CP.DELIVERY_COLUMNS)
    expected = common.event_log_with_receipts(spark, small).select("id", *CP.DELIVERY_COLUMNS)
    assert not diff(rows_of(got), rows_of(expected))


def test_dedup_rerun_changes_nothing(spark, small):
    once = revenue.dedup_purchases(common.table(spark, small, "purchase_log"))
    assert not diff(rows_of(once), rows_of(revenue.dedup_purchases(once)))


def test_reports_reconcile(spark, sf001):
    totals = revenue.revenue_totals_query(spark, sf001).first()
    daily = revenue.revenue_daily_query(spark, sf001).agg(F.sum("revenue"), F.sum("sales")).first()
    attr = revenue.purchase_attribution_query(spark, sf001).agg(F.sum("revenue"), F.sum("sales")).first()
    assert abs(daily[0] - totals["gross"]) < 1e-6 and daily[1] == totals["sales"]
    assert abs(attr[0] - totals["gross"]) < 1e-6 and attr[1] == totals["sales"]
    crm_total = crm.crm_totals_query(spark, sf001).first()["total"]
    assert crm.leads_by_origin_query(spark, sf001).agg(F.sum("n")).first()[0] == crm_total
    rollup = {(r["level"], r["bucket"]): r for r in crm.revenue_rollup_query(spark, sf001).collect()}
    won = crm.crm_deal_value_query(spark, sf001).first()["won_revenue"]
    assert abs(rollup[("total", None)]["won"] - won) < 1e-6
    assert ("subtotal", "paid") in rollup and ("subtotal", "other") in rollup


def test_approx_visitors_within_five_percent(spark, sf001):
    rows = common.tracked_hit_rows(spark, sf001)
    exact = {r[0]: r[1] for r in rows.groupBy(F.to_date(F.timestamp_millis("ts_ms"))).agg(
        F.count_distinct("session_id")).collect()}
    for r in traffic.approx_daily_visitors_query(spark, sf001).collect():
        assert abs(r["visitors"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]
    assert len(exact) == traffic.approx_daily_visitors_query(spark, sf001).count()


def test_outbox_payloads(spark, small):
    enriched = common.enriched_conversions(spark, small)
    out = C.outbox_rows(enriched).collect()
    bots = {r["request_id"] for r in enriched.filter("is_bot = 1").collect()}
    assert not bots & {r["request_id"] for r in out}
    for r in out:
        if r["skip_reason"]:
            assert r["payload"] is None and r["destination"] == "ga4" and r["skip_reason"] == "pageview"
            continue
        p = json.loads(r["payload"])
        if r["destination"] == "meta":
            rec = p["data"][0]
            assert rec["action_source"] == "website" and "client_ip_address" in rec["user_data"]
            assert all(v not in ("", None, []) for k, v in rec["user_data"].items() if k not in ("client_ip_address", "client_user_agent"))
        else:
            assert p["events"][0]["params"]["engagement_time_msec"] == 100
            assert p["events"][0]["name"] not in ("lead", "initiatecheckout")
