"""Stored tables come out the same however their input arrives: in parts, late,
repeated, or with nothing in it to store."""

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_jobs import rows_of
from trailmark import schemas
from trailmark.compare import diff
from trailmark.config import ReportWindow
from trailmark.operators import sessions as S
from trailmark.plans import ads, common, crm, traffic
from trailmark.plans import conversions as CP
from trailmark.sources.tables import read_path
from trailmark.sources.tracker import parse_tracker_requests
from trailmark.streaming import jobs


def google_chunk(run, kind, number, *results, fetched_at=None):
    """A landed chunk made up for the tests; results are (date, campaign, micros) or (date, campaign, micros, status)."""
    result = lambda date, campaign, micros, status="ENABLED": (
        (campaign, f"name of {campaign}"), (date,), ("g1",), (status, ("shoes", "EXACT")), (str(micros), "10", "1", 0.5))
    return run, kind, number, fetched_at or 1000 * run, "2026-01-01", "2026-01-02", [result(*r) for r in results]


def meta_page(run, number, next_page, *records):
    return run, number, 1000 * run, "2026-01-01", "2026-01-02", [(d, d, c, f"name of {c}", spend, "5", "2", None) for d, c, spend in records], (next_page,)


def test_a_run_that_fails_late_leaves_no_trace(spark, sf001):
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for name in ("ad_spend", "keyword_stats"):
        common.table(spark, sf001, name).limit(0).write.parquet(f"{out}/{name}")

    def arrive(meta=(), google=()):
        spark.createDataFrame(list(meta), schemas.META_INSIGHT_PAGES).coalesce(1).write.mode("append").parquet(f"{land}/meta")
        spark.createDataFrame(list(google), schemas.GOOGLE_ADS_RESULTS).coalesce(1).write.mode("append").parquet(f"{land}/google")
        jobs.spend_sync_stream(spark, f"{land}/meta/*.parquet", f"{land}/google/*.parquet", out, f"{out}/checkpoint")
        spend_now, keywords = jobs.read_streamed_spend(spark, out)
        return ({(r["platform"], str(r["date"]), r["campaign_id"]): r["spend_cents"] for r in spend_now.collect()},
                {(str(r["date"]), r["campaign_id"]): r["cost_cents"] for r in keywords.collect()},
                {(r["platform"], r["sync_run_id"]): (r["status"], r["rows_upserted"]) for r in jobs.read_streamed_audit(spark, out).collect()})

    one, two = ("google", "2026-01-01", "c1"), ("google", "2026-01-02", "c1")
    state = arrive(google=[google_chunk(1, "campaign", 0, ("2026-01-01", "c1", 5_000_000)), google_chunk(1, "keyword", 0, ("2026-01-01", "c1", 1_000_000))])
    assert state == ({one: 500}, {("2026-01-01", "c1"): 100}, {("google", 1): ("ok", 2)})
    # The second run restates a day and adds one; then a late chunk without a date makes it fail.
    second = google_chunk(2, "campaign", 0, ("2026-01-01", "c1", 7_000_000), ("2026-01-02", "c1", 9_000_000))
    assert arrive(google=[second])[0] == {one: 700, two: 900}
    state = arrive(google=[google_chunk(2, "campaign", 1, (None, "c2", 1)), google_chunk(2, "keyword", 0, ("2026-01-01", "c1", 3_000_000))])
    assert state == ({one: 500}, {("2026-01-01", "c1"): 100}, {("google", 1): ("ok", 2), ("google", 2): ("error", 0)})
    # A removed keyword without a date, or a date that is none, fails the keyword part alone.
    state = arrive(google=[google_chunk(3, "campaign", 0, ("2026-01-02", "c1", 4_000_000)), google_chunk(3, "keyword", 0, ("2026-01-02", "c1", 1_000_000), ("", "c1", 1, "REMOVED"))])
    assert state[:2] == ({one: 500, two: 400}, {("2026-01-01", "c1"): 100}) and state[2]["google", 3] == ("error", 1)
    # A page is missing, then it comes.
    page = meta_page(4, 0, "more", ("2026-01-01", "m1", "1.005"))
    assert arrive(meta=[page])[0] == {one: 500, two: 400}
    state = arrive(meta=[page, meta_page(4, 1, None, ("2026-01-02", "m1", "2")), meta_page(5, 0, None, ("2026-13-77", "m1", "8"))])
    assert state[0] == {one: 500, two: 400, ("meta", "2026-01-01", "m1"): 100, ("meta", "2026-01-02", "m1"): 200}
    assert state[2]["meta", 4] == ("ok", 2) and state[2]["meta", 5] == ("error", 0)


def test_streams_start_with_nothing_to_store_and_restart(spark, sf001):
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    hits = common.table(spark, sf001, "page_hits").filter("hit_id < 600")
    for part in (hits.limit(0), hits.filter("hit_id < 300"), hits.filter("hit_id >= 300")):
        part.coalesce(1).write.mode("append").parquet(f"{land}/hits")
        jobs.sessions_stream(spark, f"{land}/hits/*.parquet", f"{out}/sessions", f"{out}/checkpoint")
    want = S.finalize_sessions(S.fold_sessions(traffic.H.tracked_hits(hits)))
    got = S.finalize_sessions(jobs.read_streamed_states(spark, f"{out}/sessions"))
    assert not diff(rows_of(got), rows_of(want))


def test_event_log_takes_any_event_time_and_an_empty_first_write(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/event_log"
    row = {f.name: None for f in schemas.TABLES["event_log"].fields if f.name in schemas.EVENT_LOG_COLUMNS}
    make = lambda *times: spark.createDataFrame(
        [tuple((row | {"id": i, "timestamp": t}).values()) for i, t in times],
        ", ".join(f"{n} {schemas.TABLES['event_log'][n].dataType.simpleString()}" for n in row))
    CP.append_event_log(spark, path, make((1, 5)).limit(0))
    CP.append_event_log(spark, path, make((1, 99999999999999999), (2, 1767225600), (3, -99999999999999999)))
    CP.append_event_log(spark, path, make((2, 1767225600), (4, 1767225601)))
    assert sorted(r["id"] for r in read_path(spark, path, "event_log").collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("body, good", [('{"event_name": "a"}', True), (' {"a": {"b": [1]}} \n', True), ('{"a": 1}{}', False), ('{"a": 1} x}', False),
                                        ('{"a": 1},{"b": 2}', False), ("[1]", False), ("", False), (None, False), ('{"a": 1', False), ('{"a": 1}] x', False), ('{"a": 1}]', False), ("{'a': 1}", False),
                                        ('{"a": 1},"end":1}', False), ('{"a": 1}],"b":[1', False), ('{"v": {"end": 1}}', True)])
def test_a_body_is_one_object_and_nothing_else(spark, body, good):
    requests = spark.createDataFrame([(1, body)], "request_id long, body string")
    requests = requests.withColumns({"forwarded_for": F.lit(""), "connecting_ip": F.lit("")})
    assert parse_tracker_requests(requests).first()["is_object"] is good


def test_windows_of_any_length():
    w = ReportWindow.between("2026-03-01", "2026-03-31")
    assert (w.start_date.isoformat(), w.end_date.isoformat()) == ("2026-03-01", "2026-03-31")
    assert w.end_ms - w.start_ms == (31 * 86_400 - 1) * 1000
    assert (lambda w: w.now - w.start_s)(ReportWindow.ending("2026-07-01", days=400)) == 400 * 86_400
    for bad in (lambda: ReportWindow(now=0, days=0), lambda: ReportWindow.between("2026-03-02", "2026-02-28")):
        with pytest.raises(ValueError):
            bad()


def test_segments_are_labelled_and_shared(spark):
    names = ["product_interest", "environment_type", "property_type", "loss_reason", "stage", "city", "uf"]
    rows = [("forro_modular", "comercial", "galpao", "desistiu", "perdido", "Natal", "RN"), ("forro_modular", None, "igloo", None, "novo", "Natal", "RN"),
            ("forro_modular", None, None, None, "novo", "Natal", "RN"), ("x", None, None, None, "novo", "Recife", None)]
    leads = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).withColumn("sale_value", F.lit(1.0))
    got = {(r["segment"], r["label"]): (r["n"], r["pct_of_max"]) for r in crm.segment_distribution(leads).collect()}
    assert got == {("product", "Forro Modular"): (3, 100), ("product", "x"): (1, 33), ("environment", "Comercial"): (1, 100),
                   ("property", "Galpão"): (1, 100), ("property", "igloo"): (1, 100), ("loss_reason", "Desistiu do projeto"): (1, 100),
                   ("city", "Natal/RN"): (3, 100), ("city", "Recife"): (1, 33)}


def test_reports_without_a_crm(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("ad_spend", "keyword_stats", "page_hits", "tracker_requests"):
        common.table(spark, odd_dir, name).limit(200).write.parquet(f"{root}/{name}.parquet")
    row = ads.overview_kpis_query(spark, root).first()
    assert (row["total"], row["sales"], row["won_revenue"]) == (0, 0, 0)
    assert ads.report_document(spark, root).first()["crm_bound"] is False
    cities = json.loads(ads.report_document(spark, odd_dir).first()["crm"])["top_cities"]
    assert cities and all(set(c) == {"k", "uf", "n"} for c in cities)
