"""Reports run from the command line, with their periods and options."""

import glob
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trailmark.__main__ import main, report_window
from trailmark.compare import diff
from trailmark.config import ReportWindow
from trailmark.plans import common, crm, health, traffic
from trailmark.plans.ads import with_previous
from trailmark.sources.tables import folder_names, numbered_parts
from trailmark.streaming.jobs import EVENTS_FOLDER


def run(name, data, *options):
    """The rows that a report writes."""
    out = tempfile.mkdtemp(prefix="report-")
    assert main(["run", name, "--data", data, "--out", out, "--format", "json", *options]) == 0
    return [json.loads(line) for path in glob.glob(f"{out}/part-*") for line in open(path)]


def test_periods():
    assert report_window("2026-05-01", "2026-05-31", None) == ReportWindow.between("2026-05-01", "2026-05-31")
    assert report_window(None, "2026-05-31", 7) == ReportWindow.between("2026-05-25", "2026-05-31")
    assert report_window("2026-05-01", None, None).now >= time.time()
    now = report_window(None, None, None)
    assert (now.days, now.start) == (30, None) and abs(now.now - time.time()) < 5
    with pytest.raises(ValueError):
        report_window("2026-05-01", None, 7)


def test_a_report_covers_the_days_asked_for(spark, sf001):
    bought = [r["created_at"] for r in run("purchase_feed", sf001, "--limit", "200")]
    month = [t for t in bought if 1777593600 <= t < 1780272000]  # May 2026
    days = run("revenue_daily", sf001, "--from", "2026-05-01", "--to", "2026-05-31")
    assert len(bought) < 200 and sum(d["sales"] for d in days) == len(month) > 0
    assert run("revenue_daily", sf001, "--from", "2020-01-01", "--to", "2020-01-31") == []


def test_options_reach_their_reports(spark, sf001):
    page = run("event_feed", sf001, "--limit", "3", "--offset", "2", "--event", "Lead")
    want = common.light_event_log(spark, sf001).filter("event_name = 'Lead'").orderBy(F.desc("timestamp"), F.desc("id")).limit(5).collect()
    assert [r["rowid"] for r in page] == [r["id"] for r in want[2:]]
    for wrong in (("event_feed", "--days", "3"), ("revenue_totals", "--limit", "3"), ("revenue_totals", "--days", "0")):
        with pytest.raises(SystemExit):
            main(["run", wrong[0], "--data", sf001, *wrong[1:]])


def test_feeds_keep_the_event_log_between_runs(spark):
    """The second feed finds nothing new to take in."""
    data, kept = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="events-")
    try:
        page = run("event_feed", data, "--limit", "5", "--events", kept)
        leads = run("lead_feed", data, "--from", "2026-06-01", "--to", "2026-06-30", "--events", kept)
    finally:
        spark.conf.unset(EVENTS_FOLDER)
    assert page == run("event_feed", data, "--limit", "5")
    assert leads and leads == run("lead_feed", data, "--from", "2026-06-01", "--to", "2026-06-30")
    assert folder_names(spark, f"{kept}/event_log") == folder_names(spark, f"{kept}/receipts") == ["batch=0"]


def test_reports_read_only_new_hits_where_sessions_are_kept(spark, sf001):
    """Hits arrive in two files, the earlier ones last; the third report finds nothing new."""
    data, kept = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="sessions-")
    for name in ("tracker_requests", "crm_leads"):
        common.table(spark, sf001, name).write.parquet(f"{data}/{name}.parquet")
    hits = common.table(spark, sf001, "page_hits")
    middle = hits.agg(F.percentile_approx("ts_ms", 0.5)).first()[0]
    reports = (traffic.session_channel_query, health.leads_by_source_query, crm.lead_attribution_query, traffic.web_traffic_counts_query)
    for part in (hits.filter(F.col("ts_ms") >= middle), hits.filter(F.col("ts_ms") < middle)):
        part.coalesce(1).write.mode("append").parquet(f"{data}/page_hits.parquet")
        want = [[tuple(r) for r in report(spark, data).collect()] for report in reports]
        spark.conf.set(common.SESSIONS_FOLDER, kept)
        try:
            got = [[tuple(r) for r in report(spark, data).collect()] for report in reports]
        finally:
            spark.conf.unset(common.SESSIONS_FOLDER)
        assert not any(diff(a, b) for a, b in zip(got, want))
    assert numbered_parts(spark, f"{kept}/sessions", "batch") == [0, 1]


def test_previous_range_is_as_long_and_ends_the_day_before():
    dates = lambda window: [(w.start_date.isoformat(), w.end_date.isoformat()) for w in with_previous(window)]
    assert dates(ReportWindow.between("2026-05-01", "2026-05-31")) == [("2026-05-01", "2026-05-31"), ("2026-03-31", "2026-04-30")]
    assert dates(ReportWindow.between("2026-03-01", "2026-03-01")) == [("2026-03-01", "2026-03-01"), ("2026-02-28", "2026-02-28")]
    # Days back from now are whole days, today included.
    assert dates(ReportWindow.ending("2026-07-01", 30)) == [("2026-06-02", "2026-07-01"), ("2026-05-03", "2026-06-01")]
