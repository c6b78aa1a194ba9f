"""The streamed event log: merged parts, pages of the newest events, and receipts that find their days."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from tests.test_jobs import rows_of, split_table
from trailmark import schemas
from trailmark.compare import diff
from trailmark.config import ReportWindow
from trailmark.plans import common, conversions as CP, health
from trailmark.sources.parts import PartTable
from trailmark.sources.tables import folder_names, read_path
from trailmark.streaming import jobs


def test_parts_stay_few_and_hold_each_batch_once(spark):
    schema = T.StructType.fromDDL("id long, day date")
    table = PartTable(tempfile.mkdtemp(prefix="parts-") + "/t", schema, "day", merge_every=2)
    batch = lambda n: spark.createDataFrame([(n, datetime.date(2026, 1, 1 + n % 3)), (-n, datetime.date(2026, 1, 1))], schema).coalesce(1)
    for n in range(43):
        table.add(batch(n), n)
    assert [p.name for p in table.parts(spark)] == ["batches=0-19", "batches=20-39", "batches=40-41", "batch=42"]
    want = sorted([n for n in range(43)] + [-n for n in range(43)])
    assert sorted(r["id"] for r in table.read(spark).collect()) == want
    # Parts that this run wrote are deleted one merge after they were replaced.
    assert folder_names(spark, table.path) == ["batch=40", "batch=41", "batch=42", "batches=0-19", "batches=20-39", "batches=40-41"]
    table.add(batch(41), 41)  # A run that ended after its merge repeats the batch.
    later = PartTable(table.path, schema, "day", merge_every=2)
    assert sorted(r["id"] for r in later.read(spark).collect()) == want
    merged = [p for p in later.parts(spark) if p.merged]
    assert later.values(spark, merged) == {"2026-01-01", "2026-01-02", "2026-01-03"}
    third = later.read(spark, merged, {"2026-01-03"})
    assert sorted(r["id"] for r in third.collect()) == [n for n in range(42) if n % 3 == 2]
    os.remove(f"{table.path}/batches=40-41/_SUCCESS")  # As if the merge had been cut short.
    assert [p.name for p in later.parts(spark)][2:] == ["batch=40", "batch=41", "batch=42"]
    assert sorted(r["id"] for r in later.read(spark).collect()) == want


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def kept(spark, small):
    """An event log taken in over five batches, four of them merged, and receipts over three."""
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="events-")
    split_table(spark, small, "tracker_requests", "request_id", 5, land)
    split_table(spark, small, "delivery_receipts", "request_id", 3, land)
    jobs.sessions_stream(spark, f"{small}/page_hits*.parquet", f"{out}/sessions", f"{out}/_checkpoint/hits")
    jobs.conversions_stream(spark, f"{land}/tracker_requests-*.parquet/*.parquet", f"{out}/sessions", out, f"{out}/_checkpoint/requests",
                            max_files=1, merge_every=2)
    jobs.receipts_stream(spark, f"{land}/delivery_receipts-*.parquet/*.parquet", out, f"{out}/_checkpoint/receipts", max_files=1, merge_every=2)
    return out


def test_merged_log_equals_batch(spark, small, kept):
    assert [p.name for p in jobs.streamed_tables(kept)["event_log"].parts(spark)] == ["batches=0-1", "batches=2-3", "batch=4"]
    got = jobs.read_delivered_events(spark, kept).select("id", *CP.DELIVERY_COLUMNS)
    assert not diff(rows_of(got), rows_of(common.event_log_with_receipts(spark, small).select("id", *CP.DELIVERY_COLUMNS)))


def test_feeds_read_the_kept_log_from_its_newest_day(spark, small, kept, monkeypatch):
    # The log is complete: what the feeds take in first is tested with the command line.
    read, days = PartTable.read, []
    monkeypatch.setattr(PartTable, "read", lambda self, s, parts=None, values=None: days.append(len(values or ())) or read(self, s, parts, values))
    month = ReportWindow.between("2026-06-10", "2026-06-30")
    feeds = [lambda: health.event_feed_query(spark, small, limit=5), lambda: health.event_feed_query(spark, small, "Lead", 20, 30),
             lambda: health.event_feed_query(spark, small, "no such event"),
             lambda: health.lead_feed_query(spark, small, month, 500, True)]
    want = [rows_of(feed()) for feed in feeds]
    assert want[0] and want[1] and not want[2] and want[3] and not days
    monkeypatch.setattr(jobs, "stored_events", lambda *_: kept)
    for feed, rows in zip(feeds, want):
        assert rows_of(feed()) == rows
    log = jobs.streamed_tables(kept)["event_log"]
    assert days[0] == 2 < len(log.values(spark, log.parts(spark))) / 4


def events(spark, *rows):
    """Events of which only these columns matter here."""
    made = spark.createDataFrame(rows, "id long, timestamp long, is_bot int")
    return made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.EVENT_LOG.fields))


def test_receipts_find_their_days_and_tell_the_outcome(spark):
    """Expected outcomes are worked out by hand; answers are made up for the test."""
    path, day = tempfile.mkdtemp(prefix="log-") + "/event_log", 86_400
    CP.append_event_log(spark, path, events(spark, (1, 5 * day, 0), (2, 5 * day, 0), (3, 5 * day, 1), (300_000, 6 * day, 0)))
    CP.append_event_log(spark, path, events(spark, (300_001, 7 * day, 0), (4, 8 * day, 0)))
    ids = lambda *n: spark.createDataFrame([(i,) for i in n], "id long")
    dates = lambda *n: {datetime.date(1970, 1, 1 + i) for i in n}
    assert set(CP.days_of_events(spark, path, ids(1, 99_999))) == dates(5, 8)
    assert set(CP.days_of_events(spark, path, ids(300_002))) == dates(6, 7)
    assert CP.days_of_events(spark, path, ids(700_000)) == []
    receipts = spark.createDataFrame([
        (1, "meta", 500, "down", None), (1, "meta", 200, "taken", None), (1, "meta", 200, "taken", None), (1, "meta", 299, "later", None),
        (2, "ga4", None, None, "timeout"), (2, "ga4", 404, "b", None), (2, "ga4", 404, "a", None), (2, "meta", None, None, None),
        (3, "meta", 200, "a bot's", None), (9, "meta", 200, "no event", None), (4, "other", 200, "unknown", None),
        (300_001, "ga4", None, "ignored", "reset"),
    ], schemas.DELIVERY_RECEIPTS)
    pending = (1, 0, 0, "")
    want = {1: (1, 299, 1, "later", *pending), 2: (*pending, 1, 404, 0, "a"), 3: (0, 0, 0, "", 0, 0, 0, ""), 4: (*pending, *pending),
            300_001: (*pending, 1, 0, 0, "reset")}
    for _ in range(2):
        CP.apply_receipts_to_log(spark, path, receipts)
        stored = read_path(spark, path, "event_log")
        got = {r["id"]: tuple(r[c] for c in CP.DELIVERY_COLUMNS) for r in stored.collect()}
        assert got.pop(300_000)[0] is None  # A day without receipts isn't written anew.
        assert got == want
