"""Archived logs, loads day by day, and deliveries that come again. All packets are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import packet, packets_df
from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.jobs.operations import load_archive, load_day
from pulsegrid.plans import validate as V
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.storage import delivery_counts
from pulsegrid.streaming.ingest import write_samples_batch

UTC = dt.timezone.utc
TABLES = ("samples", "quarantine", "health_events", "readings", "hot_vitals")


def contents(wh):
    return {t: sorted(map(str, wh.read(t).collect())) for t in TABLES if wh.exists(t)}


@pytest.mark.parametrize("block", [None, 300])
def test_archive_is_read_from_its_end_in_local_time(spark, tmp_path, block):
    """The clocks of New York skip 02:00-03:00 on 2027-03-14 and repeat 01:00-02:00 on 2027-11-07."""
    times = {"2027-01-05T08:00:00": (5, 13, 0), "2027-03-14T02:30:00": (14, 7, 30), "2027-03-15": (15, 4, 0),
             "2027-07-01 08:00": (1, 12, 0), "2027-07-01T12:30:00Z": (1, 12, 30), "2027-11-07T01:30:00": (7, 5, 30)}
    oldest_first = [packet(ts=ts, debug="x" * 200) for ts in times] + ["broken\nline", packet(ts="2027-11-07T01:29:59-04:00")]
    path = tmp_path / "log.txt"
    path.write_text("".join(p + "|\n" for p in reversed(oldest_first)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if block:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = load_archive(spark, str(path), dt.datetime(2028, 1, 1, tzinfo=UTC), source_zone="America/New_York", separator="|\n")
        rows = sorted(got.collect(), key=lambda r: -r.line_no)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in rows] == [8, 7, 6, 5, 4, 3, 1]
    assert [(r.ts_smp.day, r.ts_smp.hour, r.ts_smp.minute) for r in rows[:6]] == list(times.values())
    assert [list(r.flags) for r in rows] == [[]] * 6 + [["TS_IMP"]]


def test_days_are_loaded_and_expire(spark, tmp_path):
    """Sensor a is silent for weeks and comes back a microsecond too early; b sends an impossible and a broken packet."""
    day = lambda d, h=12: dt.datetime(2027, 5, d, h, tzinfo=UTC)
    rows = [
        (1, day(1), packet("a", "2027-05-01T11:00:00.000005Z")), (2, day(1), packet("b", "2027-05-01T11:00:00Z", hr=999)),
        (3, day(9), packet("b", "2027-05-09T11:00:00Z")), (4, day(9), "no packet"), (5, day(9), packet("b", "2027-05-09T10:00:00Z")),
        (6, day(28), packet("a", "2027-05-01T11:00:00.000004Z")), (7, day(28), packet("a", "2027-05-28T11:00:00Z")),
    ]
    feed = spark.createDataFrame(rows + rows[:1], "seq long, ts_ing timestamp, raw string")
    wh = fresh_warehouse(spark, "test-days")
    log = [load_day(feed, wh, dt.date(2027, 5, d)) for d in (1, 9, 28)]
    assert [entry[1:] for entry in log] == [(2, 2, 0, 0, 2, 1, 8), (3, 2, 1, 1, 1, 1, 16), (2, 2, 0, 1, 1, 1, 24)]
    stored = contents(wh)
    assert load_day(feed, wh, dt.date(2027, 5, 28)) == log[-1]
    assert contents(wh) == stored
    assert [r.seq for r in wh.samples().where("size(flags) > 0 and flags[0] = 'TS_IMP'").orderBy("seq").collect()] == [5, 6]
    plan = wh.partitions("samples", [dt.date(2027, 5, 28)]).inputFiles()
    assert plan and all("ing_date=2027-05-28" in file for file in plan)


def test_a_delivery_is_checked_against_all_earlier_ones(spark):
    """Sample times rise but for the fourth, which lies before the second; the loads alternate."""
    rows = packets_df(spark, [packet(ts=f"2027-04-19T15:{m}:00Z") for m in (10, 20, 15, 18)])
    wh = fresh_warehouse(spark, "test-interleaved")
    ingest_load(rows.where("seq in (1, 2)"), wh)
    ingest_load(rows.where("seq in (4)"), wh)
    ingest_load(rows.where("seq in (3)"), wh)
    assert sorted((r.seq, list(r.flags)) for r in wh.samples().collect()) == [(1, []), (2, []), (3, ["TS_IMP"]), (4, ["TS_IMP"])]


def test_a_backfilled_day_counts_for_later_ones(spark):
    """The middle day is loaded last; then a packet of the third day lies before its newest time."""
    start = dt.datetime(2027, 4, 1, 12, tzinfo=UTC)
    times = ["2027-04-01T10:00:00Z", "2027-04-02T11:00:00Z", "2027-04-01T11:00:00Z", "2027-04-02T10:59:59Z"]
    rows = packets_df(spark, [packet(ts=t) for t in times], start=start, step_s=86400)
    wh = fresh_warehouse(spark, "test-backfill")
    for seq in (1, 3, 2, 4):
        ingest_load(rows.where(F.col("seq") == seq), wh)
    assert {r.seq: list(r.flags) for r in wh.samples().collect()}[4] == ["TS_IMP"]


def test_micro_batch_that_comes_again_later_changes_nothing(spark):
    """By then the first batch's times lie before the newest accepted one, so its rows are flagged anew."""
    rows = packets_df(spark, [packet(ts=f"2027-04-19T15:{m}:00Z", hr=h) for m, h in ((10, 70), (20, 999), (30, 71), (40, 72))])
    checked = V.check_order(V.read_fields(V.parse_packets(rows)))
    wh = fresh_warehouse(spark, "test-again")
    write_samples_batch(wh, checked.where("seq <= 2"))
    write_samples_batch(wh, checked.where("seq > 2"))
    stored = contents(wh)
    assert wh.readings().count() == 16
    write_samples_batch(wh, checked.where("seq <= 2").withColumn("ts_flag", F.lit("TS_IMP")))
    assert contents(wh) == stored


def test_counts_of_stored_deliveries(spark):
    wh = fresh_warehouse(spark, "test-counts")
    ingest_load(packets_df(spark, [packet(hr=999), "no packet", packet(ts="2027-04-19T15:41:08Z")]), wh)
    got = [tuple(r) for r in delivery_counts(wh).orderBy("seq").collect()]
    assert got == [(1, 1, 1, 4, 0, [1, 0, 0, 0]), (2, 0, 0, 0, 1, None), (3, 1, 0, 4, 0, [0, 0, 0, 0])]


def test_a_load_fills_created_tables(spark):
    wh = fresh_warehouse(spark, "test-created")
    wh.create_tables()
    assert {r.table_name: r.n_rows for r in wh.catalog().collect()}["readings"] == 0
    ingest_load(packets_df(spark, [packet(), packet(hr=999), "no packet"]), wh)
    assert {r.table_name: r.n_rows for r in wh.catalog().collect()} == {
        "samples": 2, "quarantine": 1, "health_events": 1, "hot_vitals": 2, "last_accepted": 1, "readings": 8}
