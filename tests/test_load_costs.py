"""Loads and checks do each costly step once, and tables come in the files that readers want."""

import re

from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.jobs.ingest import impossible_timestamps
from pulsegrid.plans.ingest import ingest_load
from pyspark.sql import functions as F

from helpers import packet, packets_df


def test_each_file_of_readings_holds_one_modality(spark):
    wh = fresh_warehouse(spark, "test-modalities")
    ingest_load(packets_df(spark, [packet(sensor=f"bed-{i}", ts="2027-04-19T15:41:07Z") for i in range(20)]), wh)
    files = wh.read("readings").groupBy(F.input_file_name()).agg(F.count_distinct("modality").alias("n"))
    assert [r.n for r in files.collect()] == [1] * files.count()
    assert wh.readings().count() == 80


def test_a_delivery_repeated_in_a_later_load_is_stored_once_in_every_table(spark):
    packets = packets_df(spark, [packet(hr=h) for h in (60, 999, 61, 998, 62)] + ["no packet"])  # the last is malformed on purpose
    wh = fresh_warehouse(spark, "test-overlap")
    for load in ("seq <= 3", "seq >= 2", "seq <= 6"):
        ingest_load(packets.where(load), wh)
    counts = {name: wh.read(name).count() for name in ("samples", "readings", "health_events", "hot_vitals", "quarantine")}
    assert counts == {"samples": 5, "readings": 20, "health_events": 2, "hot_vitals": 5, "quarantine": 1}


def test_the_order_check_does_not_parse_packets_again(spark, tmp_path):
    packets_df(spark, [packet(), packet(ts="2027-04-19T15:41:06Z")]).write.parquet(str(tmp_path / "packets.parquet"))
    checked = impossible_timestamps(spark, str(tmp_path))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert not re.search("ArrowEvalPython", plan)
    assert [r.ts_flag for r in checked.orderBy("seq").collect()] == [None, "TS_IMP"]


def test_sample_times_at_the_edge_of_the_calendar(spark):
    from pulsegrid.functions.timestamps import iso_instant

    texts = ["0001-01-01T00:30:00+01:00", "0000-12-31T23:30:00-01:00", "9999-12-31T23:30-01:00", "9999-12-31T23:30", "2027-04-19 15:41Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = rows.select("i", F.date_format(iso_instant(F.col("t")), "yyyy-MM-dd HH:mm").alias("at")).orderBy("i")
    assert [r["at"] for r in read.collect()] == [None, "0001-01-01 00:30", None, "9999-12-31 23:30", "2027-04-19 15:41"]
