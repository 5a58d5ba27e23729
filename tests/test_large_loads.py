"""What keeps the cost of large loads and streams in proportion to their rows."""

import datetime as dt
import re

import pytest

from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.jobs.hot import resume_validation
from pulsegrid.jobs.operations import ingested_on
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.storage import Warehouse
from pulsegrid.plans.training import feature_pivot, label_join, valid_readings
from pulsegrid.sources.packets import read_packets
from pulsegrid.sources.text_files import _numbered, _records, read_text_packets
from pulsegrid.streaming.ingest import write_batch
from pyspark.sql import functions as F

from helpers import NOW, packet, packets_df


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_micro_batch_is_checked_against_the_state_before_it(spark, tmp_path):
    rows = packets_df(spark, [packet(ts=f"2027-04-19T15:{m}:00Z") for m in (10, 20, 15, 30)] + ["no packet"])  # the last is malformed on purpose
    wh, state = fresh_warehouse(spark, "test-state"), str(tmp_path / "state")
    write_batch(wh, rows.where("seq <= 2"), 0, state)
    write_batch(wh, rows.where("seq > 2"), 1, state)
    write_batch(wh, rows.where("seq > 2"), 1, state)
    assert sorted((r.seq, list(r.flags)) for r in wh.samples().collect()) == [(1, []), (2, []), (3, ["TS_IMP"]), (4, [])]
    assert wh.read("quarantine").count() == 1
    assert wh.readings().count() == 16
    latest = spark.read.parquet(f"{state}/1").agg(F.max(F.date_format("last_ts_smp", "HH:mm"))).first()[0]
    assert latest == "15:30"


def test_a_repeated_load_compares_no_keys_of_derived_tables(spark, monkeypatch):
    rows = packets_df(spark, [packet(hr=999), packet()])
    wh = fresh_warehouse(spark, "test-repeated")
    ingest_load(rows, wh)
    monkeypatch.setattr(Warehouse, "append_new", lambda self, name, *_: name == "quarantine" or pytest.fail(name))
    ingest_load(rows, wh)
    assert wh.readings().count() == 8


def test_a_resumed_check_parses_packets_once(spark, tmp_path):
    packets_df(spark, [packet(ts=f"2027-04-19T15:{m}:00Z") for m in (10, 20, 15, 30)]).write.parquet(str(tmp_path / "packets.parquet"))
    checked = resume_validation(spark, str(tmp_path))
    assert not re.search("ArrowEvalPython", plan(checked))
    assert [(r.seq, r.ts_flag) for r in checked.orderBy("seq").collect()] == [(3, "TS_IMP"), (4, None)]


def test_records_are_numbered_without_being_moved(spark, tmp_path):
    (tmp_path / "log.txt").write_text("a\nb\nc\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = _numbered(_records(spark, str(tmp_path), None), [F.asc("ts_ing"), F.asc("_path"), F.asc("_block")], upwards=False)
        assert "SortMergeJoin" not in plan(numbered)
        assert {r.raw: r.seq for r in numbered.collect()} == {"a": 1, "b": 2, "c": 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_day_is_read_without_the_others(spark, tmp_path):
    packets_df(spark, [packet()] * 3, step_s=86400).write.parquet(str(tmp_path / "packets"))
    day = ingested_on(read_packets(spark, str(tmp_path / "packets")), dt.date(2027, 4, 20))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ts_ing", plan(day))
    assert [r.seq for r in day.collect()] == [2]


def test_readings_are_moved_once_to_become_labelled_features(spark):
    values = {"hr": 71.0, "temp": 36.9, "SpO2": 96.0, "battery": 80.0}
    readings = spark.createDataFrame(
        [(1, "bed-12", NOW, NOW, m, v, 0) for m, v in values.items()],
        "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, value double, flag_type_code long",
    )
    labels = spark.createDataFrame([("bed-12", NOW, 1)], "sensor_id string, ts_smp timestamp, sceptic_shock_label long")
    joined = label_join(feature_pivot(valid_readings(readings, None)), labels)
    assert plan(joined).count("Exchange hashpartitioning") == 2  # the readings and the labels
    assert [tuple(r)[3:] for r in joined.collect()] == [(71.0, 36.9, 96.0, 1)]


def test_numbered_records_are_kept_in_a_compressed_table(spark, tmp_path):
    (tmp_path / "log.txt").write_text("a\nb\n")
    records = read_text_packets(spark, str(tmp_path))
    assert records.inputFiles() and all(f.endswith("parquet") for f in records.inputFiles())
    assert {r.raw: r.seq for r in records.collect()} == {"a": 1, "b": 2}
