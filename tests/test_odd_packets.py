"""Packets and values that must not stop a load or be lost. All of them are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import packet, packets_df
from pulsegrid.functions.timestamps import iso_instant
from pulsegrid.jobs.common import ingested
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.monitoring import duplicate_readings, rolling_vitals, vitals_summary
from pulsegrid.plans.retrain import DATASET_SCHEMA, export_training_set
from pulsegrid.plans.storage import Warehouse
from pulsegrid.sources.text_files import read_text_packets
from pulsegrid.streaming.ingest import packet_stream, start_ingest


def test_no_packet_stops_a_load(spark, tmp_path):
    raws = ['{"sensor_id": ' + "[" * 100_000, '{"sensor_id": "\\ud800", "heart_rate": 70}', packet(ts="0000-01-01"),
            packet(ts="0001-01-01T00:00:00+05:00"), packet(ts="9999-12-31T23:00:00-05:00"), packet(sensor="good")]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest_load(packets_df(spark, raws), wh)
    ids = {r.sensor_id for r in wh.samples().collect()}
    assert "good" in ids and "�" in ids
    assert wh.read("quarantine").count() == 1


def test_half_written_readings_are_completed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load = packets_df(spark, [packet(sensor="a"), packet(sensor="b")])
    ingest_load(load, wh)
    whole = sorted(map(tuple, wh.readings().collect()), key=str)
    partial = Warehouse(spark, str(tmp_path / "partial"))
    rows = wh.read("readings")
    partial.append_new("readings", rows.where("modality = 'hr'"))
    assert partial.readings().count() == 2
    partial.append_new("readings", rows)
    assert len(whole) == 8
    assert partial.readings().count() == 8


def test_timestamp_with_a_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2026-05-01\n",), ("2026-05-01T10:00\n",), ("2026-05-01",)], "t string")
    assert [r[0] is None for r in rows.select(iso_instant(F.col("t"))).collect()] == [True, True, False]


def test_exported_training_rows_come_back(spark, tmp_path):
    t = dt.datetime(2026, 5, 1, 10, 0, 0, 123456)
    ids = ["", "two\nlines", 'quo"te', "back\\", "\\N", " space ", "a,b", "cr\rlf\r\n"]
    rows = [(i, t, t, 71.5, None, 96.0, 1, "train") for i in ids]
    back = export_training_set(spark.createDataFrame(rows, DATASET_SCHEMA), str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_summary_by_the_hour(spark):
    rows = [(k, "a", dt.datetime(2026, 5, 1, 10 + k // 2, 5), dt.datetime(2026, 5, 2), "temp", 36.0 + k, 0) for k in range(4)]
    schema = "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, value double, flag_type_code long"
    readings = spark.createDataFrame(rows, schema)
    got = {r.smp_date: r.n_readings for r in vitals_summary(readings, dt.timedelta(hours=1)).collect()}
    assert len(got) == 2 and set(got.values()) == {2}
    assert dict(duplicate_readings(readings).dtypes)["dup_rank"] == "int"


def test_text_packets_with_line_breaks_keep_their_order(spark, tmp_path):
    files = [["first", "two\nlines", ""], ["cr\rlf\r\n", "last"]]
    for k, records in enumerate(files):
        path = tmp_path / f"{9 - k}.txt"
        path.write_bytes("".join(r + "|\n" for r in records).encode())
        os.utime(path, (1_800_000_000 + k, 1_800_000_000 + k))

    def read(**options):
        rows = read_text_packets(spark, str(tmp_path), separator="|\n", **options).collect()
        return [r.raw for r in sorted(rows, key=lambda r: r.seq)], sorted(r.seq for r in rows)

    assert read() == (files[0] + files[1], [1, 2, 3, 4, 5])
    assert read(newest_first=True)[0] == files[0][::-1] + files[1][::-1]


def test_stream_keeps_a_delivery_that_arrives_late(spark, tmp_path):
    rows = packets_df(spark, [packet(ts=f"2027-04-19T15:{m}:00Z") for m in (10, 20, 30, 40)]).collect()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # The second delivery reaches the stream after the third; the third comes twice.
    for k, batch in enumerate([[rows[0], rows[2]], [rows[1], rows[2]], [rows[3]]]):
        spark.createDataFrame(batch, "seq long, ts_ing timestamp, raw string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        for q in start_ingest(packet_stream(spark, str(tmp_path / "in")), wh, str(tmp_path / "state"), available_now=True):
            q.awaitTermination()
    got = sorted((r.seq, list(r.flags)) for r in wh.samples().collect())
    assert got == [(1, []), (2, ["TS_IMP"]), (3, []), (4, [])]


def test_rolling_window_has_both_ends_and_ties(spark):
    start = dt.datetime(2027, 4, 19, 9, 30)
    minutes = [0, 0, 29, 30, 60, 61, 90, 151, 300]
    rows = [(k, "a", start + dt.timedelta(minutes=m), start, "temp", 36.0 + (7 * k) % 5, 0) for k, m in enumerate(minutes)]
    schema = "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, value double, flag_type_code long"
    got = {r.seq: (r.roll_n, round(r.roll_mean, 9), r.roll_max) for r in rolling_vitals(spark.createDataFrame(rows, schema)).collect()}
    for k, m in enumerate(minutes):
        inside = [rows[j][5] for j, other in enumerate(minutes) if m - 60 <= other <= m]
        assert got[k] == (len(inside), round(sum(inside) / len(inside), 9), max(inside))


def test_new_packets_are_seen_by_the_next_job(spark, tmp_path):
    path = str(tmp_path / "packets.parquet")
    packets_df(spark, [packet()]).write.parquet(path)
    assert ingested(spark, str(tmp_path)).samples().count() == 1
    packets_df(spark, [packet(), packet(sensor="new")]).where("seq = 2").write.mode("append").parquet(path)
    assert ingested(spark, str(tmp_path)).samples().count() == 2
    assert ingested(spark, str(tmp_path)) is ingested(spark, str(tmp_path))
