"""Analyses of the written warehouse against reference SQL run by DuckDB on the same files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.plans import episodes as E
from pulsegrid.plans import monitoring as MO
from pulsegrid.plans import outcomes, revision
from pulsegrid.plans import training as TR
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.sources.packets import read_packets
from pulsegrid.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    wh = fresh_warehouse(spark, "test-sql")
    ingest_load(read_packets(spark, os.path.join(folder, "packets.parquet")), wh, rows_per_chunk=64)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{wh.path('readings')}/**/*.parquet', hive_partitioning = true)")
    con.execute(f"CREATE VIEW samples AS SELECT * FROM read_parquet('{wh.path('samples')}/**/*.parquet', hive_partitioning = true)")
    for t in ("sensor_assignments", "sensors", "outcome_labels", "model_registry"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return spark, folder, wh, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(df, con, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want


def test_fever_alert(setup):
    spark, folder, wh, con = setup
    _same(E.fever_alert(wh.readings(), rows_per_chunk=32), con, E.FEVER_ALERT_SQL)


def test_stuck_sensors(setup):
    spark, folder, wh, con = setup
    _same(E.stuck_sensors(wh.readings(), rows_per_chunk=32), con, E.STUCK_SENSORS_SQL)


def test_vitals_summary(setup):
    spark, folder, wh, con = setup
    _same(MO.vitals_summary(wh.readings()), con, MO.VITALS_SUMMARY_SQL)


def test_rolling_vitals(setup):
    spark, folder, wh, con = setup
    _same(MO.rolling_vitals(wh.readings()), con, MO.ROLLING_VITALS_SQL)


def test_data_completeness(setup):
    spark, folder, wh, con = setup
    _same(MO.data_completeness(wh.readings()), con, MO.DATA_COMPLETENESS_SQL)


def test_sensor_downtime(setup):
    spark, folder, wh, con = setup
    _same(MO.sensor_downtime(wh.samples(), rows_per_chunk=32), con, MO.SENSOR_DOWNTIME_SQL)


@pytest.mark.parametrize("per_chunk", [2_000_000, 2])
def test_duplicate_readings(setup, per_chunk):
    spark, folder, wh, con = setup
    _same(MO.duplicate_readings(wh.readings(), rows_per_chunk=per_chunk), con, MO.DUPLICATE_READINGS_SQL)


def test_patient_readings(setup):
    spark, folder, wh, con = setup
    _same(MO.patient_readings(wh.readings(), read_table(spark, folder, "sensor_assignments")),
          con, MO.PATIENT_READINGS_SQL)


def test_ward_data_quality(setup):
    spark, folder, wh, con = setup
    _same(MO.ward_data_quality(wh.readings(), read_table(spark, folder, "sensors")), con, MO.WARD_DATA_QUALITY_SQL)


def test_complete_cases(setup):
    spark, folder, wh, con = setup
    prev = TR.deployed(read_table(spark, folder, "model_registry"))
    cases = TR.complete_cases(TR.label_join(
        TR.feature_pivot(TR.valid_readings(wh.readings(), prev)), read_table(spark, folder, "outcome_labels")))
    _same(cases, con, TR.COMPLETE_CASES_SQL)


def test_ward_downtime(setup):
    spark, folder, wh, con = setup
    _same(MO.ward_downtime(wh.samples(), read_table(spark, folder, "sensors"), rows_per_chunk=32),
          con, MO.WARD_DOWNTIME_SQL)


def test_sensor_registry_check(setup):
    spark, folder, wh, con = setup
    got = {r.sensor_id: r for r in MO.sensor_registry_check(wh.samples(), read_table(spark, folder, "sensors")).collect()}
    sent = {r[0]: r[1] for r in con.execute("SELECT sensor_id, count(*) FROM samples GROUP BY 1").fetchall()}
    reg = {r[0]: (r[1], r[2]) for r in con.execute("SELECT sensor_id, activated_at, retired_at FROM sensors").fetchall()}
    assert set(got) == set(sent) | set(reg)
    for sid, r in got.items():
        assert r.n_packets == sent.get(sid, 0)
        assert r.registered == (sid in reg)
        if sid not in reg:
            assert r.status == "unregistered"
        elif sid not in sent:
            assert r.status == "never_sent"
    after = con.execute(
        "SELECT s.sensor_id, count(*) FROM samples s JOIN sensors r USING (sensor_id) "
        "WHERE r.retired_at IS NOT NULL AND s.ts_ing > r.retired_at GROUP BY 1").fetchall()
    for sid, n in after:
        assert got[sid].n_after_retirement == n and got[sid].status == "sent_after_retirement"


def test_arrival_lateness_counts(setup):
    spark, folder, wh, con = setup
    got = {(r.sensor_id, r.ing_date): r for r in MO.arrival_lateness(wh.samples()).collect()}
    want = con.execute(
        "SELECT sensor_id, CAST(ts_ing AS DATE), count(*), "
        "count_if(list_contains(flags, 'TS_IMP') AND ts_ing >= ts_smp), count_if(ts_ing < ts_smp), "
        "max((epoch_us(ts_ing) - epoch_us(ts_smp)) / 1e6) "
        "FROM samples WHERE NOT list_contains(flags, 'TS_INV') GROUP BY 1, 2").fetchall()
    assert len(got) == len(want)
    for sid, day, n, ooo, ahead, mx in want:
        r = got[(sid, day)]
        assert (r.n_samples, r.n_out_of_order, r.n_clock_ahead) == (n, ooo, ahead)
        assert r.max_lateness_s == pytest.approx(mx)


def test_fever_outcomes(setup):
    spark, folder, wh, con = setup
    con.execute(f"CREATE OR REPLACE TEMP VIEW alerts AS SELECT * FROM ({E.FEVER_ALERT_SQL.strip().rstrip(';')})")
    labels = read_table(spark, folder, "outcome_labels")
    got = outcomes.fever_outcomes(E.fever_alert(wh.readings()), labels, rows_per_chunk=16)
    _same(got, con, outcomes.FEVER_OUTCOMES_SQL)
    assert got.agg({"n_labels": "sum"}).first()[0] == labels.where("sceptic_shock_label is not null").count()


def test_range_revision(setup):
    spark, folder, wh, con = setup
    readings, sensors = wh.readings(), read_table(spark, folder, "sensors")
    _same(revision.changed_codes(readings, sensors), con, revision.RANGE_REVISION_SQL)
    revised = revision.revised_readings(readings, sensors)
    assert revision.changed_codes(revised, sensors).isEmpty()
    restored = revision.revised_readings(revised, sensors, {})
    assert restored.exceptAll(readings).isEmpty() and readings.exceptAll(restored).isEmpty()


def test_special_ranges_count_only_in_their_ward(spark):
    """Made-up readings: a cold patient, one without a ward, a missing value and a bad clock."""
    readings = spark.sql("""
        SELECT * FROM VALUES (1L, 'a', 'temp', 20D, 1L), (2L, 'b', 'temp', 20D, 1L), (3L, 'c', 'temp', 20D, 1L),
            (4L, 'a', 'temp', NULL, 2L), (5L, 'a', 'temp', 20D, 4L), (6L, 'a', 'temp', 14.9D, 1L), (7L, 'a', 'temp', 15D, 1L)
        AS t(seq, sensor_id, modality, value, flag_type_code)""").selectExpr("*", "timestamp'2027-04-19' AS ts_smp")
    sensors = spark.sql("SELECT * FROM VALUES ('a', 'cool'), ('b', NULL) AS t(sensor_id, ward)")
    changed = revision.changed_codes(readings, sensors, {("cool", "temp"): (15.0, 45.0)})
    assert sorted((r.seq, r.ward, r.old_code, r.new_code) for r in changed.collect()) == [(1, "cool", 1, 0), (7, "cool", 1, 0)]
