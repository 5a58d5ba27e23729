"""Whole loads of the given tables against the sequential model, and storage laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import model
from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans import episodes as E
from pulsegrid.sources.packets import read_packets

UTC = dt.timezone.utc


def _utc(t):
    return None if t is None else t.replace(tzinfo=UTC)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_root):
    path = os.path.join(data_root, request.param, "packets.parquet")
    packets = read_packets(spark, path)
    wh = fresh_warehouse(spark, "test-warehouse")
    ingest_load(packets, wh, rows_per_chunk=50)  # small chunks: exercises the hot-key split
    rows = [(r.seq, _utc(r.ts_ing), r.raw) for r in packets.collect()]
    samples, quarantine = model.ingest(rows)
    return wh, samples, quarantine, packets


def test_samples_equal_the_model(loaded):
    wh, samples, _, _ = loaded
    got = {r.seq: (r.sensor_id, _utc(r.ts_smp), list(r.flags), r.hr, r.temp, r.SpO2, r.battery)
           for r in wh.samples().collect()}
    want = {s["seq"]: (s["sensor_id"], s["ts_smp"], s["flags"], s["hr"], s["temp"], s["SpO2"], s["battery"])
            for s in samples}
    assert got == want


def test_quarantine_equals_the_model(loaded):
    wh, _, quarantine, _ = loaded
    assert {r.seq: r.reason for r in wh.read("quarantine").collect()} == quarantine


def test_fever_alert_equals_the_model(loaded):
    wh, samples, _, _ = loaded
    got = {(r.sensor_id, _utc(r.start_ts), _utc(r.end_ts), r.n_readings)
           for r in E.fever_alert(wh.readings(), rows_per_chunk=40).collect()}
    assert got == model.fever(samples)


def test_readings_are_four_per_sample_with_codes(loaded):
    wh, samples, _, _ = loaded
    readings = wh.readings()
    assert readings.count() == 4 * len(samples)
    want = {}
    for s in samples:
        for name in ("hr", "temp", "SpO2", "battery"):
            want[(s["seq"], name)] = model.code(s["flags"], name)
    got = {(r.seq, r.modality): r.flag_type_code for r in readings.select("seq", "modality", "flag_type_code").collect()}
    assert got == want
    placeholder = readings.where(F.col("flag_type_code").isin(3, 4)).select("smp_date").distinct().collect()
    assert all(r.smp_date == dt.date(1970, 1, 1) for r in placeholder)


def test_hot_vitals_keep_latest_delivery_per_millisecond(loaded):
    wh, samples, _, _ = loaded
    want = {}
    for s in samples:
        if "TS_INV" in s["flags"] or "TS_IMP" in s["flags"]:
            continue
        key = (s["sensor_id"], model.trunc_ms(s["ts_smp"]))
        if key not in want or s["seq"] > want[key]:
            want[key] = s["seq"]
    got = {(r.sensor_id, _utc(r.ts_smp)): r.seq for r in wh.hot_vitals().collect()}
    assert got == want


def test_replayed_load_changes_no_table(loaded):
    wh, _, _, packets = loaded
    before = {t: wh.read(t).count() for t in ("samples", "quarantine", "health_events", "readings", "hot_vitals")}
    ingest_load(packets.where(F.col("seq") % 3 == 0), wh)
    after = {t: wh.read(t).count() for t in before}
    assert after == before


def test_two_loads_equal_one(spark, data_root):
    packets = read_packets(spark, os.path.join(data_root, "sf0.001", "packets.parquet"))
    one = fresh_warehouse(spark, "test-one")
    ingest_load(packets, one)
    median = packets.select("seq").distinct().orderBy("seq").collect()
    cut = median[(len(median) + 1) // 2 - 1].seq
    two = fresh_warehouse(spark, "test-two")
    ingest_load(packets.where(F.col("seq") <= cut), two)
    ingest_load(packets.where(F.col("seq") > cut), two)
    a = {r.seq: list(r.flags) for r in one.samples().collect()}
    b = {r.seq: list(r.flags) for r in two.samples().collect()}
    assert set(a) == set(b)
    diffs = [s for s in a if a[s] != b[s]]
    # Only the stored seed's millisecond precision may let a row pass.
    assert all("TS_IMP" in a[s] and "TS_IMP" not in b[s] for s in diffs)
    assert {(r.sensor_id, r.ts_smp, r.seq) for r in one.hot_vitals().collect()} == \
        {(r.sensor_id, r.ts_smp, r.seq) for r in two.hot_vitals().collect()} or diffs


def test_health_events_mask_unflagged_values(loaded):
    wh, samples, _, _ = loaded
    want = {}
    for s in samples:
        if not s["flags"]:
            continue
        bad_time = "TS_INV" in s["flags"] or "TS_IMP" in s["flags"]
        vals = tuple(
            s[m] if bad_time or f"{m}_INV" in s["flags"] or f"{m}_NAN" in s["flags"] else None
            for m in ("hr", "temp", "SpO2", "battery")
        )
        want[s["seq"]] = vals
    got = {r.seq: (r.hr, r.temp, r.SpO2, r.battery) for r in wh.read("health_events").collect()}
    assert got == want


def test_masked_series_and_dashboard(loaded, spark, data_root):
    from pulsegrid.plans import monitoring as MO
    from pulsegrid.sources.tables import read_table

    wh, samples, _, _ = loaded
    masked = {r.seq: r for r in MO.masked_series(wh.samples()).collect()}
    for s in samples:
        r = masked[s["seq"]]
        ts_ok = "TS_INV" not in s["flags"] and "TS_IMP" not in s["flags"]
        for m in ("hr", "temp", "SpO2", "battery"):
            ok = f"{m}_INV" not in s["flags"] and f"{m}_NAN" not in s["flags"]
            assert getattr(r, f"{m}_shown") == (s[m] if ok and ts_ok else None)
    assignments = read_table(spark, os.path.join(data_root, "sf0.001"), "sensor_assignments")
    rows = assignments.collect()
    as_of = max(s["ts_ing"] for s in samples)
    patient = rows[0].patient_id
    got = {r.seq for r in MO.patient_dashboard(MO.masked_series(wh.samples()), assignments, patient, as_of,
                                               dt.timedelta(days=3)).collect()}
    want = set()
    for s in samples:
        t = s["ts_smp"]
        if not (as_of - dt.timedelta(days=3) < t <= as_of):
            continue
        for a in rows:
            start, end = _utc(a.start_ts), _utc(a.end_ts)
            if a.patient_id == patient and a.sensor_id == s["sensor_id"] and start <= t and (end is None or t < end):
                want.add(s["seq"])
    assert got == want


def test_recent_vitals_and_retention(loaded):
    from pulsegrid.plans import monitoring as MO

    wh, _, _, packets = loaded
    hot = {(r.sensor_id, _utc(r.ts_smp)): r for r in wh.hot_vitals().collect()}
    as_of = max(_utc(r.ts_ing) for r in packets.select("ts_ing").collect())
    period = dt.timedelta(days=2)
    got = [(r.sensor_id, _utc(r.ts_smp)) for r in MO.recent_vitals(wh.hot_vitals(), as_of, period).collect()]
    want = sorted((k for k in hot if as_of - period < k[1] <= as_of), key=lambda k: (k[0], -k[1].timestamp()))
    assert got == want
    for p in (dt.timedelta(hours=1), period, dt.timedelta(days=400)):
        pruned = MO.recent_vitals(wh.hot_vitals(sampled_since=as_of - p), as_of, p).select("sensor_id", "ts_smp", "ts_ing")
        whole = MO.recent_vitals(wh.hot_vitals(), as_of, p).select("sensor_id", "ts_smp", "ts_ing")
        assert pruned.collect() == whole.collect()
    kept = {(r.sensor_id, _utc(r.ts_smp)) for r in MO.hot_retention(wh.read("hot_vitals"), as_of).collect()}
    assert kept == {k for k, r in hot.items() if _utc(r.ts_ing) > as_of - dt.timedelta(days=7)}


def test_a_load_over_many_dates_writes_few_files_per_date(loaded):
    wh = loaded[0]
    root = wh.path("samples")
    if root.startswith("file:"):
        root = root[len("file:"):]
    per_date = [
        len([f for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet")])
        for d in os.listdir(root) if d.startswith("ing_date=")
    ]
    if len(per_date) > wh.DATES_PER_TASK:
        assert max(per_date) <= 2, per_date
