import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.plans import episodes as E
from helpers import UTC

BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def readings(spark, temps, codes=None, sensor="s"):
    codes = codes or [0] * len(temps)
    rows = [
        (i + 1, sensor, BASE + dt.timedelta(minutes=i), BASE + dt.timedelta(minutes=i, seconds=1),
         "temp", None if t is None else float(t), c, (BASE + dt.timedelta(minutes=i)).date())
        for i, (t, c) in enumerate(zip(temps, codes))
    ]
    return spark.createDataFrame(
        rows, "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, "
              "value double, flag_type_code long, smp_date date")


def test_three_high_rows_make_one_episode(spark):
    out = E.fever_alert(readings(spark, [41, 41, 41])).collect()
    assert [(r.n_readings, r.start_ts, r.end_ts) for r in out] == [
        (3, BASE.replace(tzinfo=None), (BASE + dt.timedelta(minutes=2)).replace(tzinfo=None))]


def test_exact_threshold_and_invalid_rows_break_runs(spark):
    assert E.fever_alert(readings(spark, [41, 40, 41, 41])).count() == 0
    assert E.fever_alert(readings(spark, [41, 41, 50, 41], codes=[0, 0, 1, 0])).count() == 0
    assert E.fever_alert(readings(spark, [41, None, 41, 41])).count() == 0


def test_episode_ids_and_blocks(spark):
    df = readings(spark, [41, 41, 36, 41, 41, 41, 36, 42])
    ids = {r.seq: r.block_id for r in E.episode_ids(df).collect()}
    assert ids == {1: 0, 2: 0, 4: 1, 5: 1, 6: 1, 8: 2}
    blocks = sorted((r.block_id, r.block_size) for r in E.fever_episodes(df).collect())
    assert blocks == [(0, 2), (1, 3), (2, 1)]


def test_series_starting_low_numbers_first_run_one(spark):
    df = readings(spark, [36, 41, 41])
    assert {r.block_id for r in E.episode_ids(df).collect()} == {1}


def _runs(temps, codes, threshold, min_length):
    out, run = [], []
    for i, (t, c) in enumerate(zip(temps + [None], codes + [9])):
        if c == 0 and t is not None and t > threshold:
            run.append(i)
        else:
            if len(run) >= min_length:
                out.append((run[0], len(run)))
            run = []
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(series=st.lists(st.tuples(st.sampled_from([36.0, 40.0, 40.5, 41.0, None]), st.sampled_from([0, 0, 0, 1, 4])),
                       min_size=1, max_size=40),
       per_chunk=st.integers(1, 6))
def test_fever_alert_matches_a_sequential_scan(spark, series, per_chunk):
    temps = [t for t, _ in series]
    codes = [c for _, c in series]
    out = E.fever_alert(readings(spark, temps, codes), rows_per_chunk=per_chunk).collect()
    got = sorted((int((r.start_ts - BASE.replace(tzinfo=None)).total_seconds() // 60), r.n_readings) for r in out)
    assert got == _runs(temps, codes, 40.0, 3)


def test_stuck_sensor_runs(spark):
    rows = readings(spark, [37.0] * 12 + [37.1] + [37.0] * 3)
    out = [(r.value, r.n_readings) for r in E.stuck_sensors(rows).collect()]
    assert out == [(37.0, 12)]
