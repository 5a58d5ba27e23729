"""Patient overview by plain counting, and what a weekly check may know. All data are made up."""

import datetime as dt
import random

from pulsegrid.plans.monitoring import approx_active_sensors
from pulsegrid.plans.overview import patient_overview
from pulsegrid.plans.retrain import Registry, checks, drift_retrain_loop
from pulsegrid.plans.training import empty_registry

UTC = dt.timezone.utc
START = dt.datetime(2027, 6, 1, tzinfo=UTC)


def test_overview_equals_plain_counting(spark):
    """Times are whole minutes, so attached time can be counted minute by minute."""
    rng = random.Random(8)
    at = lambda minute: START + dt.timedelta(minutes=minute)
    as_of, period, gap = 2000, 600, 7
    held = []
    for k in range(60):
        start = rng.randint(0, 2100)
        end = None if k % 9 == 0 else start + rng.choice([0, 5, 90, 700])
        held.append((k, f"s{rng.randint(0, 5)}", rng.randint(1, 12), start, end))
    held += [(100 + k, *row[1:]) for k, row in enumerate(held[:8])]
    flags = [[], [], ["hr_INV"], ["temp_NAN", "battery_INV"], ["TS_IMP"]]
    samples = [(k, f"s{rng.randint(0, 6)}", rng.randint(1000, 2100), float(rng.randint(50, 99)), rng.choice(flags)) for k in range(150)]
    got = patient_overview(
        spark.createDataFrame([(k, s, at(m), at(m), v, v / 2, v, v, f) for k, s, m, v, f in samples],
                              "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, hr double, temp double, SpO2 double, battery double, flags array<string>"),
        spark.createDataFrame([(k, s, p, at(a), None if b is None else at(b)) for k, s, p, a, b in held],
                              "assignment_id long, sensor_id string, patient_id long, start_ts timestamp, end_ts timestamp"),
        at(as_of), period=dt.timedelta(minutes=period), gap=dt.timedelta(minutes=gap),
    ).collect()
    wears = lambda row, minute: row[3] <= minute and (row[4] is None or minute < row[4])
    expected = {}
    for patient in range(1, 13):
        own = [row for row in held if row[2] == patient]
        attached = {m for m in range(as_of - period, as_of) if any(wears(row, m) for row in own)}
        if not attached:
            continue
        seen = [s for s in samples if as_of - period < s[2] <= as_of and any(row[1] == s[1] and wears(row, s[2]) for row in own)]
        up = {m for s in seen for m in range(s[2], s[2] + gap)}
        hr = [s[3] for s in seen if not {"hr_INV", "TS_IMP"} & set(s[4])]
        lost = sum(4 if "TS_IMP" in s[4] else len(s[4]) for s in seen)
        expected[patient] = (len(seen), max(hr, default=None), round(sum(hr) / len(hr), 9) if hr else None,
                             round(lost / len(seen) / 4, 9) if seen else None, round(1 - len(attached & up) / len(attached), 9))
    number = lambda x: None if x is None else round(x, 9)
    assert {r.patient_id: (r.n_samples, r.hr_max, number(r.hr_mean), number(r.lost_share), number(r.down_share)) for r in got} == expected
    assert len(got) == len(expected) > 8 and any(not e[0] for e in expected.values())


def test_a_check_knows_only_what_came_before(spark, tmp_path):
    """The heart rates rise in the third week; the labels of the first week come a day late."""
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(360):
        ingested = START + dt.timedelta(hours=1.4 * k)
        risen = 40 if k > 250 else 0
        rows += [(k, "s", ingested, ingested, name, value, 0) for name, value in (("hr", 60.0 + k * 7 % 20 + risen), ("temp", 37 + k % 10 / 10), ("SpO2", 90.0 + k % 9))]
        labels.append((k, "s", ingested, int(rng.random() < 0.4), ingested + dt.timedelta(days=1)))
    schema = "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, value double, flag_type_code long"
    readings = spark.createDataFrame(rows, schema)
    charted = spark.createDataFrame(labels, "label_id long, sensor_id string, ts_smp timestamp, sceptic_shock_label long, charted_at timestamp")
    times = checks(readings)
    assert times == [START + dt.timedelta(days=7 * k) for k in (1, 2, 3)]

    def play(known, name):
        registry = Registry(spark, str(tmp_path / name), empty_registry(spark))
        return [tuple(r) for r in drift_retrain_loop(known, charted, registry, str(tmp_path / f"{name}-work"), times[:2] if name == "early" else times).collect()]

    whole = play(readings, "whole")
    assert [row[3] for row in whole] == [None, False, True]
    # Trained on 70 % of the samples of the first week whose labels were known.
    assert whole[0][4] == int(0.7 * sum(row[4] < times[0] for row in labels)) and whole[0][11:] == (True, 1)
    assert whole[1][4:] == (None,) * 9 and whole[2][4] > 0
    assert play(readings.where(readings.ts_ing < times[1]), "early") == whole[:2]


def test_few_active_sensors_are_counted_exactly(spark):
    """2000 wards with 19 sensors each, every sensor sending twice."""
    sensors = spark.range(38_000).selectExpr("concat('bed-', id) as sensor_id", "concat('ward-', id % 2000) as ward")
    samples = sensors.crossJoin(spark.range(2)).selectExpr("sensor_id", "timestamp'2027-06-01 10:00:00' as ts_ing")
    got = approx_active_sensors(samples, sensors).groupBy("approx_sensors", "n_packets").count().collect()
    assert [tuple(r) for r in got] == [(19, 38, 2000)]
