import datetime as dt

from pulsegrid.operators.scan import hot_keys
from pulsegrid.plans import validate as V
from pulsegrid.spec import MODALITIES
from helpers import NOW, UTC, packet, packets_df


def samples(spark, raws, **kw):
    return {r.seq: r for r in V.validated_samples(V.parse_packets(packets_df(spark, raws, **kw))).collect()}


def value_flags(row):
    return [f for f in row.flags if not f.startswith("TS")]


def test_plain_packet_keeps_its_values(spark):
    r = samples(spark, [packet()])[1]
    assert (r.hr, r.temp, r.SpO2, r.battery, list(r.flags)) == (67.0, 37.2, 95.0, 88.0, [])


def test_sample_time_may_equal_but_not_pass_the_arrival(spark):
    after = NOW + dt.timedelta(microseconds=1)
    raws = [packet(sensor="on time", ts=NOW.isoformat()), packet(sensor="ahead", ts=after.isoformat())]
    got = samples(spark, raws, step_s=0)
    assert [list(got[k].flags) for k in (1, 2)] == [[], ["TS_IMP"]]


def test_order_check_ignores_clocks_that_run_ahead(spark):
    # Minutes before NOW at which each sample was taken; -90 is a clock ahead of its arrival.
    minutes = [55, 40, 48, -90, 41, 40, 12]
    expected = [[], [], ["TS_IMP"], ["TS_IMP"], ["TS_IMP"], [], []]
    got = samples(spark, [packet(ts=(NOW - dt.timedelta(minutes=m)).isoformat()) for m in minutes], step_s=1)
    assert [list(got[k + 1].flags) for k in range(len(minutes))] == expected


def test_sensors_compare_exactly(spark):
    # Three ids that differ in case or a blank only, each with an older sample than the one before.
    ids = ["Ward7-A", "ward7-a", "ward7-a "]
    raws = [packet(sensor=s, ts=(NOW - dt.timedelta(hours=k + 1)).isoformat()) for k, s in enumerate(ids)]
    assert all(list(r.flags) == [] for r in samples(spark, raws).values())


def test_ranges_include_their_bounds(spark):
    fields = {"hr": "hr", "temp": "temp", "SpO2": "spo2", "battery": "battery"}
    raws, expected = [], []
    for m in MODALITIES:
        for value, flags in ((m.low, []), (m.high, []), (m.low - 0.25, [f"{m.name}_INV"]), (m.high + 0.25, [f"{m.name}_INV"])):
            raws.append(packet(**{fields[m.name]: value}))
            expected.append((value, m.name, flags))
    got = samples(spark, raws)
    assert [(got[k + 1][name], name, value_flags(got[k + 1])) for k, (_, name, _) in enumerate(expected)] == expected


def test_forms_of_a_measurement(spark):
    # JSON text of a battery level, the value it stands for, and its flag.
    forms = [('"62"', 62.0, None), ('"\\t4.5e1 "', 45.0, None), ("true", 1.0, None), ("false", 0.0, None),
             ("Infinity", float("inf"), "INV"), ("-Infinity", float("-inf"), "INV"), ('"-3"', -3.0, "INV"),
             ("NaN", None, "NAN"), ('"nan"', None, "NAN"), ("null", None, "NAN"), ('"low"', None, "NAN"), ('""', None, "NAN")]
    got = samples(spark, [packet(battery=0).replace('"battery_level": 0', f'"battery_level": {text}') for text, _, _ in forms])
    for k, (text, value, flag) in enumerate(forms):
        row = got[k + 1]
        assert (row.battery, value_flags(row)) == (value, [f"battery_{flag}"] if flag else []), text
    assert value_flags(samples(spark, [packet(hr=..., spo2=...)])[1]) == ["hr_NAN", "SpO2_NAN"]


def test_timestamp_forms(spark):
    epoch = dt.datetime(1970, 1, 1)
    cases = {
        "2025-06-01T12:00:00": dt.datetime(2025, 6, 1, 12),
        "2025-06-01 12:00": dt.datetime(2025, 6, 1, 12),
        "2025-06-01T12:00:00.5Z": dt.datetime(2025, 6, 1, 12, 0, 0, 500000),
        "2025-06-01T12:00:00.123456+02:00": dt.datetime(2025, 6, 1, 10, 0, 0, 123456),
        "2025-06-01T07:00:00-05:00": dt.datetime(2025, 6, 1, 12),
        "2025-06-01": dt.datetime(2025, 6, 1),
        "2025-02-30T00:00:00": epoch,
        "2025-06-01T25:61:00": epoch,
        "06/01/2025 12:00:00": epoch,
        "20250601T120000": epoch,
        "unknown": epoch,
    }
    raws = [packet(ts=t) for t in cases] + [packet(ts=1772329323267), packet(ts=None), packet(ts=...)]
    got = samples(spark, raws, start=dt.datetime(2026, 1, 1, tzinfo=UTC))
    for i, expected in enumerate(list(cases.values()) + [epoch, epoch, epoch]):
        assert got[i + 1].ts_smp == expected, (i, raws[i])
        if expected == epoch:
            assert got[i + 1].flags[0] == "TS_INV"


def test_replayed_delivery_is_processed_once(spark):
    df = packets_df(spark, [packet()])
    twice = df.unionByName(df)
    out = V.validated_samples(V.parse_packets(twice)).collect()
    assert len(out) == 1


def test_copies_of_a_busy_sensor_collapse_before_the_order_check(spark):
    # Made-up feed: sensor "hub" sends 40 deliveries, one of them copied 200 times,
    # with an out-of-order and a future sample among them; "quiet" sends three.
    base = dt.datetime(2025, 12, 31, tzinfo=UTC)
    seconds = list(range(40))
    seconds[7], seconds[20] = 3, 10_000_000
    raws = [packet(sensor="hub", ts=(base + dt.timedelta(seconds=s)).isoformat()) for s in seconds]
    raws += [packet(sensor="quiet", ts=(base + dt.timedelta(seconds=s)).isoformat()) for s in (5, 1, 9)]
    raws.append("not json")  # a deliberately malformed line
    rows = packets_df(spark, raws, start=base + dt.timedelta(days=30), step_s=1).collect()
    rows += [rows[11]] * 200 + [rows[41]]
    parsed = V.parse_packets(spark.createDataFrame(rows, "seq long, ts_ing timestamp, raw string"))

    def flags(**kw):
        return sorted((r.seq, r.sensor_id, tuple(r.flags)) for r in V.validated_samples(parsed, **kw).collect())

    plain = flags()
    assert flags(rows_per_chunk=10) == plain
    assert len(plain) == 43 and len({s for s, _, _ in plain}) == 43
    got = {s: f for s, _, f in plain}
    assert got[8] == ("TS_IMP",) and got[21] == ("TS_IMP",) and got[42] == ("TS_IMP",)

    hot = hot_keys(V.read_fields(parsed), ["sensor_id"], 10)
    collapsed = V.collapse_copies(V.read_fields(parsed), hot)
    per_seq = {r.seq: r.n for r in collapsed.groupBy("seq").count().withColumnRenamed("count", "n").collect()}
    assert per_seq[12] == 1
