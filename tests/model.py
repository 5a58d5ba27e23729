"""A sequential, row-at-a-time model of ingest and fever episodes.

Written straight from the rules, with no Spark: the tests compare the
distributed plans with it on real and hand-made inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
FIELDS = ["sensor_id", "event_timestamp", "heart_rate", "body_temperature", "spO2", "battery_level"]
MODS = [("heart_rate", "hr", 0, 350), ("body_temperature", "temp", 25, 45),
        ("spO2", "SpO2", 0, 100), ("battery_level", "battery", 0, 100)]
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
NUMERAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


class Num(str):
    pass


def parse(raw):
    try:
        obj = json.loads(raw.strip(), parse_int=Num, parse_float=Num, parse_constant=Num)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def sample_time(v):
    if not isinstance(v, str) or isinstance(v, Num):
        return EPOCH
    m = ISO.match(v)
    if not m:
        return EPOCH
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                        int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return EPOCH
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])) * sign
        t = t - delta
    return t.replace(tzinfo=UTC)


def value(v):
    if isinstance(v, Num):
        x = float(v)
    elif v is True:
        x = 1.0
    elif v is False:
        x = 0.0
    elif isinstance(v, str) and NUMERAL.match(v.strip()):
        x = float(v.strip())
    else:
        return None
    return None if math.isnan(x) else x


def ingest(packets):
    """packets: iterable of (seq, ts_ing, raw). Returns (samples, quarantine)."""
    by_seq = {}
    for seq, ts_ing, raw in packets:
        by_seq.setdefault(seq, (ts_ing, raw))
    quarantine, rows = {}, []
    for seq, (ts_ing, raw) in by_seq.items():
        obj = parse(raw)
        if obj is None:
            quarantine[seq] = "malformed"
            continue
        sid = obj.get("sensor_id")
        if not isinstance(sid, str) or isinstance(sid, Num):
            quarantine[seq] = "no_sensor"
            continue
        rows.append((seq, sid, ts_ing, obj))
    rows.sort(key=lambda r: r[0])
    latest = {}
    samples = []
    for seq, sid, ts_ing, obj in rows:
        ts = sample_time(obj.get("event_timestamp"))
        flags = []
        if ts == EPOCH:
            flags.append("TS_INV")
        else:
            prev = latest.get(sid)
            if ts > ts_ing or (prev is not None and ts < prev):
                flags.append("TS_IMP")
            if ts <= ts_ing:
                latest[sid] = ts if prev is None else max(prev, ts)
        vals = {}
        for field, name, lo, hi in MODS:
            x = value(obj.get(field))
            vals[name] = x
            if x is None:
                flags.append(f"{name}_NAN")
            elif not (lo <= x <= hi):
                flags.append(f"{name}_INV")
        samples.append(dict(seq=seq, sensor_id=sid, ts_smp=ts, ts_ing=ts_ing, flags=flags, **vals))
    return samples, quarantine


def trunc_ms(t):
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def code(flags, name):
    if "TS_INV" in flags:
        return 3
    if "TS_IMP" in flags:
        return 4
    if f"{name}_INV" in flags:
        return 1
    if f"{name}_NAN" in flags:
        return 2
    return 0


def fever(samples, threshold=40.0, min_length=3):
    series = defaultdict(list)
    for s in samples:
        c = code(s["flags"], "temp")
        high = c == 0 and s["temp"] is not None and s["temp"] > threshold
        series[s["sensor_id"]].append((trunc_ms(s["ts_smp"]), s["ts_ing"], s["seq"], high))
    out = set()
    for sid, rows in series.items():
        rows.sort()
        run = []
        for r in rows + [(None, None, None, False)]:
            if r[3]:
                run.append(r)
            else:
                if len(run) >= min_length:
                    out.add((sid, run[0][0], run[-1][0], len(run)))
                run = []
    return out
