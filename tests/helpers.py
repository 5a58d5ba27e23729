"""Small packet tables built inside the tests, with made-up sensors, times and values."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
NOW = dt.datetime(2027, 4, 19, 16, 20, tzinfo=UTC)


def packet(sensor="bed-12", ts="2027-04-19T15:41:07Z", hr=67, temp=37.2, spo2=95, battery=88, **extra):
    obj = {"sensor_id": sensor, "event_timestamp": ts, "heart_rate": hr,
           "body_temperature": temp, "spO2": spo2, "battery_level": battery}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not ...})


def packets_df(spark, raws, start=None, step_s=60):
    """(seq, ts_ing, raw) rows; seq from 1, ts_ing one step apart from ``start``."""
    start = start or NOW
    rows = [(i + 1, start + dt.timedelta(seconds=step_s * i), r) for i, r in enumerate(raws)]
    return spark.createDataFrame(rows, "seq long, ts_ing timestamp, raw string")
