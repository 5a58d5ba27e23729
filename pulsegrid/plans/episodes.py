"""Runs in a sensor's ordered series: sustained fevers and stuck probes.

The series of one sensor is ordered by sample time, then ingestion time,
then ``seq``. Runs are found with gaps-and-islands on skew-safe ordered
scans: a running count of rows that are *not* in a run is constant along
each run, so it labels the run, and a grouped aggregate sizes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.scan import Scan, add_chunks, ordered_scan
from pulsegrid.spec import CODE_VALID, FEATURES, PLACEHOLDER_DATE

DEFAULT_THRESHOLD = 40.0
DEFAULT_MIN_LENGTH = 3
DEFAULT_STUCK_LENGTH = 10
ROWS_PER_CHUNK = 2_000_000

SERIES_ORDER = ["ts_smp", "ts_ing", "seq"]


def _order() -> list[Column]:
    return [F.col(c) for c in SERIES_ORDER]


def _order_value() -> Column:
    return F.unix_micros(F.col("ts_smp"))


def high_temp_readings(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Temperature readings with ``is_high_temp``: valid and strictly above threshold."""
    high = (F.col("flag_type_code") == CODE_VALID) & F.coalesce(
        F.col("value") > F.lit(threshold), F.lit(False)
    )
    return readings.where(F.col("modality") == "temp").select(
        "seq", "sensor_id", "ts_smp", "ts_ing", "value", "flag_type_code",
        high.alias("is_high_temp"),
    )


def fever_alert(
    readings: DataFrame,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    min_length: int = DEFAULT_MIN_LENGTH,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive high temperatures.

    Any non-high row (invalid, out of range, a TS_IMP row at its claimed time)
    breaks a run; time gaps do not. One row per episode.
    """
    marked = high_temp_readings(readings, threshold)
    chunked, is_chunked = add_chunks(marked, ["sensor_id"], _order_value(), rows_per_chunk)
    scanned = ordered_scan(
        chunked, ["sensor_id"], _order(),
        [Scan("sum_through", (~F.col("is_high_temp")).cast("long"), "_run")],
        chunked=is_chunked,
    )
    return (
        scanned.where("is_high_temp")
        .groupBy("sensor_id", "_run")
        .agg(
            F.min("ts_smp").alias("start_ts"),
            F.max("ts_smp").alias("end_ts"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .where(F.col("n_readings") >= min_length)
        .select("sensor_id", "start_ts", "end_ts", "n_readings")
    )


def _changes(marked: DataFrame, rows_per_chunk: int) -> tuple[DataFrame, bool]:
    chunked, is_chunked = add_chunks(marked, ["sensor_id"], _order_value(), rows_per_chunk)
    scanned = ordered_scan(
        chunked, ["sensor_id"], _order(),
        [Scan("previous", F.col("is_high_temp"), "_prev_high")],
        chunked=is_chunked,
    )
    new_block = (
        F.when(F.col("_prev_high").isNull(), F.lit(0))
        .when(F.col("_prev_high") != F.col("is_high_temp"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return scanned.withColumn("new_block", new_block).drop("_prev_high"), is_chunked


def state_changes(
    readings: DataFrame, *, threshold: float = DEFAULT_THRESHOLD,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """``new_block`` = 1 where a sensor's series switches between high and not high."""
    changed, _ = _changes(high_temp_readings(readings, threshold), rows_per_chunk)
    return changed.select("seq", "sensor_id", "ts_smp", "is_high_temp", "new_block")


def episode_ids(
    readings: DataFrame, *, threshold: float = DEFAULT_THRESHOLD,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """High rows numbered by run: the running sum of ``new_block`` over high rows."""
    changed, is_chunked = _changes(high_temp_readings(readings, threshold), rows_per_chunk)
    opens = F.when(F.col("is_high_temp"), F.col("new_block")).otherwise(F.lit(0)).cast("long")
    numbered = ordered_scan(
        changed, ["sensor_id"], _order(), [Scan("sum_through", opens, "block_id")],
        chunked=is_chunked,
    )
    return numbered.where("is_high_temp").select("seq", "sensor_id", "ts_smp", "block_id")


def fever_episodes(
    readings: DataFrame, *, threshold: float = DEFAULT_THRESHOLD, min_length: int = 1,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Size and span of every high run, kept when it has ``min_length`` rows."""
    ids = episode_ids(readings, threshold=threshold, rows_per_chunk=rows_per_chunk)
    return (
        ids.groupBy("sensor_id", "block_id")
        .agg(
            F.count(F.lit(1)).alias("block_size"),
            F.min("ts_smp").alias("start_ts"),
            F.max("ts_smp").alias("end_ts"),
        )
        .where(F.col("block_size") >= min_length)
    )


def readings_in_dates(readings: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Readings whose sample time falls on a date in [from_date, to_date].

    Flagged readings are stored under the placeholder date, so that partition
    is read too; the other partitions outside the range are pruned.
    """
    stored_in = F.col("smp_date").between(F.lit(from_date), F.lit(to_date)) | (
        F.col("smp_date") == F.lit(PLACEHOLDER_DATE)
    )
    return readings.where(stored_in).where(
        F.to_date("ts_smp").between(F.lit(from_date), F.lit(to_date))
    )


def stuck_sensors(
    readings: DataFrame, *, min_length: int = DEFAULT_STUCK_LENGTH,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Runs of one repeated valid value per sensor and modality (a stuck probe)."""
    valid = readings.where(
        (F.col("flag_type_code") == CODE_VALID) & F.col("modality").isin(*FEATURES)
    ).select("seq", "sensor_id", "modality", "ts_smp", "ts_ing", "value")
    keys = ["sensor_id", "modality"]
    chunked, is_chunked = add_chunks(valid, keys, _order_value(), rows_per_chunk)
    prev = ordered_scan(
        chunked, keys, _order(), [Scan("previous", F.col("value"), "_prev")], chunked=is_chunked
    )
    starts = F.when(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("value")), F.lit(1)
    ).otherwise(F.lit(0)).cast("long")
    runs = ordered_scan(
        prev, keys, _order(), [Scan("sum_through", starts, "_run")], chunked=is_chunked
    )
    return (
        runs.groupBy("sensor_id", "modality", "_run")
        .agg(
            F.min("ts_smp").alias("start_ts"),
            F.max("ts_smp").alias("end_ts"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .where(F.col("n_readings") >= min_length)
        .select("sensor_id", "modality", "start_ts", "end_ts", "value", "n_readings")
    )



# Reference SQL (DuckDB) over the readings table: sustained fevers by
# gaps-and-islands, the running count of non-high rows labelling each run.
FEVER_ALERT_SQL = """
WITH marked AS (
  SELECT sensor_id, ts_smp, ts_ing, seq,
         coalesce(flag_type_code = 0 AND value > 40.0, false) AS high
  FROM readings WHERE modality = 'temp'),
runs AS (
  SELECT *, sum(CASE WHEN high THEN 0 ELSE 1 END) OVER (
    PARTITION BY sensor_id ORDER BY ts_smp, ts_ing, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked)
SELECT sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS n_readings
FROM runs WHERE high GROUP BY sensor_id, run HAVING count(*) >= 3
"""

# Reference SQL (DuckDB) over the readings table: runs of one repeated valid
# value per sensor and modality, at least ten rows long.
STUCK_SENSORS_SQL = """
WITH v AS (
  SELECT sensor_id, modality, ts_smp, ts_ing, seq, value,
         lag(value) OVER (PARTITION BY sensor_id, modality ORDER BY ts_smp, ts_ing, seq) AS prev
  FROM readings WHERE flag_type_code = 0 AND modality IN ('hr', 'temp', 'SpO2')),
r AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> value THEN 1 ELSE 0 END) OVER (
    PARTITION BY sensor_id, modality ORDER BY ts_smp, ts_ing, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM v)
SELECT sensor_id, modality, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts,
       min(value) AS value, count(*) AS n_readings
FROM r GROUP BY sensor_id, modality, run HAVING count(*) >= 10
"""
