"""Attributing sensor data to patients through assignment periods.

An assignment covers ``start_ts <= t < end_ts`` (NULL end = still attached).
The join is an equi-join on ``sensor_id`` with the period as a residual
condition; assignment tables are small next to readings, so they are
broadcast when their row count is below a checked limit and shuffled
(with AQE splitting a hot sensor's partition) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def attribute(rows: DataFrame, assignments: DataFrame, time_col: str = "ts_smp") -> DataFrame:
    """Left join: each row with every assignment of its sensor covering ``time_col``.

    Rows no assignment covers appear once with NULL ``assignment_id`` and
    ``patient_id``; overlapping or repeated assignments each give a row.
    """
    a = sized_broadcast(
        assignments.select(
            F.col("sensor_id").alias("_a_sensor"), "assignment_id", "patient_id",
            F.col("start_ts").alias("_a_start"), F.col("end_ts").alias("_a_end"),
        )
    )
    t = rows[time_col]
    cond = (
        (rows["sensor_id"] == a["_a_sensor"]) & (a["_a_start"] <= t)
        & (a["_a_end"].isNull() | (t < a["_a_end"]))
    )
    return rows.join(a, cond, "left").drop("_a_sensor", "_a_start", "_a_end")


def attribute_episodes(episodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Fever episodes with the assignments covering the moment each began."""
    return attribute(episodes, assignments, "start_ts").select(
        "sensor_id", "start_ts", "end_ts", "n_readings", "assignment_id", "patient_id"
    )
