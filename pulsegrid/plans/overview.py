"""Dashboard overview of a group of patients: vitals, data lost and time without signal.

A patient is attached while any of their assignments holds. Assignments are
joined into periods without overlap first, so a sample counts once and each
reading meets at most one period per patient. Signal is swept over one row per
patient and stretch of ``gap``: samples in a stretch cover it without a break,
so a hub sensor's many samples are reduced where they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.periods import covered_time, union_periods
from pulsegrid.plans.patients import sized_broadcast
from pulsegrid.plans.storage import flag_code
from pulsegrid.spec import CODE_VALID, FEATURES, MODALITIES

FOREVER = (1 << 63) - 1


def patient_overview(
    samples: DataFrame,
    assignments: DataFrame,
    as_of: dt.datetime,
    *,
    period: dt.timedelta = dt.timedelta(hours=24),
    gap: dt.timedelta = dt.timedelta(seconds=300),
    patients: list[int] | None = None,
) -> DataFrame:
    """One row per patient attached within (as_of - period, as_of].

    Means and maxima are of valid readings; ``lost_share`` is the share of the
    others among all readings, ``down_share`` that of the attached time later than ``gap`` after a sample.
    """
    end, length, gap_us = F.unix_micros(F.lit(as_of).cast("timestamp")), period // dt.timedelta(microseconds=1), gap // dt.timedelta(microseconds=1)
    if patients is not None:
        assignments = assignments.where(F.col("patient_id").isin(patients))
    held = assignments.select(
        "patient_id", "sensor_id", F.unix_micros("start_ts").alias("start"), F.coalesce(F.unix_micros("end_ts"), F.lit(FOREVER)).alias("end")
    ).where((F.col("start") < end) & (F.col("end") > end - length))
    by_sensor = union_periods(held, ["patient_id", "sensor_id"]).checkpoint()

    recent = samples.where((F.unix_micros("ts_ing") > end - length) & (F.unix_micros("ts_ing") <= end))
    codes = [flag_code(m.name).alias(f"{m.name}_code") for m in MODALITIES]
    recent = recent.select(F.col("sensor_id").alias("_sensor"), F.unix_micros("ts_ing").alias("_at"), *FEATURES, *codes)
    worn = (F.col("_sensor") == F.col("sensor_id")) & (F.col("start") <= F.col("_at")) & (F.col("_at") < F.col("end"))
    own = recent.join(sized_broadcast(by_sensor), worn).drop("start", "end")

    valid = sum((F.count_if(F.col(f"{m.name}_code") == CODE_VALID) for m in MODALITIES), F.lit(0))
    vitals = []
    for name in FEATURES:
        value = F.when(F.col(f"{name}_code") == CODE_VALID, F.col(name))
        vitals += [F.avg(value).alias(f"{name}_mean"), F.max(value).alias(f"{name}_max")]
    # Per stretch first: its rows are combined before they are shuffled.
    signal = own.groupBy("patient_id", F.floor(F.col("_at") / max(gap_us, 1)).alias("_stretch")).agg(F.min("_at").alias("start"), (F.max("_at") + gap_us).alias("end"))
    stats = own.groupBy("patient_id").agg(F.count("*").alias("n_samples"), *vitals, (1 - valid / (len(MODALITIES) * F.count("*"))).alias("lost_share"))

    attached = by_sensor.select("patient_id", F.greatest("start", end - length).alias("start"), F.least("end", end).alias("end"))
    time = covered_time(union_periods(attached, ["patient_id"]), signal.select("patient_id", "start", "end"), "patient_id")
    rows = time.join(stats, "patient_id", "left")
    columns = [f"{name}_{what}" for name in FEATURES for what in ("mean", "max")]
    return rows.select("patient_id", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), *columns, "lost_share", (1 - F.col("covered") / F.col("total")).alias("down_share"))
