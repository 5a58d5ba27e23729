"""Re-flagging stored readings after the valid ranges of some wards were revised.

A revision changes quality codes only: values stay, and so do readings whose
code says missing or bad sample time. It is therefore repeatable, and revising
with no special ranges restores the codes that ingest gave.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.plans.patients import sized_broadcast
from pulsegrid.spec import CODE_OUT_OF_RANGE, CODE_VALID, MODALITIES

# (ward, modality) -> inclusive lower and upper bound.
Ranges = Mapping[tuple[str, str], tuple[float, float]]

# Newborns' hearts beat faster; cooled intensive-care patients are colder.
WARD_RANGES: Ranges = {
    ("Unité néonatale", "hr"): (60.0, 250.0),
    ("ICU-1", "temp"): (15.0, 45.0),
}

# Changed readings after WARD_RANGES, from the views readings and sensors.
RANGE_REVISION_SQL = """
WITH judged AS (
    SELECT r.*, s.ward,
           CASE WHEN s.ward = 'Unité néonatale' AND modality = 'hr' THEN value BETWEEN 60 AND 250
                WHEN s.ward = 'ICU-1' AND modality = 'temp' THEN value BETWEEN 15 AND 45
                WHEN modality = 'hr' THEN value BETWEEN 0 AND 350
                WHEN modality = 'temp' THEN value BETWEEN 25 AND 45
                ELSE value BETWEEN 0 AND 100 END AS fits
    FROM readings r LEFT JOIN sensors s USING (sensor_id)
    WHERE flag_type_code IN (0, 1)
)
SELECT seq, modality, sensor_id, ward, ts_smp, value, flag_type_code, CASE WHEN fits THEN 0 ELSE 1 END
FROM judged WHERE flag_type_code != CASE WHEN fits THEN 0 ELSE 1 END
"""


def _in_range(ranges: Ranges) -> Column:
    """Whether ``value`` lies in the range of its ward and modality."""
    fits = F.lit(False)
    for m in MODALITIES:
        fits = F.when(F.col("modality") == m.name, F.col("value").between(m.low, m.high)).otherwise(fits)
    for (ward, modality), (low, high) in ranges.items():
        special = F.coalesce(F.col("ward") == ward, F.lit(False)) & (F.col("modality") == modality)
        fits = F.when(special, F.col("value").between(low, high)).otherwise(fits)
    return fits


def judge(readings: DataFrame, sensors: DataFrame, ranges: Ranges = WARD_RANGES) -> DataFrame:
    """All readings with their sensor's ``ward`` and the code they get under ``ranges`` as ``new_code``."""
    wards = sized_broadcast(sensors.select("sensor_id", "ward"))
    code = F.when(_in_range(ranges), CODE_VALID).otherwise(CODE_OUT_OF_RANGE).cast("long")
    judged = F.col("flag_type_code").isin(CODE_VALID, CODE_OUT_OF_RANGE)
    return readings.join(wards, "sensor_id", "left").withColumn(
        "new_code", F.when(judged, code).otherwise(F.col("flag_type_code"))
    )


def revised_readings(readings: DataFrame, sensors: DataFrame, ranges: Ranges = WARD_RANGES) -> DataFrame:
    """The readings, changed only in ``flag_type_code``."""
    return judge(readings, sensors, ranges).withColumn("flag_type_code", F.col("new_code")).select(*readings.columns)


def changed_codes(readings: DataFrame, sensors: DataFrame, ranges: Ranges = WARD_RANGES) -> DataFrame:
    """The readings whose quality code the revision changes, with both codes."""
    return judge(readings, sensors, ranges).where("new_code != flag_type_code").select(
        "seq", "modality", "sensor_id", "ward", "ts_smp", "value", F.col("flag_type_code").alias("old_code"), "new_code"
    )
