"""Alert jobs: sustained fevers, their building blocks, stuck probes, attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.jobs.common import ingested, table
from pulsegrid.plans import episodes as E
from pulsegrid.plans import outcomes
from pulsegrid.plans.outcomes import DAY
from pulsegrid.plans.patients import attribute_episodes


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).readings()


def fever_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's sustained fevers, written to the alert table and read back."""
    wh = ingested(spark, data_dir)
    E.fever_alert(wh.readings()).write.mode("overwrite").parquet(wh.path("fever_alerts"))
    return wh.read("fever_alerts").select("sensor_id", "start_ts", "end_ts", "n_readings")


def high_temp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.high_temp_readings(_readings(spark, data_dir))


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.state_changes(_readings(spark, data_dir))


def episode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.episode_ids(_readings(spark, data_dir))


def fever_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fever_episodes(_readings(spark, data_dir)).select(
        "sensor_id", "block_id", "block_size", "start_ts", "end_ts"
    )


def fever_alert_range(
    spark: SparkSession,
    data_dir: str,
    from_date: dt.date = dt.date(2026, 3, 8),
    to_date: dt.date = dt.date(2026, 3, 21),
) -> DataFrame:
    """Sustained fevers among temperature readings sampled within [from_date, to_date]."""
    return E.fever_alert(E.readings_in_dates(_readings(spark, data_dir), from_date, to_date))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.stuck_sensors(_readings(spark, data_dir))


def patient_fever_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sustained fever attributed to the patient wearing the sensor when it began."""
    episodes = E.fever_alert(_readings(spark, data_dir))
    return attribute_episodes(episodes, table(spark, data_dir, "sensor_assignments"))


def fever_outcomes(spark: SparkSession, data_dir: str, horizon: dt.timedelta = DAY) -> DataFrame:
    """Charted septic shock during, within ``horizon`` after and outside sustained fevers."""
    return outcomes.fever_outcomes(fever_alert(spark, data_dir), table(spark, data_dir, "outcome_labels"), horizon)
