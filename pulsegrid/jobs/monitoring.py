"""Dashboard, data-quality, patient and drift jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.jobs.common import ingested, packets, table
from pulsegrid.plans import monitoring as MO
from pulsegrid.plans import overview, revision
from pulsegrid.plans import training as TR


def _as_of(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Largest ts_ing in the packets (as a UTC datetime), the default 'now'."""
    micros = packets(spark, data_dir).agg(F.max(F.unix_micros("ts_ing"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def recent_vitals(spark: SparkSession, data_dir: str, sensors: list[str] | None = None) -> DataFrame:
    """The last hour of hot vitals before the newest delivery, newest first."""
    as_of = _as_of(spark, data_dir)
    hot = ingested(spark, data_dir).hot_vitals(sampled_since=as_of - MO.HOUR)
    return MO.recent_vitals(hot, as_of, MO.HOUR, sensors)


def vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-sensor vital summaries, written as a table and read back."""
    wh = ingested(spark, data_dir)
    MO.vitals_summary(wh.readings()).write.mode("overwrite").parquet(wh.path("vitals_summary"))
    return wh.read("vitals_summary")


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.rolling_vitals(ingested(spark, data_dir).readings())


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.data_completeness(ingested(spark, data_dir).readings())


def sensor_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.sensor_downtime(ingested(spark, data_dir).samples())


def masked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.masked_series(ingested(spark, data_dir).samples())


def patient_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.patient_readings(
        ingested(spark, data_dir).readings(), table(spark, data_dir, "sensor_assignments")
    )


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All patients attached during the last day: vitals, data lost and time without signal."""
    samples, assignments = ingested(spark, data_dir).read("samples"), table(spark, data_dir, "sensor_assignments")
    as_of = _as_of(spark, data_dir)
    recent = samples.where(F.col("ing_date") >= F.to_date(F.lit(as_of - dt.timedelta(days=1))))
    return overview.patient_overview(recent, assignments, as_of)


def patient_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.patient_vitals_summary(patient_readings(spark, data_dir))


def patient_dashboard(spark: SparkSession, data_dir: str, patient_id: int | None = None) -> DataFrame:
    """One patient's last hour, valid values shown and bad ones marked.

    Without ``patient_id``, the patient of the most recently started
    assignment still covering the newest delivery is shown.
    """
    as_of = _as_of(spark, data_dir)
    assignments = table(spark, data_dir, "sensor_assignments")
    if patient_id is None:
        patient_id = MO.default_patient(assignments, as_of)
    masked = MO.masked_series(ingested(spark, data_dir).samples())
    return MO.patient_dashboard(masked, assignments, patient_id if patient_id is not None else -1, as_of)


def ward_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.ward_data_quality(ingested(spark, data_dir).readings(), table(spark, data_dir, "sensors"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.approx_active_sensors(ingested(spark, data_dir).samples(), table(spark, data_dir, "sensors"))


def approx_vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.approx_vitals_percentiles(ingested(spark, data_dir).readings())


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.duplicate_readings(ingested(spark, data_dir).readings())


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each vital: deployed model's training window vs data after its test window."""
    current = TR.current_model(table(spark, data_dir, "model_registry"))
    prev = current.select("train_start_ts", "train_end_ts", "test_end_ts").first()
    readings = ingested(spark, data_dir).readings()
    if prev is None:
        never = F.lit(None).cast("timestamp")
        return MO.drift_report(readings, never, never, never)
    micros = current.select(
        *[F.unix_micros(c).alias(c) for c in ("train_start_ts", "train_end_ts", "test_end_ts")]
    ).first()
    ts = TR.DeployedModel.ts
    return MO.drift_report(
        readings, ts(micros["train_start_ts"]), ts(micros["train_end_ts"]), ts(micros["test_end_ts"])
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.score_drift(table(spark, data_dir, "served_scores"))


def delayed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of served scores per model version and sample day."""
    from pulsegrid.plans.models import average_precision
    from pulsegrid.functions.timestamps import truncate_ms

    scores = MO.first_scores(table(spark, data_dir, "served_scores")).where(
        F.col("score").isNotNull()
    )
    labels = table(spark, data_dir, "outcome_labels").where(
        F.col("sceptic_shock_label").isNotNull()
    )
    s = scores.select(
        "sensor_id", truncate_ms(F.col("ts_smp")).alias("_ts"), "model_version", "score",
        F.to_date("ts_smp").alias("smp_date"),
    )
    lab = labels.select(
        "sensor_id", truncate_ms(F.col("ts_smp")).alias("_ts"),
        F.col("sceptic_shock_label").alias("label"),
    )
    joined = s.join(lab, ["sensor_id", "_ts"], "inner")
    return average_precision(joined, ["model_version", "smp_date"])


def sensor_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders reconciled with the sensor registry."""
    return MO.sensor_registry_check(ingested(spark, data_dir).samples(), table(spark, data_dir, "sensors"))


def ward_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and day, silence beyond each sensor's reporting interval."""
    return MO.ward_downtime(ingested(spark, data_dir).samples(), table(spark, data_dir, "sensors"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day, how late samples arrive after they were taken."""
    return MO.arrival_lateness(ingested(spark, data_dir).samples())


def range_revision(spark: SparkSession, data_dir: str, ranges: revision.Ranges = revision.WARD_RANGES) -> DataFrame:
    """Write the readings as re-flagged under the wards' revised ranges; list those whose code changed."""
    wh = ingested(spark, data_dir)
    readings, sensors = wh.readings(), table(spark, data_dir, "sensors")
    revised = revision.revised_readings(readings, sensors, ranges).hint("rebalance", "smp_date")
    revised.write.mode("overwrite").partitionBy("smp_date").parquet(wh.path("revised_readings"))
    return revision.changed_codes(readings, sensors, ranges)
