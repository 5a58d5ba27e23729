"""Explicit schemas and readers for labels, scores, sensors, assignments, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTCOME_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType(), False),
        T.StructField("sensor_id", T.StringType(), False),
        T.StructField("ts_smp", T.TimestampType(), False),
        T.StructField("sceptic_shock_label", T.LongType(), True),
        T.StructField("charted_at", T.TimestampType(), False),
    ]
)

SERVED_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("sensor_id", T.StringType(), False),
        T.StructField("ts_smp", T.TimestampType(), False),
        T.StructField("model_version", T.LongType(), False),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType(), False),
        T.StructField("ward", T.StringType(), True),
        T.StructField("device_model", T.StringType(), False),
        T.StructField("firmware", T.StringType(), False),
        T.StructField("report_interval_s", T.IntegerType(), False),
        T.StructField("activated_at", T.TimestampType(), False),
        T.StructField("retired_at", T.TimestampType(), True),
    ]
)

SENSOR_ASSIGNMENTS = T.StructType(
    [
        T.StructField("assignment_id", T.LongType(), False),
        T.StructField("sensor_id", T.StringType(), False),
        T.StructField("patient_id", T.LongType(), False),
        T.StructField("start_ts", T.TimestampType(), False),
        T.StructField("end_ts", T.TimestampType(), True),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("display_name", T.StringType(), False),
        T.StructField("train_start_ts", T.TimestampType(), False),
        T.StructField("train_end_ts", T.TimestampType(), False),
        T.StructField("test_start_ts", T.TimestampType(), False),
        T.StructField("test_end_ts", T.TimestampType(), False),
        T.StructField("AUPRC", T.DoubleType(), False),
        T.StructField("AUPRC_legacy", T.DoubleType(), True),
        T.StructField("registered_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "outcome_labels": OUTCOME_LABELS,
    "served_scores": SERVED_SCORES,
    "sensors": SENSORS,
    "sensor_assignments": SENSOR_ASSIGNMENTS,
    "model_registry": MODEL_REGISTRY,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
