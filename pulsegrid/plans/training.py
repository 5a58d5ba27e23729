"""The time-split retraining dataset, built from warehouse readings and labels.

Flow: valid readings since the deployed model's training start → one
feature row per sample → inner join with delayed labels → complete cases →
new rows (after the deployed test window) split 70/30 in ingestion order,
plus the deployed model's old test rows and the most recent old training
rows replayed → a tagged training set, whose ingestion-time bounds are
stored for the next run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.timestamps import truncate_ms
from pulsegrid.operators.rank import RANK, global_rank
from pulsegrid.session import kept
from pulsegrid.spec import CODE_VALID, FEATURES
from pulsegrid.sources.tables import MODEL_REGISTRY

TRAIN, TEST_OLD, TEST_NEW = "TRAIN", "TEST_0", "TEST_1"
TRAIN_SHARE = 0.7
SPLIT_ORDER = ["ts_ing", "sensor_id", "ts_smp", "label"]
DATASET_COLUMNS = ["sensor_id", "ts_smp", "ts_ing", *FEATURES, "label"]


@dataclass(frozen=True)
class DeployedModel:
    """The registry row with the highest version; bounds as epoch microseconds."""

    version: int
    display_name: str
    train_start: int
    train_end: int
    test_start: int
    test_end: int
    auprc: float

    @staticmethod
    def ts(micros: int):
        return F.timestamp_micros(F.lit(micros))


def current_model(registry: DataFrame) -> DataFrame:
    """The registry row with the largest version (no rows when empty)."""
    top = registry.agg(F.max("version").alias("_v"))
    return registry.join(top, registry["version"] == top["_v"], "inner").drop("_v")


def deployed(registry: DataFrame) -> DeployedModel | None:
    row = current_model(registry).select(
        "version", "display_name", "AUPRC",
        *[F.unix_micros(c).alias(c) for c in
          ("train_start_ts", "train_end_ts", "test_start_ts", "test_end_ts")],
    ).first()
    if row is None:
        return None
    return DeployedModel(
        row["version"], row["display_name"], row["train_start_ts"], row["train_end_ts"],
        row["test_start_ts"], row["test_end_ts"], row["AUPRC"],
    )


def empty_registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MODEL_REGISTRY)


def valid_readings(readings: DataFrame, prev: DeployedModel | None) -> DataFrame:
    """Code-0 readings ingested at or after the deployed model's training start."""
    out = readings.where(F.col("flag_type_code") == CODE_VALID)
    if prev is not None:
        out = out.where(F.col("ts_ing") >= DeployedModel.ts(prev.train_start))
    return out.select("seq", "sensor_id", "ts_smp", "ts_ing", "modality", "value")


def _by_sample(valid: DataFrame) -> DataFrame:
    return valid.select("sensor_id", "ts_smp", "ts_ing", "modality", "value").repartition("sensor_id", "ts_smp")


def feature_pivot(valid: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts_smp, ts_ing): the largest value per feature.

    Conditional aggregates, one exchange; ``pivot()`` would add a second.
    Each file of readings holds one modality, so there is nothing to combine
    before the exchange: the readings are moved first, by the columns that
    labels are joined on, and then aggregated and joined where they are.
    """
    feats = [F.max(F.when(F.col("modality") == f, F.col("value"))).alias(f) for f in FEATURES]
    return _by_sample(valid).groupBy("sensor_id", "ts_smp", "ts_ing").agg(*feats)


def label_join(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join with outcome labels on sensor and millisecond sample time."""
    lab = labels.select(
        "sensor_id", truncate_ms(F.col("ts_smp")).alias("ts_smp"),
        F.col("sceptic_shock_label").alias("label"),
    )
    return features.join(lab, ["sensor_id", "ts_smp"], "inner").select(*DATASET_COLUMNS)


def complete_cases(labelled: DataFrame) -> DataFrame:
    """Rows with every feature and the label present."""
    return labelled.na.drop(subset=[*FEATURES, "label"])


def labelled_cases(readings: DataFrame, labels: DataFrame, prev: DeployedModel | None) -> DataFrame:
    """The complete cases of all readings, kept in a table. Only readings of features can add to one."""
    features = valid_readings(readings, prev).where(F.col("modality").isin(*FEATURES))
    return kept(complete_cases(label_join(feature_pivot(features), labels)), "cases")


def _ranked(df: DataFrame, rows_per_range: int) -> tuple[DataFrame, int]:
    return global_rank(df, SPLIT_ORDER, F.unix_micros("ts_ing"), rows_per_range=rows_per_range)


def chronological_split(
    cases: DataFrame, prev: DeployedModel | None, *, rows_per_range: int = 2_000_000
) -> tuple[DataFrame, int]:
    """New rows: the first floor(n * 0.7) in ingestion order TRAIN, the rest TEST_1.

    Returns the split rows and k, the TRAIN count.
    """
    new = cases
    if prev is not None:
        new = cases.where(F.col("ts_ing") > DeployedModel.ts(prev.test_end))
    ranked, n = _ranked(new, rows_per_range)
    k = math.floor(n * TRAIN_SHARE)
    split = F.when(F.col(RANK) <= k, F.lit(TRAIN)).otherwise(F.lit(TEST_NEW))
    return ranked.withColumn("split", split).drop(RANK), k


def replay_history(
    cases: DataFrame,
    prev: DeployedModel | None,
    k: int,
    *,
    drop_oldest: bool = False,
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """The old test window as TEST_0 and the last k old training rows as TRAIN.

    ``drop_oldest`` keeps all but the first k old training rows instead.
    """
    if prev is None:
        return cases.limit(0).withColumn("split", F.lit(TRAIN))
    ts = DeployedModel.ts
    old_test = cases.where(
        F.col("ts_ing").between(ts(prev.test_start), ts(prev.test_end))
    ).withColumn("split", F.lit(TEST_OLD))
    old_train = cases.where(F.col("ts_ing").between(ts(prev.train_start), ts(prev.train_end)))
    ranked, n_old = _ranked(old_train, rows_per_range)
    keep = F.col(RANK) > (k if drop_oldest else n_old - k)
    replayed = ranked.where(keep).drop(RANK).withColumn("split", F.lit(TRAIN))
    return replayed.unionByName(old_test)


def training_set(split_new: DataFrame, replayed: DataFrame) -> DataFrame:
    """Bag union of new and replayed rows, each tagged with its split."""
    return split_new.unionByName(replayed).select(*DATASET_COLUMNS, "split")


def split_bounds(dataset: DataFrame) -> DataFrame:
    """Ingestion-time bounds of the TRAIN and TEST_1 rows (NULL when empty)."""

    def bound(fn, split):
        return fn(F.when(F.col("split") == split, F.col("ts_ing")))

    return dataset.agg(
        bound(F.min, TRAIN).alias("train_start_ts"),
        bound(F.max, TRAIN).alias("train_end_ts"),
        bound(F.min, TEST_NEW).alias("test_start_ts"),
        bound(F.max, TEST_NEW).alias("test_end_ts"),
    )


def build_dataset(
    readings: DataFrame, labels: DataFrame, prev: DeployedModel | None,
    *, drop_oldest: bool = False, rows_per_range: int = 2_000_000,
) -> tuple[DataFrame, DataFrame, int]:
    """(complete cases, training set, k)."""
    cases = labelled_cases(readings, labels, prev)
    new, k = chronological_split(cases, prev, rows_per_range=rows_per_range)
    old = replay_history(cases, prev, k, drop_oldest=drop_oldest, rows_per_range=rows_per_range)
    return cases, training_set(new, old), k


# Reference SQL (DuckDB over the given tables): the deployed model's registry row.
CURRENT_MODEL_SQL = """
SELECT version, display_name, train_start_ts, train_end_ts, test_start_ts, test_end_ts,
       AUPRC, AUPRC_legacy, registered_at
FROM model_registry
WHERE version = (SELECT max(version) FROM model_registry)
"""

# Reference SQL (DuckDB) over readings, outcome_labels and model_registry:
# complete labelled feature rows since the deployed model's training start.
COMPLETE_CASES_SQL = """
WITH prev AS (SELECT * FROM model_registry ORDER BY version DESC LIMIT 1),
f AS (
  SELECT sensor_id, ts_smp, ts_ing,
         max(CASE WHEN modality = 'hr' THEN value END) AS hr,
         max(CASE WHEN modality = 'temp' THEN value END) AS temp,
         max(CASE WHEN modality = 'SpO2' THEN value END) AS SpO2
  FROM readings
  WHERE flag_type_code = 0 AND ts_ing >= (SELECT train_start_ts FROM prev)
  GROUP BY sensor_id, ts_smp, ts_ing)
SELECT f.sensor_id, f.ts_smp, f.ts_ing, f.hr, f.temp, f.SpO2, l.sceptic_shock_label AS label
FROM f JOIN outcome_labels l
  ON f.sensor_id = l.sensor_id AND f.ts_smp = date_trunc('millisecond', l.ts_smp)
WHERE f.hr IS NOT NULL AND f.temp IS NOT NULL AND f.SpO2 IS NOT NULL AND l.sceptic_shock_label IS NOT NULL
"""
