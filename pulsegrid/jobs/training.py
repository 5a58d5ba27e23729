"""Retraining jobs: the dataset steps, the baseline, evaluation, gate and registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.jobs.common import ingested, table
from pulsegrid.plans import models as M
from pulsegrid.plans import training as TR
from pulsegrid.plans.retrain import Registry, export_training_set, result_frame, retrain as run_retrain
from pulsegrid.session import kept, new_folder


def _inputs(spark: SparkSession, data_dir: str):
    wh = ingested(spark, data_dir)
    registry = table(spark, data_dir, "model_registry")
    return wh, wh.readings(), table(spark, data_dir, "outcome_labels"), TR.deployed(registry)


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed model: the registry row with the highest version."""
    return TR.current_model(table(spark, data_dir, "model_registry"))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, readings, _, prev = _inputs(spark, data_dir)
    return TR.valid_readings(readings, prev)


def feature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    _, readings, _, prev = _inputs(spark, data_dir)
    return TR.feature_pivot(TR.valid_readings(readings, prev))


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    _, readings, labels, prev = _inputs(spark, data_dir)
    return TR.label_join(TR.feature_pivot(TR.valid_readings(readings, prev)), labels)


def _cases(spark: SparkSession, data_dir: str):
    _, readings, labels, prev = _inputs(spark, data_dir)
    return TR.labelled_cases(readings, labels, prev), prev


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cases(spark, data_dir)[0]


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cases, prev = _cases(spark, data_dir)
    return TR.chronological_split(cases, prev)[0]


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    cases, prev = _cases(spark, data_dir)
    _, k = TR.chronological_split(cases, prev)
    return TR.replay_history(cases, prev, k)


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    _, readings, labels, prev = _inputs(spark, data_dir)
    return kept(TR.build_dataset(readings, labels, prev)[1], "training-set")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dataset(spark, data_dir)


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.split_bounds(_dataset(spark, data_dir))


def training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset written as CSV with a header and read back with its schema."""
    return export_training_set(_dataset(spark, data_dir), new_folder(spark, "training-csv"))


def fit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the constant baseline; report its training count and mean."""
    train = _dataset(spark, data_dir).where(F.col("split") == TR.TRAIN)
    model = M.MeanLabelRegressor().fit(train)
    model.write().overwrite().save(new_folder(spark, "baseline-model"))
    return M.baseline_summary(train)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _dataset(spark, data_dir)
    model = M.MeanLabelRegressor().fit(ds.where(F.col("split") == TR.TRAIN))
    return model.transform(ds.where(F.col("split").isin(TR.TEST_OLD, TR.TEST_NEW)))


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("sensor_id", "ts_smp", "ts_ing", "split", "label", "score")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.test_split_precision(_scored(spark, data_dir))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    prev = TR.deployed(table(spark, data_dir, "model_registry"))
    auprc, legacy = M.metrics_from(M.test_split_precision(_scored(spark, data_dir)))
    return M.gate_row(spark, auprc, legacy, prev)


def _registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(spark, new_folder(spark, "model-registry"), table(spark, data_dir, "model_registry"))


def retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retraining run against the given registry; registers the model if promoted."""
    _, readings, labels, _ = _inputs(spark, data_dir)
    reg = _registry(spark, data_dir)
    result = run_retrain(readings, labels, reg, new_folder(spark, "retrain"))
    return result_frame(spark, [result])


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after one run; registering that run again adds nothing."""
    _, readings, labels, _ = _inputs(spark, data_dir)
    reg = _registry(spark, data_dir)
    result = run_retrain(readings, labels, reg, new_folder(spark, "retrain"))
    if result.registration is not None:
        reg.append(*result.registration)
    return reg.read()


def retrain_series(spark: SparkSession, data_dir: str, max_runs: int = 5) -> DataFrame:
    """Retrain repeatedly from the registry each run leaves, until one does not promote."""
    _, readings, labels, _ = _inputs(spark, data_dir)
    reg = _registry(spark, data_dir)
    results = []
    for _ in range(max_runs):
        r = run_retrain(readings, labels, reg, new_folder(spark, "retrain"))
        results.append(r)
        if not r.promoted:
            break
    return result_frame(spark, results, with_run=True)


def risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic risk model on hr, temp and SpO2, evaluated on both test sets."""
    ds = _dataset(spark, data_dir)
    model = M.fit_logistic(ds.where(F.col("split") == TR.TRAIN))
    model.write().overwrite().save(new_folder(spark, "risk-model"))
    scored = M.score_logistic(model, ds.where(F.col("split").isin(TR.TEST_OLD, TR.TEST_NEW)))
    return M.test_split_precision(scored)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after a retraining series, with the deployed version marked."""
    _, readings, labels, _ = _inputs(spark, data_dir)
    reg = _registry(spark, data_dir)
    for _ in range(5):
        if not run_retrain(readings, labels, reg, new_folder(spark, "retrain")).promoted:
            break
    versions = reg.read()
    top = versions.agg(F.max("version")).first()[0]
    return versions.withColumn("is_current", F.col("version") == F.lit(top))
