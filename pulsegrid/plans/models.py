"""Risk models, their evaluation, the promotion gate and the model registry.

The placeholder model predicts the mean training label; it is a
``pyspark.ml`` Estimator so any MLlib classifier can stand in its place
(``logistic_risk_model`` does). Average precision is computed exactly as
the step-wise sum over distinct scores, with skew-safe running sums.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.scan import Scan, add_chunks, ordered_scan
from pulsegrid.plans.training import TEST_NEW, TEST_OLD, DeployedModel
from pulsegrid.spec import FEATURES

DEFAULT_TOLERANCE = 0.01
ROWS_PER_CHUNK = 2_000_000


class _HasMeanLabel(Params):
    mean_label = Param(Params._dummy(), "mean_label", "the constant prediction",
                       typeConverter=TypeConverters.toFloat)


class MeanLabelModel(Model, _HasMeanLabel, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the mean training label for every row, whatever its features."""

    def __init__(self, mean_label: float | None = None):
        super().__init__()
        if mean_label is not None:
            self._set(mean_label=float(mean_label))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = self.getOrDefault(self.mean_label) if self.isDefined(self.mean_label) else None
        return dataset.withColumn("score", F.lit(value).cast("double"))


class MeanLabelRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the constant baseline: the mean of ``label`` over the training rows."""

    def _fit(self, dataset: DataFrame) -> MeanLabelModel:
        mean = dataset.agg(F.avg(F.col("label").cast("double"))).first()[0]
        return MeanLabelModel(mean)


def baseline_summary(train: DataFrame) -> DataFrame:
    """n_train and mean_label (NULL when there are no rows)."""
    return train.agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(F.col("label").cast("double")).alias("mean_label")
    )


def logistic_risk_model() -> Pipeline:
    """Unpenalised logistic regression on heart rate, temperature and SpO2."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=0.0, elasticNetParam=0.0,
            maxIter=200, tol=1e-10, standardization=True, probabilityCol="_prob",
            rawPredictionCol="_raw", predictionCol="_pred",
        ),
    ])


def fit_logistic(train: DataFrame) -> PipelineModel:
    return logistic_risk_model().fit(train.withColumn("_label", F.col("label").cast("double")))


def score_logistic(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("_prob")[1]).drop(
        "_features", "_prob", "_raw", "_pred"
    )


def average_precision(
    scored: DataFrame, groups: list[str], *, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Step-wise average precision of ``score`` against ``label`` per group.

    Per group, over distinct scores t1 > t2 > ...: precision Pi and recall Ri
    at threshold ti; AP = sum (Ri - Ri-1) * Pi. Tied scores are one step. No
    positives gives 0. Returns groups, n_rows, n_pos, average_precision.
    """
    steps = scored.groupBy(*groups, "score").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("label").cast("long")).alias("_pos")
    )
    # Descending score = ascending negated score.
    steps = steps.withColumn("_neg", -F.col("score"))
    chunked, is_chunked = add_chunks(steps, groups, F.col("_neg"), rows_per_chunk)
    cum = ordered_scan(
        chunked, groups, [F.col("_neg")],
        [Scan("sum_through", F.col("_n"), "_cum_n"), Scan("sum_through", F.col("_pos"), "_cum_pos")],
        chunked=is_chunked,
    )
    return cum.groupBy(*groups).agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_pos").alias("n_pos"),
        F.sum(F.col("_pos") * (F.col("_cum_pos") / F.col("_cum_n"))).alias("_ap_num"),
    ).select(
        *groups, "n_rows", "n_pos",
        F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos"))
        .otherwise(F.lit(0.0)).alias("average_precision"),
    )


def test_split_precision(scored: DataFrame) -> DataFrame:
    """Average precision on TEST_0 and TEST_1, one row each; NULL for an empty split."""
    spark = scored.sparkSession
    splits = spark.createDataFrame([(TEST_OLD,), (TEST_NEW,)], "split string")
    ap = average_precision(scored.where(F.col("split").isin(TEST_OLD, TEST_NEW)), ["split"])
    return splits.join(ap, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        "average_precision",
    )


def promotion_decision(
    auprc: float | None, legacy: float | None, prev_auprc: float | None,
    has_prev: bool, tolerance: float = DEFAULT_TOLERANCE,
) -> bool:
    """Reject on a legacy drop beyond tolerance; else promote on a clear gain."""
    if not has_prev:
        return True
    if auprc is None or legacy is None or prev_auprc is None:
        return False
    if legacy < prev_auprc - tolerance:
        return False
    return auprc > prev_auprc + tolerance


def gate_row(
    spark: SparkSession, auprc, legacy, prev: DeployedModel | None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    prev_auprc = prev.auprc if prev is not None else None
    promoted = promotion_decision(auprc, legacy, prev_auprc, prev is not None, tolerance)
    return spark.createDataFrame(
        [(auprc, legacy, prev_auprc, float(tolerance), promoted)],
        "AUPRC double, AUPRC_legacy double, prev_AUPRC double, tolerance double, promoted boolean",
    )


def metrics_from(ap: DataFrame) -> tuple[float | None, float | None]:
    """(AUPRC on TEST_1, AUPRC_legacy on TEST_0) from test_split_precision."""
    vals = {r["split"]: r["average_precision"] for r in ap.collect()}  # two rows
    return vals.get(TEST_NEW), vals.get(TEST_OLD)


def run_id(prev_version, bounds: dict, auprc, legacy) -> str:
    """A stable identity for one retraining outcome, so it registers once."""
    text = repr((prev_version, sorted(bounds.items()), auprc, legacy))
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def registry_row(
    spark: SparkSession, version: int, display_name: str, bounds_micros: dict,
    auprc, legacy, registered_at: dt.datetime, rid: str,
) -> DataFrame:
    """One new registry row (bounds given as epoch micros, possibly NULL)."""
    row = spark.createDataFrame(
        [(version, display_name, bounds_micros["train_start_ts"], bounds_micros["train_end_ts"],
          bounds_micros["test_start_ts"], bounds_micros["test_end_ts"], auprc, legacy, rid)],
        "version long, display_name string, train_start_ts long, train_end_ts long, "
        "test_start_ts long, test_end_ts long, AUPRC double, AUPRC_legacy double, run_id string",
    )
    for c in ("train_start_ts", "train_end_ts", "test_start_ts", "test_end_ts"):
        row = row.withColumn(c, F.timestamp_micros(c))
    return row.withColumn("registered_at", F.lit(registered_at).cast("timestamp"))


def finite(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x
