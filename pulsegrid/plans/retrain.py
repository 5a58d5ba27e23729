"""One retraining run, and the registry it reads from and appends to.

Dataset → CSV export (read back with its schema) → fit on TRAIN → score
TEST_0 and TEST_1 → average precision → gate against the deployed model →
save the model and append a registry row when promoted. Only counts,
metrics, bounds and the decision reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.plans import models as M
from pulsegrid.plans.monitoring import PSI_DRIFT, drift_report
from pulsegrid.plans.training import (
    DATASET_COLUMNS, TEST_NEW, TEST_OLD, TRAIN, build_dataset, deployed, split_bounds,
)
from pulsegrid.session import kept, table_missing
from pulsegrid.sources.tables import MODEL_REGISTRY

DEFAULT_DISPLAY_NAME = "septic-shock-risk"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATASET_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_smp", T.TimestampType()),
        T.StructField("ts_ing", T.TimestampType()),
        T.StructField("hr", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("SpO2", T.DoubleType()),
        T.StructField("label", T.LongType()),
        T.StructField("split", T.StringType()),
    ]
)
_NULL = r"\N"
_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Sensor ids may be empty or hold quotes and line breaks.
    "multiLine": "true",
    "escape": '"',
    "nullValue": _NULL,
}


def export_training_set(dataset: DataFrame, path: str) -> DataFrame:
    """Write the dataset as a CSV folder with a header and read it back losslessly."""
    dataset.select(*DATASET_COLUMNS, "split").write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    back = dataset.sparkSession.read.schema(DATASET_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    # Every row has a sensor, so what reads as null is a sensor of that name.
    return back.withColumn("sensor_id", F.coalesce("sensor_id", F.lit(_NULL)))


class Registry:
    """The model registry table: starts as a copy of the given rows, then appends."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        self.spark, self.path = spark, path
        try:
            spark.read.parquet(path).schema
        except AnalysisException as error:
            if not table_missing(error):
                raise
            initial.select(*[f.name for f in MODEL_REGISTRY.fields]).withColumn(
                "run_id", F.lit(None).cast("string")
            ).write.parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*[f.name for f in MODEL_REGISTRY.fields])

    def append(self, row: DataFrame, rid: str) -> bool:
        """Append unless a row from the same run is already registered."""
        seen = self.spark.read.parquet(self.path).where(F.col("run_id") == rid).limit(1).count()
        if seen:
            return False
        row.select(*[f.name for f in MODEL_REGISTRY.fields], "run_id").write.mode("append").parquet(self.path)
        return True

    def model_path(self, version: int) -> str:
        return f"{self.path}_models/v{version}"


@dataclass
class RetrainResult:
    prev_version: int | None
    n_train: int
    n_test_0: int
    n_test_1: int
    mean_label: float | None
    AUPRC: float | None
    AUPRC_legacy: float | None
    prev_AUPRC: float | None
    promoted: bool
    new_version: int | None
    registration: tuple[DataFrame, str] | None = None


RESULT_SCHEMA = (
    "prev_version long, n_train long, n_test_0 long, n_test_1 long, mean_label double, "
    "AUPRC double, AUPRC_legacy double, prev_AUPRC double, promoted boolean, new_version long"
)


def retrain(
    readings: DataFrame,
    labels: DataFrame,
    registry: Registry,
    work_dir: str,
    *,
    tolerance: float = M.DEFAULT_TOLERANCE,
    now: dt.datetime | None = None,
) -> RetrainResult:
    spark = readings.sparkSession
    prev = deployed(registry.read())
    _, dataset, _ = build_dataset(readings, labels, prev)
    dataset = kept(dataset, "training-set")
    export_training_set(dataset, f"{work_dir}/training_set_csv")

    counts = {r["split"]: r["n"] for r in dataset.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = dataset.where(F.col("split") == TRAIN)
    model = M.MeanLabelRegressor().fit(train)
    mean_label = model.getOrDefault(model.mean_label) if model.isDefined(model.mean_label) else None
    scored = model.transform(dataset.where(F.col("split").isin(TEST_OLD, TEST_NEW)))
    auprc, legacy = M.metrics_from(M.test_split_precision(scored))
    prev_auprc = prev.auprc if prev is not None else None
    if TRAIN not in counts:
        mean_label = auprc = legacy = None
    promoted = TRAIN in counts and M.promotion_decision(auprc, legacy, prev_auprc, prev is not None, tolerance)

    new_version = None
    if promoted:
        b = split_bounds(dataset).select(
            *[F.unix_micros(c).alias(c) for c in
              ("train_start_ts", "train_end_ts", "test_start_ts", "test_end_ts")]
        ).first().asDict()
        top = registry.read().agg(F.max("version")).first()[0]
        new_version = (top or 0) + 1
        rid = M.run_id(prev.version if prev else None, b, auprc, legacy)
        name = prev.display_name if prev is not None else DEFAULT_DISPLAY_NAME
        row = M.registry_row(
            spark, new_version, name, b, auprc, legacy,
            now or dt.datetime.now(dt.timezone.utc), rid,
        )
        model.write().overwrite().save(registry.model_path(new_version))
        registry.append(row, rid)
        registration = (row, rid)
    else:
        registration = None
    return RetrainResult(
        prev.version if prev else None, counts.get(TRAIN, 0), counts.get(TEST_OLD, 0),
        counts.get(TEST_NEW, 0), mean_label, auprc, legacy, prev_auprc, promoted, new_version,
        registration,
    )


def checks(readings: DataFrame, every: dt.timedelta = dt.timedelta(days=7)) -> list[dt.datetime]:
    """Midnights, one period apart from the first reading's date, up to the first later than all readings."""
    first, last = readings.agg(F.min(F.unix_micros("ts_ing")), F.max(F.unix_micros("ts_ing"))).first()
    if first is None:
        return []
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first, last = (start + dt.timedelta(microseconds=t) for t in (first, last))
    first = first.replace(hour=0, minute=0, second=0, microsecond=0)
    return [first + k * every for k in range(1, (last - first) // every + 2)]


def drift_retrain_loop(readings: DataFrame, labels: DataFrame, registry: Registry, work_dir: str, times: list[dt.datetime]) -> DataFrame:
    """Check for drift at each of ``times``, and retrain where it shows or where no model is deployed.

    A check sees what was known then: readings ingested, labels charted and
    models registered before it. So later data never change an earlier row.
    """
    spark, rows = readings.sparkSession, []
    for time in times:
        now = F.lit(time).cast("timestamp")
        known, charted = readings.where(F.col("ts_ing") < now), labels.where(F.col("charted_at") < now)
        prev, psi, drifted = deployed(registry.read()), None, None
        if prev is not None:
            bounds = [F.timestamp_micros(F.lit(t)) for t in (prev.train_start, prev.train_end, prev.test_end)]
            psi = drift_report(known, *bounds).agg(F.max("psi")).first()[0]
            drifted = psi > PSI_DRIFT
        if drifted or prev is None:
            result = retrain(known, charted, registry, f"{work_dir}/{time:%Y-%m-%d}", now=time)
        else:
            result = RetrainResult(prev.version, *[None] * 9)
        values = [getattr(result, f.name) for f in fields(RetrainResult) if f.name != "registration"]
        rows.append((time, values[0], psi, drifted, *values[1:]))
    return spark.createDataFrame(rows, "check_ts timestamp, " + RESULT_SCHEMA.replace("long, n_train", "long, max_psi double, drifted boolean, n_train"))


def result_frame(spark: SparkSession, results: list[RetrainResult], with_run: bool = False) -> DataFrame:
    names = [f.name for f in fields(RetrainResult) if f.name != "registration"]
    rows = [tuple(getattr(r, n) for n in names) for r in results]
    if with_run:
        rows = [(i + 1, *r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "run int, " + RESULT_SCHEMA)
    return spark.createDataFrame(rows, RESULT_SCHEMA)
