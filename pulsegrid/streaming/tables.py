"""Streams over the stored tables: alerts, summaries, completeness and scores.

Ingest appends Parquet files to the warehouse tables; each downstream query
reads a table's new files as a stream with its own checkpoint, so every
table is kept current exactly once per file, across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.plans import episodes as E
from pulsegrid.plans import monitoring as MO
from pulsegrid.plans.models import MeanLabelModel
from pulsegrid.plans.storage import Warehouse
from pulsegrid.plans.validate import status_from_flags, ts_flagged
from pulsegrid.session import table_missing
from pulsegrid.spec import FEATURES, OK, PLACEHOLDER_DATE

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_smp", T.TimestampType()),
        T.StructField("ts_ing", T.TimestampType()),
        T.StructField("modality", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("flag_type_code", T.LongType()),
        T.StructField("smp_date", T.DateType()),
    ]
)
SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_smp", T.TimestampType()),
        T.StructField("ts_ing", T.TimestampType()),
        *[T.StructField(n, T.DoubleType()) for n in ("hr", "temp", "SpO2", "battery")],
        T.StructField("flags", T.ArrayType(T.StringType())),
        T.StructField("ing_date", T.DateType()),
    ]
)


def readings_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.readStream.schema(READINGS_SCHEMA).parquet(warehouse.path("readings"))


def samples_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.readStream.schema(SAMPLES_SCHEMA).parquet(warehouse.path("samples"))


def _start(frame: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _keep_totals(warehouse: Warehouse, name: str, rows: DataFrame, keys: list[str], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep the totals of a stream's rows per key: the maximum of ``max_`` columns, the sum of all others.

    A micro-batch adds its rows to the totals that the one before it left, so
    a repeated one changes nothing. The last two versions of the table are
    kept; no machine holds all keys in memory, as a state store would.
    """

    def version(batch_id: int) -> str:
        return f"{warehouse.path(name)}/slot={batch_id % 2}"

    def sink(new: DataFrame, batch_id: int) -> None:
        spark = warehouse.spark
        before = spark.read.schema(new.schema).parquet(version(batch_id - 1)) if batch_id else spark.createDataFrame([], new.schema)
        totals = [(F.max(c) if c.startswith("max_") else F.sum(c)).alias(c) for c in new.columns if c not in keys]
        after = before.unionByName(new).groupBy(*keys).agg(*totals).withColumn("v", F.lit(batch_id).cast("long"))
        after.write.mode("overwrite").parquet(version(batch_id))

    return _start(rows, sink, checkpoint, "append", available_now)


def _newest_totals(warehouse: Warehouse, name: str) -> DataFrame:
    versions = warehouse.read(name)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == F.lit(newest)).drop("v", "slot")


def start_vitals_summary(warehouse: Warehouse, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Daily per-sensor vital summaries, kept current as readings arrive.

    No watermark: a late reading updates the day of its sample time.
    """
    rows = MO.summary_parts(readings_stream(warehouse))
    return _keep_totals(warehouse, "vitals_summary_live", rows, MO.SUMMARY_KEYS, checkpoint, available_now)


def read_live_summary(warehouse: Warehouse) -> DataFrame:
    """The daily summaries of all readings streamed so far, as ``vitals_summary`` gives them."""
    return MO.summary_of_parts(_newest_totals(warehouse, "vitals_summary_live"))


def start_data_completeness(warehouse: Warehouse, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Per-sensor daily data-loss counts, kept current as readings arrive."""
    rows = MO.completeness_parts(readings_stream(warehouse))
    return _keep_totals(warehouse, "completeness_live", rows, MO.COMPLETENESS_COLUMNS[:2], checkpoint, available_now)


def read_live_completeness(warehouse: Warehouse) -> DataFrame:
    """The data-loss counts of all readings streamed so far, as ``data_completeness`` gives them."""
    return MO.completeness_of_parts(_newest_totals(warehouse, "completeness_live"))


def _alert_versions(warehouse: Warehouse) -> str:
    return warehouse.path("fever_alerts_live")


def read_live_alerts(warehouse: Warehouse, before_batch: int | None = None) -> DataFrame | None:
    """The newest alert snapshot (optionally the newest written before a batch)."""
    spark = warehouse.spark
    try:
        versions = spark.read.parquet(_alert_versions(warehouse))
    except AnalysisException as error:
        if not table_missing(error):
            raise
        return None
    if before_batch is not None:
        versions = versions.where(F.col("v") < before_batch)
    top = versions.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("v") == top).drop("v")


def _since(readings: DataFrame, first_date) -> DataFrame:
    """Readings on or after ``first_date``, plus the placeholder partition of flagged rows."""
    if first_date is None:
        return readings
    return readings.where(
        (F.col("smp_date") >= F.lit(first_date)) | (F.col("smp_date") == F.lit(PLACEHOLDER_DATE))
    ).where(F.col("ts_smp") >= F.lit(first_date).cast("timestamp"))


def update_alerts(warehouse: Warehouse, new_readings: DataFrame, batch_id: int) -> None:
    """Recompute the episodes a batch of readings can change and write a new snapshot.

    Per touched sensor, runs are rebuilt from the last stored non-high
    temperature row before the batch's earliest sample time (that row breaks
    every run, so nothing before it can change); alerts before it are kept.
    The breaking row is searched from the day before the batch's earliest
    sample, and over the whole history only for sensors with none there, so
    a batch costs what it can change, not the table's history.
    """
    temp = new_readings.where(F.col("modality") == "temp")
    touched = temp.groupBy("sensor_id").agg(F.min("ts_smp").alias("_low")).checkpoint()
    low = touched.agg(F.min(F.to_date("_low"))).first()[0]
    window_start = None if low is None else low - dt.timedelta(days=1)
    key = F.struct("ts_smp", "ts_ing", "seq")

    def breaking_rows(readings: DataFrame, sensors: DataFrame) -> DataFrame:
        return (
            E.high_temp_readings(readings).join(sensors, "sensor_id", "inner")
            .where(~F.col("is_high_temp") & (F.col("ts_smp") < F.col("_low")))
            .groupBy("sensor_id").agg(F.max(key).alias("_k"))
        )

    near = breaking_rows(_since(warehouse.readings(), window_start), touched)
    unresolved = touched.join(near, "sensor_id", "left_anti")
    far = breaking_rows(warehouse.readings(), unresolved)
    bounds = touched.join(near.unionByName(far), "sensor_id", "left").select("sensor_id", "_k").checkpoint()

    first_k = bounds.agg(
        F.min(F.to_date(F.col("_k.ts_smp"))).alias("d"), F.count_if(F.col("_k").isNull()).alias("open")
    ).first()
    redo_from = None if first_k["open"] else first_k["d"]
    redo = (
        _since(warehouse.readings(), redo_from).where(F.col("modality") == "temp")
        .join(bounds, "sensor_id", "inner")
        .where(F.col("_k").isNull() | (key > F.col("_k")))
        .drop("_k")
    )
    fresh = E.fever_alert(redo)
    old = read_live_alerts(warehouse, before_batch=batch_id)
    if old is None:
        kept = fresh.limit(0)
    else:
        cut = old.join(bounds.withColumn("_t", F.lit(True)), "sensor_id", "left")
        kept = cut.where(
            F.col("_t").isNull() | (F.col("_k").isNotNull() & (F.col("start_ts") <= F.col("_k.ts_smp")))
        ).select("sensor_id", "start_ts", "end_ts", "n_readings")
    snapshot = kept.unionByName(fresh).dropDuplicates(["sensor_id", "start_ts", "end_ts"])
    snapshot.withColumn("v", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{_alert_versions(warehouse)}/v={batch_id}"
    )


def start_fever_alert(warehouse: Warehouse, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Sustained-fever alerts kept current as readings arrive."""

    def sink(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            update_alerts(warehouse, df, batch_id)

    # Other readings can't change an alert, and their files are skipped.
    temperatures = readings_stream(warehouse).where(F.col("modality") == "temp")
    return _start(temperatures, sink, checkpoint, "append", available_now)


def scorable(samples: DataFrame) -> DataFrame:
    """Samples with no timestamp flag and valid hr, temp and SpO2."""
    ok = ~ts_flagged()
    for name in FEATURES:
        ok = ok & (status_from_flags(name) == OK)
    return samples.where(ok)


def start_scoring(
    warehouse: Warehouse, model_path: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Score each complete, valid sample with the saved model; exactly-once file sink."""
    model = MeanLabelModel.load(model_path)
    scored = model.transform(scorable(samples_stream(warehouse))).select(
        "seq", "sensor_id", "ts_smp", "score"
    )
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", warehouse.path("scores")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
