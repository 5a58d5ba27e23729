"""Resumed loads and hot-table maintenance: upsert, resume, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.jobs.common import fresh_warehouse, ingested, packets
from pulsegrid.jobs.monitoring import _as_of
from pulsegrid.operators.rank import RANK, global_rank
from pulsegrid.plans import validate as V
from pulsegrid.plans.ingest import ingest_load, last_seen, parsed_once
from pulsegrid.plans.monitoring import hot_retention as retain
from pulsegrid.plans.storage import HOT_COLUMNS, hot_rows


def median_seq(feed: DataFrame) -> int:
    """The median distinct seq: the first load is seq at or below it."""
    seqs = feed.select("seq").distinct()
    ranked, n = global_rank(seqs, ["seq"], F.col("seq"))
    cut = (n + 1) // 2
    return ranked.where(F.col(RANK) == cut).first()["seq"]


def _halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = packets(spark, data_dir)
    m = median_seq(feed)
    return feed.where(F.col("seq") <= m), feed.where(F.col("seq") > m)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads split at the median seq, the second resumed from stored hot rows.

    The second load is delivered twice; the replay changes nothing.
    """
    first, second = _halves(spark, data_dir)
    wh = fresh_warehouse(spark)
    ingest_load(first, wh)
    ingest_load(second, wh)
    ingest_load(second, wh)
    return wh.samples()


def resume_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order checks of the later deliveries, seeded from the earlier ones' hot rows."""
    first, second = _halves(spark, data_dir)
    wh = fresh_warehouse(spark)
    ingest_load(first, wh)
    seed = last_seen(wh.read("hot_vitals"))
    later = parsed_once(second, wh).where(F.col("reason").isNull()).drop("reason", "raw")
    checked = V.check_order(later, seed=seed)
    return checked.select("seq", "sensor_id", "ts_smp", "ts_flag")


def hot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later deliveries' hot rows into the earlier ones' stored table, twice."""
    samples = ingested(spark, data_dir).samples()
    m = median_seq(packets(spark, data_dir))
    wh = fresh_warehouse(spark)
    wh.append_new("hot_vitals", hot_rows(samples.where(F.col("seq") <= m)))
    later = hot_rows(samples.where(F.col("seq") > m))
    wh.append_new("hot_vitals", later)
    wh.append_new("hot_vitals", later)
    versions = wh.read("hot_vitals").groupBy("sensor_id", "ts_smp").agg(
        F.count(F.lit(1)).alias("n_versions")
    )
    return wh.hot_vitals().join(versions, ["sensor_id", "ts_smp"]).select(*HOT_COLUMNS, "n_versions")


def hot_retention(
    spark: SparkSession, data_dir: str, retention: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Expire hot rows ingested more than ``retention`` before the newest delivery."""
    wh = ingested(spark, data_dir)
    snapshot = wh.path(f"hot_vitals_snapshot_{int(retention.total_seconds())}")
    retain(wh.read("hot_vitals").select(*HOT_COLUMNS), _as_of(spark, data_dir), retention).write.mode(
        "overwrite"
    ).parquet(snapshot)
    return spark.read.parquet(snapshot).select(*HOT_COLUMNS)
