"""Running the store: archived logs, and day by day with expiry of the live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.jobs.common import fresh_warehouse, packets
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.storage import Warehouse
from pulsegrid.plans.validate import SAMPLE_COLUMNS, has_flag
from pulsegrid.sources.text_files import read_archive
from pulsegrid.spec import TS_IMP

RETENTION = dt.timedelta(days=7)
LOAD_LOG = (
    "load_date date, n_deliveries long, n_samples long, n_quarantined long, n_impossible long, "
    "n_hot long, n_health long, n_readings long"
)


def load_archive(
    spark: SparkSession, path: str, loaded_at: dt.datetime, *, source_zone: str, separator: str | None = None
) -> DataFrame:
    """Load an archived packet log, newest record first, into a new warehouse.

    Returns the validated samples with ``line_no``, the place of their record
    in the log, counted from 1 at the top. Sample times without an offset are
    wall-clock times in ``source_zone``.
    """
    wh = fresh_warehouse(spark, "archive-warehouse")
    log = read_archive(spark, path, loaded_at, separator=separator)
    ingest_load(log, wh, source_zone=source_zone)
    line_no = (F.lit(log.count() + 1) - F.col("seq")).alias("line_no")
    return wh.samples().select(line_no, *SAMPLE_COLUMNS[1:])


def ingested_on(feed: DataFrame, date: dt.date) -> DataFrame:
    """The deliveries of one UTC date, as a range of times, so that the scan skips the parts of the feed that hold other days."""
    start, end = (F.lit(d).cast("timestamp") for d in (date, date + dt.timedelta(days=1)))
    return feed.where((F.col("ts_ing") >= start) & (F.col("ts_ing") < end))


def load_day(feed: DataFrame, warehouse: Warehouse, date: dt.date, retention: dt.timedelta = RETENTION) -> tuple:
    """Load the deliveries ingested on one UTC date, expire old live rows, and count what the load brought and left.

    Loading the latest day again changes nothing.
    """
    load = ingested_on(feed, date)
    ingest_load(load, warehouse)
    newest = load.agg(F.max(F.unix_micros("ts_ing"))).first()[0]
    warehouse.expire(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest) - retention)
    samples = warehouse.partitions("samples", [date]).agg(F.count("*"), F.count_if(has_flag(TS_IMP))).first()
    bad = warehouse.partitions("quarantine", [date])
    n_bad = 0 if bad is None else bad.count()
    tables = warehouse.hot_vitals(), warehouse.read("health_events"), warehouse.read("readings")
    return date, samples[0] + n_bad, samples[0], n_bad, samples[1], *(t.count() for t in tables)


def daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the packets day by day into one store and log every load.

    The live tables (recent vitals, device health) keep a week; readings and
    quarantine keep everything.
    """
    feed, wh = packets(spark, data_dir), fresh_warehouse(spark, "daily-warehouse")
    dates = sorted(r[0] for r in feed.select(F.to_date("ts_ing")).distinct().collect())
    # One load after the other, as the days come; a log row each.
    return spark.createDataFrame([load_day(feed, wh, date) for date in dates], LOAD_LOG)
