"""Ingest jobs: the packet feed, its parsing and validation, and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.jobs.common import fresh_warehouse, ingested, packets
from pulsegrid.plans import validate as V
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.storage import (
    HEALTH_COLUMNS, HOT_COLUMNS, QUARANTINE_COLUMNS, latest_per_key,
)
from pulsegrid.session import new_folder
from pulsegrid.sources.packets import distinct_deliveries, spread
from pulsegrid.spec import PACKET_FIELDS, all_flag_names


def packet_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivery: seq, ts_ing and the raw text as sent."""
    return distinct_deliveries(packets(spark, data_dir)).select("seq", "ts_ing", "raw")


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery split into its six fields as JSON text, or marked malformed."""
    parsed = V.parse_packets(distinct_deliveries(packets(spark, data_dir)))
    return parsed.select("seq", "malformed", *PACKET_FIELDS)


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivery once, write all tables, return the validated samples."""
    wh = fresh_warehouse(spark)
    ingest_load(packets(spark, data_dir), wh)
    return wh.samples()


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables if absent, load the packets, list the tables."""
    wh = fresh_warehouse(spark)
    wh.create_tables()
    ingest_load(packets(spark, data_dir), wh)
    return wh.catalog()


def latest_per_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored hot-row version collapsed to the latest delivery per sensor and millisecond."""
    return latest_per_key(ingested(spark, data_dir).read("hot_vitals").select(*HOT_COLUMNS))


def packet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed and sensor-less deliveries, kept with their raw text."""
    return ingested(spark, data_dir).read("quarantine").select(*QUARANTINE_COLUMNS)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample time of every validated delivery; the epoch when unparseable."""
    fields = V.read_fields(V.parse_packets(distinct_deliveries(packets(spark, data_dir))))
    return fields.select("seq", "sensor_id", "ts_smp", "ts_invalid")


def impossible_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """TS_INV / TS_IMP / NULL per validated delivery, by sensor in seq order."""
    fields = V.read_fields(V.parse_packets(spread(packets(spark, data_dir)))).select("seq", "sensor_id", "ts_ing", "ts_smp", "ts_invalid")
    # The order check reads its input several times where sensors are busy, so packets are parsed into a table first.
    parsed = new_folder(spark, "parsed")
    fields.write.parquet(parsed)
    return V.check_order(spark.read.schema(fields.schema).parquet(parsed)).select("seq", "sensor_id", "ts_smp", "ts_ing", "ts_flag")


def validate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measurements as doubles, each OK, INV (kept) or NAN."""
    fields = V.read_fields(V.parse_packets(distinct_deliveries(packets(spark, data_dir))))
    cols = ["seq"]
    for name in ("hr", "temp", "SpO2", "battery"):
        cols += [name, f"{name}_status"]
    return fields.select(*cols)


def packet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validated delivery's ordered flag list and its length."""
    samples = ingested(spark, data_dir).samples()
    return samples.select("seq", "sensor_id", "flags", F.size("flags").alias("n_flags"))


def hot_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-vitals table: latest delivery per sensor and millisecond."""
    return ingested(spark, data_dir).hot_vitals().select(*HOT_COLUMNS)


def health_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-health log: every flagged sample."""
    return ingested(spark, data_dir).read("health_events").select(*HEALTH_COLUMNS)


def long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four warehouse readings per validated sample, each with one quality code."""
    return ingested(spark, data_dir).readings()


def readings_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-partitioned readings table read back after a load and a replay."""
    wh = fresh_warehouse(spark)
    feed = packets(spark, data_dir)
    ingest_load(feed, wh)
    ingest_load(feed, wh)  # a replayed load must add nothing
    return wh.readings()


def flag_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of readings per modality and quality code."""
    return (
        ingested(spark, data_dir).readings()
        .groupBy("modality", "flag_type_code")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def hot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health log as typed values with one 0/1 column per flag name."""
    health = ingested(spark, data_dir).read("health_events")
    flag_cols = [
        F.array_contains("flags", name).cast("int").alias(name) for name in all_flag_names()
    ]
    return health.select(
        "seq", "sensor_id", "ts_smp", "ts_ing", "hr", "temp", "SpO2", "battery", *flag_cols
    )


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored sample time per sensor in hot_vitals."""
    return (
        ingested(spark, data_dir).hot_vitals()
        .groupBy("sensor_id").agg(F.max("ts_smp").alias("last_ts_smp"))
    )

