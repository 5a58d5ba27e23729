"""Batch ingest: packets → quarantine, samples, readings, health log, hot vitals.

One load is three Spark stages of real work: a map-only parse written to a
staging folder (so the Python step runs once), the order check (one shuffle
by sensor, chunked for hot sensors), and the appends.

``samples`` is the ledger: a delivery's flags are decided once, when it is
stored there, and every other table is appended from the stored samples. So a
load that failed halfway, or that comes again, whole or in part, completes
the tables and changes nothing else.

A load's cost follows its own size. It looks up stored deliveries only in the
ingestion dates it touches, and takes each sensor's latest accepted time from
a small table of snapshots.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.plans.storage import QUARANTINE_COLUMNS, Warehouse, health_rows, hot_rows, long_readings
from pulsegrid.plans.validate import DEFAULT_ROWS_PER_CHUNK, accepted_time, flagged_samples, packet_fields
from pulsegrid.sources.packets import spread
from pulsegrid.spec import MODALITIES


def last_seen(hot_versions: DataFrame) -> DataFrame:
    """Newest stored sample time per sensor (milliseconds, as stored)."""
    return hot_versions.groupBy("sensor_id").agg(F.max("ts_smp").alias("last_ts_smp"))


def latest_accepted(samples: DataFrame) -> DataFrame:
    """Latest accepted sample time per sensor, to the microsecond."""
    latest = samples.groupBy("sensor_id").agg(F.max(accepted_time()).alias("last_ts_smp"))
    return latest.where(F.col("last_ts_smp").isNotNull())


def accepted_before(warehouse: Warehouse, date: dt.date) -> DataFrame | None:
    """Latest accepted time per sensor over all deliveries ingested before ``date``.

    The newest older snapshot, with the samples stored since: none when loads come day by day.
    """
    month = days(date - dt.timedelta(days=31), date - dt.timedelta(days=1))
    snapshots = warehouse.dates("last_accepted", month) or [d for d in warehouse.dates("last_accepted") if d < date]
    if snapshots:
        since = warehouse.partitions("samples", days(snapshots[-1] + dt.timedelta(days=1), date - dt.timedelta(days=1)))
        latest = warehouse.partitions("last_accepted", snapshots[-1:]).select("sensor_id", "last_ts_smp")
        if since is not None:
            latest = latest.union(latest_accepted(since))
    elif warehouse.exists("samples"):
        latest = latest_accepted(warehouse.read("samples").where(F.col("ing_date") < date))
    else:
        return None
    return latest.groupBy("sensor_id").agg(F.max("last_ts_smp").alias("last_ts_smp"))


def days(first: dt.date, last: dt.date) -> list[dt.date]:
    """All dates from first to last."""
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def note_accepted(warehouse: Warehouse, samples: DataFrame, first: dt.date, opens: dt.date | None = None, seed: DataFrame | None = None) -> None:
    """Keep the snapshots of accepted times true after samples ingested from ``first`` on were stored.

    A snapshot holds the deliveries up to its date, in one or more rows per
    sensor, of which the latest time counts. So new samples are added to each
    snapshot from their date on. ``opens`` is the date of a new snapshot, which begins with ``seed``.
    """
    stored = [d for d in warehouse.dates("last_accepted") if d >= first]
    new = opens is not None and opens not in stored
    if not stored and not new:
        return
    snapshots = F.lit(stored + [opens] * new)
    latest = samples.groupBy("sensor_id", "ing_date").agg(F.max(accepted_time()).alias("last_ts_smp")).where("last_ts_smp is not null")
    rows = latest.select("sensor_id", "last_ts_smp", F.explode(F.filter(snapshots, lambda d: d >= F.col("ing_date"))).alias("ing_date"))
    if new and seed is not None:
        rows = rows.union(seed.select("sensor_id", "last_ts_smp", F.lit(opens).alias("ing_date")))
    rows = rows.groupBy("sensor_id", "ing_date").agg(F.max("last_ts_smp").alias("last_ts_smp"))
    rows.write.mode("append").partitionBy("ing_date").parquet(warehouse.path("last_accepted"))


def parsed_once(packets: DataFrame, warehouse: Warehouse, source_zone: str = "UTC") -> DataFrame:
    """The fields of all deliveries, from a table they are parsed into, as a load reads them several times."""
    fields = packet_fields(spread(packets), source_zone, keep=("reason", "raw"))
    fields = fields.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))
    staging = f"{warehouse.root}/_staging/{uuid.uuid4().hex}"
    fields.write.parquet(staging)
    return warehouse.spark.read.schema(fields.schema).parquet(staging)


def store_quarantined(warehouse: Warehouse, load: DataFrame, dates: list[dt.date], seqs: tuple[int, int]) -> None:
    """Append the malformed and sensor-less deliveries of a parsed load with their raw text."""
    bad = load.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).dropDuplicates(["seq"])
    warehouse.append_new("quarantine", bad, dates, seqs)


def ingest_load(
    packets: DataFrame,
    warehouse: Warehouse,
    *,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    resume: bool = True,
    source_zone: str = "UTC",
) -> None:
    """Validate one load of packet deliveries and append it to every table.

    With ``resume``, order checks go on from the stored deliveries. Sample
    times without an offset are wall-clock times in ``source_zone``.
    """
    load = parsed_once(packets, warehouse, source_zone)
    # The dates one load touches: a short list, bounded by days of data.
    dates, seqs = touched(load)
    if not dates:
        return

    store_quarantined(warehouse, load, dates, seqs)
    good = load.where(F.col("reason").isNull()).drop("reason", "raw")
    stored = warehouse.partitions("samples", days(dates[0], dates[-1]))
    seed = accepted_before(warehouse, dates[0]) if resume else None
    new, complete = good, False
    if stored is not None:
        known = stored.where(F.col("seq").between(*seqs)).select("seq")
        if known.count():
            new = good.join(known, "seq", "left_anti")
            complete = new.select("seq").isEmpty()
    if not complete:
        warehouse.append("samples", flagged_samples(new, seed=seed, stored=stored if resume else None, rows_per_chunk=rows_per_chunk), dates)

    period = warehouse.partitions("samples", days(dates[0], dates[-1]))
    derive_tables(warehouse, warehouse.partitions("samples", dates), dates, seqs)
    note_accepted(warehouse, period, dates[0], opens=dates[-1] if resume else None, seed=seed)


def touched(load: DataFrame) -> tuple[list[dt.date], tuple[int, int]]:
    """The ingestion dates of a load, and its least and greatest ``seq``."""
    rows = load.groupBy(F.to_date("ts_ing").alias("date")).agg(F.min("seq").alias("first"), F.max("seq").alias("last")).collect()
    if not rows:
        return [], (0, 0)
    return sorted(r["date"] for r in rows), (min(r["first"] for r in rows), max(r["last"] for r in rows))


def derive_tables(warehouse: Warehouse, samples: DataFrame | None, dates: list[dt.date], seqs: tuple[int, int]) -> None:
    """Append what stored samples of these ingestion dates and this range of ``seq`` add to the tables derived from them.

    Samples are read as they are stored, by date, so nothing is shuffled. The
    readings of each modality are made and sorted on their own, which takes a
    quarter of the memory and gives each file one modality.
    """
    if samples is None:
        return
    samples = samples.where(F.col("seq").between(*seqs)).drop("ing_date")

    def append(name: str, rows: DataFrame, partitions: list[dt.date]) -> None:
        # The table holds nothing else of these deliveries, so where it has as many rows it has all of them.
        stored = warehouse.partitions(name, partitions)
        if stored is not None:
            n = stored.where(F.col("seq").between(*seqs) & F.to_date("ts_ing").isin(dates)).count()
            if n and n == rows.count():
                return
        warehouse.append_new(name, rows, partitions, seqs)

    append("health_events", health_rows(samples), dates)
    readings = reduce(DataFrame.unionByName, [long_readings(samples, (m,)) for m in MODALITIES])
    sampled = [r[0] for r in long_readings(samples, MODALITIES[:1]).select("smp_date").distinct().collect()]
    append("readings", readings, sampled)
    append("hot_vitals", hot_rows(samples), dates)
