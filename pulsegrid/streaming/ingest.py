"""Continuous ingest with per-sensor state.

Each micro-batch is parsed once into a table of its own and then stored like a
load: malformed and sensor-less deliveries in the quarantine, the others in
samples after the order check. The state is each sensor's latest accepted
sample time, never expired. It is written beside the query's checkpoint, once
per micro-batch, and a micro-batch starts from the state that the one before
it left. So the order check is one ordered scan, which also spreads a busy
sensor's rows over many tasks.

A delivery that reaches the stream after later ones is kept and checked
against the times accepted by then. A repeated delivery leaves the state as it
is and keeps the flags it was first stored with. Samples are stored first,
once per ``seq``; the other tables are appended from the stored samples. So a
micro-batch that failed halfway is completed when it comes again, and one that
was complete adds nothing, however late it comes.

No watermark is used: late samples are flagged TS_IMP and kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.plans import validate as V
from pulsegrid.plans.ingest import derive_tables, note_accepted, parsed_once, store_quarantined, touched
from pulsegrid.plans.storage import Warehouse
from pulsegrid.sources.packets import PACKET_SCHEMA

STATE_SCHEMA = "sensor_id string, last_ts_smp timestamp"


def packet_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Packet deliveries arriving as Parquet files in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(PACKET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_samples_batch(
    warehouse: Warehouse, batch: DataFrame, dates: list[dt.date] | None = None, seqs: tuple[int, int] | None = None
) -> None:
    """Append one micro-batch of checked rows to samples, and from there to health, readings and hot.

    ``dates`` and ``seqs`` are the ingestion dates and the range of ``seq`` it may touch, found from the rows unless given.
    """
    checked = V.flag_list(batch).select(*V.SAMPLE_COLUMNS)
    if dates is None:
        dates, seqs = touched(checked)
    if not dates:
        return
    warehouse.append_new("samples", checked, dates, seqs)
    samples = warehouse.partitions("samples", dates)
    if samples is not None:
        derive_tables(warehouse, samples, dates, seqs)
        note_accepted(warehouse, samples, dates[0])


def write_batch(warehouse: Warehouse, packets: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store one micro-batch of packets, checked against the state before it, and write the state after it."""
    load = parsed_once(packets, warehouse)
    dates, seqs = touched(load)
    good = load.where(F.col("reason").isNull()).drop("reason", "raw")
    seed = None
    if batch_id > 0:
        # A micro-batch that came again has written its state again, so the latest time counts.
        seed = warehouse.spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/{batch_id - 1}")
        seed = seed.groupBy("sensor_id").agg(F.max("last_ts_smp").alias("last_ts_smp"))
    if dates:
        store_quarantined(warehouse, load, dates, seqs)
        write_samples_batch(warehouse, V.check_order(good, seed=seed), dates, seqs)
    state = good.select("sensor_id", V.candidate_time().alias("last_ts_smp")).where("last_ts_smp is not null")
    state = state if seed is None else state.union(seed)
    state.groupBy("sensor_id").agg(F.max("last_ts_smp").alias("last_ts_smp")).write.mode("append").parquet(f"{state_dir}/{batch_id}")


def start_ingest(
    packets: DataFrame, warehouse: Warehouse, checkpoint_dir: str, *, available_now: bool = False
) -> list[StreamingQuery]:
    """Start the ingest of a packet stream into all tables of the warehouse."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(warehouse, df, batch_id, f"{checkpoint_dir}/accepted")

    writer = packets.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/samples")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start()]
