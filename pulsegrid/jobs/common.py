"""Shared plumbing for jobs: session prep, input paths and the ingested warehouse."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.storage import Warehouse
from pulsegrid.session import new_folder, prepare
from pulsegrid.sources.packets import read_packets
from pulsegrid.sources.tables import read_table

_lock = threading.Lock()
_ingested: dict[tuple[str, str], tuple[int, Warehouse]] = {}


def packets_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/packets.parquet"


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_packets(spark, packets_path(data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    prepare(spark)
    return Warehouse(spark, new_folder(spark, purpose))


def _files_version(spark: SparkSession, path: str) -> int:
    """A number that changes when files under ``path`` are added, replaced or removed; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.expr("bit_xor(xxhash64(path, modificationTime, length))")).first()[0] or 0


def ingested(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse holding one full load of ``data_dir``'s packets as they are now."""
    prepare(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    version = _files_version(spark, packets_path(data_dir))
    with _lock:
        loaded, wh = _ingested.get(key, (None, None))
        if wh is None or loaded != version or not wh.exists("readings"):
            wh = fresh_warehouse(spark)
            ingest_load(packets(spark, data_dir), wh)
            _ingested[key] = (version, wh)
        return wh
