"""Packets in raw text files, one packet per record.

Records are numbered without sorting them. A file scan keeps their order
within each byte block of a file, so a record's position is its distance from
the first or last row id of its block. The records of all earlier blocks are
added from a table with one row per block, so the numbers are the same however
the files are split for reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.session import kept


def _records(spark: SparkSession, path: str, separator: str | None) -> DataFrame:
    """Records with their file, its modification time, their block and a row id that rises within it."""
    reader = spark.read if separator is None else spark.read.option("lineSep", separator)
    return reader.text(path).select(
        F.col("value").alias("raw"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("ts_ing"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _numbered(records: DataFrame, blocks: list[Column], upwards: bool) -> DataFrame:
    """``records`` with ``seq`` from 1: block after block in the given order, each from its top or ``upwards`` from its end."""
    counted = records.groupBy("ts_ing", "_path", "_block").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"), F.count("*").alias("_n"))
    earlier = Window.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select("_path", "_block", "_first", "_last", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_last") - F.col("_row") if upwards else F.col("_row") - F.col("_first")
    # One row per block of a file: broadcast, so that records are neither moved nor gathered by their file.
    return records.join(F.broadcast(counted), ["_path", "_block"]).withColumn("seq", F.col("_before") + position + 1)


def read_text_packets(
    spark: SparkSession, landing_dir: str, *, separator: str | None = None, newest_first: bool = False
) -> DataFrame:
    """``seq``, ``ts_ing``, ``raw`` for every record of the text files in ``landing_dir``.

    Files arrive in the order of their modification times, then paths, and
    that time is their records' ``ts_ing``. Records are lines, or end with
    ``separator`` where packets may hold line breaks. With ``newest_first``, a
    file's last record is its oldest and arrives first.
    """
    blocks = [F.asc("ts_ing"), F.asc("_path"), F.desc("_block") if newest_first else F.asc("_block")]
    numbered = _numbered(_records(spark, landing_dir, separator), blocks, upwards=newest_first)
    # Row ids follow from how the files are split, so they are fixed before others use them.
    return kept(numbered.select("seq", "ts_ing", "raw"), "records")


def read_archive(spark: SparkSession, path: str, loaded_at: dt.datetime, *, separator: str | None = None) -> DataFrame:
    """``seq``, ``ts_ing``, ``raw`` for every record of an archived log whose newest record is at the top.

    The log is one file, or a folder of parts in the order of their names.
    The last record arrived first; all are ingested at ``loaded_at``.
    """
    numbered = _numbered(_records(spark, path, separator), [F.desc("_path"), F.desc("_block")], upwards=True)
    return kept(numbered.select("seq", F.lit(loaded_at).cast("timestamp").alias("ts_ing"), "raw"), "records")
