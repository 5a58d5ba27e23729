"""The raw packet feed: one row per delivery of one packet line.

Arrival order is the broker's ``seq`` and ``ts_ing`` is stamped on arrival;
both come with the data and are never taken from the clock or from a file
position. A replayed delivery repeats a whole row under the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts_ing", T.TimestampType(), False),
        T.StructField("raw", T.StringType(), False),
    ]
)


def read_packets(spark: SparkSession, path: str) -> DataFrame:
    """Packet deliveries from a Parquet table, with an explicit schema."""
    return spark.read.schema(PACKET_SCHEMA).parquet(path)


def distinct_deliveries(packets: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a ``seq`` are copies of one delivery."""
    return packets.dropDuplicates(["seq"])


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before per-row work.

    A large input already has many splits and is returned unchanged; a
    small one in a single big row group is spread round-robin.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
