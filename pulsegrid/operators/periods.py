"""Unions of time periods and how much of them others cover, by a sweep over their ends.

Periods have ``start`` and ``end`` in microseconds since the epoch; ``end`` is not part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """The periods of each key joined where they overlap or touch, so that no moment is in two of them."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    numbered = periods.where("start < end").withColumn("_opens", opened).withColumn("_period", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_period")


def covered_time(periods: DataFrame, covers: DataFrame, key: str) -> DataFrame:
    """(key, total, covered): the length of each key's ``periods`` and of the part that its ``covers`` overlap, each moment counted once."""
    def ends(rows: DataFrame, inside: int, covered: int) -> DataFrame:
        change = lambda sign: (F.lit(sign * inside).alias("_inside"), F.lit(sign * covered).alias("_covered"))
        return rows.select(key, F.col("start").alias("_at"), *change(1)).union(rows.select(key, F.col("end").alias("_at"), *change(-1)))

    changes = ends(periods, 1, 0).union(ends(covers, 0, 1)).groupBy(key, "_at").agg(F.sum("_inside").alias("_inside"), F.sum("_covered").alias("_covered"))
    order = Window.partitionBy(key).orderBy("_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = changes.select(
        key, (F.lead("_at").over(order) - F.col("_at")).alias("_length"),
        (F.sum("_inside").over(so_far) > 0).alias("_in"), (F.sum("_covered").over(so_far) > 0).alias("_also"),
    ).where("_in")
    return steps.groupBy(key).agg(F.sum("_length").alias("total"), F.coalesce(F.sum(F.when(F.col("_also"), F.col("_length"))), F.lit(0)).alias("covered"))
