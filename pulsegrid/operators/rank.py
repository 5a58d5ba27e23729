"""Exact global rank of rows in a total order, without a single-task window.

``Window.orderBy`` with no partition sorts everything in one task. Instead
the leading order value is cut into contiguous ranges (one range unless the
input is large), rows are numbered within each range in parallel, and each
range is offset by the row count of the ranges before it, from a table with
one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.scan import CHUNK, add_chunks

RANK = "_rank"
DEFAULT_ROWS_PER_RANGE = 2_000_000


def global_rank(
    df: DataFrame,
    order: list[str],
    leading_value: Column,
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> tuple[DataFrame, int]:
    """Add ``_rank`` (1..n) by ``order`` ascending; return the frame and n.

    ``leading_value`` is a number non-decreasing in ``order`` (e.g. the
    micros of the first order column). Rows equal in every order column get
    distinct ranks in an arbitrary order among themselves.
    """
    keyed = df.withColumn("_all", F.lit(0))
    chunked, _ = add_chunks(keyed, ["_all"], leading_value, rows_per_range)
    counts = chunked.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        CHUNK,
        (F.sum("_n").over(Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        "_n",
    )
    # One row per range: a few thousand at most, so it is broadcast.
    offsets = offsets.checkpoint()
    n = offsets.agg(F.sum("_n")).first()[0] or 0
    w = Window.partitionBy(CHUNK).orderBy(*[F.col(c) for c in order])
    ranked = (
        chunked.join(F.broadcast(offsets.drop("_n")), CHUNK, "inner")
        .withColumn(RANK, F.row_number().over(w) + F.coalesce(F.col("_offset"), F.lit(0)))
        .drop("_all", CHUNK, "_offset")
    )
    return ranked, int(n)
