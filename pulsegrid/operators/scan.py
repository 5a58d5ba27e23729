"""Ordered scans per key that stay parallel when one key holds much of the data.

A running max, running sum or previous value per sensor is a window with
``partitionBy(key).orderBy(...)``; Spark runs each key in one task, so a hub
sensor with a third of all rows would become one huge task. Here a key whose
row count exceeds ``rows_per_chunk`` (found from a sample) is cut into
contiguous chunks of its order; each chunk is scanned in its own task, chunk totals (a table of
keys x chunks, far smaller than the data) get a prefix scan of their own, and
the two are combined. All three scans are monoids, so the result equals the
plain window. Keys below the threshold form a single chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# A bounds table larger than this is joined by shuffle, not broadcast.
BROADCAST_ROW_LIMIT = 200_000


@dataclass(frozen=True)
class Scan:
    """One running computation.

    kind ``max_before``: max of ``value`` over strictly earlier rows.
    kind ``sum_through``: sum of ``value`` over earlier rows and this one.
    kind ``previous``: ``value`` of the immediately preceding row.
    """

    kind: str
    value: Column
    name: str


# Sampled rows expected from a key right at the threshold; a key is taken as hot
# when its sample holds more than half of this.
SAMPLED_ROWS_AT_THRESHOLD = 1000


@dataclass(frozen=True)
class HotKeys:
    """Keys holding more than a threshold of rows (``keys`` columns), checkpointed."""

    table: DataFrame
    count: int

    def side(self) -> DataFrame:
        """The table for a join: broadcast when its row count allows."""
        return F.broadcast(self.table) if self.count <= BROADCAST_ROW_LIMIT else self.table


def hot_keys(df: DataFrame, keys: list[str], rows_per_chunk: int) -> HotKeys:
    """The keys with more than ``rows_per_chunk`` rows, found from a sample.

    Counting every row per key would cost a shuffle of all keys when keys are
    many; a sample sized so that a key at the threshold shows about
    ``SAMPLED_ROWS_AT_THRESHOLD`` rows finds the same hot keys at a tiny
    fraction of that. Small thresholds count every row exactly. Results never
    depend on this choice: any chunking gives the same scan. The table is
    checkpointed, so plans that use it do not derive it again.
    """
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / rows_per_chunk)
    if fraction >= 1.0:
        src, limit = df, rows_per_chunk
    else:
        src, limit = df.sample(fraction=fraction, seed=7), SAMPLED_ROWS_AT_THRESHOLD // 2
    hot = (
        src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(*keys)
    ).checkpoint()
    return HotKeys(hot, hot.count())


def add_chunks(
    df: DataFrame,
    keys: list[str],
    order_value: Column,
    rows_per_chunk: int,
    *,
    hot: HotKeys | None = None,
) -> tuple[DataFrame, bool]:
    """Add ``_chunk``, non-decreasing in ``order_value`` within each key.

    Returns the frame and whether any key was split. Only the keys
    :func:`hot_keys` finds above ``rows_per_chunk`` rows are split, into
    about ``rows / rows_per_chunk`` equal-width ranges over the
    0.1%-99.9% span of their order value, with the tails in end chunks so a
    few wild values (epoch placeholders, far-future clocks) cannot squeeze
    all real rows into one chunk. ``hot`` passes keys already found by
    :func:`hot_keys`, so the input is not counted twice.
    """
    if hot is None:
        hot = hot_keys(df, keys, rows_per_chunk)
    n_hot = hot.count
    if n_hot == 0:
        return df.withColumn(CHUNK, F.lit(0).cast("long")), False
    hot_side = hot.side()
    bounds = (
        df.withColumn("_o", order_value.cast("double"))
        .join(hot_side, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.percentile_approx("_o", [0.001, 0.999], 1000).alias("_q"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            *keys,
            F.col("_q")[0].alias("_lo"),
            F.col("_q")[1].alias("_hi"),
            F.ceil(F.col("_n") / rows_per_chunk).alias("_m"),
        )
    ).checkpoint()
    # Like the hot keys, bounds are checkpointed: a small table read back, not re-derived.
    bounds_side = F.broadcast(bounds) if n_hot <= BROADCAST_ROW_LIMIT else bounds
    o = order_value.cast("double")
    width = (F.col("_hi") - F.col("_lo")) / F.col("_m")
    chunk = (
        F.when(F.col("_lo").isNull(), F.lit(0))
        .when(o < F.col("_lo"), F.lit(0))
        .when(o > F.col("_hi"), F.col("_m") + 1)
        .when(width <= 0, F.lit(1))
        .otherwise(F.least(F.col("_m"), F.floor((o - F.col("_lo")) / width) + 1))
    )
    out = (
        df.join(bounds_side, keys, "left")
        .withColumn(CHUNK, chunk.cast("long"))
        .drop("_lo", "_hi", "_m")
    )
    return out, True


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    scans: list[Scan],
    *,
    chunked: bool,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, computed per ``keys`` in ``order``.

    With ``chunked`` the frame must carry ``_chunk`` from :func:`add_chunks`.
    ``seed`` (``keys`` plus one column per ``max_before`` scan, same name as
    the scan) supplies a value that counts as coming before every row of its
    key, e.g. the last accepted time stored by an earlier load.
    """
    if not chunked:
        w = Window.partitionBy(*keys).orderBy(*order)
        for s in scans:
            df = df.withColumn(s.name, _local(s, w))
        return df if seed is None else _seeded(df, keys, scans, seed)

    parts = keys + [CHUNK]
    w_in = Window.partitionBy(*parts).orderBy(*order)
    local = df.withColumn("_first_in_chunk", F.row_number().over(w_in) == 1)
    for s in scans:
        local = local.withColumn(s.name, _local(s, w_in))

    summary_aggs = []
    for i, s in enumerate(scans):
        if s.kind == "max_before":
            summary_aggs.append(F.max(s.value).alias(f"_t{i}"))
        elif s.kind == "sum_through":
            summary_aggs.append(F.sum(s.value).alias(f"_t{i}"))
        else:
            summary_aggs.append(F.max_by(s.value, F.struct(*order)).alias(f"_t{i}"))
    # Totals come from the input with map-side partial aggregation, so this
    # branch costs a column-pruned scan and a shuffle of one row per chunk
    # and map task, not a second shuffle of the data.
    summary = df.groupBy(*parts).agg(*summary_aggs)
    if seed is not None:
        seed_row = seed.select(
            *keys,
            F.lit(-1).cast("long").alias(CHUNK),
            *[
                (F.col(s.name) if s.kind == "max_before" else F.lit(None)).alias(f"_t{i}")
                for i, s in enumerate(scans)
            ],
        )
        summary = summary.unionByName(seed_row)
    w_ch = Window.partitionBy(*keys).orderBy(CHUNK)
    before = w_ch.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    for i, s in enumerate(scans):
        t = F.col(f"_t{i}")
        if s.kind == "max_before":
            prefix_cols.append(F.max(t).over(before).alias(f"_p{i}"))
        elif s.kind == "sum_through":
            prefix_cols.append(F.sum(t).over(before).alias(f"_p{i}"))
        else:
            prefix_cols.append(F.lag(t).over(w_ch).alias(f"_p{i}"))
    prefix = summary.select(*parts, *prefix_cols)

    out = local.join(prefix, parts, "left")
    for i, s in enumerate(scans):
        p, v = F.col(f"_p{i}"), F.col(s.name)
        if s.kind == "max_before":
            combined = F.greatest(v, p)
        elif s.kind == "sum_through":
            # NULL only when every value so far is NULL, as the plain window.
            combined = F.when(v.isNull() & p.isNull(), F.lit(None)).otherwise(
                F.coalesce(v, F.lit(0)) + F.coalesce(p, F.lit(0))
            )
        else:
            combined = F.when(F.col("_first_in_chunk"), p).otherwise(v)
        out = out.withColumn(s.name, combined)
    return out.drop("_first_in_chunk", *[f"_p{i}" for i in range(len(scans))])


def _seeded(scanned: DataFrame, keys: list[str], scans: list[Scan], seed: DataFrame) -> DataFrame:
    """Scans of whole keys, with the values that come before each key's rows counted in."""
    raised = [s.name for s in scans if s.kind == "max_before"]
    first = seed.groupBy(*keys).agg(*[F.max(name).alias(f"_seed_{name}") for name in raised])
    out = scanned.join(first, keys, "left")
    for name in raised:
        out = out.withColumn(name, F.greatest(name, f"_seed_{name}"))
    return out.drop(*[f"_seed_{name}" for name in raised])


def _local(s: Scan, w) -> Column:
    if s.kind == "max_before":
        return F.max(s.value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if s.kind == "sum_through":
        return F.sum(s.value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    if s.kind == "previous":
        return F.lag(s.value).over(w)
    raise ValueError(f"unknown scan kind {s.kind!r}")
