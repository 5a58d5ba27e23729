"""Deal rows into shards that all hold the same mixture of sources.

Each source's rows are shuffled by a seeded hash and numbered. A row's number
over the size of its source, its fractional rank, says how far through the
whole it belongs. Sorted by it, any stretch of the rows holds each source in
proportion, so cuts at equal counts give shards that match the mixture: a
source's rows in two shards differ by a few at most, and the shards' sizes by
one. Sources are shifted against each other by a fraction of their own, so
that rare ones don't all meet in the middle.

Sorting and numbering see ids and hashes only. Tasks get equal ranges of the
shuffled order, whichever source the rows come from, so a source of any size
is spread; the texts move once, to meet their places.

The same seed deals the same rows alike. Rows without a source are a source of
their own. Repeated rows are dealt one by one; of rows equal in every key
column, the order read decides. A column named ``shard`` or ``slot`` is
replaced; other columns are kept. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import written

ROWS_PER_TASK = 1_000_000


def _earlier(counts: DataFrame, by: str, within: list[str]) -> Column:
    """The sum of ``count`` over the rows before this one."""
    return F.coalesce(F.sum("count").over(Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _fractional_ranks(rows: DataFrame, tasks: int, seed: int) -> DataFrame:
    """``rows`` (id, source, place) with ``fraction``: how far through its source, in the order of places, a row is."""
    ranges = rows.repartitionByRange(tasks, "place", "id").withColumn("range", F.spark_partition_id())
    ranges = written(ranges, "shuffled-rows")
    counts = ranges.groupBy("source", "range").count()
    counts = counts.select("source", "range", _earlier(counts, "range", ["source"]).alias("earlier"), F.sum("count").over(Window.partitionBy("source")).alias("size"))
    number = F.row_number().over(Window.partitionBy("source", "range").orderBy("place", "id")) - 1
    shift = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / (1 << 30)
    numbered = ranges.withColumn("number", number).join(counts, ["source", "range"])
    return numbered.select("id", "place", ((F.col("number") + F.col("earlier") + shift) / F.col("size")).alias("fraction"))


def _positions(ranked: DataFrame, tasks: int) -> DataFrame:
    """(id, position) in the order of fractions, which are spread evenly from 0 to 1."""
    ranked = written(ranked.withColumn("stretch", F.floor(F.col("fraction") * tasks)), "fractional-ranks")
    counts = ranked.groupBy("stretch").count()
    # One row per million rows of the input.
    counts = counts.select("stretch", _earlier(counts, "stretch", []).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "place", "id")) - 1
    return ranked.withColumn("number", number).join(counts, "stretch").select("id", (F.col("number") + F.col("earlier")).alias("position"))


def deal(docs: DataFrame, shards: int, *, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"), seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0)."""
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.monotonically_increasing_id().alias("id"),
        F.xxhash64(source).alias("source"), F.xxhash64(F.lit(seed), *key).alias("place"),
    )
    rows = written(rows, "rows-to-deal")
    total = rows.count()
    tasks = total // ROWS_PER_TASK + 1
    places = _positions(_fractional_ranks(rows.select("id", "source", "place"), tasks, seed), tasks)
    shard = F.expr(f"int(position * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    places = places.withColumn("shard", shard).select("id", "shard", (F.col("position") - first).alias("slot"))
    return rows.join(places, "id").select("row.*", "shard", "slot")


def write_shards(dealt: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, its rows in the order of their slots from file to file."""
    shards = dealt.agg(F.max("shard")).first()[0]
    ranges = dealt.repartitionByRange(((shards or 0) + 1) * files_per_shard, "shard", "slot")
    ranges.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
