"""Connected components of an undirected graph held as a table of links.

Each round joins every node to the smallest node it is tied to and shortens
the paths that this leaves; within a task, a union-find first settles what its
rows tell. Rounds stop when every node points straight at the smallest node of
its component. Links stay distributed; each round is written to the shared
folder, so a lost executor costs no more than the tasks it ran.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import written

SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's links: each node with the smallest node it reaches."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    found = [(x, top) for x in list(parent) if (top := find(x)) != x]
    yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["node", "root"])


def _settled(links: DataFrame) -> tuple[DataFrame, bool]:
    """Links after a union-find in as few tasks as hold them, and whether one task saw them all."""
    links = written(links, "links")
    tasks = max(1, -(-links.count() // LINKS_PER_TASK))
    return written(links.coalesce(tasks).mapInArrow(_settle, SCHEMA), "links"), tasks == 1


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns) that is not the smallest of its component."""
    a, b = links.columns
    ties, done = _settled(links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("root")))
    while not done:
        least = ties.groupBy("node").agg(F.min("root").alias("least"), F.count_distinct("root").alias("n"))
        least = written(least, "least")
        up = least.select(F.col("node").alias("root"), F.col("least").alias("above"))
        chained = least.join(up.select("root"), F.col("least") == F.col("root"), "left_semi")
        if least.where("n > 1").isEmpty() and chained.isEmpty():
            return least.select("node", F.col("least").alias("root"))
        # A node's other roots belong to its smallest one; a root with a root of its own hands it down.
        sideways = ties.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ties = least.select("node", F.col("least").alias("root")).union(sideways)
        ties = ties.join(up, "root", "left").select("node", F.coalesce("above", "root").alias("root"), F.col("root").alias("was"), "above")
        ties = ties.select("node", "root").union(ties.where("above is not null").select(F.col("was").alias("node"), F.col("above").alias("root")))
        ties, done = _settled(ties.where("node != root").distinct())
    return ties
