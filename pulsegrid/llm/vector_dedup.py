"""Near-duplicate vectors by cosine similarity.

Every vector is signed by which side of random hyperplanes it lies on, in
several tables. Vectors with one signature in a table share a bucket and are
compared exactly, in double precision, as blocks of a matrix product. A pair is
counted in the first table in which it meets. Links leave a task as counts per
vector and as ties to the smallest linked vector, never as all pairs of a
bucket; large buckets are compared block by block in separate tasks.

The number of tables is set so that a pair at the threshold meets in at least
one of them with probability ``RECALL``; closer pairs meet almost surely.

Null and zero vectors, and those that hold null or non-finite components, are
linked with nothing. ``vec_id`` is unique; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.components import components
from pulsegrid.llm.tables import written

SIMILARITY = 0.95
RECALL = 0.999
BUCKET_BLOCK = 1024


def usable(column: str) -> F.Column:
    """Whether a vector is non-null, non-empty and finite."""
    return F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _planes(length: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(20).standard_normal((length, tables * bits))


def _signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One integer per vector and table."""
    sides = vectors @ _planes(vectors.shape[1], tables, bits) > 0
    return sides.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches in the graph of one block."""
    low = ids.copy()
    while True:
        new = np.where(linked, low[None, :], low[:, None]).min(axis=1)
        if (new == low).all():
            return low
        low = new


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding)."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    good = rows.where(usable("embedding")).where(F.exists("embedding", lambda x: x != 0))
    n = good.count()
    bits = max(8, math.ceil(math.log2(max(n, 2))) - 3)
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - meet))

    @F.pandas_udf("array<long>")
    def sign(column: pd.Series) -> pd.Series:
        lengths = column.map(len)
        out = pd.Series(index=column.index, dtype=object)
        for _, part in column.groupby(lengths):
            out[part.index] = pd.Series(list(_signatures(_matrix(part), tables, bits)), index=part.index)
        return out

    signed = good.select("vec_id", "embedding", F.posexplode(sign("embedding")).alias("table", "signature"))
    signed = signed.withColumn("signature", F.col("signature") * 4096 + F.size("embedding") % 4096)
    buckets = written(signed.groupBy("table", "signature").count().where("count > 1"), "buckets")
    parts = F.ceil(F.col("count") / BUCKET_BLOCK).cast("int")
    placed = signed.join(buckets, ["table", "signature"]).withColumn("parts", parts)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    # Part p meets every part q: the pair of parts is named by its smaller and larger number.
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("table", "signature", "vec_id", "embedding", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(pdf["embedding"]), pdf["vec_id"].to_numpy()
        part, table = pdf["part"].to_numpy(), int(pdf["table"].iloc[0])
        unit = x / np.abs(x).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if pdf["low"].iloc[0] != pdf["high"].iloc[0]:
            linked &= part[:, None] != part[None, :]
        if table and linked.any():
            earlier = _signatures(x, tables, bits)[:, :table]
            for t in range(table):
                linked &= earlier[:, t][:, None] != earlier[:, t][None, :]
        return pd.DataFrame({"vec_id": ids, "n_links": linked.sum(axis=1), "root": _smallest_reached(linked, ids)})

    found = placed.groupBy("table", "signature", "low", "high").applyInPandas(compare, "vec_id long, n_links long, root long")
    found = written(found.where("n_links > 0"), "vector-links")
    roots = components(found.where("vec_id != root").select("vec_id", "root").distinct())
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
