"""Token ids as Parquet files that can be read in part.

A row holds a document: its place (``part``, ``row``), id, number of tokens
and the ids as a list column. Rows are in ascending order of ``doc_id`` over
all files. Ids are dictionary-encoded (a vocabulary fits a dictionary page),
row groups and pages have a set size, and the writer adds page indexes, so a
reader of some documents or of the metadata alone skips the other pages.

Null texts count as empty: one end token. Null ids come first; rows with equal
ids stay apart, in the order of their place. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tokenizing import ENCODE_BYTES, with_end, word_tokenizer
from pulsegrid.llm.word_arrays import word_blocks

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
SCHEMA = "part int, row int, doc_id long, n_tokens int, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write them to ``path``; ``tokenizer`` is the tokenizer's JSON text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = word_tokenizer(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, words in word_blocks(batch["text"], ENCODE_BYTES):
                ids, bounds = with_end(*encoder.encode(words), end_id)
                n = len(words)
                yield pa.record_batch([
                    pa.array(np.full(n, part, np.int32)), pa.array(np.arange(done, done + n, dtype=np.int32)),
                    batch["doc_id"].slice(row, n), pa.array(np.diff(bounds).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32))),
                ], ["part", "row", "doc_id", "n_tokens", "ids"])
                done += n

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(run, SCHEMA).write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(path))


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """(part, row, doc_id, n_tokens) of every document; no token page is read."""
    return spark.read.schema(SCHEMA).parquet(path).drop("ids")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its ids; filters on ``doc_id`` skip row groups and pages."""
    return spark.read.schema(SCHEMA).parquet(path)


def digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): place and checksum of each document's ids in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch([batch["part"], batch["row"], batch["doc_id"], pa.array(np.diff(at), pa.int64()),
                                   pa.array(crc, pa.int64())], ["part", "row", "doc_id", "n_tokens", "ids_crc32"])

    rows = tokens.mapInArrow(run, "part int, row int, doc_id long, n_tokens long, ids_crc32 long")
    # One row per written partition: few, whatever the number of documents.
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row")) - F.col("n_tokens")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + inside).alias("start"), "n_tokens", "ids_crc32")
