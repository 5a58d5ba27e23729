"""SentencePiece ids of documents, with the words' lattices built by joins.

Encoding has two steps. The most frequent words are encoded once, relationally:
each word is exploded into its substrings of bounded length, these are joined
to the piece table, and the pieces found are grouped by word again. A fold over
this lattice, with Spark's higher-order functions, chooses the word's pieces.
Documents are then put together from the encoded words; a word that is not
among them is encoded where it stands, by the same rule.

The vocabulary is a byte-pair one: the best-scored pair of neighbours is merged
until no pair is a piece. The path with the highest sum of scores would be
another segmentation than the library's.

A word is a run of spaces with the letters up to the next one. Characters
without a piece are written as bytes. Null texts have no ids.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from pulsegrid.llm.tables import written

FREQUENT_WORDS = 250_000
LONGEST_WORD = 64
SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    """The piece table of a model, small and of fixed size."""

    pieces: dict[str, tuple[int, float]]
    bytes_from: int
    longest: int
    texts: tuple[bytes, ...]


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Read the pieces of a serialized SentencePiece model."""
    sp = SentencePieceProcessor(model_proto=model)
    special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(len(sp))]
    pieces = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in range(len(sp)) if not (special[i] or sp.is_byte(i))}
    texts = tuple(b"" if special[i] else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
                  else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(sp)))
    return Vocabulary(pieces, sp.piece_to_id("<0x00>"), max(map(len, pieces)), texts)


def split_words(text: str | None) -> list[str]:
    """The words of a text, with spaces written as the vocabulary writes them."""
    return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def merge_word(word: str, v: Vocabulary) -> list[int]:
    """Merge the best-scored neighbours, the leftmost first, until no two form a piece."""
    pieces = v.pieces
    parts = list(word)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    pairs: list[tuple[float, int, int, int]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(parts) and (piece := pieces.get(parts[a] + parts[b])):
            heapq.heappush(pairs, (-piece[1], a, b, len(parts[a]) + len(parts[b])))

    for k in range(len(parts) - 1):
        offer(k, k + 1)
    while pairs:
        _, a, b, size = heapq.heappop(pairs)
        # A part that was merged since is longer, or empty.
        if not parts[a] or not parts[b] or len(parts[a]) + len(parts[b]) != size:
            continue
        parts[a], parts[b] = parts[a] + parts[b], ""
        after[a] = after[b]
        if after[a] < len(parts):
            before[after[a]] = a
        offer(before[a], a)
        offer(a, after[a])
    ids: list[int] = []
    for part in filter(None, parts):
        ids += [pieces[part][0]] if part in pieces else [v.bytes_from + b for b in part.encode()]
    return ids


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """(word, edges): every piece inside each word, with its place (from 1), length, id and score."""
    words = words.select("word").repartition("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    room = F.least(F.lit(longest), F.length("word") - F.col("start") + 1)
    spans = starts.select("word", "start", F.explode(F.sequence(F.lit(1), room)).alias("size"))
    spans = spans.withColumn("piece", F.col("word").substr(F.col("start"), F.col("size")))
    edge = F.struct("score", "start", "size", "id")
    # The piece table has the size of the vocabulary, whatever the corpus.
    return spans.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.collect_list(edge).alias("edges"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def merges(edges: Column, length: Column) -> Column:
    """Byte-pair merges: the (start, size, id) that are left; characters without a piece are missing."""
    long = F.filter(edges, lambda e: e["size"] > 1)

    def after(cuts: Column, start: Column) -> Column:
        """Where the piece at ``start`` ends; null if none starts there."""
        at = F.array_position(cuts, start)
        return F.when(at > 0, F.get(cuts, at.cast("int")))

    def step(cuts: Column, _: Column) -> Column:
        fits = F.filter(long, lambda e: after(cuts, after(cuts, e["start"])) == e["start"] + e["size"])
        best = F.array_max(F.transform(fits, lambda e: F.struct(e["score"].alias("score"), (-e["start"]).alias("first"))))
        return _let(best, lambda b: F.when(b.isNull(), cuts).otherwise(F.array_remove(cuts, after(cuts, -b["first"]))))

    def left(cuts: Column) -> Column:
        kept = F.filter(edges, lambda e: after(cuts, e["start"]) == e["start"] + e["size"])
        return F.array_sort(F.transform(kept, lambda e: F.struct(e["start"].alias("start"), e["size"].alias("size"), e["id"].alias("id"))))

    # The state lists where pieces start, and one place past the end.
    return F.aggregate(F.sequence(F.lit(1), length), F.sequence(F.lit(1), length + 1), step, left)


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The words met most often, at most ``limit`` of them; words above ``LONGEST_WORD`` letters are not among them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for t in batch["text"] for w in split_words(t.as_py()))
            # A word met once in ten thousand documents is not frequent.
            found = {w: n for w, n in found.items() if n > 1 and len(w) <= LONGEST_WORD}
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = written(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    # How many words are met n times: a short table, from which the least n follows.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words"))
    above = sizes.select("n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("above"))
    least = above.where(F.col("above") <= limit).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= (least if least is not None else 1 << 62)).select("word")


def encode(docs: DataFrame, model: bytes, limit: int = FREQUENT_WORDS) -> DataFrame:
    """(doc_id, ids) of whole texts for a byte-pair model given as its serialized bytes."""
    spark = docs.sparkSession
    v = vocabulary(model)
    table = spark.createDataFrame([(p, i, s) for p, (i, s) in v.pieces.items()], "piece string, id int, score double")
    edges = lattice(frequent_words(docs, limit), table, v.longest)
    known = written(edges.select("word", merges(F.col("edges"), F.length("word")).alias("found")), "encoded-words")
    known = known.where(F.aggregate("found", F.lit(0), lambda n, e: n + e["size"]) == F.length("word"))
    rows = known.select("word", F.transform("found", lambda e: e["id"]).alias("ids")).toLocalIterator()
    words = {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in rows}
    shared = spark.sparkContext.broadcast((model, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value
        v = vocabulary(model)
        rare = functools.lru_cache(maxsize=200_000)(lambda w: np.array(merge_word(w, v), np.int32).tobytes())
        for batch in batches:
            blobs = [b"".join([words.get(w) or rare(w) for w in split_words(t.as_py())]) for t in batch["text"]]
            ends = np.cumsum([0, *(len(b) // 4 for b in blobs)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(blobs), np.int32)))
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, the documents that its ``ids`` stand for."""
    @F.pandas_udf("string")
    def text(ids):
        texts = vocabulary(model).texts
        return ids.map(lambda own: b"".join([texts[i] for i in own])[1:].decode("utf-8", "replace"))

    return encoded.withColumn("text", text("ids"))
