"""Join documents whose sets of word n-grams are alike (Jaccard similarity).

Think of a sparse 0/1 matrix with a row per document and a column per n-gram.
Its product with its own transpose holds the overlap of every two documents.
Only the part of it that can reach the threshold is computed:

* Documents with equal sets are one row.
* Columns are ordered from rare to common, by a count-min sketch. Two sets of
  similarity ``t`` or more share a column among the first
  ``n - ceil(t * n) + 1`` of each, so only these entries of the matrix are
  multiplied, one block of columns at a time. An estimate that is off changes
  the order, never the result.
* Sizes bound the overlap: pairs with ``smaller < t * larger`` are discarded,
  and the first column that a pair shares must lie among the first
  ``n - ceil(2 * t / (1 + t) * n) + 1`` of the smaller set (its *early* ones).
* In each column the members are compared with a few leaders, not all with
  all. Columns whose members have ended up in one component are finished. In
  the others the number of leaders grows sixteenfold each round until every pair
  has been compared, so no link between components is lost.

* Each set has an odd sketch: a bit per bucket, set if the bucket holds an odd
  number of its n-grams. What two sets share cancels out, so they differ in at
  least as many n-grams as their sketches differ in bits. Pairs that differ in
  more than their sizes allow are discarded by sketch; only rows of the others are fetched whole.
  Sets too large for a sketch of ``ODD_BITS`` have a second one that grows with them.

For the surviving pairs the overlap is summed over their whole rows, with 40
bits of each n-gram's hash. Where sets have many such pairs, each set is first
compared with the one nearest by sketch; only pairs that this leaves in different
components follow, so rows of large groups are sent about once, not once per pair.

Null and blank texts have an empty set and are linked with nothing. Texts with
fewer than ``n`` words have one n-gram, the whole text. Rows with equal or null
ids are joined by their texts like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm import sketch
from pulsegrid.llm.components import SCHEMA, components
from pulsegrid.llm.tables import written
from pulsegrid.llm.word_arrays import U64, Words, mix, windows, word_blocks

WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH_BITS = 23
PIECES_PER_PARTITION = 4
FEW = 16
ODD_BITS = 1024
#: With more pairs per set than this, each set is compared with its nearest one first.
PAIRS_AT_ONCE = 8

_ENTRY = np.dtype([("gram", "<u4"), ("set", "<i8"), ("size", "<u2")])
_FOUND = pa.schema([("kind", pa.int8()), ("a", pa.int64()), ("b", pa.int64()), ("size", pa.int32())])
PAIR, MEMBER = 0, 1


def ngram_sets(words: Words, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each document, lower-cased."""
    hashes = words.hashes(lower=True)
    grams = windows(hashes, n)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a < n:
            out.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
            continue
        own = np.sort(grams[a : b - n + 1])
        new = np.empty(len(own), bool)
        new[0] = True
        np.not_equal(own[1:], own[:-1], out=new[1:])
        out.append(own[new])
    return out


def _set_id(grams: np.ndarray) -> int:
    """An id for a set, from its members and its size."""
    total = mix(grams, 11).sum(dtype=U64) + U64(len(grams))
    return int(mix(np.array([total], U64), 12).view(np.int64)[0])


#: Set in the size code of an early column.
EARLY = 1 << 15


def _size_code(size: int) -> int:
    """A size on a logarithmic scale, in fifteen bits."""
    return min(int(1000 * math.log(size)), EARLY - 1)


def _early(size: int, percent: int) -> int:
    """How many leading columns are early ones."""
    return size + (-2 * percent * size // (100 + percent)) + 1


def _size_gap(percent: int) -> int:
    """How far apart the size codes of two similar sets can lie."""
    return math.ceil(1000 * math.log(100 / percent)) + 1


def _required(size: int, percent: int) -> int:
    """Smallest overlap that a set of ``size`` can have with a similar one."""
    return -(-percent * size // 100)


def document_sets(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """(doc_id, text_hash, set_id, n_shingles, odd, fine) per document; an empty set has no id and no odd sketch, only a large one has a fine sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, odd, fine = [], [], [], []
            for _, words in word_blocks(batch["text"]):
                for grams in ngram_sets(words, n):
                    ids.append(_set_id(grams) if len(grams) else None)
                    sizes.append(len(grams))
                    odd.append(_odd_sketch(grams) if len(grams) else None)
                    fine.append(_odd_sketch(grams, 1 << (len(grams) - 1).bit_length()) if len(grams) > ODD_BITS else None)
            sketches = [pa.array(x, pa.list_(pa.int64())) for x in (odd, fine)]
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *sketches],
                                  ["doc_id", "text_hash", "set_id", "n_shingles", "odd", "fine"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, set_id long, n_shingles long, odd array<long>, fine array<long>")


def _shared_columns(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Multiply the leading columns: (kind, a, b, size) rows.

    PAIR: sets ``a`` and ``b`` share a column; the smallest set of a column is
    paired with the others. MEMBER: column ``a`` holds set ``b`` and at least
    two others, so more pairs may have to be compared.
    """
    spark = docs.sparkSession
    pieces = PIECES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g for _, words in word_blocks(batch["text"]) for g in ngram_sets(words, n)]
            grams = np.sort(np.concatenate([np.zeros(0, U64), *grams]))
            # Columns met once or twice here tell little about what is common.
            same = grams[2:] == grams[:-2]
            yield sketch.partial_sketch(grams[2:][same], SKETCH_BITS)

    codes = spark.sparkContext.broadcast(
        sketch.merge(docs.select("text").mapInArrow(count, sketch.SCHEMA), SKETCH_BITS))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            parts, places = [np.zeros(0, _ENTRY)], [np.zeros(0, U64)]
            for _, words in word_blocks(batch["text"]):
                for grams in ngram_sets(words, n):
                    if not len(grams) or (own := _set_id(grams)) in seen:
                        continue
                    seen.add(own)
                    take = len(grams) - _required(len(grams), percent) + 1
                    common = sketch.estimate(codes.value, grams)
                    order = np.argsort(common, kind="stable")[:take]
                    part = np.empty(take, _ENTRY)
                    scrambled = mix(grams[order], 7)
                    part["gram"], part["set"], part["size"] = scrambled, own, _size_code(len(grams))
                    part["size"][: _early(len(grams), percent)] |= EARLY
                    parts.append(part)
                    places.append((scrambled >> U64(32)) % U64(pieces))
            entries, piece = np.concatenate(parts), np.concatenate(places).astype(np.int32)
            order = np.argsort(piece, kind="stable")
            piece, entries = piece[order], entries[order]
            cuts = np.flatnonzero(np.diff(piece, prepend=-1))
            blobs = [entries[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(piece)])]
            yield pa.record_batch([pa.array(piece[cuts], pa.int32()), pa.array(blobs, pa.binary())], ["piece", "entries"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list[bytes]] = {}
        for batch in batches:
            for piece, blob in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                blocks.setdefault(piece, []).append(blob)
        while blocks:
            piece, blobs = blocks.popitem()
            e = np.frombuffer(b"".join(blobs), _ENTRY)
            early, size = e["size"] >= EARLY, (e["size"] % EARLY).astype(np.int32)
            order = np.lexsort((e["set"], size, e["gram"]))
            e, early, size = e[order], early[order], size[order]
            if not len(e):
                continue
            new = np.ones(len(e), bool)
            new[1:] = (e["gram"][1:] != e["gram"][:-1]) | (e["set"][1:] != e["set"][:-1])
            e, early, size = e[new], early[new], size[new]
            starts = np.flatnonzero(np.concatenate([[True], e["gram"][1:] != e["gram"][:-1]]))
            sizes = np.diff(starts, append=len(e))
            lead, column = np.repeat(starts, sizes), np.repeat(sizes, sizes)
            # The lead is the smallest of its column; codes one apart do not tell which set is smaller.
            near = (lead != np.arange(len(e))) & (size - size[lead] <= _size_gap(percent))
            near &= early[lead] | (early & (size - size[lead] <= 1))
            pairs = np.unique(np.stack([e["set"][near], e["set"][lead[near]]]), axis=1)
            rest, codes_left = e[column > 2], (size + early * EARLY)[column > 2]
            a = np.concatenate([pairs[0], rest["gram"] + (np.int64(piece) << 32)])
            b, kind = np.concatenate([pairs[1], rest["set"]]), np.repeat([PAIR, MEMBER], [pairs.shape[1], len(rest)])
            sizes = np.concatenate([np.zeros(pairs.shape[1], np.int32), codes_left.astype(np.int32)])
            yield pa.record_batch([pa.array(kind.astype(np.int8)), pa.array(a), pa.array(b), pa.array(sizes)], schema=_FOUND)

    blocks = docs.select("text").mapInArrow(leading, "piece int, entries binary").repartition("piece")
    return written(blocks.mapInArrow(multiply, "kind byte, a long, b long, size int"), "shared-columns")


def _five_bytes(grams: np.ndarray) -> bytes:
    return grams.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_five_bytes(blob: pa.Buffer) -> np.ndarray:
    out = np.zeros((blob.size // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(blob, np.uint8).reshape(-1, 5)
    return out.view(U64).ravel()


def _odd_sketch(grams: np.ndarray, bits: int = ODD_BITS) -> np.ndarray:
    """One bit per bucket: whether it holds an odd number of ``grams``. ``bits`` is a power of two."""
    buckets = (mix(grams, 13) % U64(bits)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=bits) & 1 == 1).view(np.int64)


def _holder(sets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One hash for a set and the document to read it from."""
    return mix(sets.view(U64) ^ mix(docs.view(U64), 14), 15)


def _whole_rows(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(set_id, grams) of the sets in ``ids`` (set, doc), each read from document ``doc`` alone.

    A fixed-size sketch of ``ids`` keeps most others out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield sketch.partial_sketch(_holder(batch[0].to_numpy(), batch[1].to_numpy()), SKETCH_BITS)

    codes = docs.sparkSession.sparkContext.broadcast(sketch.merge(ids.mapInArrow(count, sketch.SCHEMA), SKETCH_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            holders = batch["doc"].to_numpy()
            for first, words in word_blocks(batch["text"]):
                sets = ngram_sets(words, n)
                own = np.array([_set_id(g) if len(g) else 0 for g in sets], np.int64)
                for k in np.flatnonzero(sketch.estimate(codes.value, _holder(own, holders[first : first + len(own)]))):
                    if len(sets[k]):
                        found[int(own[k])] = sets[k]
            yield pa.record_batch(
                [pa.array(found.keys(), pa.int64()), pa.array([_five_bytes(g) for g in found.values()], pa.binary())], ["set_id", "grams"])

    rows = written(docs.select(_doc("doc_id"), "text").mapInArrow(run, "set_id long, grams binary"), "whole-rows")
    return rows.dropDuplicates(["set_id"])


def _links(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over their whole rows, reaches the threshold."""
    ends = F.array(F.struct(F.col("a").alias("set"), F.col("doc_a").alias("doc")), F.struct(F.col("b").alias("set"), F.col("doc_b").alias("doc")))
    rows = _whole_rows(docs, pairs.select(F.inline(ends)).distinct(), n)
    pairs = pairs.select("a", "b")

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["grams_a"], batch["grams_b"]):
                x, y = _from_five_bytes(x.as_buffer()), _from_five_bytes(y.as_buffer())
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = rows.select(F.col("set_id").alias("a"), F.col("grams").alias("grams_a"))
    right = rows.select(F.col("set_id").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(overlap, "a long, b long")


def _doc(column: str) -> F.Column:
    """The document's id, 0 if it has none."""
    return F.coalesce(F.col(column).cast("long"), F.lit(0).cast("long")).alias("doc")


def _fine_apart(a: F.Column, b: F.Column) -> F.Column:
    """In how many bits two fine sketches differ; the longer one is folded to the length of the other."""
    def fold(x: F.Column, words: F.Column) -> F.Column:
        halves = F.zip_with(F.slice(x, 1, words), F.slice(x, words + 1, words), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > words, halves).otherwise(x)

    words = F.least(F.size(a), F.size(b))
    differ = F.zip_with(fold(a, words), fold(b, words), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differ, F.lit(0), lambda total, k: total + k)


def _near_by_fine_sketch(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of large sets whose fine sketches are too far apart; written."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    fine = sets.where("fine is not null").select("set_id", "n_shingles", "fine").join(ends, "set_id", "left_semi").dropDuplicates(["set_id"])
    both = pairs
    for end in ("a", "b"):
        both = both.join(fine.select(F.col("set_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("fine").alias(f"fine_{end}")), end, "left")
    # Sizes of similar sets differ by less than half, so one sketch is at most twice as long.
    both = both.withColumn("fine_apart", F.when(F.col("fine_a").isNotNull() & F.col("fine_b").isNotNull(), _fine_apart(F.col("fine_a"), F.col("fine_b"))))
    near = F.col("fine_apart").isNull() | (F.col("fine_apart") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    return written(both.where(near).select("a", "doc_a", "b", "doc_b", F.coalesce("fine_apart", "apart").alias("apart")), "near-pairs")


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, roots: DataFrame, n: int, percent: int) -> DataFrame:
    """``roots`` after linking the similar ones of ``pairs`` (a, doc_a, b, doc_b, apart), a written table."""
    pairs = _near_by_fine_sketch(pairs, sets, percent)
    count, sets = pairs.agg(F.count("*"), F.approx_count_distinct("a")).first()
    if count > PAIRS_AT_ONCE * sets:
        nearest = pairs.groupBy("a").agg(F.min(F.struct("apart", "b", "doc_a", "doc_b")).alias("nearest")).select("a", "nearest.*")
        nearest = written(nearest, "nearest-pairs")
        roots = components(roots.union(_links(docs, nearest, n, percent)))
        rest = pairs.join(nearest.select("a", "b"), ["a", "b"], "left_anti")
        for end in ("a", "b"):
            rest = rest.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
        pairs = written(rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select(*pairs.columns), "pairs")
        count = pairs.count()
    return components(roots.union(_links(docs, pairs, n, percent))) if count else roots


def _unfinished(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of columns that lie in several components, with their roots and the column's size ``n``."""
    placed = members.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    columns = placed.groupBy("gram").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    return written(placed.join(columns.where("low != high").select("gram", "n"), "gram"), "members")


def _apart() -> F.Column:
    """In how many bits the odd sketches of two sets differ."""
    return sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(ODD_BITS // 64)), F.lit(0))


def _within_reach(percent: int) -> F.Column:
    """Whether the odd sketches of a member and a leader allow the similarity."""
    return _apart() * (100 + percent) <= (F.col("n_grams") + F.col("other_n_grams")) * (100 - percent)


def _rank(column: str) -> F.Column:
    """One order of the sets for all columns: the same sets lead wherever they are."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30))


def similar_sets(docs: DataFrame, sets: DataFrame, n: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(node, root): every set that is linked to a set of smaller id, with the smallest it reaches.

    ``sets`` is the written table of ``document_sets``.
    """
    # ``doc`` is one document that has the set.
    sketches = sets.where("set_id is not null").groupBy(F.col("set_id").alias("set")).agg(
        F.first("n_shingles").alias("n_grams"), F.first("odd").alias("odd"), F.min(_doc("doc_id")).alias("doc"))
    found = _shared_columns(docs, n, percent)
    pairs = found.where(f"kind = {PAIR}").select("a", "b").distinct().join(sketches.withColumnsRenamed({"set": "a", "doc": "doc_a"}), "a")
    other = sketches.select(F.col("set").alias("b"), F.col("doc").alias("doc_b"), F.col("n_grams").alias("other_n_grams"), F.col("odd").alias("other_odd"))
    pairs = pairs.join(other, "b").where(_within_reach(percent)).select("a", "doc_a", "b", "doc_b", _apart().alias("apart"))
    none = docs.sparkSession.createDataFrame([], SCHEMA)
    roots = _linked(docs, sets, written(pairs, "pairs"), none, n, percent)
    members = _unfinished(found.where(f"kind = {MEMBER}").select(
        F.col("a").alias("gram"), F.col("b").alias("set"), (F.col("size") % EARLY).alias("size"), (F.col("size") >= EARLY).alias("early")), roots)
    if members.isEmpty():
        return roots
    members = written(members.join(sketches, "set"), "members")
    leaders = FEW
    while not members.isEmpty():
        lead = members.where(_rank("set") / float(1 << 30) * F.col("n") <= 2 * leaders).select(
            "gram", *(F.col(c).alias(f"other_{c}") for c in ("set", "size", "early", "root", "n_grams", "odd", "doc")))
        larger = F.col("size") - F.col("other_size")
        pairs = members.join(lead, "gram").where(
            (F.col("root") != F.col("other_root")) & (F.abs(larger) <= _size_gap(percent))
            & ((F.col("early") & (larger <= 1)) | (F.col("other_early") & (larger >= -1))) & _within_reach(percent))
        # ``b`` is the one that leads, so that the sets of a group choose among few.
        ends = [F.struct(_rank(f"{o}set").alias("rank"), F.col(f"{o}set").alias("set"), F.col(f"{o}doc").alias("doc")) for o in ("", "other_")]
        pairs = pairs.select(F.greatest(*ends).alias("x"), F.least(*ends).alias("y"), _apart().alias("apart"))
        pairs = pairs.select(F.col("x.set").alias("a"), F.col("x.doc").alias("doc_a"), F.col("y.set").alias("b"), F.col("y.doc").alias("doc_b"), "apart")
        roots = _linked(docs, sets, written(pairs.distinct(), "pairs"), roots, n, percent)
        members = _unfinished(members.where(F.col("n") > 2 * leaders).drop("n", "root"), roots)
        leaders *= FEW
    return roots


def similar_documents(docs: DataFrame, n: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_hash, is_copy): the smallest doc_id that each document reaches by links.

    ``text_hash`` tells rows of one id apart. ``is_copy`` is false for one text of each group: the first by id and hash, null ids last.
    """
    texts = docs.select("doc_id", "text")
    sets = written(document_sets(texts, n), "document-sets")
    roots = similar_sets(texts, sets, n, percent)
    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("least"))
    first = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_hash") == F.col("least.text_hash"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), "text_hash",
                                                     (F.col("root").isNotNull() & ~first).alias("is_copy"))
