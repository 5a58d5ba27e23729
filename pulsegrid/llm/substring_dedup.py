"""Remove passages that repeat anywhere in the corpus.

A window is ``size`` consecutive words of one document. Every word covered by
a window that also starts somewhere else, in any document, is removed; windows
are judged on the input, not on what is left.

Method:

1. Each window is filed under its *anchor*, the smallest hash among the short
   word runs inside it. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so there are about a tenth as many anchors as
   windows. A count-min sketch of the anchors, merged from all tasks, never
   underestimates, so a window whose anchor is estimated to occur once is
   certainly unique and is dropped from the search.
2. The other windows are grouped exactly by 64-bit window hash. A batch first
   settles the windows that repeat within it and sends each of them once, so a
   passage found in a third of all documents reaches its group as one entry
   per batch.
3. The repeated windows of a document are joined to its text as bit masks.

Null texts have no words and stay null. Documents shorter than a window are
kept whole. Rows with equal or null ids are told apart by their text. Other
columns pass through; ``n_words``, ``n_removed`` and ``kept_text`` of the
input are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm import sketch
from pulsegrid.llm.word_arrays import U64, Words, mix, windows, word_blocks

WINDOW = 35
ANCHOR_WORDS = 8
SKETCH_BITS = 24
PIECES_PER_PARTITION = 4


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


class _Windows:
    """The windows of a block of documents: hash, anchor, document and first word of each.

    ``anchor_runs`` has one entry for each place where an anchor stands.
    """

    def __init__(self, words: Words, size: int):
        self.keys = self.anchors = self.anchor_runs = np.zeros(0, U64)
        self.doc = self.first = np.zeros(0, np.int64)
        hashes = words.hashes()
        if len(hashes) < size:
            return
        length = min(ANCHOR_WORDS, size)
        width = size - length + 1
        short = windows(hashes, length)
        anchors = _sliding(np.minimum, short, width)
        doc = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        inside = doc[: len(anchors)] == doc[size - 1 :]
        edge = np.zeros(width - 1, U64)
        largest = _sliding(np.maximum, np.concatenate([edge, np.where(inside, anchors, U64(0)), edge]), width)
        self.anchor_runs = short[short == largest]
        inside = np.flatnonzero(inside)
        self.keys, self.anchors, self.doc = windows(hashes, size)[inside], anchors[inside], doc[inside]
        self.first = inside - words.bounds[self.doc]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """First positions of the runs in which no column changes."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _masks(ids: np.ndarray, texts: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Repeated windows as rows (id, text hash, word / 64, bit mask)."""
    order = np.lexsort((first, texts, ids))
    ids, texts, first = ids[order], texts[order], first[order]
    cuts = _runs(ids, texts, first >> 6)
    bits = U64(1) << (first & 63).astype(U64)
    masks = np.bitwise_or.reduceat(bits, cuts) if len(cuts) else bits
    return _packet(len(cuts), id=ids[cuts], text=texts[cuts], word=first[cuts] >> 6, mask=masks.view(np.int64))


_PACKET = pa.schema([("piece", pa.int32()), ("id", pa.int64()), ("text", pa.int64()), ("word", pa.int64()),
                     ("mask", pa.int64()), ("entries", pa.binary())])
_PACKET_SQL = "piece int, id long, text long, word long, mask long, entries binary"
_ENTRY = np.dtype([("key", "<u8"), ("id", "<i8"), ("text", "<i8"), ("word", "<i4")])


def _pack(entries: np.ndarray) -> bytes:
    """Column after column, word numbers as steps: neighbouring windows then compress to little more than their keys."""
    steps = np.diff(entries["word"], prepend=np.int32(0))
    return b"".join([entries["key"].tobytes(), entries["id"].tobytes(), entries["text"].tobytes(), steps.tobytes()])


def _unpack(blob: bytes) -> np.ndarray:
    n = len(blob) // _ENTRY.itemsize
    entries = np.empty(n, _ENTRY)
    for k, name in enumerate(("key", "id", "text")):
        entries[name] = np.frombuffer(blob, _ENTRY[name], n, 8 * n * k)
    entries["word"] = np.cumsum(np.frombuffer(blob, "<i4", n, 24 * n), dtype=np.int32)
    return entries


def _packet(rows: int, **columns) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _PACKET]
    return pa.record_batch(arrays, schema=_PACKET)


def _repeated(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their key with another, and the first entry of each key."""
    order = np.argsort(entries["key"], kind="stable")
    cuts = _runs(entries["key"][order])
    sizes = np.diff(cuts, append=len(order))
    again = np.zeros(len(order), bool)
    again[order] = np.repeat(sizes > 1, sizes)
    return again, order[cuts]


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(id, text, word, mask): bit ``b`` of ``mask`` marks a repeated window at word ``64 * word + b``.

    ``docs`` has the columns id (long), text_hash (long) and text.
    """
    spark = docs.sparkSession
    pieces = PIECES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, U64)]
            for _, words in word_blocks(batch["text"]):
                found.append(_Windows(words, size).anchor_runs)
            yield sketch.partial_sketch(np.concatenate(found), SKETCH_BITS)

    codes = spark.sparkContext.broadcast(
        sketch.merge(docs.select("text").mapInArrow(count, sketch.SCHEMA), SKETCH_BITS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].fill_null(-1).to_numpy(zero_copy_only=False)
            texts = batch["text_hash"].to_numpy(zero_copy_only=False)
            found, files = [np.zeros(0, _ENTRY)], [np.zeros(0, U64)]
            for row, words in word_blocks(batch["text"]):
                w = _Windows(words, size)
                starts = _runs(w.anchors)
                maybe = np.repeat(sketch.estimate(codes.value, w.anchors[starts]) > 1, np.diff(starts, append=len(w.keys)))
                part = np.zeros(int(maybe.sum()), _ENTRY)
                part["key"], part["word"] = w.keys[maybe], w.first[maybe]
                part["id"], part["text"] = ids[row + w.doc[maybe]], texts[row + w.doc[maybe]]
                found.append(part)
                files.append(w.anchors[maybe])
            entries = np.concatenate(found)
            again, firsts = _repeated(entries)
            yield _masks(entries["id"][again], entries["text"][again], entries["word"][again].astype(np.int64))
            entries["word"][again] = -1
            firsts = np.sort(firsts)
            entries = entries[firsts]
            piece = (mix(np.concatenate(files)[firsts], 7) % U64(pieces)).astype(np.int32)
            order = np.argsort(piece, kind="stable")
            piece, entries = piece[order], entries[order]
            cuts = _runs(piece)
            blobs = [_pack(entries[a:b]) for a, b in zip(cuts, [*cuts[1:], len(piece)])]
            yield _packet(len(cuts), piece=piece[cuts], entries=blobs)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: dict[int, list[bytes]] = {}
        for batch in batches:
            settled = batch.filter(batch["piece"].is_null())
            if settled.num_rows:
                yield settled
            for piece, blob in zip(batch["piece"].to_pylist(), batch["entries"].to_pylist()):
                if piece is not None:
                    blobs.setdefault(piece, []).append(blob)
        while blobs:
            entries = np.concatenate([_unpack(b) for b in blobs.popitem()[1]])
            again, _ = _repeated(entries)
            hit = entries[again & (entries["word"] >= 0)]
            yield _masks(hit["id"], hit["text"], hit["word"].astype(np.int64))

    found = docs.mapInArrow(search, _PACKET_SQL)
    spread = F.coalesce(F.col("piece"), F.hash("id", "word"))
    return found.repartition(spread).mapInArrow(match, _PACKET_SQL).select("id", "text", "word", "mask")


def _cover(masks: list[dict] | None, n_words: int, size: int) -> np.ndarray:
    """Which words lie in a marked window."""
    change = np.zeros(n_words + size + 1, np.int64)
    for m in masks or ():
        at = 64 * m["word"] + np.flatnonzero(np.unpackbits(np.array([m["mask"]], "<i8").view(np.uint8), bitorder="little"))
        change[at] += 1
        change[at + size] -= 1
    return np.cumsum(change)[:n_words] > 0


def _cut(text: bytes, starts: list[int], gone: np.ndarray) -> bytes:
    """The text without the words that are gone and the white space after them."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    places, out, at = [*starts, len(text)], [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        out.append(text[at : places[first]])
        at = places[end]
    return b"".join([*out, text[at:]])


def remove_repeats(docs: DataFrame, size: int = WINDOW, keep_spacing: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to ``docs``.

    The kept words are joined by one space, or keep their own white space and line breaks with ``keep_spacing``.
    """
    rows = docs.drop("n_words", "n_removed", "kept_text")
    rows = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"))
    keyed = rows.select("row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1)).alias("id"),
                        F.xxhash64("row.text").alias("text_hash"), F.col("row.text").alias("text"))
    found = repeated_windows(keyed.select("id", "text_hash", "text"), size)
    masks = found.groupBy("id", F.col("text").alias("text_hash"), "word").agg(F.bit_or("mask").alias("mask"))
    masks = masks.groupBy("id", "text_hash").agg(F.collect_list(F.struct("word", "mask")).alias("masks"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            masks = batch["masks"].to_pylist()
            for row, words in word_blocks(batch["text"]):
                data = words.data.tobytes()
                for d in range(len(words)):
                    own = data[words.offsets[d] : words.offsets[d + 1]].split()
                    gone = _cover(masks[row + d], len(own), size) if masks[row + d] else None
                    n_words.append(len(own))
                    n_removed.append(0 if gone is None else int(gone.sum()))
                    if keep_spacing:
                        text, first = data[words.offsets[d] : words.offsets[d + 1]], words.offsets[d]
                        starts = words.starts[words.bounds[d] : words.bounds[d + 1]] - first
                        kept.append(text if gone is None else _cut(text, starts.tolist(), gone))
                    else:
                        kept.append(b" ".join(own if gone is None else [w for w, g in zip(own, gone.tolist()) if not g]))
            kept = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.record_batch([batch["row"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), kept],
                                  ["row", "n_words", "n_removed", "kept_text"])

    schema = (T.StructType([rows.schema["row"]]).add("n_words", "long").add("n_removed", "long")
              .add("kept_text", "string"))
    joined = keyed.join(masks.hint("shuffle_hash"), ["id", "text_hash"], "left").select("row", "text", "masks")
    out = joined.mapInArrow(rebuild, schema)
    return out.select("row.*", "n_words", "n_removed", "kept_text")
