"""Find passages that repeat the same few words, or the same long sentence, over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, ``period`` being the smallest such distance, at least ``MIN_PERIODS``
periods and ``MIN_WORDS`` words long, and which no neighbouring word extends.

Periods are sought by octave: from P up to 2P. A run of such a period is so
long that it holds a boundary, a multiple of 2P, well inside. The text around
each boundary, ``REACH`` times P words either way, is a tile, and tiles of one
octave overlap. Tiles are solved apart from each other: the Z-function of the
words after the boundary, and of those before it read backwards, tells how far
each period of the octave reaches. The pieces found are gathered by document
and period and joined where they overlap.

Few boundaries have repetition around them, which prefix sums of word hashes
tell at once; only those tiles leave their document. One huge text is so
spread over many tasks. Documents without any such tile are finished at once.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return, and are compared by 64-bit hashes. Null texts have no words.
Repeated rows are treated alike, other columns are ignored, and an empty
table gives an empty table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import written
from pulsegrid.llm.word_arrays import U64, Words, powers, word_blocks

MIN_PERIODS, MIN_WORDS = 4, 6
#: Words on either side of a tile's boundary, in units of the octave's smallest period.
REACH = 5
#: Text in one block, and pairs of words compared at a time.
BLOCK_BYTES = 1 << 18
PAIRS = 1 << 17

RUNS = "array<struct<start:long,length:long,period:long>>"
TILES = "array<struct<octave:long,start:long,boundary:long,words:array<long>>>"


@functools.lru_cache(maxsize=1 << 16)
def _parts(period: int) -> tuple[int, ...]:
    """``period`` over each of its prime factors: whatever repeats within a period also repeats at one of these."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return tuple(found + ([period // rest] if rest > 1 else []))


class _Repeats:
    """Whether stretches of a block's words repeat, from prefix sums of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.sums = np.zeros(len(hashes) + 1, U64)
        np.cumsum(hashes * powers(len(hashes)), out=self.sums[1:])

    def has_period(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether words ``period`` apart are equal all the way from ``start`` to ``end``."""
        shift = powers(len(self.hashes) + 1)[period]
        return (self.sums[end - period] - self.sums[start]) * shift == self.sums[end] - self.sums[start + period]


def boundaries(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Per octave, the boundaries in a block of documents that may lie inside a run: (P, word positions)."""
    hashes, sizes = words.hashes(), np.diff(words.bounds)
    repeats, octave = _Repeats(hashes), 1
    while max(MIN_PERIODS * octave, MIN_WORDS) <= sizes.max(initial=0):
        at = np.arange(2 * octave, len(hashes), 2 * octave)
        doc = np.searchsorted(words.bounds, at, "right") - 1
        long = sizes[doc] >= max(MIN_PERIODS * octave, MIN_WORDS)
        at, doc = at[long], doc[long]
        periods = np.arange(octave, 2 * octave)
        # A run of this period keeps it for so many words on either side of one of the boundaries.
        margins = np.maximum(MIN_PERIODS * periods, MIN_WORDS) // 2 - octave
        found, step = [], max(1, PAIRS // octave)
        for i in range(0, len(at), step):
            here = at[i : i + step, None]
            row, p = np.nonzero(hashes[here] == hashes[here - periods])
            c, d, period, margin = at[i + row], doc[i + row], periods[p], margins[p]
            inside = (c - margin >= words.bounds[d]) & (c + margin <= words.bounds[d + 1])
            c, period, margin = c[inside], period[inside], margin[inside]
            good = repeats.has_period(c - margin, c + margin, period)
            c, period = c[good], period[good]
            parts = [_parts(q) for q in period.tolist()]
            which = np.repeat(np.arange(len(c)), [len(x) for x in parts])
            part = np.array([q for x in parts for q in x], np.int64)
            shorter = np.zeros(len(c), bool)
            shorter[which[repeats.has_period(c[which] - period[which], c[which], part)]] = True
            found.append(np.unique(c[~shorter]))
        if found:
            yield octave, np.concatenate(found)
        octave *= 2


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) with the number of words, the words joined by spaces, and the tiles that may hold a run."""
    for batch in batches:
        for row, words in word_blocks(batch["text"], BLOCK_BYTES):
            hashes = words.hashes().view(np.int64)
            tiles: list[list[dict]] = [[] for _ in range(len(words))]
            for octave, found in boundaries(words):
                for c in found.tolist():
                    doc = int(np.searchsorted(words.bounds, c, "right")) - 1
                    first, last = int(words.bounds[doc]), int(words.bounds[doc + 1])
                    start, end = max(first, c - REACH * octave), min(last, c + REACH * octave)
                    tiles[doc].append({"octave": octave, "start": start - first, "boundary": c - start, "words": hashes[start:end]})
            data, offsets = words.data.tobytes(), words.offsets.tolist()
            plain = pa.array([b" ".join(data[a:b].split()) for a, b in zip(offsets, offsets[1:])], pa.binary()).cast(pa.string())
            kind = pa.list_(pa.struct([("octave", pa.int64()), ("start", pa.int64()), ("boundary", pa.int64()), ("words", pa.list_(pa.int64()))]))
            columns = [batch["doc_id"].slice(row, len(words)), pa.array(np.diff(words.bounds)), plain, pa.array(tiles, kind)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "text", "tiles"])


def z_function(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal the first ones."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the stretches across a tile's boundary, for each smallest period of the octave."""
    before, after = words[:boundary][::-1], words[boundary:]
    back = z_function(before)
    reach = min(2 * octave - 1, boundary)
    # Where the words after the boundary stand again, from ``reach`` words before it on.
    ahead = z_function(after + [None] + words[boundary - reach :])[len(after) + 1 :]
    found = []
    for period in range(octave, reach + 1):
        forward = ahead[reach - period]
        shorter = any(back[q] >= period - q for q in _parts(period))
        if forward >= period and not shorter:
            backward = back[period] if period < boundary else 0
            found.append((boundary - period - backward, boundary + forward, period))
    return found


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "end", "period"]
    for batch in batches:
        found = []
        for row, octave, start, boundary, words in zip(*(batch[c].to_pylist() for c in ("row", "octave", "start", "boundary", "words"))):
            found += [(row, start + a, start + b, period) for a, b, period in solve(words, boundary, octave)]
        yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], names)


def _joined(pieces: DataFrame) -> DataFrame:
    """(row, runs) from the pieces of runs: those of one document and period are joined where they share a whole period."""
    series = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(series.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("opens", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("long"))
    pieces = pieces.withColumn("run", F.sum("opens").over(series.rowsBetween(Window.unboundedPreceding, 0)))
    runs = pieces.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(MIN_PERIODS * F.col("period"), F.lit(MIN_WORDS)))
    runs = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return runs.withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each run down to its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist()):
            if runs:
                words = text.split(b" ")
                cuts = np.zeros(len(words) + 1, np.int64)
                start, length, period = np.array([[r["start"], r["length"], r["period"]] for r in runs]).T
                np.add.at(cuts, start + period, 1)
                np.add.at(cuts, start + length, -1)
                text = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(cuts)[:-1] == 0).tolist()])
            texts.append(text)
        collapsed = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.record_batch([batch["doc_id"], batch["n_words"], batch["runs"], collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) per document.

    ``runs`` holds (start, length, period), counted in words, by start and
    period. ``collapsed`` is the text with single spaces between its words
    and each run cut down to its first period.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    screened = docs.mapInArrow(_screen, f"doc_id long, n_words long, text string, tiles {TILES}")
    clean = screened.where("size(tiles) = 0").select("doc_id", "n_words", F.array().cast(RUNS).alias("runs"), F.col("text").alias("collapsed"))
    suspects = written(screened.where("size(tiles) > 0").withColumn("row", F.monotonically_increasing_id()), "texts-with-repetition")
    tiles = suspects.select("row", F.inline("tiles")).repartition("row", "octave", "start")
    runs = _joined(tiles.mapInArrow(_solve, "row long, start long, end long, period long"))
    solved = suspects.select("row", "doc_id", "n_words", "text").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
    return clean.union(solved.mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string"))


def digests(found: DataFrame) -> DataFrame:
    """Per document of ``find_runs``: how many runs it has, the one with most periods, and digests of runs and collapsed text.

    ``exponent_milli`` is a thousandth of the run's length over its period. Of runs with equally many
    periods, the first counts. Without a run, these four columns are null.
    """
    longer = lambda r, best: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(longer(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return described.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")
