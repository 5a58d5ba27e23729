"""Count-min sketch over 64-bit hashes, built per task and merged by Spark.

Each task counts its keys in ``ROWS`` rows of ``2**bits`` cells and sends only
the cells it touched, cut into chunks. The chunks are added up in parallel.
The merged sketch holds one byte per cell, so its size is fixed
(``ROWS * 2**bits`` bytes) however large the input is, and it can be broadcast.
Estimates are never below the true count; more data only makes them looser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegrid.llm.word_arrays import U64, mix

ROWS = 2
CHUNK_BITS = 16
EXACT = 16
SCHEMA = "chunk int, cells binary, counts binary"


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys, 101 + row) >> U64(64 - bits)).astype(np.int64)


def partial_sketch(keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """The touched cells of one task's keys (repeats count), chunk by chunk."""
    chunks, cells, counts = [], [], []
    for row in range(ROWS):
        cell, count = np.unique(_cells(keys, row, bits), return_counts=True)
        chunk = cell >> CHUNK_BITS
        cuts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(cell)]):
            chunks.append((row << (bits - CHUNK_BITS)) + int(chunk[a]))
            cells.append(cell[a:b].astype(np.uint16).tobytes())
            counts.append(count[a:b].astype(np.uint32).tobytes())
    return pa.record_batch(
        [pa.array(chunks, pa.int32()), pa.array(cells, pa.binary()), pa.array(counts, pa.binary())],
        ["chunk", "cells", "counts"],
    )


def _code(counts: np.ndarray) -> np.ndarray:
    """One byte per count: itself below ``EXACT``, then four steps per doubling."""
    log = EXACT + np.floor(4 * np.log2(np.maximum(counts, EXACT) / EXACT))
    return np.where(counts < EXACT, counts, np.minimum(log, 255)).astype(np.uint8)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total = sums.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.int64))
            total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint32)
    for chunk, total in sums.items():
        yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([_code(total).tobytes()], pa.binary())],
                              ["chunk", "codes"])


def merge(partials: DataFrame, bits: int) -> np.ndarray:
    """Add up the partial sketches; returns the count codes, one row per hash function.

    The sketch's size is fixed, so one job fetches it whole.
    """
    out = np.zeros((ROWS << (bits - CHUNK_BITS), 1 << CHUNK_BITS), np.uint8)
    merged = partials.repartition("chunk").mapInArrow(_add_up, "chunk int, codes binary")
    for chunk, codes in merged.collect():
        out[chunk] = np.frombuffer(codes, np.uint8)
    return out.reshape(ROWS, -1)


def estimate(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Count codes of ``keys``, never below the code of the true count."""
    bits = codes.shape[1].bit_length() - 1
    out = codes[0][_cells(keys, 0, bits)]
    for row in range(1, ROWS):
        out = np.minimum(out, codes[row][_cells(keys, row, bits)])
    return out
