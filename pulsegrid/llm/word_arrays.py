"""Words of many documents as NumPy arrays: spans, hashes, shingles and windows.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are taken straight from Arrow's string
buffers, a megabyte at a time, so no Python object is made per word.
Words and word sequences are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x + U64(seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019 & (1 << 64) - 1)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES = mix(np.arange(256, dtype=U64), 1)
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_powers = {_BASE: np.ones(1, U64), _UNBASE: np.ones(1, U64)}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base`` to the power of 0 .. n-1, modulo 2**64."""
    if len(_powers[base]) < n:
        size = 1 << (n - 1).bit_length()
        out = np.full(size, base, U64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=U64)
    return _powers[base][:n]


class Words:
    """The words of a block of documents.

    ``starts`` and ``ends`` are byte positions in ``data``; document ``d`` has
    the words ``bounds[d]`` up to ``bounds[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = ~_SPACE[data]
        begin, end = solid.copy(), solid.copy()
        begin[1:] &= ~solid[:-1]
        end[:-1] &= ~solid[1:]
        full = offsets[:-1] < offsets[1:]
        first, last = offsets[:-1][full], offsets[1:][full] - 1
        begin[first], end[last] = solid[first], solid[last]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; with ``lower``, A-Z count as a-z."""
        return self.span_hashes(self.starts, self.ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash for the bytes of each span."""
        sums = np.zeros(len(self.data) + 1, U64)
        np.cumsum((_LOWER if lower else _BYTES)[self.data] * powers(len(self.data)), out=sums[1:])
        inverse = powers(len(self.data) + 1, _UNBASE)
        return mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` hashes; runs may cross documents."""
    if len(hashes) < size:
        return np.zeros(0, U64)
    sums = np.zeros(len(hashes) + 1, U64)
    np.cumsum((mix(hashes, seed) if seed else hashes) * powers(len(hashes)), out=sums[1:])
    n = len(hashes) - size + 1
    return mix((sums[size:] - sums[:n]) * powers(n, _UNBASE), size)


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """Cut a text column into blocks of whole documents: (first row, words).

    A null text counts as empty. A document above ``block_bytes`` is a block
    of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, Words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
