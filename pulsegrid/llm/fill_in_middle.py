"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix. In form ``psm``
it is written ``<P>prefix<S>suffix<M>middle``, in form ``spm``
``<S>suffix<P>prefix<M>middle``, and some texts stay ``plain``. Cuts fall
between tokens: runs of the letters A-Z and a-z, and single characters other
than these. Cuts and form follow from a hash of the seed and ``doc_id``, so a
rerun gives the same.

A text is rearranged in one buffer: marks are put in at the cuts, and
neighbouring blocks change places by three reversals. The same rotations
backwards restore the text exactly.

Null texts count as empty, and rows without ``doc_id`` hash the seed alone.
Empty texts, and those that hold a mark themselves, stay plain. Repeated rows
are treated alike. Other columns are ignored. An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Bytes that begin a character in UTF-8.
_FIRST = np.array([b & 0xC0 != 0x80 for b in range(256)])


def token_starts(text: bytes) -> np.ndarray:
    """The byte positions at which tokens start, and the end of the text."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data]
    starts = _FIRST[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(starts), len(text))


def _rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks start..cut and cut..end: reverse each, then both together."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, cut: int, second: int, form: str) -> bytes:
    """``text``, cut at two byte positions, in form psm or spm."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = cut + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    _rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        _rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        _rotate(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    _rotate(buffer, suffix, middle, len(buffer))
    second = suffix + len(buffer) - middle
    del buffer[second : second + len(SUFFIX)], buffer[suffix : suffix + len(MIDDLE)], buffer[: len(PREFIX)]
    return bytes(buffer)


def _draws(seed: str, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 for one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def transform(docs: DataFrame, *, seed: str = "1", percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document.

    ``n`` counts the tokens. ``percent`` of the texts are rearranged,
    ``spm_percent`` of them in form spm. The lengths of prefix and middle are
    in characters, null where the form is plain.
    """
    def one(doc_id: int | None, text: bytes | None) -> tuple:
        text = text or b""
        starts = token_starts(text)
        n = len(starts) - 1
        h1, h2, h3, h4 = _draws(seed, doc_id)
        if not n or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, n, "plain", None, None, text
        form = "spm" if h4 % 100 < spm_percent else "psm"
        cut, second = (int(starts[k]) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        chars = [len(text[a:b].decode()) for a, b in ((0, cut), (cut, second))]
        return doc_id, n, form, *chars, rearrange(text, cut, second, form)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [one(i, t) for i, t in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist())]
            columns = [pa.array(values, t) for values, t in zip(zip(*rows), TYPES)]
            yield pa.record_batch([*columns[:-1], columns[-1].cast(pa.string())], NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def restored(rearranged: DataFrame) -> DataFrame:
    """The rows of ``transform`` with ``text``, rebuilt from output and form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["output"].cast(pa.binary()).to_pylist(), batch["form"].to_pylist())
            texts = pa.array([restore(output, form) for output, form in pairs], pa.binary()).cast(pa.string())
            yield pa.record_batch([*batch.columns, texts], [*NAMES, "text"])

    return rearranged.mapInArrow(run, f"{SCHEMA}, text string")
