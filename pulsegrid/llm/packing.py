"""Pack documents into training sequences of several context sizes.

A document goes to the tier of the smallest context that holds it; what is
longer than the longest context fills windows of its own first. Tiers are
packed from long to short. A window is opened by a document of its tier, its
gap is filled with documents of shorter tiers, the longest that fit first, and
what is left is filled by cutting one more document, so windows are full.
Only the last window of a task can be short; it takes the rest of all tiers.

Sequences of one context size are grouped into steps of equal token count.
Documents are packed where they are read: no row is shuffled. A sequence holds
documents of one task, and its id carries the task's number.

Null and empty texts have one token, the end token. Rows with equal or null
ids are packed like others; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tokenizing import ENCODE_BYTES, with_end, word_tokenizer
from pulsegrid.llm.word_arrays import word_blocks

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 16 * 2048
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step long")


class Packer:
    """Plans windows from document lengths; rests wait for the next call."""

    def __init__(self, contexts: tuple[int, ...]):
        self.contexts = contexts
        self.waiting: dict[int, deque] = {c: deque() for c in contexts}
        self.opened = 0
        self.per_context = dict.fromkeys(contexts, 0)

    def add(self, doc: object, length: int) -> None:
        """Queue a document; ``doc`` is handed back with its pieces."""
        top = self.contexts[-1]
        start = 0
        while length - start >= top:
            self.waiting[top].appendleft((doc, start, top))
            start += top
        if rest := length - start:
            self.waiting[next(c for c in self.contexts if rest <= c)].append((doc, start, rest))

    def _take(self, context: int, room: int) -> tuple[object, int, int] | None:
        """A piece of at most ``room`` tokens: from the longest shorter tier that fits whole, else cut."""
        tiers = [c for c in reversed(self.contexts) if c <= context and self.waiting[c]]
        if not tiers:
            return None
        queue = self.waiting[next((c for c in tiers if self.waiting[c][0][2] <= room), tiers[-1])]
        doc, start, length = queue.popleft()
        if length > room:
            rest = length - room
            self.waiting[next(c for c in self.contexts if rest <= c)].appendleft((doc, start + room, rest))
        return doc, start, min(length, room)

    def windows(self, last: bool = False) -> Iterator[tuple[int, int, int, list[tuple[object, int, int]]]]:
        """(number, context, number within the context, pieces) of each full window; with ``last``, of the rest too."""
        for context in reversed(self.contexts):
            tokens = sum(length for c in self.contexts if c <= context for _, _, length in self.waiting[c])
            while self.waiting[context] and tokens >= context or last and tokens and context == self.contexts[0]:
                size = context if tokens >= context else self.contexts[-1]
                pieces, room = [], size
                while room and (piece := self._take(context, room)):
                    pieces.append(piece)
                    room -= piece[2]
                tokens -= size - room
                yield self.opened, size, self.per_context[size], pieces
                self.opened += 1
                self.per_context[size] += 1
            if last and context != self.contexts[0]:
                for doc, start, length in self.waiting[context]:
                    while length:
                        part = min(length, self.contexts[0])
                        self.waiting[self.contexts[0]].append((doc, start, part))
                        start, length = start + part, length - part
                self.waiting[context].clear()


def pack(docs: DataFrame, tokenizer: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row per piece of a document; ``tokenizer`` is the tokenizer's JSON text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokenizer(shared.value), Packer(contexts)
        task = TaskContext.get().partitionId() << 33

        def rows(last: bool) -> pa.RecordBatch:
            out = []
            for number, context, nth, pieces in packer.windows(last):
                offset, step = 0, task + (contexts.index(context) << 30) + nth * context // STEP_TOKENS
                for (doc_id, ids), start, length in pieces:
                    crc = zlib.crc32(ids[start : start + length])
                    out.append((doc_id, start, length, crc, len(ids), task + number, offset, context, step))
                    offset += length
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 9, types)], columns)

        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, words in word_blocks(batch["text"], ENCODE_BYTES):
                ids, bounds = with_end(*encoder.encode(words), end_id)
                for d in range(len(words)):
                    packer.add((doc_ids[row + d], ids[bounds[d] : bounds[d + 1]]), int(bounds[d + 1] - bounds[d]))
                yield rows(False)
        yield rows(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
