"""Token ids of whole documents, each distinct word encoded once.

A byte-level BPE tokenizer never merges across the white space before a word,
so a text's ids are those of its words in a row. Most words of a corpus repeat:
a worker keeps the ids of the words it has met and puts documents together
with array operations, which takes a fraction of the time of encoding texts.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsegrid.llm.word_arrays import U64, Words

WORDS_KEPT = 1_000_000
ENCODE_BYTES = 2 << 20

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"(\n?)( ?[{_LETTERS}]+)([.,;:!?|$%&*#()]*)")
#: UTF-8 of white space beyond ASCII: it can join a run of spaces, so such documents are encoded whole.
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    assert set(table.values()) == set(ByteLevel.alphabet())
    return table


class WordTokenizer:
    """Encodes blocks of documents with a byte-level tokenizer given as its JSON text."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.drops_space = not self.tokenizer.encode(" \n", add_special_tokens=False).ids
        self.lowers = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, U64)
        self.at = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _word(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        model, ids = self.tokenizer.model, []
        for part in plain.groups():
            if part:
                part = (part.lower() if self.lowers else part).encode().decode("latin-1").translate(self.letters)
                ids += [t.id for t in model.tokenize(part)]
        return ids

    def _spans(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is encoded on its own: starts, ends, and the first span of each document."""
        if self.drops_space:
            return words.starts, words.ends, words.bounds
        begin, end = words.offsets[:-1], words.offsets[1:]
        whole = np.zeros(len(words), bool)
        for found in _OTHER_SPACE.finditer(words.data.tobytes()):
            whole[np.searchsorted(words.offsets, found.start(), "right") - 1] = True
        doc = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        stops = np.sort(np.unique(np.concatenate([words.ends[~whole[doc]], end[begin < end]])))
        starts = np.concatenate([[0], stops[:-1]])[: len(stops)]
        return starts, stops, np.searchsorted(starts, words.offsets)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each document's ids start (one more at the end)."""
        if len(self.keys) > WORDS_KEPT:
            self._forget()
        starts, ends, bounds = self._spans(words)
        distinct, first, which = np.unique(words.span_hashes(starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            new = self.keys[np.minimum(place, len(self.keys) - 1)] != distinct
        if new.any():
            data = words.data.tobytes()
            ids = [self._word(data[a:b].decode()) for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            sizes = np.array([len(i) for i in ids], np.int64)
            self.at = np.insert(self.at, place[new], len(self.pool) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, place[new], sizes)
            self.keys = np.insert(self.keys, place[new], distinct[new])
            self.pool = np.concatenate([self.pool, np.fromiter((x for i in ids for x in i), np.uint32, int(sizes.sum()))])
            place = np.searchsorted(self.keys, distinct)
        at, size = self.at[place][which], self.size[place][which]
        stops = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(at - stops[:-1], size) + np.arange(stops[-1])]
        return ids, stops[bounds]


@functools.lru_cache(maxsize=1)
def word_tokenizer(config: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps its words from task to task."""
    return WordTokenizer(config)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))
