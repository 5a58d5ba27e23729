"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters without accents and in their plain
width, nothing invisible between them, look-alike letters of other scripts to
Latin ones, digits and signs that stand for letters to those letters, other
signs to spaces. An
Aho-Corasick automaton then finds every lexicon entry in one pass. Entries are
word beginnings or whole words; a match inside an exception phrase does not
count. The summed weights, with the text's length, give a probability.

The lexicon and the weights are learned from labelled documents: entries whose
presence speaks for the toxic label in a fair share of the toxic documents (so
that a few copies of one text do not make a lexicon), from at most about ``FIT_ROWS`` documents.

Null and empty texts hold no entry and score low. Whole texts are scored.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000
LEAST_DOCS = 5
LEAST_SHARE = 0.01
LEAST_WEIGHT = 2.5
STEMS = range(4, 10)
THRESHOLD = 0.3

#: Phrases in which a lexicon word carries no insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "circus clown")

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOKALIKES = "авекмнорстухіјѕԁαβεικνορτυχ" + "013457@$"
LATIN = "abekmhopctyxijsdabeikvoptux" + "oieastas"
_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] in "PS" and c not in LOOKALIKES)
_UNSEEN = dict.fromkeys(k for k in range(sys.maxunicode + 1) if unicodedata.category(chr(k)) in ("Mn", "Cf"))
_FOLD = str.maketrans(LOOKALIKES + "\n\t\r\x0b\x0c" + _SIGNS, LATIN + " " * (5 + len(_SIGNS))) | _UNSEEN


def fold(text: str | None) -> str:
    """The text as the lexicon sees it, with a space at either end."""
    text = text or ""
    return f" {(text if text.isascii() else unicodedata.normalize('NFKD', text)).lower().translate(_FOLD)} "


def _entries(word: str) -> Iterator[str]:
    """Lexicon entries that a word would match: its beginnings and, with a final space, itself."""
    for n in STEMS:
        if len(word) > n:
            yield word[:n]
    if len(word) > 2:
        yield word + " "


@functools.lru_cache(maxsize=4)
def _automaton(lexicon: str) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in json.loads(lexicon).items():
        found.add_word(" " + entry, (len(entry), weight))
    for phrase in EXCEPTIONS:
        found.add_word(f" {phrase}", (len(phrase), None))
    found.make_automaton()
    return found


def lexicon_sum(text: str | None, lexicon: str) -> tuple[float, int]:
    """(summed weight of the matches, length in words)."""
    folded = fold(text)
    matches = [(end - size, end, weight) for end, (size, weight) in _automaton(lexicon).iter(folded)]
    excused = [(a, b) for a, b, weight in matches if weight is None]
    best: dict[int, float] = {}
    for a, b, weight in matches:
        if weight is not None and not any(x <= a < y for x, y in excused):
            best[a] = max(best.get(a, weight), weight)
    return sum(best.values()), len(folded.split())


def _features(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Matches, matches for the length, and length."""
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / (length + 1)), np.log1p(length) / 10], axis=1)


def learn_lexicon(labelled: DataFrame) -> str:
    """The lexicon as JSON, from (text, toxic) rows: log-odds of each entry's presence."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update({e for w in set(fold(text).split()) for e in _entries(w)})
        both = counts[0] | counts[1]
        yield pa.record_batch([pa.array(both.keys(), pa.string()), pa.array([counts[1][e] for e in both], pa.int64()),
                               pa.array([counts[0][e] for e in both], pa.int64())], ["entry", "toxic", "clean"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    yes, no = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    counts = labelled.mapInArrow(count, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / yes) - F.log((F.col("clean") + 0.5) / no)
    rows = (counts.where(F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * yes)).select("entry", weight.alias("weight"))
            .where(F.col("weight") >= LEAST_WEIGHT).collect())
    return json.dumps({r["entry"]: round(r["weight"], 3) for r in sorted(rows)})


def lexicon_sums(docs: DataFrame, lexicon: str, keep: tuple[str, ...]) -> DataFrame:
    """(row, total, length): ``keep`` columns as a struct, with what the lexicon finds in ``text``."""
    rows = docs.select(F.struct(*keep).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [lexicon_sum(t.as_py(), lexicon) for t in batch["text"]]
            yield pa.record_batch([batch["row"], pa.array([s[0] for s in sums], pa.float64()),
                                   pa.array([s[1] for s in sums], pa.int64())], ["row", "total", "length"])

    return rows.mapInArrow(run, rows.select("row").schema.add("total", "double").add("length", "long"))


def fit(labelled: DataFrame) -> tuple[str, list[float]]:
    """Lexicon and weights from (text, toxic) rows, which are sampled down to about ``FIT_ROWS``."""
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    share = FIT_ROWS / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.abs(F.xxhash64("text") % 1_000_000) < int(share * 1_000_000))
    lexicon = learn_lexicon(labelled)
    found = lexicon_sums(labelled, lexicon, ("toxic",)).select("row.toxic", "total", "length").toPandas()
    if found.empty:
        return lexicon, [-3.0, 0.0, 0.0, 0.0]
    x, y = _features(found["total"].to_numpy(), found["length"].to_numpy()), found["toxic"].to_numpy(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - w)
    return lexicon, w.tolist()


def score(docs: DataFrame, model: tuple[str, list[float]], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), which replace columns of those names."""
    lexicon, weights = model
    keep = tuple(c for c in docs.columns if c not in ("score", "predicted"))
    found = lexicon_sums(docs, lexicon, keep)
    total, length = F.col("total"), F.col("length")
    terms = (F.lit(1.0), F.log1p(total), F.log1p(100 * total / (length + 1)), F.log1p(length) / 10)
    sums = sum((F.lit(w) * t for w, t in zip(weights, terms)), F.lit(0.0))
    out = found.select("row", (1 / (1 + F.exp(-sums))).alias("score"))
    return out.select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
