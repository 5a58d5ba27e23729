"""Shards, texts with a missing middle, and repeating passages against plain recomputation. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from pulsegrid.llm import fill_in_middle, interleaving, periodic_runs

ODD_TEXTS = [None, "", " \n", "one", "a <P> b", "héé ß 漢字 x", "x" * 300_000, "<", "ab<S", "M>cd"]


def rows_with_sources():
    """A source with more than a third of the rows, middling, rare and missing ones, repeated rows and repeated ids."""
    sources = ["big"] * 900 + ["mid"] * 300 + [f"rare{i}" for i in range(60)] + [None] * 240
    rows = [(i, f"text {i}", s, "its own") for i, s in enumerate(sources)]
    return rows + [(None, None, "big", "its own")] * 200 + [rows[5]] * 100


@pytest.mark.parametrize("rows_per_task", [1_000_000, 100])
def test_every_shard_holds_the_mixture(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(interleaving, "ROWS_PER_TASK", rows_per_task)
    rows = rows_with_sources()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Slot string").repartition(5)
    got = interleaving.deal(docs, 7).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(r[:3] for r in rows)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    for source in ("big", "mid", None):
        share = sum(mixture[source].values()) / 7
        assert all(abs(mixture[source][k] - share) <= 5 for k in range(7))
    assert len({next(iter(mixture[f"rare{i}"])) for i in range(60)}) == 7


def test_equal_seeds_deal_alike(spark):
    docs = spark.createDataFrame([(i, "t", f"s{i % 3}") for i in range(500)], "doc_id long, text string, source string")
    deal = lambda df, seed: {(r.doc_id, r.shard, r.slot) for r in interleaving.deal(df, 4, seed=seed).collect()}
    assert deal(docs, 1) == deal(docs.repartition(6), 1) != deal(docs, 2)


def test_shards_are_written_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, "t", "s") for i in range(90)], "doc_id long, text string, source string")
    interleaving.write_shards(interleaving.deal(docs, 3), str(tmp_path / "shards"))
    for k in range(3):
        files = sorted((tmp_path / "shards" / f"shard={k}").glob("*.parquet"))
        assert [r.slot for f in files for r in spark.read.parquet(str(f)).collect()] == list(range(30))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert interleaving.deal(empty, 3).collect() == []
    assert fill_in_middle.restored(fill_in_middle.transform(empty)).collect() == []
    assert periodic_runs.digests(periodic_runs.find_runs(empty)).collect() == []


def tokens(text):
    found, word = [], ""
    for c in text:
        if c.isascii() and c.isalpha():
            word += c
        else:
            found += [word, c] if word else [c]
            word = ""
    return found + [word] if word else found


def test_fill_in_middle(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("abC <>PSM é漢\n", k=rng.randint(1, 60))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(None, "no id here"), (3, "one")]
    docs = spark.createDataFrame([(i, t, "its own") for i, t in rows], "doc_id long, text string, form string")
    got = fill_in_middle.restored(fill_in_middle.transform(docs)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t or "") for i, t in rows)
    forms = Counter()
    for r in got:
        forms[r.form] += 1
        assert r.n == len(tokens(r.text))
        if r.form == "plain":
            assert r.output == r.text and r.prefix_chars is None and r.middle_chars is None
            continue
        cut, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = r.text[:cut], r.text[cut:second], r.text[second:]
        assert len(tokens(prefix)) + len(tokens(middle)) + len(tokens(suffix)) == r.n
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms["psm"] > forms["spm"] > 30 and forms["plain"] > 30


def runs_of(words):
    """All runs by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_repeating_passages(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["no " * 5000, "a b c " * 700 + "\tb\x0bc", "again and " * 4 + "again"]
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choices("abcdefgh"[: rng.choice([1, 2, 8])], k=rng.randint(1, 12))
            words += [part[i % len(part)] for i in range(rng.randint(1, 7 * len(part)))]
        texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(None, "x y " * 5), (2, "x y " * 5), (2, "x y " * 5)]
    docs = spark.createDataFrame([(i, t, "its own") for i, t in rows], "doc_id long, text string, runs string").repartition(3)
    expected = Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = runs_of(words) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 6)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, len(words), tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    got = periodic_runs.find_runs(docs)
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got.collect()) == expected


def test_run_with_most_periods(spark):
    texts = ["a b a b a b a b x x x x x x", "a a a a a a b b b b b b", "none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = periodic_runs.digests(periodic_runs.find_runs(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [(2, 8, 6, 1, 6000), (2, 0, 6, 1, 6000), (0, None, None, None, None)]
