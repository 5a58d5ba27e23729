"""Text operators against plain recomputation. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import sys
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pulsegrid.llm import components, ngram_join, packing, pieces, queries, substring_dedup, surrogates, token_files, toxicity
from pulsegrid.llm.tables import written

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeéü", k=rng.randint(1, 8))) for _ in range(300)]


def prose(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def edited(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def corpus():
    """Near and exact copies, shared passages, and odd texts: null, blank, short, long, periodic, repeated ids."""
    base, passage = prose(120), prose(60)
    texts = [base] * 3 + [edited(base, rng.randint(1, 6)) for _ in range(40)]
    texts += [f"{prose(30)} {passage}\n{prose(rng.randint(0, 200))}" for _ in range(20)]
    texts += [prose(rng.randint(1, 90)) for _ in range(20)]
    texts += [None, "", "  \n", "one", "one two", "One  TWO", "a " * 36, "a b " * 40, prose(5000), "x" * 3000, "   b\t\tc 12,5 it's", "  lead\n\n\ntrail   "]
    rows = list(enumerate(texts))
    return rows + [rows[50], (7, "another text of the same id"), (None, base)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "its own column") for i, t in corpus()]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs):
    rows, df = docs
    own = [words(t) for _, t, _ in rows]
    count = Counter(tuple(w[i : i + 35]) for w in own for i in range(len(w) - 34))
    expected = []
    for (doc_id, _, _), w in zip(rows, own):
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if count[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = substring_dedup.remove_repeats(df).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_pipeline_stages_cut_and_replace_in_place(spark):
    """Made-up texts: a passage of 40 words stands in two documents, between line breaks that must stay."""
    passage = prose(40)
    texts = [f"one  two\n\n{passage}\n\tthree\n", f"{passage}", None, "", "call 743-555-3824\nnow", "  as\tit is\n"]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["one  two\n\nthree\n", "", None, "", *texts[4:]]
    safe = corpus_pipeline.replace_personal_data(spark, cut, "").orderBy("doc_id").collect()
    assert [r.text for r in safe][:4] == ["one  two\n\nthree\n", "", None, ""] and safe[5].text == texts[5]
    assert re.fullmatch(r"call \d{3}-\d{3}-\d{4}\nnow", safe[4].text) and safe[4].text != texts[4]
    assert [r.n_chars for r in safe] == [None if r.text is None else len(r.text) for r in safe]


def test_odd_sketches_never_differ_in_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 5000):
        x = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        y = np.concatenate([x[size // 5 :], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64)])
        a, b = (ngram_join._odd_sketch(s).view(np.uint64) for s in (x, y))
        apart = int(np.bitwise_count(a ^ b).sum())
        assert apart <= len(set(x.tolist()) ^ set(y.tolist())) and (size == 1 or apart > 0)


def test_large_sets_are_told_apart_by_sketches_of_any_length(spark):
    grams = np.random.default_rng(3).integers(0, 1 << 62, 9000).astype(np.uint64)
    # Made-up sets of 1,500 to 4,000 members, whose sketches have 2,048 or 4,096 bits.
    pairs = [(grams[:2000], grams[100:2200]), (grams[:1500], grams[2000:4000]), (grams[:4000], grams[4000:8000]), (grams[:4000], grams[:4000])]
    rows = [[ngram_join._odd_sketch(x, 1 << (len(x) - 1).bit_length()).tolist() for x in pair] for pair in pairs]
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "k int, a array<long>, b array<long>")
    apart = [r.apart for r in df.select("k", ngram_join._fine_apart(df.a, df.b).alias("apart")).orderBy("k").collect()]
    for (a, b), bits in zip(pairs, apart):
        assert bits <= len(np.setxor1d(a, b))
    assert 200 < apart[0] and min(apart[1:3]) * 180 > 8000 * 20 and apart[3] == 0


def test_many_pairs_per_document_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_AT_ONCE", 0)  # nearest first, then the rest
    base = prose(1500).split(" ")
    # Links run along a chain: each text is like its neighbours, the ends are unlike each other.
    texts = [" ".join(base[60 * k : 60 * k + 1200]) for k in range(6)] + [prose(1500), None, ""]
    rows = [(k, t) for k, t in enumerate(texts)] * 2
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: 0 if k < 6 else k for k in range(9)}


def test_similar_documents(docs, monkeypatch):
    rows, df = docs
    monkeypatch.setattr(ngram_join, "FEW", 2)  # several rounds of leaders
    sets = []
    for _, text, _ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    low = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
        if all(low[low[i]] == low[i] for i in range(len(rows))):
            break
    least = defaultdict(lambda: float("inf"))
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            least[low[i]] = min(least[low[i]], doc_id)
    expected = Counter((d, len(sets[i]), least[low[i]] if sets[i] else d) for i, (d, _, _) in enumerate(rows))
    got = ngram_join.similar_documents(df).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == expected


@pytest.mark.parametrize("per_task", [1_000_000, 10])
def test_components_of_paths_and_stars(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(60, 50), (50, 60), (61, 61)]
    got = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {60: 50}


def test_token_files(docs, spark, tmp_path):
    rows, df = docs
    file = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(file))
    expected = Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for d, t, _ in rows)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(df, path, file.read_text(), end_id=2)
    tokens = token_files.read_tokens(spark, path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in tokens.collect()) == expected
    found = sorted(token_files.digests(tokens).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def test_packing_covers_every_token_once(docs):
    rows, df = docs
    file = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(file))
    left = Counter()
    crc = defaultdict(set)
    for d, t, _ in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        left[d] += len(ids)
        crc[d].add(ids.tobytes())
    places = defaultdict(list)
    for r in packing.pack(df, file.read_text(), end_id=1).collect():
        left[r.doc_id] -= r.length
        places[r.sequence_id].append((r.offset, r.length))
        assert any(zlib.crc32(i[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 for i in crc[r.doc_id])
    assert not any(left.values())
    for pieces_ in places.values():
        at = 0
        for offset, length in sorted(pieces_):
            assert offset == at
            at += length
        assert at <= 2048


def test_piece_ids_equal_the_library(docs):
    rows, df = docs
    model = queries.tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(df, model, limit=200)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((d, tuple(library.encode(t or ""))) for d, t, _ in rows)
    assert Counter(map(tuple, pieces.decode(encoded, model).select("doc_id", "text").collect())) == Counter((d, t or "") for d, t, _ in rows)


def test_toxicity_separates_made_up_insults(spark):
    rows = [(prose(50) + (" dunderhead " if k % 4 == 0 else " ") + prose(20), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(1, f"{prose(30)} DUND3RHE4D"), (2, prose(30)), (3, None), (4, "")]
    got = {r.doc_id: r.predicted for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_surrogates_keep_form_identity_and_difference(spark):
    # Made-up addresses, numbers and names.
    texts = ["call +1 (743) 555-3824 or 743-555-3824", "ann.12@mail.example.com and bob.12@mail.example.com", "4111 1111 1111 1111",
             "host 10.2.3.4, password=abc123def456", "Frau Keller met Mr. Ota", None, "", "version 2.0"]
    got = surrogates.replace(spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, entities int"), b"key")
    out = {r.doc_id: r for r in got.collect()}
    phones = [re.sub(r"\D", "", e.surrogate)[-10:] for e in out[0].entities]
    assert len(phones) == 2 and phones[0] == phones[1] != "7435553824"
    mails = [e.surrogate for e in out[1].entities]
    assert len(set(mails)) == 2 and all(re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]+\.[a-z]+\.com", m) for m in mails)
    card = out[2].text.replace(" ", "")
    assert card != "4111111111111111" and surrogates._check_digit(card[:-1]) == int(card[-1])
    assert "10.2.3.4" not in out[3].text and "abc123def456" not in out[3].text and "Keller" not in out[4].text
    assert [out[k].text for k in (5, 6, 7)] == [None, "", "version 2.0"]


def test_whole_secrets_are_replaced_under_any_name():
    # Made-up secrets.
    long = "eyJ" + ".".join("".join(rng.choices("abcXYZ0189_-", k=400)) for _ in range(3))
    cases = [('TOKEN = "', "9233A8ECF7C5", '" end'), ("Password: ", "x", ", then"), ("DB_PASSWORD=", "x", "\n"), ('{"password": "', "pa ss", '", "user": "ann"}'),
             ('{\\"api_key\\": \\"', "k3y", '\\"}'), ("token=", long, " end"), ("?token=", "abc", "&page=2"), ("secret: ", "p@ss!w0rd#", " end")]
    for before, value, after in cases:
        text, found = surrogates.replace_text(before + value + after, b"key")
        new = text[len(before) : len(text) - len(after)]
        assert text == before + new + after and len(new) == len(value) and new != value and len(found) == 1
    text, _ = surrogates.replace_text(f"token={long}", b"key")
    assert not any(long[k : k + 20] in text for k in range(len(long) - 19))


def test_originals_are_written_nowhere_and_keys_differ(spark, monkeypatch):
    # Made-up people, numbers and secrets.
    values = ["743-555-3824", "078-05-1120", "DE89370400440532013000", "2001:db8:0:1::8a2e", "ghp_" + "a1B2" * 9, "ann.12@mail.example.com", "hunter2x"]
    text = "Frau Keller: {}, {}, {}, {}, {}, {}, password={}; Authorization: Bearer abc.DEF-123456789xyz".format(*values)
    tables = []
    monkeypatch.setattr(surrogates, "written", lambda df, purpose: tables.append(written(df, purpose)) or tables[-1])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    runs = [surrogates.replace(docs).first() for _ in range(2)]
    stored = " ".join(str(row) for table in tables for row in table.collect()) + str(runs)
    for value in [*values, "Keller", "abc.DEF"]:
        assert value not in stored and hashlib.sha256(value.encode()).hexdigest() not in stored
    assert len(tables) == 2 and runs[0].text != runs[1].text
    assert {e.original_digest for e in runs[0].entities}.isdisjoint(e.original_digest for e in runs[1].entities)
    again = [surrogates.replace(docs, key=b"my own").first() for _ in range(2)]
    assert again[0] == again[1]


def test_many_names_in_one_text_take_seconds():
    names = ["".join(rng.choices("abcdefgh", k=9)).capitalize() for _ in range(50_000)]  # made up
    start = time.perf_counter()
    text, found = surrogates.replace_text(" ".join(f"Mr {n} met {n}." for n in names), b"key")
    assert len(found) == 100_000 and time.perf_counter() - start < 60


def test_later_mentions_of_a_name_get_its_surrogate():
    # Made-up people.
    text, found = surrogates.replace_text("Anna rang. Frau Dr. Anna Keller came. Keller said: KELLER! Kellers Hut, Kellerei, keller. Mr Ota Mrs Lindt", b"key")
    first, last = re.search(r"Frau Dr\. (\w+) (\w+) came", text).groups()
    assert first != "Anna" and last != "Keller" and "Lindt" not in text
    assert text.startswith(f"{first} rang. Frau Dr. {first} {last} came. {last} said: {last.upper()}! {last}s Hut, Kellerei, keller. Mr ")
    assert [e["original"] for e in found] == ["Anna", "Frau Dr. Anna Keller", "Keller", "KELLER", "Keller", "Mr Ota", "Mrs Lindt"]


def test_international_numbers_in_any_grouping():
    # Made-up telephone numbers.
    for number, country in [("+49 30 12345678", "+49 "), ("+44 20 7946 0958", "+44 "), ("+33 1 23 45 67 89", "+33 "), ("+493012345678", "+49"), ("+44 (0)20 7946 0958", "+44 (")]:
        text, found = surrogates.replace_text(f"call {number}, or write", b"key")
        assert [e["original"] for e in found] == [number] and number not in text
        assert text.startswith(f"call {country}") and re.sub(r"\d", "9", text) == re.sub(r"\d", "9", f"call {number}, or write")
    forms = [surrogates.surrogate("phone", n, b"key") for n in ("+49 30 12345678", "+493012345678", "+49 (30) 1234-5678")]
    assert len({re.sub(r"\D", "", f) for f in forms}) == 1


def test_no_surrogate_equals_its_original():
    # Made-up names, one for each letter that can begin a name, and short values that leave little choice.
    names = [f"Dr {c}{c}" for c in map(chr, range(sys.maxunicode + 1)) if re.fullmatch(surrogates._NAME, c + c)]
    names += ["Dr Σοφία", "Mr 王小明", "Госпожа Фёдорова", "Mme Élodie", "Mr Li"]
    assert len(names) > 100_000
    for name in names:
        new = surrogates.surrogate("name", name, b"key")
        assert new != name and len(new) == len(name) and new[-1] == name[-1]
    for key in (b"a", b"b", b"c"):
        for sizes in ([2], [5, 21], [3, 2, 4]):
            every = list(itertools.product(*map(range, sizes)))
            got = [tuple(surrogates.permute(list(x), sizes, key)) for x in every]
            assert sorted(got) == every and all(x != y for x, y in zip(every, got))
    upper, lower = (surrogates.surrogate("name", n, b"key") for n in ("Mme ÉLODIE", "Mme élodie"))
    assert upper[4:].lower() == lower[4:]


def test_one_near_copy_stays_without_or_with_equal_ids(spark):
    a, b, c = prose(120), prose(120), prose(120)
    rows = [(None, a), (None, a + " more"), (5, a), (7, b), (7, b + " more"), (None, c), (None, c + " more"), (None, c), (8, prose(50))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, [a, b, c, rows[-1][1]].index(r.text.removesuffix(" more"))) for r in kept) == [(0, 2), (5, 0), (7, 1), (8, 3)]


def test_insults_beside_punctuation_count():
    lexicon = '{"oaf ": 3.0, "dunder": 2.0}'  # made-up insults
    for text in ("you oaf.", "(oaf)", "\u201eOaf!\u201c", "an 0@f, he said"):
        assert toxicity.lexicon_sum(text, lexicon)[0] == 3.0
    assert toxicity.lexicon_sum('"Dunderhead" - loafer', lexicon) == (2.0, 2)


def test_piece_ids_decode_to_the_documents(docs, spark, tmp_path):
    rows, df = docs
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.piece_ids(spark, str(tmp_path)).select("doc_id", "text_sha256").collect()
    assert Counter(map(tuple, got)) == Counter((d, hashlib.sha256((t or "").encode()).hexdigest()) for d, t, _ in rows)


def test_words_of_any_length_take_seconds():
    path = queries.tokenizer_file("piece_bpe_32k.model")
    v, library = pieces.vocabulary(path.read_bytes()), SentencePieceProcessor(model_file=str(path))
    text = "".join(rng.choices("etaoinshrdlu", k=300_000))  # made up, without spaces
    began = time.time()
    ids = [i for w in pieces.split_words(text) for i in pieces.merge_word(w, v)]
    assert time.time() - began < 20
    assert ids == library.encode(text)


def test_disguised_insults_count():
    lexicon = '{"dunderhead ": 3.0}'
    for text in ("d\u00fanderh\u00e9ad", "dunder\u200bhead", "\uff44\uff55\uff4e\uff44\uff45\uff52\uff48\uff45\uff41\uff44", "DUND3RHE4D"):
        assert toxicity.lexicon_sum(f"you {text} there", lexicon) == (3.0, 3)
