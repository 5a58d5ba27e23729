"""Replace personal data and secrets by surrogates of the same kind and form.

Found are e-mail, IPv4 and IPv6 addresses, telephone, card, bank account (IBAN)
and social security numbers, access keys, values of passwords and tokens, and
names after a form of address. A name found once is also replaced wherever
else the same text mentions it; names that no text introduces so are not found.

A surrogate is a keyed permutation of all values of one form: each character
stays in its class (digit, vowel, consonant, case, script), and the two halves
of a value are shifted in turn by keyed hashes of each other. No value is its
own surrogate. So

* the same value has the same surrogate in every document, also where it is
  written with other separators (a telephone number's digits count);
* different values have different surrogates, with no table to keep;
* card numbers keep a valid check digit valid; names keep their ending and
  their form of address, and with them their gender.

``replace`` still checks the replacements of the whole corpus against each
other and draws again under another key if two values ever met.

Who has the key can turn surrogates back. Unless the caller gives one, it is
drawn for one run and kept nowhere. Originals are never written: tables hold
digests of them under the same key.

Null texts stay null. Other columns pass through; ``entities`` is replaced.
"""

from __future__ import annotations

import functools
import hashlib
import re
import secrets
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm.tables import written

_ENTITY = ("kind", "original_digest", "surrogate", "plain")
ENTITIES = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in _ENTITY]))

#: What stands before a secret value: a name in any case, its closing quote if it has one, and a sign.
_SECRET_NAME = r"(?i:passw(?:or)?d|secret(?:[_-]?access)?(?:[_-]?key)?|token|api[_-]?key)(?:\\?[\"'])?\s{0,3}[=:]\s{0,3}"
#: A quoted value ends at its closing quote, another at white space, a quote or the next ``name=``.
_SECRET_VALUE = (r"(?:(?P<quote>\\?[\"'])(?:(?!(?P=quote))(?:\\.|[^\\\n]))+(?=(?P=quote))"
                 r"|(?:\\?[\"'])?(?:(?![&;,]\s?[\w-]+=)[^\s\"'<>])+(?<![.,;:)\]}\\]))")

_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Herrn?|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Господин|Госпожа)\b\.?"
_NAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]{1,30}"

_KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    "secret": _SECRET_NAME + _SECRET_VALUE,
    "bearer": r"\b[Bb]earer\s{1,3}(?=[^\s\d]*\d)[\w.~+/=-]{16,}",
    "key": r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36,255})\b",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?=[0-9A-Fa-f:]{4,39}(?![\w:]))(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
              r"|\+\d{1,3}(?:[ \u00a0\u202f()./-]{0,3}\d){7,14}(?!\w))"),
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "name": rf"\b(?:{_TITLE} )+{_NAME}(?: (?!{_TITLE} ){_NAME})?",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _KINDS.items()))
_SECRET_HEAD = re.compile(_SECRET_NAME + r"(?:\\?[\"'])?")

_LOWER = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CLASSES = ["0123456789", *_LOWER, *map(str.upper, _LOWER)]
_HEX = ["0123456789", "abcdef", "ABCDEF"]
_SIGNS = "!#$%?@^~"
#: A country code: the digits written apart, or else the code that the number starts with.
_COUNTRY = r"^\+(?:\d{1,3}(?!\d)|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


@functools.cache
def _other_classes() -> dict[str, str]:
    """The class of each letter and digit outside ``_CLASSES``: its neighbours of the same script and kind.

    Small letters and their capitals have classes in the same order, so a name in capitals has its surrogate in capitals.
    """
    known = set("".join(_CLASSES))
    pairs, single = defaultdict(list), defaultdict(list)
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if not c.isalnum() or c in known:
            continue
        script = (unicodedata.name(c, "").split(" ")[0], ord(c) >> 8)
        if len(c.upper()) == 1 and c.upper() != c == c.upper().lower() and c.upper() not in known:
            pairs[*script, unicodedata.normalize("NFD", c)[0] in "aeiouаеиоуыэюяαεηιουω"].append(c)
        elif not (len(c.lower()) == 1 and c.lower() != c == c.lower().upper() and c.lower() not in known):
            single[*script, unicodedata.category(c)].append(c)
    classes = []
    for groups in (pairs, single):
        # Letters that are alone in their group form one class.
        own = [g for g in groups.values() if len(g) > 1] + [[c for g in groups.values() if len(g) == 1 for c in g]]
        classes += ["".join(g) for g in own] + ["".join(g).upper() for g in own if groups is pairs]
    return {c: own for own in classes for c in own}


def _class(c: str, classes: list[str]) -> str:
    """The characters that may stand for ``c``; none if it stays."""
    return next((own for own in classes if c in own), "") or ("" if c.isascii() else _other_classes().get(c, ""))


def _shift(symbols: list[int], sizes: list[int], by: list[int], key: bytes, turn: int, sign: int) -> list[int]:
    """Add a keyed hash of ``by`` to each of ``symbols``, or take it away."""
    digest = hashlib.shake_256(key + repr((turn, sizes, by)).encode()).digest(4 * len(symbols))
    return [(symbol + sign * int.from_bytes(digest[4 * k : 4 * k + 4], "big")) % size for k, (symbol, size) in enumerate(zip(symbols, sizes))]


def _mix(symbols: list[int], sizes: list[int], key: bytes, sign: int) -> list[int]:
    """Shift the halves by each other in six turns; ``sign`` -1 undoes what 1 does."""
    half = len(symbols) // 2
    a, b, sa, sb = symbols[:half], symbols[half:], sizes[:half], sizes[half:]
    for turn in range(6)[::sign]:
        if turn % 2:
            a = _shift(a, sa, b, key, turn, sign)
        else:
            b = _shift(b, sb, a, key, turn, sign)
    return a + b


def permute(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one mapping of the sequences whose k-th symbol is below ``sizes[k]`` that leaves none as it is."""
    if not symbols:
        return []
    # A step that moves every sequence still does so between a mapping and its inverse.
    mixed = _mix(symbols, sizes, key, 1)
    mixed[0] = (mixed[0] + 1 + int.from_bytes(key[:8], "big") % (sizes[0] - 1)) % sizes[0]
    return _mix(mixed, sizes, key, -1)


def _letters(text: str, key: bytes, classes: list[str] = _CLASSES) -> str:
    """Permute the characters that belong to a class; others stay."""
    own = [(k, _class(x, classes)) for k, x in enumerate(text)]
    own = [(k, c) for k, c in own if c]
    out = list(text)
    for (k, c), s in zip(own, permute([c.index(text[k]) for k, c in own], [len(c) for _, c in own], key)):
        out[k] = c[s]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (2 - k % 2)
        total += d - 9 * (d > 9)
    return -total % 10


def _digits_into(form: str, digits: str) -> str:
    fill = iter(digits)
    return "".join(next(fill) if c.isdigit() else c for c in form)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one value."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in value.split(".")], [256] * 4, key)))
    if kind == "phone":
        country = re.match(_COUNTRY, value)
        own = len(country[0]) - 1 if country else 0
        return _digits_into(value, digits[:own] + _letters(digits[own:], key))
    if kind == "card":
        body = _letters(digits[:-1], key)
        last = (_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10
        return _digits_into(value, f"{body}{last}")
    if kind == "email":
        head, _, top = value.rpartition(".")
        return f"{_letters(head.lower(), key)}.{top}"
    if kind in ("key", "iban"):
        kept = 2 if kind == "iban" else 4
        return value[:kept] + _letters(value[kept:], key)
    if kind == "ssn":
        return _letters(value, key)
    if kind == "ipv6":
        return _letters(value, key, _HEX)
    if kind == "bearer":
        head = re.match(r"\w+\s+", value)[0]
        return head + _letters(value[len(head):], key)
    if kind == "secret":
        head = _SECRET_HEAD.match(value)[0]
        rest = value[len(head):]
        return head + _letters(rest, key, _HEX if re.fullmatch("[0-9a-fA-F]+", rest) else [*_CLASSES, _SIGNS])
    return " ".join(w if re.fullmatch(_TITLE, w) else _letters(w[:-1], key) + w[-1] for w in value.split(" "))


def _mentions(names: set[str], swap: Callable[[str], str]) -> Callable[[str], str]:
    """Replaces the names without a form of address, also in capitals and with a genitive s."""
    cased = {x for n in names if n[0].lower() != n[0] for x in (n, n.upper())}
    # Scripts without capitals may write words without spaces.
    others = {n for n in names if n[0].lower() == n[0]}
    lengths = sorted({len(n) for n in others}, reverse=True)

    def word(match: re.Match) -> str:
        own = match[0]
        if own in cased:
            return swap(own)
        if own[-1] in "sS" and own[:-1] in cased:
            return swap(own[:-1]) + own[-1]
        out, at = [], 0
        while lengths and at < len(own):
            size = next((n for n in lengths if own[at : at + n] in others), 0)
            out.append(swap(own[at : at + size]) if size else own[at])
            at += size or 1
        return "".join(out) or own

    return lambda text: re.sub(r"\w+", word, text)


def replace_text(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with its surrogates, and what was replaced."""
    found: list[dict] = []
    if not text:
        return text, found

    def swap(kind: str, value: str) -> str:
        new = surrogate(kind, value, key)
        found.append({"kind": kind, "original": value, "surrogate": new})
        return new

    matches = list(_FIND.finditer(text))
    names = {w for m in matches if m.lastgroup == "name" for w in m[0].split(" ") if not re.fullmatch(_TITLE, w)}
    mentions = _mentions(names, lambda name: swap("name", name)) if names else None
    out, at = [], 0
    for match in [*matches, None]:
        between = text[at : match.start() if match else len(text)]
        out.append(mentions(between) if mentions else between)
        if match:
            out.append(swap(match.lastgroup, match[0]))
            at = match.end()
    return "".join(out), found


def _plain(kind: str, value: str) -> str:
    """A value without what its writer chose: country codes and separators of numbers, case of addresses."""
    if kind == "phone":
        value = re.sub(_COUNTRY, "", value)
    return re.sub(r"\D", "", value) if kind in ("phone", "card") else value.lower()


def _entity(kind: str, original: str, surrogate: str, key: bytes) -> dict[str, str]:
    """What is kept of a replacement; ``plain`` is the surrogate to compare with others."""
    digest = hashlib.blake2b(f"{kind}:{_plain(kind, original)}".encode(), key=key, digest_size=32).hexdigest()
    return dict(zip(_ENTITY, (kind, digest, surrogate, _plain(kind, surrogate))))


def replace(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text`` and ``entities`` (kind, keyed digest of the original, surrogate) added.

    The same key gives the same surrogates and digests in another run.
    """
    key = key or secrets.token_bytes(32)
    rows = docs.drop("entities")
    rows = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), "text")
    schema = T.StructType([rows.schema["row"]]).add("entities", ENTITIES)

    def under(own: bytes) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([(n, pa.string()) for n in _ENTITY]))
            for batch in batches:
                done = [replace_text(t.as_py(), own) for t in batch["text"]]
                fields = list(batch["row"].type)
                columns = [pa.array([d[0] for d in done], f.type) if f.name.lower() == "text" else c for f, c in zip(fields, batch["row"].flatten())]
                entities = pa.array([[_entity(**e, key=own) for e in d[1]] for d in done], kind)
                yield pa.record_batch([pa.StructArray.from_arrays(columns, fields=fields), entities], ["row", "entities"])

        return written(rows.mapInArrow(run, schema), "surrogates")

    draw = 0
    while True:
        done = under(hashlib.blake2b(draw.to_bytes(4, "big"), key=key, digest_size=32).digest())
        pairs = done.select(F.explode("entities").alias("e")).select("e.kind", "e.original_digest", "e.plain").distinct()
        met = pairs.groupBy("kind", "plain").count().where("count > 1")
        if met.isEmpty():
            break
        draw += 1
    entities = F.transform("entities", lambda e: F.struct(e["kind"], e["original_digest"], e["surrogate"]))
    return done.select("row.*", entities.alias("entities"))
