"""Packet text → the six known fields, each as JSON text plus its JSON kind.

A packet is well formed only when the trimmed line is exactly one JSON object
(no trailing text, no second object; bare NaN and +/-Infinity are numbers).
Spark's JSON readers accept trailing text and cannot tell a JSON string from a
number once read into a string column, so this one step runs as an
Arrow UDF around the standard JSON decoder. It is a pure map:
no shuffle, one pass, everything after it is JVM-side.

Loads need no texts of numbers: for them :func:`packet_values` reads the same
packets with measurements as doubles, at a third of the cost.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.spec import MODALITIES, PACKET_FIELDS

# Kinds of a JSON value.
STRING, NUMBER, BOOLEAN, NULL, COMPOSITE = "string", "number", "boolean", "null", "composite"

PARSED_TYPE = T.StructType(
    [T.StructField("malformed", T.BooleanType(), False)]
    + [
        f
        for name in PACKET_FIELDS
        for f in (
            T.StructField(name, T.StringType(), True),
            T.StructField(f"{name}_kind", T.StringType(), True),
        )
    ]
)


class _Number(str):
    """A JSON number, kept as the text it was written with."""


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def _compact(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return json.dumps(value)


def _text_and_kind(value) -> tuple[str, str]:
    if isinstance(value, _Number):
        return str(value), NUMBER
    if isinstance(value, str):
        return value, STRING
    if value is True:
        return "true", BOOLEAN
    if value is False:
        return "false", BOOLEAN
    if value is None:
        return "null", NULL
    return _compact(value), COMPOSITE


def _storable(text: str | None) -> str | None:
    """JSON can escape half a surrogate pair, which no string column can hold: U+FFFD takes its place."""
    if text is None or text.isascii():
        return text
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


_MALFORMED = (True,) + (None,) * (2 * len(PACKET_FIELDS))


def parse_line(line: str | None, decoder: json.JSONDecoder | None = None) -> tuple:
    """One packet line → (malformed, text_1, kind_1, ..., text_6, kind_6)."""
    if line is None:
        return _MALFORMED
    try:
        obj = (decoder or _decoder()).decode(line.strip())
        if type(obj) is not dict:
            return _MALFORMED
        out: list = [False]
        for name in PACKET_FIELDS:
            text, kind = _text_and_kind(obj[name]) if name in obj else (None, None)
            out.extend((_storable(text), kind))
        return tuple(out)
    except (ValueError, RecursionError):  # the latter: nested deeper than any packet
        return _MALFORMED


_ARROW_FIELDS = [
    pa.field(f.name, pa.bool_() if isinstance(f.dataType, T.BooleanType) else pa.string(), f.nullable)
    for f in PARSED_TYPE.fields
]


@F.arrow_udf(PARSED_TYPE)
def _parse_packets(raw: pa.Array) -> pa.Array:
    decoder = _decoder()
    columns = zip(*[parse_line(x, decoder) for x in raw.to_pylist()]) if len(raw) else [[]] * len(_ARROW_FIELDS)
    return pa.StructArray.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _ARROW_FIELDS)], fields=_ARROW_FIELDS
    )


def parse_packet(raw: Column) -> Column:
    """Struct column: ``malformed`` and, per known key, its JSON text and kind."""
    return _parse_packets(raw)


VALUES_TYPE = T.StructType(
    [T.StructField("malformed", T.BooleanType(), False)]
    + [T.StructField(name, T.StringType()) for name in PACKET_FIELDS]
    + [T.StructField(f"{m.field}_number", T.DoubleType()) for m in MODALITIES]
)


def _packet(line: str | None, decode) -> dict | None:
    """The object that a packet line holds, or None for what :func:`parse_line` calls malformed."""
    if line is None:
        return None
    line = line.strip()
    try:
        obj, end = decode(line)
    except (ValueError, RecursionError):
        return None
    if type(obj) is not dict or end != len(line):
        return None
    # A nested value may be too deep to be written out again, which parse_line does.
    if ("[" in line or line.find("{", 1) > 0) and parse_line(line)[0]:
        return None
    return obj


def _number(value) -> float | None:
    return float(value) if isinstance(value, (float, bool)) else None


@F.arrow_udf(VALUES_TYPE)
def _packet_values(raw: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(parse_float=float, parse_int=float, parse_constant=float).raw_decode
    packets = [_packet(line, decode) for line in raw.to_pylist()]
    columns = [pa.array([p is None for p in packets], pa.bool_())]
    packets = [p or {} for p in packets]
    numbers = []
    for name in PACKET_FIELDS:
        values = [p.get(name) for p in packets]
        columns.append(pa.array([_storable(v) if type(v) is str else None for v in values], pa.string()))
        if f"{name}_number" in VALUES_TYPE.names:
            numbers.append(pa.array([v if type(v) is float else _number(v) for v in values], pa.float64()))
    fields = [pa.field(f.name, c.type, f.nullable) for f, c in zip(VALUES_TYPE.fields, columns + numbers)]
    return pa.StructArray.from_arrays(columns + numbers, fields=fields)


def packet_values(raw: Column) -> Column:
    """Struct column: ``malformed``, each known key's text where it is a JSON string,
    and ``<field>_number`` for a measurement given as a number, true or false."""
    return _packet_values(raw)


# Ship this module with the UDF, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
