"""Measurement coercion and classification, generated from the modality spec.

A value is read as a double from a JSON number, from true (1.0) or false
(0.0), or from a string that, trimmed, is a signed decimal numeral. Any NaN,
absent key, null or other value is missing (``NAN``, value NULL). A read
value outside the inclusive range, infinities included, is ``INV`` and kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.spec import INV, NAN, OK, Modality

NUMERAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def numeral_value(text: Column) -> Column:
    """The value of a string that is a decimal numeral, else NULL."""
    return F.when(text.rlike(NUMERAL_PATTERN), F.trim(text).try_cast("double"))


def known_value(value: Column) -> Column:
    """``value``, or NULL for NaN. Unlike a condition on the value, this reads it once."""
    return F.nanvl(value, F.lit(None).cast("double"))


def measurement_value(text: Column, kind: Column) -> Column:
    """The measurement as a double, NULL when missing or NaN."""
    read = (
        F.when(kind == "number", text.try_cast("double"))
        .when((kind == "boolean") & (text == "true"), F.lit(1.0))
        .when((kind == "boolean") & (text == "false"), F.lit(0.0))
        .when(kind == "string", numeral_value(text))
    )
    return known_value(read)


def measurement_status(value: Column, m: Modality) -> Column:
    """``OK``, ``INV`` or ``NAN`` for a value already read by measurement_value."""
    return (
        F.when(value.isNull(), F.lit(NAN))
        .when(value.between(m.low, m.high), F.lit(OK))
        .otherwise(F.lit(INV))
    )
