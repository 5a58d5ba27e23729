"""ISO-8601 sample times → UTC instants, as JVM expressions.

Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``hh:mm``, optional ``:ss``, optional fraction of 1 to 6 digits, then
optionally ``Z``, ``+hh:mm`` or ``-hh:mm``; it must name a real date and
time in the years 1 to 9999 UTC. Without an offset it is wall-clock time in
the source's zone, UTC unless given; a bare date means midnight there. Anything else,
including numbers, becomes the epoch placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.spec import EPOCH

ISO_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
# hh:mm without seconds: Spark's cast wants the seconds written out.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})\z"


def iso_instant(text: Column, source_zone: str = "UTC") -> Column:
    """The instant named by ``text``, or NULL when it is not accepted ISO-8601.

    The pattern decides which forms are accepted; Spark's own cast then
    reads them, rejecting dates and times that do not exist. A time without
    an offset is read in the session time zone, which jobs pin to UTC, and
    then moved from ``source_zone``. A wall-clock time that a change of the
    clocks skips takes the offset from before it; one that it repeats means
    the first occurrence.
    """
    # Only texts of these lengths can lack seconds; the others are spared the replacement.
    with_seconds = F.when(F.length(text).isin(16, 17, 22), F.regexp_replace(text, _NO_SECONDS, "$1:00$2")).otherwise(text)
    instant = F.when(text.rlike(ISO_PATTERN), with_seconds.try_cast("timestamp"))
    if source_zone != "UTC":
        instant = F.when(text.rlike(_OFFSET), instant).otherwise(F.to_utc_timestamp(instant, source_zone))
    # An offset moves a time by less than a day, so only these dates can leave the years 1 to 9999.
    at_the_edge = text.startswith("0000") | text.startswith("0001-01-01") | text.startswith("9999-12-31")
    return F.when(at_the_edge, F.when(F.year(instant).between(1, 9999), instant)).otherwise(instant)


def sample_time(text: Column, kind: Column, source_zone: str = "UTC") -> Column:
    """UTC sample time of a packet; the epoch for anything not an accepted string."""
    parsed = F.when(kind == F.lit("string"), iso_instant(text, source_zone))
    return F.coalesce(parsed, epoch())


def epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp")


def truncate_ms(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds, as the stored keys are."""
    return F.timestamp_millis(F.unix_millis(ts))
