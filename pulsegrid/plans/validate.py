"""Packet validation: parse, normalise times, coerce values, check order, flag.

Raw values are flagged, never corrected. The order check needs each sensor's
deliveries in ``seq`` order; it runs as one skew-safe ordered scan, so the
whole validation costs a single shuffle by sensor (plus a small one for the
chunk totals when a sensor is hot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.json_fields import STRING, packet_values, parse_packet
from pulsegrid.functions.measurements import known_value, measurement_status, measurement_value, numeral_value
from pulsegrid.functions.timestamps import epoch, sample_time
from pulsegrid.operators.scan import HotKeys, Scan, add_chunks, hot_keys, ordered_scan
from pulsegrid.spec import INV, MODALITIES, NAN, OK, PACKET_FIELDS, TS_IMP, TS_INV

# Rows per sensor above which the order check splits the sensor into chunks.
DEFAULT_ROWS_PER_CHUNK = 2_000_000

MALFORMED, NO_SENSOR = "malformed", "no_sensor"


def parse_packets(packets: DataFrame) -> DataFrame:
    """Per delivery: ``malformed`` and, per known key, its JSON text and kind.

    Keeps ``seq``, ``ts_ing`` and ``raw``. ``reason`` is ``malformed`` for a
    line that is not exactly one JSON object and ``no_sensor`` for an object
    whose ``sensor_id`` is absent, null or not a JSON string; NULL otherwise.
    """
    p = F.col("_p")
    parsed = packets.select("seq", "ts_ing", "raw", parse_packet(F.col("raw")).alias("_p"))
    reason = F.when(p["malformed"], F.lit(MALFORMED)).when(
        p["sensor_id_kind"].isNull() | (p["sensor_id_kind"] != "string"), F.lit(NO_SENSOR)
    )
    fields = [p[name].alias(name) for name in PACKET_FIELDS]
    kinds = [p[f"{name}_kind"].alias(f"{name}_kind") for name in PACKET_FIELDS]
    return parsed.select(
        "seq", "ts_ing", "raw", p["malformed"].alias("malformed"), reason.alias("reason"),
        *fields, *kinds,
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Deliveries set aside with their raw text: one row per ``seq``."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("seq", "ts_ing", "raw", "reason")
        .dropDuplicates(["seq"])
    )


def read_fields(parsed: DataFrame, source_zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sample time and the four measurements of the well-formed deliveries.

    Adds ``ts_smp``, ``ts_invalid`` and per modality its value and
    ``<modality>_status``. Copies of one delivery are still present. With
    columns to ``keep``, malformed deliveries stay too.
    """
    ts = sample_time(F.col("event_timestamp"), F.col("event_timestamp_kind"), source_zone)
    values = [measurement_value(F.col(m.field), F.col(f"{m.field}_kind")) for m in MODALITIES]
    return _classified(parsed, ts, values, keep)


def packet_fields(packets: DataFrame, source_zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """The same as ``read_fields(parse_packets(packets))``, without a text for each number."""
    parsed = packets.select("seq", "ts_ing", "raw", packet_values(F.col("raw")).alias("_p")).select("seq", "ts_ing", "raw", "_p.*")
    reason = F.when(F.col("malformed"), F.lit(MALFORMED)).when(F.col("sensor_id").isNull(), F.lit(NO_SENSOR))
    ts = sample_time(F.col("event_timestamp"), F.lit(STRING), source_zone)
    values = [known_value(F.coalesce(f"{m.field}_number", numeral_value(F.col(m.field)))) for m in MODALITIES]
    return _classified(parsed.withColumn("reason", reason), ts, values, keep)


def _classified(parsed: DataFrame, ts: Column, values: list[Column], keep: tuple[str, ...]) -> DataFrame:
    """The columns of :func:`read_fields`, from expressions for the sample time and the measurements."""
    if not keep:
        parsed = parsed.where(F.col("reason").isNull())
    named = [value.alias(m.name) for value, m in zip(values, MODALITIES)]
    out = parsed.select("seq", "sensor_id", "ts_ing", ts.alias("ts_smp"), *named, *keep)
    out = out.withColumn("ts_invalid", F.col("ts_smp") == epoch())
    for m in MODALITIES:
        out = out.withColumn(f"{m.name}_status", measurement_status(F.col(m.name), m))
    return out


def check_order(
    df: DataFrame,
    *,
    seed: DataFrame | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``ts_flag``: TS_INV, TS_IMP or NULL, and drop repeated deliveries.

    Per sensor in ``seq`` order, a time is impossible when it is after its own
    ``ts_ing`` or before the latest time among earlier rows that were neither
    TS_INV nor in the future; equality passes. That latest time is a running
    max of a row-local candidate, so a rejected row can never raise it and the
    check is one ordered scan, not a recursion. ``seed`` (``sensor_id``,
    ``last_ts_smp``) counts as an earlier accepted time per sensor.
    """
    candidate = candidate_time()
    hot = hot_keys(df, ["sensor_id"], rows_per_chunk)
    if hot.count:
        df = collapse_copies(df, hot)
    chunked_df, chunked = add_chunks(df, ["sensor_id"], F.col("seq"), rows_per_chunk, hot=hot)
    seed_df = None
    if seed is not None:
        seed_df = seed.select("sensor_id", F.col("last_ts_smp").alias("_latest_before"))
    scanned = ordered_scan(
        chunked_df,
        ["sensor_id"],
        [F.col("seq")],
        [
            Scan("max_before", candidate, "_latest_before"),
            Scan("previous", F.col("seq"), "_previous_seq"),
        ],
        chunked=chunked,
        seed=seed_df,
    )
    flag = F.when(F.col("ts_invalid"), F.lit(TS_INV)).when(
        (F.col("ts_smp") > F.col("ts_ing"))
        | (F.col("ts_smp") < F.coalesce(F.col("_latest_before"), F.col("ts_smp"))),
        F.lit(TS_IMP),
    )
    return (
        scanned.where(F.col("_previous_seq").isNull() | (F.col("_previous_seq") != F.col("seq")))
        .withColumn("ts_flag", flag)
        .drop("_latest_before", "_previous_seq")
    )


def candidate_time() -> Column:
    """The sample time that a parsed delivery sets for its sensor's later ones, or NULL."""
    return F.when(~F.col("ts_invalid") & (F.col("ts_smp") <= F.col("ts_ing")), F.col("ts_smp"))


def collapse_copies(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep one copy per ``seq`` of the busy sensors' deliveries.

    Copies share ``seq`` and so the same place in the order, and chunks cannot
    split them; a delivery repeated often enough would fill one chunk. The
    busy sensors' rows are deduplicated first, an aggregate that combines
    copies map-side, so each copy group reaches the order check as a few
    rows. Other sensors keep their copies, which the order check drops.
    """
    marked = df.join(hot.side().select("sensor_id", F.lit(True).alias("_busy")), "sensor_id", "left")
    busy = marked.where(F.col("_busy").isNotNull()).dropDuplicates(["seq"])
    rest = marked.where(F.col("_busy").isNull())
    return busy.unionByName(rest).drop("_busy")


def flag_list(df: DataFrame) -> DataFrame:
    """Add ``flags``: the timestamp flag, then hr, temp, SpO2, battery flags."""
    items = [F.col("ts_flag")] + [
        F.when(
            F.col(f"{m.name}_status") != OK,
            F.concat(F.lit(f"{m.name}_"), F.col(f"{m.name}_status")),
        )
        for m in MODALITIES
    ]
    return df.withColumn("flags", F.array_compact(F.array(*items)))


SAMPLE_COLUMNS = ["seq", "sensor_id", "ts_smp", "ts_ing", "hr", "temp", "SpO2", "battery", "flags"]


def validated_samples(
    parsed: DataFrame,
    *,
    seed: DataFrame | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """One validated, flagged sample per well-formed delivery with a sensor."""
    return flagged_samples(read_fields(parsed), seed=seed, rows_per_chunk=rows_per_chunk)


def flagged_samples(
    fields: DataFrame,
    *,
    seed: DataFrame | None = None,
    stored: DataFrame | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Samples with their flags from the fields of well-formed deliveries.

    ``stored`` samples take part in the order check at their own ``seq``, so
    a delivery is checked against all earlier ones, whichever load they came in.
    """
    if stored is not None:
        accepted = stored.where(accepted_time().isNotNull())
        accepted = accepted.select("seq", "sensor_id", "ts_smp", "ts_ing", F.lit(False).alias("ts_invalid"), F.lit(True).alias("_stored"))
        fields = fields.withColumn("_stored", F.lit(False)).unionByName(accepted, allowMissingColumns=True)
    checked = check_order(fields, seed=seed, rows_per_chunk=rows_per_chunk)
    if stored is not None:
        checked = checked.where(~F.col("_stored"))
    return flag_list(checked).select(*SAMPLE_COLUMNS)


def accepted_time() -> Column:
    """The sample time that a stored sample sets for its sensor's later ones, or NULL.

    A time that was itself out of order lies below an accepted one, so it can stay.
    """
    return F.when(~has_flag(TS_INV) & (F.col("ts_smp") <= F.col("ts_ing")), F.col("ts_smp"))


def has_flag(name: str) -> Column:
    return F.array_contains(F.col("flags"), F.lit(name))


def ts_flagged() -> Column:
    return has_flag(TS_INV) | has_flag(TS_IMP)


def status_from_flags(modality: str) -> Column:
    """A modality's status recovered from the stored flag list."""
    return (
        F.when(has_flag(f"{modality}_{INV}"), F.lit(INV))
        .when(has_flag(f"{modality}_{NAN}"), F.lit(NAN))
        .otherwise(F.lit(OK))
    )


def ts_status_from_flags() -> Column:
    return (
        F.when(has_flag(TS_INV), F.lit(TS_INV))
        .when(has_flag(TS_IMP), F.lit(TS_IMP))
        .otherwise(F.lit(OK))
    )
