"""Table shapes derived from validated samples, and the warehouse that holds them.

Tables (Parquet, one folder each under the warehouse root):

* ``samples``: every validated sample, partitioned by ingestion date.
* ``quarantine``: malformed and sensor-less deliveries with their raw text.
* ``health_events``: every flagged sample, device-health view.
* ``readings``: long rows, one per sample and modality, partitioned by
  ``smp_date`` so date-bounded queries prune files.
* ``hot_vitals``: row versions of the recent-vitals table; readers keep the
  largest ``seq`` per (sensor, millisecond), so merging a load is an append.
* ``last_accepted``: snapshots of each sensor's latest accepted sample time.
* ``expiry``: the moments up to which the live tables (``hot_vitals``,
  ``health_events``) have lost their rows.

Every append is idempotent: rows whose ``seq`` is already stored (looked up
only in the date partitions the new rows touch) are skipped, so a replayed
load or micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.timestamps import truncate_ms
from pulsegrid.plans.validate import has_flag, ts_flagged
from pulsegrid.session import table_missing
from pulsegrid.spec import (
    CODE_BAD_TS, CODE_IMPOSSIBLE_TS, CODE_MISSING, CODE_OUT_OF_RANGE, CODE_VALID,
    INV, MODALITIES, NAN, PLACEHOLDER_DATE, TS_IMP, TS_INV, Modality,
)

VALUE_COLUMNS = [m.name for m in MODALITIES]
HOT_COLUMNS = ["sensor_id", "ts_smp", "ts_ing", "seq"] + VALUE_COLUMNS
HEALTH_COLUMNS = ["seq", "sensor_id", "ts_smp", "ts_ing"] + VALUE_COLUMNS + ["flags"]
READING_COLUMNS = [
    "seq", "sensor_id", "ts_smp", "ts_ing", "modality", "value", "flag_type_code", "smp_date",
]
QUARANTINE_COLUMNS = ["seq", "ts_ing", "raw", "reason"]


def ing_date() -> Column:
    return F.to_date(F.col("ts_ing"))


def hot_rows(samples: DataFrame) -> DataFrame:
    """Samples with a usable time, keyed by sensor and millisecond, before keeping the latest per key."""
    return samples.where(~ts_flagged()).select(
        "sensor_id", truncate_ms(F.col("ts_smp")).alias("ts_smp"), "ts_ing", "seq",
        *VALUE_COLUMNS,
    )


def latest_per_key(hot: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts_smp): the delivery with the largest seq.

    A keyed aggregate with map-side partial results, so a hot sensor is
    spread over many tasks by its distinct milliseconds.
    """
    latest = F.max_by(F.struct(*[c for c in HOT_COLUMNS if c not in ("sensor_id", "ts_smp")]), "seq")
    return hot.groupBy("sensor_id", "ts_smp").agg(latest.alias("_r")).select(
        "sensor_id", "ts_smp", "_r.*"
    )


def health_rows(samples: DataFrame) -> DataFrame:
    """Flagged samples: all values when the time is bad, else only the flagged ones."""
    bad_time = ts_flagged()
    values = [
        F.when(
            bad_time | has_flag(f"{m.name}_{INV}") | has_flag(f"{m.name}_{NAN}"), F.col(m.name)
        ).alias(m.name)
        for m in MODALITIES
    ]
    return samples.where(F.size("flags") > 0).select(
        "seq", "sensor_id", "ts_smp", "ts_ing", *values, "flags"
    )


def flag_code(modality: str) -> Column:
    """Quality code of one reading; the first matching rule wins."""
    return (
        F.when(has_flag(TS_INV), F.lit(CODE_BAD_TS))
        .when(has_flag(TS_IMP), F.lit(CODE_IMPOSSIBLE_TS))
        .when(has_flag(f"{modality}_{INV}"), F.lit(CODE_OUT_OF_RANGE))
        .when(has_flag(f"{modality}_{NAN}"), F.lit(CODE_MISSING))
        .otherwise(F.lit(CODE_VALID))
        .cast("long")
    )


def long_readings(samples: DataFrame, modalities: tuple[Modality, ...] = MODALITIES) -> DataFrame:
    """Four warehouse readings per sample, missing values included; or only those of some modalities.

    ``ts_smp`` is cut to milliseconds, ``ts_ing`` keeps microseconds.
    ``smp_date`` is the date of ``ts_smp``, or a fixed placeholder date when
    the time is flagged, so wild clocks cannot create partitions.
    """
    per_modality = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("modality"),
                F.col(m.name).cast("double").alias("value"),
                flag_code(m.name).alias("flag_type_code"),
            )
            for m in modalities
        ]
    )
    rows = samples.select(
        "seq", "sensor_id", truncate_ms(F.col("ts_smp")).alias("ts_smp"), "ts_ing",
        F.inline(per_modality),
    )
    smp_date = F.when(
        F.col("flag_type_code").isin(CODE_BAD_TS, CODE_IMPOSSIBLE_TS), F.lit(PLACEHOLDER_DATE)
    ).otherwise(F.to_date("ts_smp"))
    return rows.withColumn("smp_date", smp_date).select(*READING_COLUMNS)


class Warehouse:
    """The folder of tables one ingest writes and every analysis reads."""

    PARTITION = {
        "samples": "ing_date",
        "quarantine": "ing_date",
        "health_events": "ing_date",
        "hot_vitals": "ing_date",
        "readings": "smp_date",
        "last_accepted": "ing_date",
    }
    # Tables that lose old rows when they expire.
    LIVE = ("hot_vitals", "health_events")
    # Within a partition, rows are clustered so Parquet row-group statistics
    # let modality, code and sensor filters skip most of the file.
    CLUSTER = {
        "readings": ["modality", "flag_type_code", "sensor_id", "ts_smp"],
        "hot_vitals": ["sensor_id", "ts_smp"],
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._found(name) is not None

    def _found(self, name: str, folders: str = "") -> DataFrame | None:
        """A table, or those of its folders that match a pattern; None if nothing has been written there yet."""
        try:
            return self._stored(name, folders)
        except AnalysisException as error:
            if not table_missing(error):
                raise
            return None

    def _stored(self, name: str, folders: str = "") -> DataFrame:
        reader = self.spark.read.option("basePath", self.path(name))
        if name in table_schemas():
            # Also a table without rows, and so without files, can be read.
            reader = reader.schema(table_schemas()[name])
        return reader.parquet(self.path(name) + folders)

    def read(self, name: str) -> DataFrame:
        """The whole table; of a live table, the rows that have not expired."""
        rows = self._stored(name)
        kept_after = self.kept_after() if name in self.LIVE else None
        if kept_after is None:
            return rows
        return rows.where((F.col("ing_date") >= F.to_date(F.lit(kept_after))) & (F.col("ts_ing") > F.lit(kept_after)))

    def expire(self, until: dt.datetime) -> None:
        """Let the live tables lose all rows ingested up to ``until``, for every reader at once.

        Only this moment is stored: readers skip the older date partitions,
        whose files can be deleted at any later time. An earlier moment than
        the last one changes nothing.
        """
        moment = self.spark.range(1).select(F.lit(until).cast("timestamp").alias("until"))
        moment.coalesce(1).write.mode("append").parquet(self.path("expiry"))

    def kept_after(self) -> dt.datetime | None:
        """The moment up to which the live tables have lost their rows."""
        found = self._found("expiry")
        if found is None:
            return None
        micros = found.agg(F.max(F.unix_micros("until"))).first()[0]
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    def dates(self, name: str, among: list[dt.date] | None = None) -> list[dt.date]:
        """The dates that a table has partitions for, from the names of its files."""
        found = self._found(name) if among is None else self.partitions(name, among)
        named = re.compile(rf"/{self.PARTITION[name]}=(\d{{4}}-\d\d-\d\d)/")
        names = {m[1] for file in (found.inputFiles() if found is not None else []) if (m := named.search(file))}
        return sorted(dt.date.fromisoformat(n) for n in names)

    def partitions(self, name: str, dates: list[dt.date]) -> DataFrame | None:
        """The rows of some date partitions, or None if there are none.

        Only those partition folders are listed (a glob over their names), so
        the lookup's cost follows the load, not the table's history.
        """
        values = sorted({str(d) for d in dates if d is not None})
        return self._found(name, f"/{self.PARTITION[name]}={{{','.join(values)}}}") if values else None

    # A load touching more dates than this is rebalanced by date before it is
    # written, so each task writes few files instead of one per date.
    DATES_PER_TASK = 4
    # Tables whose new rows come clustered by sensor or delivery. The others are
    # derived from stored samples, whose files hold one ingestion date each.
    SCATTERED = ("samples", "quarantine")

    def append_new(
        self, name: str, rows: DataFrame, dates: list[dt.date] | None = None, seqs: tuple[int, int] | None = None
    ) -> None:
        """Append rows that the table does not hold yet, also after a write that was cut short.

        ``dates`` are the partitions that the rows may belong to, found from
        the rows unless given; ``seqs`` the least and greatest ``seq`` they may have.
        Only keys are compared, and the rows themselves move only when the
        table holds some of them.
        """
        part = self.PARTITION[name]
        if part not in rows.columns:
            rows = rows.withColumn(part, ing_date())
        if dates is None:
            # The dates one load touches: a short list, bounded by days of data.
            dates = [r[0] for r in rows.select(part).distinct().collect()]
        stored = self.partitions(name, dates)
        if stored is not None:
            keys = [part, *self._key(name)]
            stored = stored.select(*keys)
            if seqs is not None:
                stored = stored.where(F.col("seq").between(*seqs))
            if stored.count():
                if rows.select(*keys).join(stored, keys, "left_anti").isEmpty():
                    return
                rows = self._by_date(name, rows.join(stored, keys, "left_anti"), dates)
        self.append(name, rows, dates)

    def _by_date(self, name: str, rows: DataFrame, dates: list[dt.date]) -> DataFrame:
        """Rows gathered by their partition, where they touch many (AQE coalesces small dates and splits a large one)."""
        return rows.hint("rebalance", self.PARTITION[name]) if len(dates) > self.DATES_PER_TASK else rows

    def append(self, name: str, rows: DataFrame, dates: list[dt.date]) -> None:
        """Append rows of these date partitions.

        New samples arrive clustered by sensor, so every task may hold every
        date of the load. A daily load touches a date or two and is written
        as it is; a backfill over many dates is first rebalanced by date.
        """
        part = self.PARTITION[name]
        if part not in rows.columns:
            rows = rows.withColumn(part, ing_date())
        if name in self.SCATTERED:
            rows = self._by_date(name, rows, dates)
        if name in self.CLUSTER:
            rows = rows.sortWithinPartitions(part, *self.CLUSTER[name])
        rows.write.mode("append").partitionBy(part).parquet(self.path(name))

    @staticmethod
    def _key(name: str) -> list[str]:
        """What a load writes once: a delivery has one row, but a reading per modality."""
        return ["seq", "modality"] if name == "readings" else ["seq"]

    def create_tables(self) -> None:
        """Create every table, empty and with its schema, where it is absent."""
        for name, schema in table_schemas().items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.partitionBy(self.PARTITION[name]).parquet(
                    self.path(name)
                )

    def catalog(self) -> DataFrame:
        """One row per table: name, partition column, columns and row count."""
        rows = []
        for name in table_schemas():
            df = self.read(name)
            rows.append((name, self.PARTITION[name], ", ".join(df.columns), df.count()))
        return self.spark.createDataFrame(
            rows, "table_name string, partition_column string, columns string, n_rows long"
        )

    def hot_vitals(self, sampled_since: dt.datetime | None = None) -> DataFrame:
        """The recent-vitals table: latest delivery per sensor and millisecond.

        ``sampled_since`` prunes ingestion-date partitions for a lookup of
        recent samples: it keeps every key sampled on or after that moment.
        Hot rows never carry a future time, so each version of such a key
        was ingested on or after the day it was sampled.
        """
        versions = self.read("hot_vitals")
        if sampled_since is not None:
            versions = versions.where(F.col("ing_date") >= F.to_date(F.lit(sampled_since).cast("timestamp")))
        return latest_per_key(versions.select(*HOT_COLUMNS))

    def readings(self) -> DataFrame:
        return self.read("readings").select(*READING_COLUMNS)

    def samples(self) -> DataFrame:
        from pulsegrid.plans.validate import SAMPLE_COLUMNS

        return self.read("samples").select(*SAMPLE_COLUMNS)


def delivery_counts(warehouse: Warehouse) -> DataFrame:
    """How many rows each delivery has in the stored tables, and the codes of its readings.

    A check of a store: a validated delivery has four readings and no
    quarantined row, any other has one quarantined row only.
    """
    tables = {"hot": warehouse.hot_vitals(), "health": warehouse.read("health_events"),
              "readings": warehouse.readings(), "quarantine": warehouse.read("quarantine")}
    rows = None
    for name, table in tables.items():
        coded = ["modality", "flag_type_code"] if name == "readings" else []
        part = table.select("seq", F.lit(name).alias("_table"), *coded)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    counts = [F.count_if(F.col("_table") == name).alias(f"n_{name}") for name in tables]
    codes = F.array(*[F.max(F.when(F.col("modality") == m, F.col("flag_type_code"))) for m in VALUE_COLUMNS])
    return rows.groupBy("seq").agg(*counts, codes.alias("codes")).withColumn(
        "codes", F.when(F.col("n_readings") > 0, F.col("codes"))
    )


def table_schemas():
    """Explicit schemas of the warehouse tables, partition column last."""
    from pyspark.sql import types as T

    ts, d, s_, l, dbl = T.TimestampType(), T.DateType(), T.StringType(), T.LongType(), T.DoubleType()
    values = [T.StructField(n, dbl) for n in VALUE_COLUMNS]
    flags = T.StructField("flags", T.ArrayType(s_))
    return {
        "samples": T.StructType([T.StructField("seq", l), T.StructField("sensor_id", s_),
                                 T.StructField("ts_smp", ts), T.StructField("ts_ing", ts), *values, flags,
                                 T.StructField("ing_date", d)]),
        "quarantine": T.StructType([T.StructField("seq", l), T.StructField("ts_ing", ts),
                                    T.StructField("raw", s_), T.StructField("reason", s_),
                                    T.StructField("ing_date", d)]),
        "health_events": T.StructType([T.StructField("seq", l), T.StructField("sensor_id", s_),
                                       T.StructField("ts_smp", ts), T.StructField("ts_ing", ts), *values,
                                       flags, T.StructField("ing_date", d)]),
        "hot_vitals": T.StructType([T.StructField("sensor_id", s_), T.StructField("ts_smp", ts),
                                    T.StructField("ts_ing", ts), T.StructField("seq", l), *values,
                                    T.StructField("ing_date", d)]),
        "last_accepted": T.StructType([T.StructField("sensor_id", s_), T.StructField("last_ts_smp", ts),
                                       T.StructField("ing_date", d)]),
        "readings": T.StructType([T.StructField("seq", l), T.StructField("sensor_id", s_),
                                  T.StructField("ts_smp", ts), T.StructField("ts_ing", ts, False),
                                  T.StructField("modality", s_, False), T.StructField("value", dbl),
                                  T.StructField("flag_type_code", l, False), T.StructField("smp_date", d)]),
    }
