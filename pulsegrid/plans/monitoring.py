"""Dashboard, data-quality and drift plans over the stored tables.

All are keyed aggregates, equi-joins or ordered scans; none needs Python on
executors. The rolling window splits each sensor's series into time buckets
with a halo of the previous bucket's tail, so a hot sensor never lands in
one task and every reading still sees its whole preceding period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.scan import Scan, add_chunks, ordered_scan
from pulsegrid.plans.patients import attribute, sized_broadcast
from pulsegrid.plans.storage import latest_per_key
from pulsegrid.plans.validate import status_from_flags, ts_status_from_flags
from pulsegrid.spec import (
    CODE_BAD_TS, CODE_IMPOSSIBLE_TS, CODE_MISSING, CODE_OUT_OF_RANGE, CODE_VALID,
    FEATURES, MODALITIES, OK,
)

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
N_BUCKETS = 10
PSI_DRIFT = 0.2


def _micros(td: dt.timedelta) -> int:
    return int(td / dt.timedelta(microseconds=1))


def _in_period(ts: Column, as_of: Column, period: dt.timedelta) -> Column:
    """ts in (as_of - period, as_of]."""
    return (ts > as_of - F.expr(f"INTERVAL {_micros(period)} MICROSECONDS")) & (ts <= as_of)


def recent_vitals(
    hot: DataFrame, as_of: dt.datetime | Column, period: dt.timedelta = HOUR,
    sensors: list[str] | None = None,
) -> DataFrame:
    """Hot rows of the chosen sensors sampled in (as_of - period, as_of], newest first."""
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    rows = hot.where(_in_period(F.col("ts_smp"), as_of_c, period))
    if sensors is not None:
        rows = rows.where(F.col("sensor_id").isin(*sensors))
    return rows.select("sensor_id", "ts_smp", "ts_ing", "hr", "temp", "SpO2", "battery").orderBy(
        F.col("sensor_id"), F.col("ts_smp").desc()
    )


def _period_start(ts: Column, period: dt.timedelta) -> Column:
    """The start of the period: a date for whole days, else a timestamp."""
    width = _micros(period)
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)
    return F.to_date(start) if period % DAY == dt.timedelta(0) else start


def vitals_summary(readings: DataFrame, period: dt.timedelta = DAY) -> DataFrame:
    """Mean and max of valid readings per sensor, modality and period of sample time."""
    return (
        readings.where(F.col("flag_type_code") == CODE_VALID)
        .groupBy("sensor_id", "modality", _period_start(F.col("ts_smp"), period).alias("smp_date"))
        .agg(
            F.count("value").alias("n_readings"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


SUMMARY_KEYS = ["sensor_id", "modality", "smp_date"]


def summary_parts(readings: DataFrame) -> DataFrame:
    """Each valid reading as a daily summary of its own: count, total and maximum."""
    return readings.where(F.col("flag_type_code") == CODE_VALID).select(
        "sensor_id", "modality", _period_start(F.col("ts_smp"), DAY).alias("smp_date"),
        F.lit(1).cast("long").alias("n_readings"), F.col("value").alias("total"), F.col("value").alias("max_value"),
    )


def summary_of_parts(totals: DataFrame) -> DataFrame:
    """The rows of :func:`vitals_summary` from summed up parts."""
    return totals.select(*SUMMARY_KEYS, "n_readings", (F.col("total") / F.col("n_readings")).alias("mean_value"), "max_value")


def rolling_vitals(readings: DataFrame, period: dt.timedelta = HOUR) -> DataFrame:
    """Per valid feature reading: count, mean, max over [ts_smp - period, ts_smp].

    Sample time is cut into blocks of one period. A reading's window is the
    start of its own block up to the reading, and the end of the block before
    from the same place on. Each reading is therefore also carried into the
    next block, and both parts are running aggregates, whose cost grows with
    the rows, not with the rows times the window.
    """
    p = _micros(period)
    base = readings.where(
        (F.col("flag_type_code") == CODE_VALID) & F.col("modality").isin(*FEATURES)
    ).select("seq", "modality", "sensor_id", "ts_smp", "value", F.unix_micros("ts_smp").alias("_t"))
    block = F.floor(F.col("_t") / p)
    placed = base.withColumn("_place", F.pmod("_t", F.lit(p))).withColumn("_block", F.explode(F.array(block, block + 1)))
    placed = placed.withColumn("_own", F.col("_block") == block)
    series = Window.partitionBy("sensor_id", "modality", "_block")
    through = series.orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    back = series.orderBy(F.desc("_place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, carried = F.when(F.col("_own"), F.col("value")), F.when(~F.col("_own"), F.col("value"))
    n = F.count(own).over(through) + F.count(carried).over(back)
    total = F.coalesce(F.sum(own).over(through), F.lit(0.0)) + F.coalesce(F.sum(carried).over(back), F.lit(0.0))
    return placed.select(
        "seq", "modality", "sensor_id", "ts_smp", "value", "_own",
        n.alias("roll_n"),
        (total / n).alias("roll_mean"),
        F.greatest(F.max(own).over(through), F.max(carried).over(back)).alias("roll_max"),
    ).where("_own").drop("_own")


def _code_counts() -> list[Column]:
    def n(code):
        return F.count_if(F.col("flag_type_code") == code)

    return [
        F.count(F.lit(1)).alias("n_readings"),
        n(CODE_VALID).alias("n_valid"),
        n(CODE_OUT_OF_RANGE).alias("n_out_of_range"),
        n(CODE_MISSING).alias("n_missing"),
        n(CODE_BAD_TS).alias("n_bad_ts"),
        n(CODE_IMPOSSIBLE_TS).alias("n_impossible_ts"),
    ]


def _lost_share() -> Column:
    return (1 - F.col("n_valid") / F.col("n_readings")).alias("lost_share")


COMPLETENESS_COLUMNS = [
    "sensor_id", "ing_date", "n_readings", "n_valid", "n_out_of_range", "n_missing",
    "n_bad_ts", "n_impossible_ts", "lost_share",
]


def data_completeness(readings: DataFrame) -> DataFrame:
    """Share of readings lost or corrupted per sensor and day of ingestion."""
    return (
        readings.groupBy("sensor_id", F.to_date("ts_ing").alias("ing_date"))
        .agg(*_code_counts())
        .select(*COMPLETENESS_COLUMNS[:-1], _lost_share())
    )


def completeness_parts(readings: DataFrame) -> DataFrame:
    """Each reading as counts of its own, for its sensor and day of ingestion."""
    codes = {"n_valid": CODE_VALID, "n_out_of_range": CODE_OUT_OF_RANGE, "n_missing": CODE_MISSING,
             "n_bad_ts": CODE_BAD_TS, "n_impossible_ts": CODE_IMPOSSIBLE_TS}
    counts = [F.when(F.col("flag_type_code") == code, 1).otherwise(0).cast("long").alias(name) for name, code in codes.items()]
    return readings.select("sensor_id", F.to_date("ts_ing").alias("ing_date"), F.lit(1).cast("long").alias("n_readings"), *counts)


def completeness_of_parts(totals: DataFrame) -> DataFrame:
    """The rows of :func:`data_completeness` from summed up parts."""
    return totals.select(*COMPLETENESS_COLUMNS[:-1], _lost_share())


def sensor_downtime(
    samples: DataFrame, expected_gap_s: float = 300.0, rows_per_chunk: int = 2_000_000
) -> DataFrame:
    """Per sensor: silence beyond the expected gap between deliveries, and its share."""
    base = samples.select("sensor_id", "seq", "ts_ing", F.unix_micros("ts_ing").alias("_t"))
    chunked, is_chunked = add_chunks(base, ["sensor_id"], F.col("_t"), rows_per_chunk)
    scanned = ordered_scan(
        chunked, ["sensor_id"], [F.col("ts_ing"), F.col("seq")],
        [Scan("previous", F.col("_t"), "_prev_t")], chunked=is_chunked,
    )
    excess = F.greatest(
        (F.col("_t") - F.col("_prev_t")) / 1e6 - F.lit(float(expected_gap_s)), F.lit(0.0)
    )
    out = scanned.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.min("ts_ing").alias("first_ing"),
        F.max("ts_ing").alias("last_ing"),
        F.coalesce(F.sum(excess), F.lit(0.0)).alias("downtime_s"),
    )
    span = F.unix_micros("last_ing") - F.unix_micros("first_ing")
    return out.withColumn(
        "downtime_share", F.when(span > 0, F.col("downtime_s") / (span / 1e6))
    )


MASKED_COLUMNS = ["seq", "sensor_id", "ts_smp", "ts_status"] + [
    c for m in MODALITIES for c in (m.name, f"{m.name}_status", f"{m.name}_shown")
]


def masked_series(samples: DataFrame) -> DataFrame:
    """Each sample with per-modality status and the value shown only when valid."""
    ts_status = ts_status_from_flags()
    cols = [F.col("seq"), F.col("sensor_id"), F.col("ts_smp"), ts_status.alias("ts_status")]
    for m in MODALITIES:
        status = status_from_flags(m.name)
        cols += [
            F.col(m.name),
            status.alias(f"{m.name}_status"),
            F.when((status == OK) & (ts_status == OK), F.col(m.name)).alias(f"{m.name}_shown"),
        ]
    return samples.select(*cols)


def patient_readings(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every reading with each assignment covering its sample time (or NULLs)."""
    return attribute(readings, assignments, "ts_smp").select(
        "seq", "modality", "sensor_id", "ts_smp", "value", "flag_type_code",
        "assignment_id", "patient_id",
    )


def patient_vitals_summary(attributed: DataFrame) -> DataFrame:
    """Daily mean and max of valid readings per patient; a reading counts once per patient."""
    valid = attributed.where(
        (F.col("flag_type_code") == CODE_VALID) & F.col("patient_id").isNotNull()
    ).dropDuplicates(["patient_id", "seq", "modality"])
    return valid.groupBy("patient_id", "modality", F.to_date("ts_smp").alias("smp_date")).agg(
        F.count("value").alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def default_patient(assignments: DataFrame, as_of: dt.datetime) -> int | None:
    """The patient of the most recently started assignment covering ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    row = (
        assignments.where((F.col("start_ts") <= t) & (F.col("end_ts").isNull() | (t < F.col("end_ts"))))
        .orderBy(F.col("start_ts").desc(), F.col("patient_id"))
        .select("patient_id")
        .first()
    )
    return None if row is None else row["patient_id"]


def patient_dashboard(
    masked: DataFrame, assignments: DataFrame, patient_id: int, as_of: dt.datetime,
    period: dt.timedelta = HOUR,
) -> DataFrame:
    """One patient's samples in (as_of - period, as_of] from the sensors assigned to them."""
    as_of_c = F.lit(as_of).cast("timestamp")
    mine = sized_broadcast(
        assignments.where(F.col("patient_id") == patient_id).select(
            F.col("sensor_id").alias("_a_sensor"), F.col("start_ts").alias("_a_start"),
            F.col("end_ts").alias("_a_end"),
        )
    )
    recent = masked.where(_in_period(F.col("ts_smp"), as_of_c, period))
    t = recent["ts_smp"]
    cond = (
        (recent["sensor_id"] == mine["_a_sensor"]) & (mine["_a_start"] <= t)
        & (mine["_a_end"].isNull() | (t < mine["_a_end"]))
    )
    cols = ["seq", "sensor_id", "ts_smp", "ts_status"] + [
        c for m in MODALITIES for c in (f"{m.name}_status", f"{m.name}_shown")
    ]
    return recent.join(mine, cond, "left_semi").select(*cols)


def _with_ward(df: DataFrame, sensors: DataFrame) -> DataFrame:
    wards = sized_broadcast(sensors.select(F.col("sensor_id").alias("_s_id"), "ward"))
    return df.join(wards, df["sensor_id"] == wards["_s_id"], "left").drop("_s_id")


def ward_data_quality(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Completeness per ward (NULL = unregistered or unset) and day of ingestion."""
    return (
        _with_ward(readings, sensors)
        .groupBy("ward", F.to_date("ts_ing").alias("ing_date"))
        .agg(
            F.countDistinct("sensor_id").alias("n_sensors"),
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("flag_type_code") == CODE_VALID).alias("n_valid"),
        )
        .select("ward", "ing_date", "n_sensors", "n_readings", "n_valid", _lost_share())
    )


def approx_active_sensors(samples: DataFrame, sensors: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct sensors (HyperLogLog, which lists small sets exactly) and exact packets per ward and day."""
    return (
        _with_ward(samples, sensors)
        .groupBy("ward", F.to_date("ts_ing").alias("ing_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", F.lit(log_registers))).alias("approx_sensors"),
            F.count(F.lit(1)).alias("n_packets"),
        )
    )


def approx_vitals_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of valid feature readings per sensor and modality."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where((F.col("flag_type_code") == CODE_VALID) & F.col("modality").isin(*FEATURES))
        .groupBy("sensor_id", "modality")
        .agg(F.count("value").alias("n_readings"), q.alias("_q"))
        .select(
            "sensor_id", "modality", "n_readings",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def duplicate_readings(readings: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Readings repeating an earlier one of the same sensor, millisecond and modality.

    ``dup_rank`` numbers a group's readings by ``(ts_ing, seq)``: a running
    count, so a group retransmitted often enough to be hot is cut into
    chunks of its ingestion times instead of filling one task.
    """
    keys = ["sensor_id", "ts_smp", "modality"]
    base = readings.where(F.col("flag_type_code") != CODE_BAD_TS)
    chunked, is_chunked = add_chunks(base, keys, F.unix_micros("ts_ing"), rows_per_chunk)
    ranked = ordered_scan(
        chunked, keys, [F.col("ts_ing"), F.col("seq")],
        [Scan("sum_through", F.lit(1).cast("long"), "dup_rank")], chunked=is_chunked,
    )
    return (
        ranked.where(F.col("dup_rank") >= 2)
        .select(
            "seq", "sensor_id", "ts_smp", "ts_ing", "modality", "value", "flag_type_code",
            F.col("dup_rank").cast("int").alias("dup_rank"),
        )
    )


def hot_retention(
    hot_versions: DataFrame, as_of: dt.datetime, retention: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """The hot table kept to rows ingested after as_of - retention, one per key."""
    cutoff = F.lit(as_of - retention).cast("timestamp")
    return latest_per_key(hot_versions).where(F.col("ts_ing") > cutoff)


def _psi(counts: DataFrame, keys: list[str]) -> DataFrame:
    """PSI per key from (keys, _bucket, _cur, _ref) counts over all 10 buckets."""
    tot = Window.partitionBy(*keys)
    p = (F.col("_cur") + 1) / (F.sum("_cur").over(tot) + N_BUCKETS)
    q = (F.col("_ref") + 1) / (F.sum("_ref").over(tot) + N_BUCKETS)
    return counts.withColumn("_term", (p - q) * F.log(p / q)).groupBy(*keys).agg(
        F.sum("_cur").alias("n_current"), F.sum("_ref").alias("n_reference"),
        F.sum("_term").alias("psi"),
    )


def _bucket_grid(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(N_BUCKETS - 1))))


def drift_report(readings: DataFrame, train_start, train_end, test_end) -> DataFrame:
    """PSI per vital between the deployed model's training window and newer data.

    Bounds are timestamp Columns. Ten equal-width buckets over the
    training window's [min, max]; shares smoothed by +1 / +10.
    """
    valid = readings.where(
        (F.col("flag_type_code") == CODE_VALID) & F.col("modality").isin(*FEATURES)
    )
    side = (
        F.when(F.col("ts_ing").between(train_start, train_end), F.lit("ref"))
        .when(F.col("ts_ing") > test_end, F.lit("cur"))
    )
    tagged = valid.withColumn("_side", side).where(F.col("_side").isNotNull())
    rng = tagged.where(F.col("_side") == "ref").groupBy("modality").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    spark = readings.sparkSession
    mods = spark.createDataFrame([(m,) for m in FEATURES], "modality string")
    rng = mods.join(rng, "modality", "left")
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width.isNull() | (width == 0), F.lit(0)).otherwise(
        F.least(F.greatest(F.floor(N_BUCKETS * (F.col("value") - F.col("_lo")) / width), F.lit(0)),
                F.lit(N_BUCKETS - 1))
    )
    counts = (
        tagged.join(F.broadcast(rng), "modality", "inner")
        .withColumn("_bucket", bucket.cast("int"))
        .groupBy("modality", "_bucket")
        .agg(F.count_if(F.col("_side") == "cur").alias("_c"), F.count_if(F.col("_side") == "ref").alias("_r"))
    )
    grid = _bucket_grid(mods).join(counts, ["modality", "_bucket"], "left").select(
        "modality", "_bucket", F.coalesce("_c", F.lit(0)).alias("_cur"),
        F.coalesce("_r", F.lit(0)).alias("_ref"),
    )
    return _psi(grid, ["modality"]).select(
        "modality", "n_reference", "n_current", "psi", (F.col("psi") > PSI_DRIFT).alias("drifted")
    )


def first_scores(scores: DataFrame) -> DataFrame:
    """One served score per (sensor_id, ts_smp, model_version): the earliest returned."""
    first = F.min_by(F.struct("score", "scored_at"), F.struct("scored_at", "score_id"))
    return scores.groupBy("sensor_id", "ts_smp", "model_version").agg(first.alias("_f")).select(
        "sensor_id", "ts_smp", "model_version", "_f.score", "_f.scored_at"
    )


def score_drift(scores: DataFrame) -> DataFrame:
    """PSI of each day's served scores against all scores of the same model version."""
    s = first_scores(scores.where(F.col("score").isNotNull()))
    bucket = F.least(F.floor(F.col("score") * N_BUCKETS), F.lit(N_BUCKETS - 1)).cast("int")
    s = s.withColumn("_bucket", bucket).withColumn("score_date", F.to_date("scored_at"))
    ref = s.groupBy("model_version", "_bucket").agg(F.count(F.lit(1)).alias("_r"))
    day = s.groupBy("model_version", "score_date", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    days = s.select("model_version", "score_date").distinct()
    grid = _bucket_grid(days)
    counts = (
        grid.join(day, ["model_version", "score_date", "_bucket"], "left")
        .join(ref, ["model_version", "_bucket"], "left")
        .select(
            "model_version", "score_date", "_bucket",
            F.coalesce("_c", F.lit(0)).alias("_cur"), F.coalesce("_r", F.lit(0)).alias("_ref"),
        )
    )
    return _psi(counts, ["model_version", "score_date"]).select(
        "model_version", "score_date", F.col("n_current").alias("n_scores"), "psi"
    )


# Reference SQL (DuckDB, UTC session) for score_drift: PSI of each day's first
# served scores against all of the version's, ten buckets, +1/+10 smoothing.
SCORE_DRIFT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sensor_id, ts_smp, model_version ORDER BY scored_at, score_id) AS rn
  FROM served_scores WHERE score IS NOT NULL),
s AS (
  SELECT model_version, CAST(scored_at AS DATE) AS score_date,
         least(CAST(floor(score * 10) AS INTEGER), 9) AS b
  FROM ranked WHERE rn = 1),
days AS (SELECT DISTINCT model_version, score_date FROM s),
grid AS (SELECT model_version, score_date, unnest(range(0, 10)) AS b FROM days),
ref AS (SELECT model_version, b, count(*) AS c FROM s GROUP BY model_version, b),
ref_n AS (SELECT model_version, count(*) AS n FROM s GROUP BY model_version),
cur AS (SELECT model_version, score_date, b, count(*) AS c FROM s GROUP BY model_version, score_date, b),
cur_n AS (SELECT model_version, score_date, count(*) AS n FROM s GROUP BY model_version, score_date),
shares AS (
  SELECT g.model_version, g.score_date, cn.n AS n_scores,
         (coalesce(cu.c, 0) + 1.0) / (cn.n + 10) AS p,
         (coalesce(r.c, 0) + 1.0) / (rn.n + 10) AS q
  FROM grid g
  JOIN cur_n cn ON cn.model_version = g.model_version AND cn.score_date = g.score_date
  JOIN ref_n rn ON rn.model_version = g.model_version
  LEFT JOIN cur cu ON cu.model_version = g.model_version AND cu.score_date = g.score_date AND cu.b = g.b
  LEFT JOIN ref r ON r.model_version = g.model_version AND r.b = g.b)
SELECT model_version, score_date, n_scores, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY model_version, score_date, n_scores
"""

# Reference SQL (DuckDB, UTC session) for delayed_performance: step-wise
# average precision of first served scores against charted labels.
DELAYED_PERFORMANCE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sensor_id, ts_smp, model_version ORDER BY scored_at, score_id) AS rn
  FROM served_scores),
s AS (
  SELECT sensor_id, date_trunc('millisecond', ts_smp) AS t, model_version, score,
         CAST(ts_smp AS DATE) AS smp_date
  FROM ranked WHERE rn = 1 AND score IS NOT NULL),
l AS (
  SELECT sensor_id, date_trunc('millisecond', ts_smp) AS t, sceptic_shock_label AS label
  FROM outcome_labels WHERE sceptic_shock_label IS NOT NULL),
j AS (
  SELECT s.model_version, s.smp_date, s.score, l.label
  FROM s JOIN l ON s.sensor_id = l.sensor_id AND s.t = l.t),
steps AS (
  SELECT model_version, smp_date, score, count(*) AS n, sum(label) AS pos
  FROM j GROUP BY model_version, smp_date, score),
cum AS (
  SELECT *, sum(n) OVER w AS cn, sum(pos) OVER w AS cp FROM steps
  WINDOW w AS (PARTITION BY model_version, smp_date ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_version, smp_date, sum(n) AS n_rows, sum(pos) AS n_pos,
       CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) ELSE 0.0 END AS average_precision
FROM cum GROUP BY model_version, smp_date
"""

# Reference SQL (DuckDB, UTC session) over the readings table: daily summaries.
VITALS_SUMMARY_SQL = """
SELECT sensor_id, modality, CAST(ts_smp AS DATE) AS smp_date, count(value) AS n_readings,
       avg(value) AS mean_value, max(value) AS max_value
FROM readings WHERE flag_type_code = 0
GROUP BY sensor_id, modality, CAST(ts_smp AS DATE)
"""

# Reference SQL (DuckDB) over the readings table: one-hour rolling statistics.
ROLLING_VITALS_SQL = """
SELECT seq, modality, sensor_id, ts_smp, value,
       count(value) OVER w AS roll_n, avg(value) OVER w AS roll_mean, max(value) OVER w AS roll_max
FROM readings WHERE flag_type_code = 0 AND modality IN ('hr', 'temp', 'SpO2')
WINDOW w AS (PARTITION BY sensor_id, modality ORDER BY ts_smp
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB, UTC session) over the readings table: completeness.
DATA_COMPLETENESS_SQL = """
SELECT sensor_id, CAST(ts_ing AS DATE) AS ing_date, count(*) AS n_readings,
       count_if(flag_type_code = 0) AS n_valid, count_if(flag_type_code = 1) AS n_out_of_range,
       count_if(flag_type_code = 2) AS n_missing, count_if(flag_type_code = 3) AS n_bad_ts,
       count_if(flag_type_code = 4) AS n_impossible_ts,
       1 - count_if(flag_type_code = 0) / count(*) AS lost_share
FROM readings GROUP BY sensor_id, CAST(ts_ing AS DATE)
"""

# Reference SQL (DuckDB) over the samples table: downtime beyond a 300 s gap.
SENSOR_DOWNTIME_SQL = """
WITH g AS (
  SELECT sensor_id, ts_ing,
         epoch_us(ts_ing) - lag(epoch_us(ts_ing)) OVER (PARTITION BY sensor_id ORDER BY ts_ing, seq) AS gap_us
  FROM samples)
SELECT sensor_id, count(*) AS n_packets, min(ts_ing) AS first_ing, max(ts_ing) AS last_ing,
       coalesce(sum(greatest(gap_us / 1e6 - 300.0, 0.0)), 0.0) AS downtime_s,
       CASE WHEN max(ts_ing) > min(ts_ing)
            THEN coalesce(sum(greatest(gap_us / 1e6 - 300.0, 0.0)), 0.0)
                 / ((epoch_us(max(ts_ing)) - epoch_us(min(ts_ing))) / 1e6) END AS downtime_share
FROM g GROUP BY sensor_id
"""

# Reference SQL (DuckDB) over the readings table: repeated readings.
DUPLICATE_READINGS_SQL = """
SELECT * FROM (
  SELECT seq, sensor_id, ts_smp, ts_ing, modality, value, flag_type_code,
         row_number() OVER (PARTITION BY sensor_id, ts_smp, modality ORDER BY ts_ing, seq) AS dup_rank
  FROM readings WHERE flag_type_code <> 3)
WHERE dup_rank >= 2
"""

# Reference SQL (DuckDB) over readings and sensor_assignments: attribution.
PATIENT_READINGS_SQL = """
SELECT r.seq, r.modality, r.sensor_id, r.ts_smp, r.value, r.flag_type_code, a.assignment_id, a.patient_id
FROM readings r LEFT JOIN sensor_assignments a
  ON r.sensor_id = a.sensor_id AND a.start_ts <= r.ts_smp AND (a.end_ts IS NULL OR r.ts_smp < a.end_ts)
"""

# Reference SQL (DuckDB, UTC session) over readings and sensors: ward quality.
WARD_DATA_QUALITY_SQL = """
SELECT s.ward, CAST(r.ts_ing AS DATE) AS ing_date, count(DISTINCT r.sensor_id) AS n_sensors,
       count(*) AS n_readings, count_if(r.flag_type_code = 0) AS n_valid,
       1 - count_if(r.flag_type_code = 0) / count(*) AS lost_share
FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
GROUP BY s.ward, CAST(r.ts_ing AS DATE)
"""


def sensor_registry_check(samples: DataFrame, sensors: DataFrame) -> DataFrame:
    """Reconcile senders with the sensor registry.

    One row per sensor_id that sent a validated sample or is registered:
    registered or not, packets sent, first and last ingestion, packets sent
    before activation or after retirement, and a status: ``unregistered``,
    ``never_sent``, ``sent_after_retirement``, ``sent_before_activation`` or ``ok``.
    """
    sent = samples.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.min("ts_ing").alias("first_ing"),
        F.max("ts_ing").alias("last_ing"),
    )
    reg = sensors.select("sensor_id", "ward", "activated_at", "retired_at")
    per_packet = samples.select("sensor_id", "ts_ing").join(sized_broadcast(reg), "sensor_id", "inner")
    outside = per_packet.groupBy("sensor_id").agg(
        F.count_if(F.col("ts_ing") < F.col("activated_at")).alias("n_before_activation"),
        F.count_if(F.col("retired_at").isNotNull() & (F.col("ts_ing") > F.col("retired_at")))
        .alias("n_after_retirement"),
    )
    both = sent.join(reg.withColumn("registered", F.lit(True)), "sensor_id", "full").join(
        outside, "sensor_id", "left"
    )
    status = (
        F.when(F.col("registered").isNull(), F.lit("unregistered"))
        .when(F.col("n_packets").isNull(), F.lit("never_sent"))
        .when(F.col("n_after_retirement") > 0, F.lit("sent_after_retirement"))
        .when(F.col("n_before_activation") > 0, F.lit("sent_before_activation"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "sensor_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "ward",
        F.coalesce("n_packets", F.lit(0)).alias("n_packets"),
        "first_ing", "last_ing", "activated_at", "retired_at",
        F.coalesce("n_before_activation", F.lit(0)).alias("n_before_activation"),
        F.coalesce("n_after_retirement", F.lit(0)).alias("n_after_retirement"),
        status.alias("status"),
    )


DEFAULT_REPORT_INTERVAL_S = 300


def ward_downtime(
    samples: DataFrame, sensors: DataFrame, *, default_interval_s: int = DEFAULT_REPORT_INTERVAL_S,
    rows_per_chunk: int = 2_000_000,
) -> DataFrame:
    """Silence beyond each sensor's own reporting interval, per ward and day.

    Consecutive deliveries of a sensor (by ts_ing, then seq) are a gap; the
    part of a gap beyond the sensor's ``report_interval_s`` (the default for
    unregistered sensors) counts as downtime on the day the gap ends.
    ``downtime_share`` divides by a full day per reporting sensor.
    """
    reg = sized_broadcast(sensors.select("sensor_id", "ward", "report_interval_s"))
    base = samples.select("sensor_id", "seq", "ts_ing", F.unix_micros("ts_ing").alias("_t"))
    chunked, is_chunked = add_chunks(base, ["sensor_id"], F.col("_t"), rows_per_chunk)
    gaps = ordered_scan(
        chunked, ["sensor_id"], [F.col("ts_ing"), F.col("seq")],
        [Scan("previous", F.col("_t"), "_prev_t")], chunked=is_chunked,
    ).join(reg, "sensor_id", "left")
    interval = F.coalesce(F.col("report_interval_s"), F.lit(default_interval_s)).cast("double")
    excess = F.greatest((F.col("_t") - F.col("_prev_t")) / 1e6 - interval, F.lit(0.0))
    out = gaps.groupBy("ward", F.to_date("ts_ing").alias("ing_date")).agg(
        F.countDistinct("sensor_id").alias("n_sensors"),
        F.count(F.lit(1)).alias("n_packets"),
        F.coalesce(F.sum(excess), F.lit(0.0)).alias("downtime_s"),
    )
    return out.withColumn("downtime_share", F.col("downtime_s") / (F.col("n_sensors") * 86400.0))


def arrival_lateness(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How late samples arrive, per sensor and ingestion day.

    Lateness is ts_ing - ts_smp in seconds over samples with a usable time;
    reports the count, the count flagged out of order (TS_IMP with the time
    not in the future), the approximate median and 99th percentile and the
    maximum, and how many claimed a time after their own arrival.
    """
    usable = samples.where(~F.array_contains("flags", "TS_INV"))
    late_s = (F.unix_micros("ts_ing") - F.unix_micros("ts_smp")) / 1e6
    rows = usable.withColumn("_late", late_s)
    q = F.percentile_approx("_late", [0.5, 0.99], accuracy)
    return rows.groupBy("sensor_id", F.to_date("ts_ing").alias("ing_date")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.array_contains("flags", "TS_IMP") & (F.col("_late") >= 0)).alias("n_out_of_order"),
        F.count_if(F.col("_late") < 0).alias("n_clock_ahead"),
        q.alias("_q"),
        F.max("_late").alias("max_lateness_s"),
    ).select(
        "sensor_id", "ing_date", "n_samples", "n_out_of_order", "n_clock_ahead",
        F.col("_q")[0].alias("p50_lateness_s"), F.col("_q")[1].alias("p99_lateness_s"), "max_lateness_s",
    )


# Reference SQL (DuckDB, UTC session) over samples and sensors: ward downtime.
WARD_DOWNTIME_SQL = """
WITH g AS (
  SELECT s.sensor_id, s.ts_ing,
         epoch_us(s.ts_ing) - lag(epoch_us(s.ts_ing)) OVER (PARTITION BY s.sensor_id ORDER BY s.ts_ing, s.seq) AS gap_us
  FROM samples s)
SELECT r.ward, CAST(g.ts_ing AS DATE) AS ing_date, count(DISTINCT g.sensor_id) AS n_sensors,
       count(*) AS n_packets,
       coalesce(sum(greatest(gap_us / 1e6 - coalesce(r.report_interval_s, 300), 0.0)), 0.0) AS downtime_s,
       coalesce(sum(greatest(gap_us / 1e6 - coalesce(r.report_interval_s, 300), 0.0)), 0.0)
         / (count(DISTINCT g.sensor_id) * 86400.0) AS downtime_share
FROM g LEFT JOIN sensors r ON g.sensor_id = r.sensor_id
GROUP BY r.ward, CAST(g.ts_ing AS DATE)
"""
