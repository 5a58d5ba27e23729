"""Chunked ordered scans equal the plain per-key window, whatever the chunking."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegrid.operators.rank import RANK, global_rank
from pulsegrid.operators.scan import Scan, add_chunks, ordered_scan

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60,
)


def _frame(spark, rows):
    data = [(k, o, i, v) for i, (k, o, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, o long, tie long, v long")


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, per_chunk=st.integers(1, 8))
def test_chunked_scan_equals_window(spark, rows, per_chunk):
    df = _frame(spark, rows)
    order = [F.col("o"), F.col("tie")]
    scans = [
        Scan("max_before", F.col("v"), "mx"),
        Scan("sum_through", F.col("v"), "sm"),
        Scan("previous", F.col("v"), "pv"),
    ]
    chunked, is_chunked = add_chunks(df, ["k"], F.col("o"), per_chunk)
    got = {r.tie: (r.mx, r.sm, r.pv) for r in ordered_scan(chunked, ["k"], order, scans, chunked=is_chunked).collect()}
    w = Window.partitionBy("k").orderBy("o", "tie")
    want = {
        r.tie: (r.mx, r.sm, r.pv)
        for r in df.select(
            "tie",
            F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
            F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sm"),
            F.lag("v").over(w).alias("pv"),
        ).collect()
    }
    assert got == want


def test_seed_counts_as_an_earlier_value(spark):
    df = spark.createDataFrame([("a", 1, 0, 3), ("a", 2, 1, 1), ("b", 1, 2, 2)], "k string, o long, tie long, v long")
    seed = spark.createDataFrame([("a", 10)], "k string, mx long")
    out = ordered_scan(df, ["k"], [F.col("o")], [Scan("max_before", F.col("v"), "mx")], chunked=False, seed=seed)
    assert {r.tie: r.mx for r in out.collect()} == {0: 10, 1: 10, 2: None}


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.integers(0, 20), min_size=1, max_size=50), per_range=st.integers(1, 10))
def test_global_rank_is_a_permutation_in_order(spark, values, per_range):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long")
    ranked, n = global_rank(df, ["v", "i"], F.col("v"), rows_per_range=per_range)
    got = sorted((r[RANK], r.v, r.i) for r in ranked.collect())
    assert n == len(values)
    assert [g[0] for g in got] == list(range(1, n + 1))
    assert [(g[1], g[2]) for g in got] == sorted((v, i) for i, v in enumerate(values))


def test_hot_retransmission_group_ranks_like_the_window(spark):
    import datetime as dt

    from pulsegrid.plans.monitoring import duplicate_readings

    # Made-up readings: one sample resent 300 times (some resends share an
    # ingestion time), a few ordinary samples, and a bad-time reading.
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, "hub", t0, t0 + dt.timedelta(seconds=i // 3), "temp", 37.0, 0, t0.date()) for i in range(300)]
    rows += [(1000 + i, "quiet", t0 + dt.timedelta(minutes=i), t0, "hr", 80.0, 0, t0.date()) for i in range(3)]
    rows += [(2000, "quiet", t0, t0, "hr", None, 3, t0.date()), (2001, "quiet", t0, t0, "hr", 70.0, 0, t0.date())]
    df = spark.createDataFrame(
        rows, "seq long, sensor_id string, ts_smp timestamp, ts_ing timestamp, modality string, value double, "
        "flag_type_code long, smp_date date",
    )
    w = Window.partitionBy("sensor_id", "ts_smp", "modality").orderBy("ts_ing", "seq")
    want = sorted(
        (r.seq, r.dup_rank)
        for r in df.where("flag_type_code != 3").withColumn("dup_rank", F.row_number().over(w))
        .where("dup_rank >= 2").collect()
    )
    got = sorted((r.seq, r.dup_rank) for r in duplicate_readings(df, rows_per_chunk=16).collect())
    assert got == want and len(got) == 300


def test_sampled_hot_key_detection_finds_the_big_key(spark):
    from pulsegrid.operators.scan import hot_keys

    df = spark.range(20_000).select(
        F.when(F.col("id") < 12_000, F.lit("big")).otherwise(F.col("id").cast("string")).alias("k")
    )
    hot = hot_keys(df, ["k"], 4_000)
    assert hot.count == 1 and [r.k for r in hot.table.collect()] == ["big"]
