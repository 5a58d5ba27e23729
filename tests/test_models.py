import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import models as M
from pulsegrid.plans import training as TR
from helpers import UTC


def scored(spark, labels, scores, split="TEST_1"):
    return spark.createDataFrame([(split, l, s) for l, s in zip(labels, scores)], "split string, label long, score double")


def ap(spark, labels, scores):
    return M.average_precision(scored(spark, labels, scores), ["split"]).first()["average_precision"]


def test_average_precision_is_stepwise(spark):
    assert ap(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]) == pytest.approx(0.8333, abs=1e-4)


def test_constant_score_gives_positive_share(spark):
    assert ap(spark, [0, 0, 0, 1], [0.3] * 4) == pytest.approx(0.25)


def test_no_positives_and_empty_split(spark):
    assert ap(spark, [0, 0], [0.2, 0.4]) == 0.0
    out = {r.split: r for r in M.test_split_precision(scored(spark, [1], [0.5])).collect()}
    assert out["TEST_0"].average_precision is None and out["TEST_0"].n_rows == 0
    assert out["TEST_1"].average_precision == 1.0


def test_promotion_gate_cases():
    assert M.promotion_decision(0.60, 0.50, 0.50, True)
    assert not M.promotion_decision(0.60, 0.40, 0.50, True)
    assert not M.promotion_decision(0.505, 0.50, 0.50, True)
    assert not M.promotion_decision(None, 0.50, 0.50, True)
    assert M.promotion_decision(None, None, None, False)


def _cases(spark, n, start):
    rows = [("s", start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i, seconds=1), 80.0, 37.0, 97.0, i % 2)
            for i in range(n)]
    return spark.createDataFrame(rows, "sensor_id string, ts_smp timestamp, ts_ing timestamp, hr double, temp double, SpO2 double, label long")


def test_chronological_split_counts(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for n, k in ((10, 7), (90, 62)):
        split, got_k = TR.chronological_split(_cases(spark, n, start), None, rows_per_range=7)
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        assert got_k == k and counts["TRAIN"] == k and counts["TEST_1"] == n - k
        first_test = split.where(F.col("split") == "TEST_1").agg(F.min("ts_ing")).first()[0]
        last_train = split.where(F.col("split") == "TRAIN").agg(F.max("ts_ing")).first()[0]
        assert last_train < first_test


def test_replay_keeps_most_recent_old_rows(spark):
    start = dt.datetime(2026, 2, 1, tzinfo=UTC)
    old = _cases(spark, 20, start)
    micros = lambda t: int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)
    prev = TR.DeployedModel(1, "m", micros(start), micros(start + dt.timedelta(hours=1)),
                            micros(start + dt.timedelta(hours=2)), micros(start + dt.timedelta(hours=3)), 0.5)
    kept = TR.replay_history(old, prev, 7).where(F.col("split") == "TRAIN")
    minutes = sorted(int((r.ts_smp.replace(tzinfo=UTC) - start).total_seconds() // 60) for r in kept.collect())
    assert minutes == list(range(13, 20))
    dropped = TR.replay_history(old, prev, 7, drop_oldest=True).where(F.col("split") == "TRAIN")
    assert dropped.count() == 13


def test_baseline_model_round_trip(spark, tmp_path):
    train = spark.createDataFrame([(1,), (0,), (0,), (1,)], "label long")
    model = M.MeanLabelRegressor().fit(train)
    path = str(tmp_path / "m")
    model.write().save(path)
    loaded = M.MeanLabelModel.load(path)
    assert loaded.transform(train).select("score").distinct().first()[0] == 0.5
