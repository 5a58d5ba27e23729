"""The retraining flow on the given tables against a plain Python recomputation."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsegrid.jobs.common import fresh_warehouse
from pulsegrid.plans import models as M
from pulsegrid.plans import training as TR
from pulsegrid.plans.ingest import ingest_load
from pulsegrid.plans.retrain import Registry, retrain
from pulsegrid.session import new_folder
from pulsegrid.sources.packets import read_packets
from pulsegrid.sources.tables import read_table


def _ap(pairs):
    """Step-wise average precision of (label, score) pairs."""
    pos = sum(l for l, _ in pairs)
    if not pairs:
        return None
    if pos == 0:
        return 0.0
    by_score = {}
    for l, s in pairs:
        n, p = by_score.get(s, (0, 0))
        by_score[s] = (n + 1, p + l)
    total = cum_n = cum_p = 0.0
    for s in sorted(by_score, reverse=True):
        n, p = by_score[s]
        cum_n += n
        cum_p += p
        total += (p / pos) * (cum_p / cum_n)
    return total


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    wh = fresh_warehouse(spark, "test-retrain")
    ingest_load(read_packets(spark, os.path.join(folder, "packets.parquet")), wh)
    registry = read_table(spark, folder, "model_registry")
    labels = read_table(spark, folder, "outcome_labels")
    return spark, folder, wh, registry, labels


def test_training_set_equals_python_split(inputs):
    spark, folder, wh, registry, labels = inputs
    prev = TR.deployed(registry)
    cases, dataset, k = TR.build_dataset(wh.readings(), labels, prev, rows_per_range=500)
    rows = [tuple(r) for r in cases.select(*TR.DATASET_COLUMNS, F.unix_micros("ts_ing").alias("_t")).collect()]
    new = sorted((r for r in rows if r[-1] > prev.test_end), key=lambda r: (r[-1], r[0], r[1], r[6]))
    n = len(new)
    assert k == math.floor(n * 0.7)
    old_train = sorted((r for r in rows if prev.train_start <= r[-1] <= prev.train_end),
                       key=lambda r: (r[-1], r[0], r[1], r[6]))
    old_test = [r for r in rows if prev.test_start <= r[-1] <= prev.test_end]
    want = Counter()
    for r in new[:k]:
        want[r[:-1] + ("TRAIN",)] += 1
    for r in new[k:]:
        want[r[:-1] + ("TEST_1",)] += 1
    for r in old_train[max(0, len(old_train) - k):]:
        want[r[:-1] + ("TRAIN",)] += 1
    for r in old_test:
        want[r[:-1] + ("TEST_0",)] += 1
    got = Counter(tuple(r) for r in dataset.collect())
    assert got == want


def test_retrain_metrics_and_decision(inputs):
    spark, folder, wh, registry, labels = inputs
    prev = TR.deployed(registry)
    _, dataset, _ = TR.build_dataset(wh.readings(), labels, prev)
    rows = dataset.select("split", "label").collect()
    train = [r.label for r in rows if r.split == "TRAIN"]
    mean = sum(train) / len(train)
    t0 = [(r.label, mean) for r in rows if r.split == "TEST_0"]
    t1 = [(r.label, mean) for r in rows if r.split == "TEST_1"]
    reg = Registry(spark, new_folder(spark, "test-registry"), registry)
    result = retrain(wh.readings(), labels, reg, new_folder(spark, "test-retrain-run"))
    assert result.n_train == len(train) and result.n_test_0 == len(t0) and result.n_test_1 == len(t1)
    assert result.mean_label == pytest.approx(mean)
    assert result.AUPRC == pytest.approx(_ap(t1))
    assert result.AUPRC_legacy == pytest.approx(_ap(t0))
    assert result.promoted == M.promotion_decision(_ap(t1), _ap(t0), prev.auprc, True)
    after = reg.read()
    assert after.count() == registry.count() + (1 if result.promoted else 0)
    if result.promoted:
        new_row = after.where(F.col("version") == result.new_version).first()
        assert new_row.display_name == prev.display_name


def test_logistic_model_average_precision_matches_python(inputs):
    spark, folder, wh, registry, labels = inputs
    prev = TR.deployed(registry)
    _, dataset, _ = TR.build_dataset(wh.readings(), labels, prev)
    model = M.fit_logistic(dataset.where(F.col("split") == "TRAIN"))
    scored = M.score_logistic(model, dataset.where(F.col("split").isin("TEST_0", "TEST_1")))
    got = {r.split: r.average_precision for r in M.test_split_precision(scored).collect()}
    for split in ("TEST_0", "TEST_1"):
        pairs = [(r.label, r.score) for r in scored.where(F.col("split") == split).select("label", "score").collect()]
        assert got[split] == pytest.approx(_ap(pairs))
