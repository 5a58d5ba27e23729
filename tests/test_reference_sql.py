"""Jobs that read the given tables directly, against their DuckDB reference SQL."""

import datetime as dt
import os

import duckdb
import pytest

from pulsegrid.jobs import monitoring, training
from pulsegrid.plans.monitoring import DELAYED_PERFORMANCE_SQL, SCORE_DRIFT_SQL
from pulsegrid.plans.training import CURRENT_MODEL_SQL

TABLES = ["model_registry", "served_scores", "outcome_labels"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (training.current_model, CURRENT_MODEL_SQL),
    (monitoring.score_drift, SCORE_DRIFT_SQL),
    (monitoring.delayed_performance, DELAYED_PERFORMANCE_SQL),
])
def test_job_matches_reference_sql(spark, data_root, sf, job, sql):
    folder = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(tuple(r) for r in job(spark, folder).collect())
    assert got == want
