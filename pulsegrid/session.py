"""Session settings the jobs rely on, and where they keep their tables.

All times are UTC instants, so every job pins the session time zone. Tables
written by a job live under the shared folder the cluster names in
``spark.checkpoint.dir``; a private temporary folder is made only when that
setting is absent, as in a local test session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure a shared work folder and checkpoint dir exist."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    work_root(spark)
    return spark


def table_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="pulsegrid-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/pulsegrid/{purpose}-{uuid.uuid4().hex[:12]}"


def kept(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a table they are written to, so that they are computed once.

    A checkpoint would compute them twice and store them uncompressed.
    """
    path = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
