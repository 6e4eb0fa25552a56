"""Where jobs keep checkpoints and written tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read what another wrote
and a lost executor never takes the only copy of an intermediate result.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if a cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="tillroll-")  # one process, so that every task can read it
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach, for example on the cluster's distributed file system"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables below the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "tillroll", *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the shared folder."""
    return output_dir(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps as Parquet files; empty if the job has not written it yet.

    Any other reason for which it can't be read is an error: taking it for an empty table
    would lose or repeat rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
