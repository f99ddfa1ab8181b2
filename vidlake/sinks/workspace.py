"""Shared work folders for job outputs, side tables and lineage cuts.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be shared storage that driver and executors see.
Only when the session has none and runs in local mode is a local temporary
folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vidlake-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/vidlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to reliable storage and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
