"""Where a job keeps its intermediate and output tables, and how it cuts lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    The setting is read from the session. A checkpoint folder set at run time
    with ``SparkContext.setCheckpointDir`` counts too (the setting itself
    cannot change once the session runs). When neither exists on a local
    session (a laptop), a fresh local folder is taken; on a cluster that is an
    error, since a machine-local folder would not survive the loss of an
    executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "larder", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a reused intermediate in the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it,
    so costly steps (the full scan, the model fits) are not redone.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
