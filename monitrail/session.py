"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for: UTC rendering, adaptive execution with skew
# splitting, and a per-key top-k limit high enough for a whole numeric page.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "50000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Rows that a task sorts or groups at a time, where their number is known.
ROWS_PER_TASK = 500_000


def build_session(master: str | None = None, app_name: str = "monitrail", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage. Only a local session without the setting
    gets a fresh private folder, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="monitrail-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for the outputs of one run."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the input in one job (an eager
    checkpoint computes it twice: once to count, once to write), and the table read back carries
    its file size, which the optimizer uses for its own broadcast decisions.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``ROWS_PER_TASK`` of its ``rows``.

    Grouping by ``keys`` and more columns then needs no further shuffle, and its memory in a task stays bounded.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)
    return df.repartition(tasks, *keys)
