"""Session helpers: a tuned local session for tests and tools, and scratch
folders for jobs that write tables.

Jobs that write (landing, marts, batches, streams, models) need a folder
that every executor can reach.  On a cluster that is the shared folder
named by ``spark.checkpoint.dir``; jobs read it from the session and never
fall back to a machine-local folder there.  Only a local-mode session with
no such setting gets a fresh temporary folder, which is then registered as
its checkpoint folder so ``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "bookpulse", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context).  A local session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get(_CHECKPOINT_KEY, None)
    if conf_dir:
        _ensure_context_checkpoint(spark, conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_KEY} to a shared folder; jobs write their "
            "tables and checkpoints there")
    base = tempfile.mkdtemp(prefix="bookpulse-")
    spark.conf.set(_CHECKPOINT_KEY, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def _ensure_context_checkpoint(spark: SparkSession, base: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"
