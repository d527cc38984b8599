"""Stores whose tables switch to a new state together.

A store is a folder.  Each run writes its tables into a folder of its own, a
release, and at last adds one row to the store's ``log``.  Readers ask the log
for the newest release and read all tables from that folder, so they see the
tables of one run, and a run that stops earlier leaves them the release before.
Releases have names; a named load that is in the log needs no second run.  A
store takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

LOG = "version long, name string, folder string"


def history(spark: SparkSession, store: str) -> list[Row]:
    """The releases of a store (``version``, ``name``, ``folder``), oldest first; none for a new store."""
    try:
        return spark.read.schema(LOG).parquet(f"{store}/log").orderBy("version").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def current(spark: SparkSession, store: str) -> str:
    """The folder that holds the tables of the newest release."""
    past = history(spark, store)
    if not past:
        raise LookupError(f"nothing has been released in {store} yet")
    return past[-1]["folder"]


def new_folder(store: str) -> str:
    """An unused folder for the tables of one run; readers don't see it before ``release``."""
    return f"{store}/run-{uuid.uuid4().hex[:12]}"


def release(spark: SparkSession, store: str, folder: str, name: str) -> None:
    """Make the tables in ``folder`` the current ones, by writing one small file."""
    past = history(spark, store)
    row = (past[-1]["version"] + 1 if past else 1, name, folder)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
