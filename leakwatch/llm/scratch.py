"""Keeping what a job leaves on the executors' disks small."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession):
    """Let Spark remove each action's shuffle files as it ends, for actions in this block.

    An operator of several steps writes each result to the shared checkpoint
    folder, so nothing reads those files again. Otherwise they would stay
    until the driver happens to collect its garbage.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
