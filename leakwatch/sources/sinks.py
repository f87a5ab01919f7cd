"""Writers that stay correct under retries and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``.

    A retried micro-batch or a re-run daily job rewrites its own partitions
    and leaves every other one alone.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def save_daily_summary(summary: DataFrame, path: str) -> None:
    """One row per report_date; re-running a date replaces that date only."""
    overwrite_partitions(summary, path, ["report_date"])
