"""Streaming jobs: each drains the webhook log with an available-now trigger
and returns the table its micro-batches built. A second call resumes from
the checkpoint and finds nothing new, so it returns the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakwatch.streaming import webhook_stream as ws


def stream_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the transactions the real-time path accepts."""
    return ws.findings_result(ws.run_findings_stream(spark, root))


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-UTC-day totals of streamed transactions, late days restated."""
    return ws.daily_totals_result(ws.run_findings_stream(spark, root))


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery and delivery count of every transaction id in the stream."""
    return ws.dedup_result(ws.run_dedup_stream(spark, root))
