"""Webhook bodies that only look like JSON, log files out of time order, and texts with exact values.

All rows are made up for the tests or are the sample log, dealt to files anew.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leakwatch.operators.outbox import report_outbox
from leakwatch.sources.tables import read_table
from leakwatch.streaming.webhook_stream import payload_stream

BODIES = {
    '{"id":"a"}': 1, '[{"id":"a"},{"id":"b"}]': 2, " [ ] ": 0, '{"id":"a"},{"id":"b"}': None, '{"id":"a"}]': None,
    "{'id':'a'}": None, '[{"id":"a"}] x': None, '[{"id":"a"}],[]': None, '{"id":"a"} x': None, "[1]": None,
    '[{"id":"a"},null]': None, '{"id":': None, "": None, "text": None,
}


@pytest.mark.parametrize("latest_first", [False, True])
def test_stream_reads_every_row_whatever_the_file_order(spark, sf001, tmp_path, latest_first):
    log = read_table(spark, sf001, "txn_payloads")
    order = F.desc("received_at") if latest_first else F.asc("received_at")
    log.repartitionByRange(4, order).write.parquet(str(tmp_path / "log"))
    query = payload_stream(spark, str(tmp_path / "log")).writeStream.format("memory") \
        .queryName(f"log_{latest_first}").option("checkpointLocation", str(tmp_path / "state")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    seen = spark.table(f"log_{latest_first}")
    assert seen.count() == seen.select("payload_id").distinct().count() == log.select("payload_id").distinct().count()


def test_leaking_share_rounds_half_up(spark):
    summary = spark.range(1).select(
        F.lit("2024-01-02").cast("date").alias("report_date"), F.lit(Decimal("12.25")).alias("leakage_percentage"),
        F.lit(Decimal("5.00")).alias("total_leakage_amount"), *(F.lit(1).alias(c) for c in (
            "transactions_with_leakage", "total_transactions", "total_findings", "critical_findings", "high_findings",
            "medium_findings")),
        F.expr("map('x', named_struct('count', 1, 'amount', 5.00))").alias("leakage_by_type"))
    assert "(12.3%)" in report_outbox(summary).first().text
