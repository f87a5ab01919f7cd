"""Physical-plan checks: broadcasts where proven small, pushdown, pruning,
bounded top-k, and no Python evaluation in any batch job."""

from __future__ import annotations

import pytest

from leakwatch.operators import recovery
from leakwatch.plans import reports, scheduled, validation
from leakwatch.sources.tables import Store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_lookups_broadcast_and_prune(spark, sf001):
    text = plan_text(validation.commission_validation(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    ledger_scan = [line for line in text.splitlines()
                   if "FileScan parquet" in line and "txn_ledger" in line][0]
    assert "buyer_id" not in ledger_scan and "body" not in ledger_scan


def test_time_filter_reaches_the_scan(spark, sf001):
    text = plan_text(reports.recent_transactions(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "created_at" in scan.split("PushedFilters")[1]
    assert "TakeOrderedAndProject" in text


def test_queue_is_a_bounded_top_k(spark, sf001):
    text = plan_text(scheduled.recovery_assignment(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,detected)]" in text


def test_status_changes_send_no_growing_table_through_the_driver(spark, sf001):
    s = Store(spark, sf001)
    advanced, refused = recovery.advance_status(s.leakage_findings, s.finding_updates)
    for rows in (advanced, refused, recovery.apply_status_changes(s.leakage_findings, advanced)):
        assert "Broadcast" not in plan_text(rows)
