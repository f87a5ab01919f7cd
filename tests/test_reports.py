"""Reports against their reference SQL on the shipped tables and the odd copy."""

from __future__ import annotations

import pytest

from leakwatch.plans import reports as r
from tests.oracle import assert_same_rows

NAMES = [
    "active_high_value_findings", "recent_daily_stats", "table_row_counts",
    "leaking_transactions", "findings_by_severity", "findings_by_type",
    "leakage_by_category", "recent_transactions", "commission_shortfalls", "discount_usage",
    "invalid_discount_transactions", "findings_by_status", "assignee_workload",
    "unassigned_urgent_findings", "weekly_summaries", "leakage_trend", "hourly_processing",
    "top_sellers_by_leakage", "orphaned_findings", "flagged_without_findings",
    "inactive_rules_in_use", "financial_impact", "transactions_per_day",
    "findings_by_type_and_severity", "latest_findings", "ledger_overview",
    "active_pricing_rules", "active_discount_codes", "transaction_audit", "table_scan",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job = getattr(r, name)
    sql = getattr(r, name.upper() + "_SQL")
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("name", ["recent_transactions", "latest_findings",
                                  "top_sellers_by_leakage", "table_scan"])
def test_top_k_order(spark, sf001, name):
    root = sf001
    job = getattr(r, name)
    sql = getattr(r, name.upper() + "_SQL")
    assert_same_rows(job(spark, root), root, sql, ordered=True)
