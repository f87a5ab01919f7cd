"""Jobs that store results by day: against the jobs that only compute, and against a second run."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from leakwatch.functions.timeutil import utc_date
from leakwatch.operators import daily
from leakwatch.plans import changes, stored_days, validation
from leakwatch.plans.stored_days import StoredDays, daily_findings_run, late_sales, ledger_backfill
from leakwatch.sources.tables import Store
from leakwatch.sources.versions import TABLES_FOLDER, ChangingStore

DAY = date(2024, 3, 20)


def rows(df, *columns):
    return sorted((tuple(row) for row in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_stores_findings_marks_and_summaries(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    first = ledger_backfill(spark, root, str(tmp_path)).collect()
    s, before = ChangingStore(spark, root, str(tmp_path)), Store(spark, root)
    columns = ["id", "has_leakage", "leakage_amount", "processed_at"]
    assert rows(s.txn_ledger, *columns) == rows(validation.marked_transactions(spark, root), *columns)

    key = ["transaction_id", "leakage_type"]
    stored = {tuple(row) for row in before.leakage_findings.select(*key).collect()}
    found = {tuple(row) for row in validation.all_findings(spark, root).select(*key).collect()}
    undated = s.leakage_findings.where("created_at is null").count() - before.leakage_findings.where("created_at is null").count()
    assert sum(row.new_findings for row in first) == len(found - stored) - undated
    assert s.leakage_findings.count() == before.leakage_findings.count() + len(found - stored)

    figures = ["report_date", "total_transactions", "transactions_with_leakage", "leakage_percentage",
               "total_leakage_amount", "total_findings"]
    assert sorted((tuple(row)[:6] for row in first), key=repr) == rows(daily.daily_summary(s.txn_ledger, s.leakage_findings), *figures)
    kept = before.daily_leakage_summary.join(s.daily_leakage_summary, "report_date", "left_anti")
    assert not kept.count() and s.daily_leakage_summary.count() == s.daily_leakage_summary.select("report_date").distinct().count()

    again = ledger_backfill(spark, root, str(tmp_path)).collect()
    assert not sum(row.new_findings for row in again)
    assert sorted(tuple(row)[:6] for row in again) == sorted(tuple(row)[:6] for row in first)


def test_only_days_with_changed_marks_are_rewritten(spark, sf001, tmp_path, monkeypatch):
    ledger_backfill(spark, sf001, str(tmp_path))
    s = ChangingStore(spark, sf001, str(tmp_path))
    days = StoredDays(s)
    # One wrong mark, as a change of rules would leave it.
    wrong = days.ledger.read([DAY]).withColumn("has_leakage", F.when(F.col("id") == F.lit(
        days.ledger.read([DAY]).agg(F.min("id")).first()[0]), ~F.col("has_leakage")).otherwise(F.col("has_leakage")))
    right = rows(days.ledger.read([DAY]))
    days.ledger.write(wrong.drop("load"), "ledger")
    written, write = [], stored_days.DayTable.write
    monkeypatch.setattr(stored_days.DayTable, "write", lambda table, df, load: (
        written.append({row.day for row in df.select("day").distinct().collect()}), write(table, df, load)))
    days.remark("ledger", stored_days.PERIOD_END, stored_days.CODED)
    assert written == [{DAY}, {DAY}] and rows(days.ledger.read([DAY])) == right
    days.remark("ledger", stored_days.PERIOD_END, stored_days.CODED)
    assert len(written) == 2


def test_late_sales_restate_their_days_from_partial_totals(spark, sf001, tmp_path, monkeypatch):
    ledger_backfill(spark, sf001, str(tmp_path))
    read, asked = stored_days.DayTable.read, []
    monkeypatch.setattr(stored_days.DayTable, "read", lambda table, days=None: asked.append((table.path, days)) or read(table, days))
    late = late_sales(spark, sf001, str(tmp_path)).collect()
    dates = sorted(row.report_date for row in late)
    totals = [days for path, days in asked if path.endswith("_totals") and days is not None]
    assert totals and all(sorted(days) == dates for days in totals)
    s = ChangingStore(spark, sf001, str(tmp_path))
    whole = daily.daily_summary(s.txn_ledger, s.leakage_findings).where(F.col("report_date").isin(dates))
    columns = ["report_date", "total_transactions", "transactions_with_leakage", "total_leakage_amount", "total_findings"]
    assert sorted(tuple(row[c] for c in columns) for row in late) == rows(whole, *columns)
    new = changes.transaction_intake(spark, sf001, str(tmp_path / "apart"))
    assert sum(row.late_transactions for row in late) == new.count() > 0
    assert not late_sales(spark, sf001, str(tmp_path)).count()


def brute_day(spark, root):
    """The day's new findings from the whole-table jobs."""
    s = Store(spark, root)
    ledger = {row.id: row for row in s.txn_ledger.select("id", "seller_id", utc_date(F.col("created_at")).alias("day")).collect()}
    excluded = {row.seller_id for row in s.excluded_sellers.collect()}
    stored = {(row.transaction_id, row.leakage_type) for row in s.leakage_findings.collect()}
    found = {}
    for row in validation.all_findings(spark, root).collect():
        if ledger[row.transaction_id].day == DAY:
            found[row.transaction_id, row.leakage_type] = (row.severity, row.leakage_amount, "ledger")
    received = {row.payload_id: row.received_at for row in s.txn_payloads.collect()}
    requests = stored_days.itk.discount_requests(s.txn_payloads.where(utc_date(F.col("received_at")) == F.lit(DAY)), F.col("received_at"))
    issues = stored_days.dsc.check_discounts(requests, s.discount_rules).collect()
    for row in sorted(issues, key=lambda row: (received[row.payload_id], row.payload_id)):
        for issue in row.issues:
            if row.transaction_id in ledger:
                found.setdefault((row.transaction_id, issue.type), (issue.severity, issue.leakage_amount, "request"))
    return {key: value for key, value in found.items() if ledger[key[0]].seller_id not in excluded and key not in stored}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_run_stores_new_findings_once(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    found = {(row.transaction_id, row.leakage_type): tuple(row)[2:] for row in
             daily_findings_run(spark, root, str(tmp_path)).collect()}
    assert found == brute_day(spark, root)
    s = ChangingStore(spark, root, str(tmp_path))
    assert s.leakage_findings.count() == Store(spark, root).leakage_findings.count() + len(found)
    assert s.table("alerts").count() <= len(found)
    assert not s.table("unmatched_requests").join(s.txn_ledger, F.col("transaction_id") == F.col("id")).count()
    assert not daily_findings_run(spark, root, str(tmp_path)).count()


def test_changes_last_where_a_folder_is_set(spark, sf001, tmp_path):
    spark.conf.set(TABLES_FOLDER, str(tmp_path))
    try:
        runs = [rows(changes.recovery_assignment(spark, sf001), "finding_id") for _ in range(2)]
    finally:
        spark.conf.unset(TABLES_FOLDER)
    assert len(runs[0]) == len(runs[1]) == 20 and not set(runs[0]) & set(runs[1])
