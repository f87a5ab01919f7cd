"""SQL over the stored tables and the two standing views, by name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leakwatch.plans import reports
from leakwatch.sources.versions import ChangingStore

# What a statement calls each stored table.
TABLE_NAMES = {"pricing_rules": "pricing_rules", "discount_rules": "discount_rules", "transactions": "txn_ledger",
               "leakage_findings": "leakage_findings", "daily_leakage_summary": "daily_leakage_summary"}
VIEWS = {"active_high_value_findings": reports.active_high_value_findings,
         "recent_daily_stats": reports.recent_daily_stats}

# Each recent day beside the large open findings created on it.
OPEN_FINDINGS_PER_DAY = """
SELECT s.report_date, s.total_leakage_amount, count(f.id) AS open_findings,
       cast(coalesce(sum(f.leakage_amount), 0) AS decimal(20, 2)) AS open_amount
FROM recent_daily_stats s
LEFT JOIN active_high_value_findings f
  ON to_date(to_utc_timestamp(f.created_at, current_timezone())) = s.report_date AND f.leakage_amount >= :amount
GROUP BY s.report_date, s.total_leakage_amount"""


def sql_access(spark: SparkSession, root: str, statement: str = OPEN_FINDINGS_PER_DAY,
               values: dict[str, Any] | None = None, folder: str | None = None) -> DataFrame:
    """The result of one SQL statement over the tables of ``root`` and both views.

    The statement names a value as ``:name``, and ``values`` holds it. Spark
    binds it as a literal, so no text in it becomes part of the statement.
    Tables changed by jobs under ``folder`` are read as they are now. The
    names exist while the statement is resolved; temporary views that had
    them before are put back.
    """
    values = {"amount": 10} if values is None and statement == OPEN_FINDINGS_PER_DAY else values
    store = ChangingStore(spark, root, folder)
    named = {name: store.table(table) for name, table in TABLE_NAMES.items()} \
        | {name: view(spark, root, store=store) for name, view in VIEWS.items()}
    taken = {table.name for table in spark.catalog.listTables() if table.isTemporary} & set(named)
    before = {name: spark.table(name) for name in taken}
    try:
        for name, rows in named.items():
            rows.createOrReplaceTempView(name)
        return spark.sql(statement, args=values or {})
    finally:
        for name in named:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


# DuckDB reference SQL ---------------------------------------------------------

OPEN_FINDINGS_PER_DAY_SQL = """
SELECT s.report_date, s.total_leakage_amount, count(f.id) AS open_findings,
       CAST(coalesce(sum(f.leakage_amount), 0) AS DECIMAL(20,2)) AS open_amount
FROM daily_leakage_summary s
LEFT JOIN (SELECT f.* FROM leakage_findings f JOIN txn_ledger t ON t.id = f.transaction_id
           WHERE f.status IN ('detected', 'investigating') AND f.severity IN ('critical', 'high')
             AND f.leakage_amount >= 10) f ON CAST(f.created_at AT TIME ZONE 'UTC' AS DATE) = s.report_date
WHERE s.report_date >= DATE '2024-03-02'
GROUP BY ALL"""
