"""Analytical reports over the stored tables.

Each report is a declarative plan: filters and projections reach the
Parquet scan, findings are pre-aggregated per transaction before they meet
the ledger, and a top-k plans as a bounded TakeOrderedAndProject rather
than a full sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.money import dec, money_text, ratio_percent
from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.functions.text import like_any
from leakwatch.functions.timeutil import (as_datetime, hours_between, seconds_between,
                                          utc_date, utc_hour, utc_ts)
from leakwatch.schemas import SEVERITIES, STATUSES
from leakwatch.sources.tables import Store, scan_table

# Default times of the sample data: the end of the webhook period, and the
# end of the ledger period for reports about "today" and "recent" rows.
PERIOD_END = "2024-04-01 00:00:00"
LEDGER_END = "2024-03-25 00:00:00"
LEDGER_LAST_SECOND = "2024-03-24 23:59:59"

TOTAL = T.DecimalType(20, 2)


def _order_by_list(col: Column, values: list[str]) -> Column:
    """Position of ``col`` in ``values``; others (and NULL) after them."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), col)
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))


def _date_minus(as_of: str, days: int):
    return (as_datetime(as_of) - timedelta(days=days)).date()


def active_high_value_findings(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Open critical and high findings with the transaction's seller and category."""
    s = store or Store(spark, root)
    open_urgent = s.leakage_findings.where(
        F.col("status").isin("detected", "investigating")
        & F.col("severity").isin("critical", "high"))
    ledger = s.txn_ledger.select(F.col("id").alias("_tid"), "seller_id", "category")
    return (open_urgent.join(ledger, F.col("transaction_id") == F.col("_tid"))
            .select("id", "transaction_id", "seller_id", "category", "leakage_type",
                    "severity", "leakage_amount", "status", "assigned_to", "created_at")
            .orderBy(F.col("leakage_amount").desc_nulls_first()))


def recent_daily_stats(spark: SparkSession, root: str, as_of: str = PERIOD_END,
                       store: Store | None = None) -> DataFrame:
    """The last thirty days of stored daily summaries, newest first."""
    s = store or Store(spark, root)
    return (s.daily_leakage_summary
            .where(F.col("report_date") >= F.lit(_date_minus(as_of, 30)))
            .select("report_date", "total_transactions", "transactions_with_leakage",
                    "leakage_percentage", "total_leakage_amount", "total_findings")
            .orderBy(F.col("report_date").desc()))


STORED_TABLES = ["pricing_rules", "discount_rules", "txn_ledger", "leakage_findings",
                 "daily_leakage_summary"]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the five stored tables."""
    s = Store(spark, root)
    parts = [s.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in STORED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def findings_per_transaction(findings: DataFrame) -> DataFrame:
    """``finding_count`` per transaction_id, aggregated before any join."""
    return findings.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("finding_count"))


def leaking_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions with their finding count, largest leakage first."""
    s = Store(spark, root)
    counts = findings_per_transaction(s.leakage_findings)
    flagged = s.txn_ledger.where(F.col("has_leakage") == F.lit(True))
    return (flagged.join(counts, flagged["id"] == counts["transaction_id"], "left")
            .select("id", "category", "gross_amount", "commission_amount", "commission_rate",
                    "leakage_amount",
                    F.coalesce(F.col("finding_count"), F.lit(0)).cast("bigint")
                    .alias("finding_count"))
            .orderBy(F.col("leakage_amount").desc_nulls_first()))


def findings_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Count and amount statistics per severity, critical first."""
    s = Store(spark, root)
    return (s.leakage_findings.groupBy("severity")
            .agg(F.count(F.lit(1)).alias("finding_count"),
                 F.sum("leakage_amount").cast(TOTAL).alias("total_leakage"),
                 F.avg("leakage_amount").cast("double").alias("avg_leakage"),
                 F.min("leakage_amount").alias("min_leakage"),
                 F.max("leakage_amount").alias("max_leakage"))
            .orderBy(_order_by_list(F.col("severity"), SEVERITIES), F.col("severity")))


def findings_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and amounts per stored leakage type, largest total first."""
    s = Store(spark, root)
    return (s.leakage_findings.groupBy("leakage_type")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.sum("leakage_amount").cast(TOTAL).alias("total_amount"),
                 F.avg("leakage_amount").cast("double").alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last()))


def leakage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of leaking transactions and leaked amount per category."""
    s = Store(spark, root)
    agg = (s.txn_ledger.groupBy("category")
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.count_if(F.col("has_leakage") == F.lit(True)).alias("transactions_with_leakage"),
                F.sum("leakage_amount").cast(TOTAL).alias("total_leakage_amount")))
    return (agg.select("category", "total_transactions", "transactions_with_leakage",
                       ratio_percent(F.col("transactions_with_leakage"),
                                     F.col("total_transactions"), 2, 5)
                       .alias("leakage_percentage"),
                       "total_leakage_amount")
            .orderBy(F.col("leakage_percentage").desc_nulls_last()))


def recent_transactions(spark: SparkSession, root: str, as_of: str = LEDGER_END) -> DataFrame:
    """The twenty newest transactions of the last 24 hours before ``as_of``."""
    s = Store(spark, root)
    since = as_datetime(as_of) - timedelta(hours=24)
    return (s.txn_ledger.where(F.col("created_at") >= utc_ts(since))
            .select("id", "seller_id", "category", "gross_amount", "commission_amount",
                    "has_leakage", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").asc())
            .limit(20))


def commission_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    """Transactions short of their exact rule's commission, inactive rules included."""
    s = Store(spark, root)
    rules = bounded_broadcast(s.pricing_rules.select(
        F.col("category").alias("_c"), F.col("product_type").alias("_p"), "base_take_rate"))
    t = s.txn_ledger
    expected = t["gross_amount"] * F.col("base_take_rate") * dec("0.01")
    joined = t.join(rules, (t["category"] == F.col("_c")) & (t["product_type"] == F.col("_p")))
    return (joined
            .withColumn("_expected", expected)
            .where(F.col("commission_amount") < F.col("_expected") - dec("0.01"))
            .select("id", "seller_id", "category", "gross_amount", "commission_amount",
                    F.col("base_take_rate").alias("expected_rate"),
                    F.col("_expected").cast(T.DecimalType(17, 4)).alias("expected_commission"),
                    (F.col("_expected") - F.col("commission_amount")).cast(T.DecimalType(18, 4))
                    .alias("shortfall"))
            .orderBy(F.col("shortfall").desc()))


def discount_usage(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """Usage and state of every discount code at ``as_of``, most used first."""
    s = Store(spark, root)
    d = s.discount_rules
    usage = F.round(F.try_divide(F.col("current_uses").cast(T.DecimalType(20, 0)) * dec(100),
                                 F.when(F.col("max_uses") != 0,
                                        F.col("max_uses").cast(T.DecimalType(20, 0)))), 1)
    status = (F.when(F.col("valid_until") < utc_ts(as_of), F.lit("Expired"))
              .when(F.col("max_uses").isNotNull() & (F.col("current_uses") >= F.col("max_uses")),
                    F.lit("Maxed Out"))
              .otherwise(F.lit("Active")))
    return (d.select("id", "code", "discount_type", "discount_value", "current_uses", "max_uses",
                     usage.cast(T.DecimalType(12, 1)).alias("usage_percentage"),
                     "valid_until", status.alias("status"))
            .orderBy(F.col("current_uses").desc_nulls_first()))


DISCOUNT_FINDING_TYPES = ["expired_code", "exceeded_uses", "below_minimum",
                          "incorrect_discount_amount"]


def invalid_discount_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Coded transactions paired with their discount findings (unknown codes excluded)."""
    s = Store(spark, root)
    coded = s.txn_ledger.where(F.col("discount_code").isNotNull()) \
        .select("id", "discount_code", "gross_amount", "created_at")
    found = s.leakage_findings.where(F.col("leakage_type").isin(*DISCOUNT_FINDING_TYPES)) \
        .select(F.col("id").alias("finding_id"), "transaction_id", "leakage_type", "description")
    return (coded.join(found, coded["id"] == found["transaction_id"])
            .orderBy(F.col("created_at").desc_nulls_first())
            .select("id", "finding_id", "discount_code", "gross_amount", "leakage_type",
                    "description"))


def findings_by_status(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """Count, amount and mean age in hours per recovery status, lifecycle order."""
    s = Store(spark, root)
    age = hours_between(utc_ts(as_of), F.col("created_at"))
    return (s.leakage_findings.groupBy("status")
            .agg(F.count(F.lit(1)).alias("finding_count"),
                 F.sum("leakage_amount").cast(TOTAL).alias("total_amount"),
                 F.round(F.avg(age), 1).alias("avg_age_hours"))
            .orderBy(_order_by_list(F.col("status"), STATUSES), F.col("status")))


def assignee_workload(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """Per assignee: findings held, their value and mean hours since assignment."""
    s = Store(spark, root)
    age = hours_between(utc_ts(as_of), F.col("assigned_at"))
    return (s.leakage_findings.where(F.col("assigned_to").isNotNull())
            .groupBy("assigned_to")
            .agg(F.count(F.lit(1)).alias("assigned_findings"),
                 F.sum("leakage_amount").cast(TOTAL).alias("total_leakage_value"),
                 F.avg(age).alias("avg_assignment_age_hours"))
            .orderBy(F.col("total_leakage_value").desc_nulls_first()))


def unassigned_urgent_findings(spark: SparkSession, root: str,
                               as_of: str = PERIOD_END) -> DataFrame:
    """Detected critical and high findings with the hours they have waited."""
    s = Store(spark, root)
    return (s.leakage_findings
            .where((F.col("status") == "detected") & F.col("severity").isin("critical", "high"))
            .select("id", "transaction_id", "leakage_type", "severity", "leakage_amount",
                    "description", "created_at",
                    hours_between(utc_ts(as_of), F.col("created_at")).alias("hours_unassigned"))
            .orderBy(F.col("leakage_amount").desc_nulls_first()))


def weekly_summaries(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """The last week of stored daily summaries with display text, newest first."""
    s = Store(spark, root)
    pct = F.concat(money_text(F.col("leakage_percentage")), F.lit("%"))
    dollars = F.concat(F.lit("$"), money_text(F.col("total_leakage_amount")))
    return (s.daily_leakage_summary
            .where(F.col("report_date") >= F.lit(_date_minus(as_of, 7)))
            .select("report_date", "total_transactions", "transactions_with_leakage",
                    pct.alias("leakage_pct"), dollars.alias("total_leakage"),
                    "total_findings", "critical_findings", "high_findings",
                    "top_leakage_category")
            .orderBy(F.col("report_date").desc()))


def leakage_trend(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """Thirty days of stored daily figures, oldest first."""
    s = Store(spark, root)
    return (s.daily_leakage_summary
            .where(F.col("report_date") >= F.lit(_date_minus(as_of, 30)))
            .select("report_date", "total_transactions", "transactions_with_leakage",
                    "leakage_percentage", "total_leakage_amount")
            .orderBy(F.col("report_date").asc()))


def hourly_processing(spark: SparkSession, root: str,
                      as_of: str = LEDGER_LAST_SECOND) -> DataFrame:
    """Today's processed transactions per UTC hour, newest hour first."""
    s = Store(spark, root)
    start = as_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    latency = seconds_between(F.col("processed_at"), F.col("created_at"))
    return (s.txn_ledger
            .where((F.col("created_at") >= utc_ts(start)) & F.col("processed_at").isNotNull())
            .groupBy(utc_hour(F.col("created_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("transactions_processed"),
                 F.count_if(F.col("has_leakage") == F.lit(True)).alias("with_leakage"),
                 F.round(F.avg(latency), 2).alias("avg_processing_seconds"))
            .orderBy(F.col("hour").desc()))


def top_sellers_by_leakage(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most recorded leakage, with their leaking share.

    Aggregation is partial per task before the shuffle, so a seller holding
    a large share of the ledger costs no more than any other.
    """
    s = Store(spark, root)
    agg = (s.txn_ledger.groupBy("seller_id")
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.count_if(F.col("has_leakage") == F.lit(True)).alias("transactions_with_leakage"),
                F.sum("leakage_amount").cast(TOTAL).alias("total_leakage")))
    return (agg.where(F.col("transactions_with_leakage") > 0)
            .select("seller_id", "total_transactions", "transactions_with_leakage",
                    ratio_percent(F.col("transactions_with_leakage"),
                                  F.col("total_transactions"), 1, 5).alias("leakage_rate"),
                    "total_leakage")
            .orderBy(F.col("total_leakage").desc_nulls_first(), F.col("seller_id").asc())
            .limit(k))


def orphaned_findings(spark: SparkSession, root: str) -> DataFrame:
    """Stored findings whose transaction is not in the ledger."""
    s = Store(spark, root)
    ids = s.txn_ledger.select(F.col("id").alias("_tid"))
    return (s.leakage_findings.join(ids, F.col("transaction_id") == F.col("_tid"), "left_anti")
            .select("id", "transaction_id", "leakage_type", "created_at"))


def flagged_without_findings(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions with no stored finding at all."""
    s = Store(spark, root)
    found = s.leakage_findings.select("transaction_id")
    flagged = s.txn_ledger.where(F.col("has_leakage") == F.lit(True))
    return (flagged.join(found, flagged["id"] == found["transaction_id"], "left_anti")
            .select("id", "category", "gross_amount", "leakage_amount",
                    F.lit(0).cast("bigint").alias("finding_count")))


def inactive_rules_in_use(spark: SparkSession, root: str, as_of: str = LEDGER_END) -> DataFrame:
    """Inactive pricing rules still matched exactly by last week's transactions."""
    s = Store(spark, root)
    since = as_datetime(as_of) - timedelta(days=7)
    inactive = bounded_broadcast(
        s.pricing_rules.where(F.col("is_active") == F.lit(False))
        .select("category", "product_type", "is_active"))
    recent = (s.txn_ledger.where(F.col("created_at") >= utc_ts(since))
              .select(F.col("category").alias("_c"), F.col("product_type").alias("_p")))
    return (recent.join(inactive, (F.col("_c") == F.col("category"))
                        & (F.col("_p") == F.col("product_type")))
            .groupBy("category", "product_type", "is_active")
            .agg(F.count(F.lit(1)).alias("recent_transactions")))


def financial_impact(spark: SparkSession, root: str) -> DataFrame:
    """One row: revenue, commission, recorded leakage, findings and recoveries.

    Findings are aggregated on their own, after a semi join to the ledger,
    so a transaction with several findings still counts once.
    """
    s = Store(spark, root)
    t = s.txn_ledger
    ledger = t.agg(
        F.count(F.lit(1)).alias("total_transactions_analyzed"),
        F.count_if(F.col("has_leakage") == F.lit(True)).alias("transactions_with_issues"),
        F.sum("gross_amount").cast(TOTAL).alias("total_gross_revenue"),
        F.sum("commission_amount").cast(TOTAL).alias("total_commission_collected"),
        F.sum("leakage_amount").cast(TOTAL).alias("total_leakage_identified"))
    ids = t.select(F.col("id").alias("_tid"))
    matched = s.leakage_findings.join(ids, F.col("transaction_id") == F.col("_tid"), "left_semi")
    recovered = F.col("status") == "recovered"
    found = matched.agg(
        F.count(F.lit(1)).alias("total_findings_created"),
        F.count_if(recovered).alias("findings_recovered"),
        F.coalesce(F.sum(F.when(recovered, F.col("leakage_amount"))), dec("0.00"))
        .cast(TOTAL).alias("amount_recovered"))
    pct = F.round(F.try_divide(F.col("total_leakage_identified") * dec(100),
                               F.when(F.col("total_gross_revenue") != 0,
                                      F.col("total_gross_revenue"))), 2)
    return (ledger.crossJoin(found)
            .select("total_transactions_analyzed", "transactions_with_issues",
                    "total_gross_revenue", "total_commission_collected",
                    "total_leakage_identified",
                    pct.cast(T.DecimalType(7, 2)).alias("leakage_as_percent_of_revenue"),
                    "total_findings_created", "findings_recovered", "amount_recovered"))


def transactions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Ledger transactions per UTC calendar day, newest first."""
    s = Store(spark, root)
    return (s.txn_ledger.groupBy(utc_date(F.col("created_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("transaction_count"))
            .orderBy(F.col("date").desc_nulls_last()))


def findings_by_type_and_severity(spark: SparkSession, root: str,
                                  id_prefixes: list[str] | None = None) -> DataFrame:
    """Count and amount per (leakage_type, severity); optionally only for
    findings whose transaction id starts with one of ``id_prefixes``."""
    s = Store(spark, root)
    f = s.leakage_findings
    if id_prefixes:
        f = f.where(like_any(F.col("transaction_id"), [p + "%" for p in id_prefixes]))
    return (f.groupBy("leakage_type", "severity")
            .agg(F.count(F.lit(1)).alias("finding_count"),
                 F.sum("leakage_amount").cast(TOTAL).alias("total_amount")))


def latest_findings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently created findings (undated ones first)."""
    s = Store(spark, root)
    return (s.leakage_findings
            .select("id", "transaction_id", "leakage_type", "created_at")
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())
            .limit(k))


def ledger_overview(spark: SparkSession, root: str, as_of: str = LEDGER_END,
                    id_prefix: str = "") -> DataFrame:
    """One row of rule, transaction and finding counts for a state check."""
    s = Store(spark, root)
    since = as_datetime(as_of) - timedelta(days=1)
    t = s.txn_ledger.where(F.col("id").startswith(id_prefix)) if id_prefix else s.txn_ledger
    f = (s.leakage_findings.where(F.col("transaction_id").startswith(id_prefix))
         if id_prefix else s.leakage_findings)
    active = F.col("is_active") == F.lit(True)
    rules = s.pricing_rules.agg(F.count_if(active).alias("active_pricing_rules"))
    codes = s.discount_rules.agg(F.count_if(active).alias("active_discount_codes"))
    txns = t.agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("created_at") >= utc_ts(since)).alias("last_day_transactions"))
    finds = f.agg(F.count(F.lit(1)).alias("findings"),
                  F.count_if(F.col("status") == "detected").alias("detected_findings"))
    return (rules.crossJoin(codes).crossJoin(txns).crossJoin(finds)
            .select("active_pricing_rules", "active_discount_codes", "transactions",
                    "findings", "last_day_transactions", "detected_findings"))


def active_pricing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Pricing rules currently in force."""
    s = Store(spark, root)
    return (s.pricing_rules.where(F.col("is_active") == F.lit(True))
            .select("id", "category", "product_type", "base_take_rate", "minimum_price"))


def active_discount_codes(spark: SparkSession, root: str) -> DataFrame:
    """Discount codes switched on, with use counters and end dates."""
    s = Store(spark, root)
    return (s.discount_rules.where(F.col("is_active") == F.lit(True))
            .select("id", "code", "discount_type", "discount_value", "current_uses",
                    "max_uses", "valid_until"))


def transaction_audit(spark: SparkSession, root: str, pattern: str = "txn_00%") -> DataFrame:
    """Transactions whose id matches a LIKE pattern, each with its stored findings."""
    s = Store(spark, root)
    t = s.txn_ledger.where(F.col("id").like(pattern)) \
        .select("id", "category", "gross_amount", "commission_amount", "has_leakage",
                "leakage_amount")
    f = s.leakage_findings.where(F.col("transaction_id").like(pattern)).select(
        F.col("id").alias("finding_id"), "transaction_id", "leakage_type", "severity",
        F.col("leakage_amount").alias("finding_amount"), "status")
    return (t.join(f, t["id"] == f["transaction_id"], "left")
            .select("id", "category", "gross_amount", "commission_amount", "has_leakage",
                    "leakage_amount", "finding_id", "leakage_type", "severity",
                    "finding_amount", "status"))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """A typed REST-style read: open critical findings, largest first, first 50."""
    return scan_table(spark, root, "leakage_findings",
                      where=(F.col("status") == "detected") & (F.col("severity") == "critical"),
                      order_by=[F.col("leakage_amount").desc_nulls_last(), F.col("id")],
                      limit=50,
                      columns=["id", "transaction_id", "leakage_type", "severity",
                               "leakage_amount", "status", "created_at"])


# DuckDB reference SQL ---------------------------------------------------------

ACTIVE_HIGH_VALUE_FINDINGS_SQL = """
SELECT f.id, f.transaction_id, t.seller_id, t.category, f.leakage_type, f.severity,
       f.leakage_amount, f.status, f.assigned_to, f.created_at
FROM leakage_findings f JOIN txn_ledger t ON t.id = f.transaction_id
WHERE f.status IN ('detected', 'investigating') AND f.severity IN ('critical', 'high')
ORDER BY f.leakage_amount DESC"""

RECENT_DAILY_STATS_SQL = """
SELECT report_date, total_transactions, transactions_with_leakage, leakage_percentage,
       total_leakage_amount, total_findings
FROM daily_leakage_summary WHERE report_date >= DATE '2024-03-02'
ORDER BY report_date DESC"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'pricing_rules' AS table_name, count(*) AS row_count FROM pricing_rules
UNION ALL SELECT 'discount_rules', count(*) FROM discount_rules
UNION ALL SELECT 'txn_ledger', count(*) FROM txn_ledger
UNION ALL SELECT 'leakage_findings', count(*) FROM leakage_findings
UNION ALL SELECT 'daily_leakage_summary', count(*) FROM daily_leakage_summary"""

LEAKING_TRANSACTIONS_SQL = """
SELECT t.id, t.category, t.gross_amount, t.commission_amount, t.commission_rate,
       t.leakage_amount, count(f.id) AS finding_count
FROM txn_ledger t LEFT JOIN leakage_findings f ON f.transaction_id = t.id
WHERE t.has_leakage = TRUE
GROUP BY t.id, t.category, t.gross_amount, t.commission_amount, t.commission_rate,
         t.leakage_amount
ORDER BY t.leakage_amount DESC NULLS FIRST"""

FINDINGS_BY_SEVERITY_SQL = """
SELECT severity, count(*) AS finding_count,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage,
       avg(leakage_amount)::DOUBLE AS avg_leakage,
       min(leakage_amount) AS min_leakage, max(leakage_amount) AS max_leakage
FROM leakage_findings GROUP BY severity"""

FINDINGS_BY_TYPE_SQL = """
SELECT leakage_type, count(*) AS occurrences,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_amount,
       avg(leakage_amount)::DOUBLE AS avg_amount
FROM leakage_findings GROUP BY leakage_type"""

LEAKAGE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS total_transactions,
       count(*) FILTER (WHERE has_leakage = TRUE) AS transactions_with_leakage,
       CAST(round(100.0 * CAST(count(*) FILTER (WHERE has_leakage = TRUE) AS DECIMAL(38,0))
                  / count(*), 2) AS DECIMAL(5,2)) AS leakage_percentage,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage_amount
FROM txn_ledger GROUP BY category"""

RECENT_TRANSACTIONS_SQL = """
SELECT id, seller_id, category, gross_amount, commission_amount, has_leakage, created_at
FROM txn_ledger
WHERE created_at >= TIMESTAMPTZ '2024-03-24 00:00:00+00'
ORDER BY created_at DESC, id ASC LIMIT 20"""

COMMISSION_SHORTFALLS_SQL = """
SELECT t.id, t.seller_id, t.category, t.gross_amount, t.commission_amount,
       r.base_take_rate AS expected_rate,
       CAST(t.gross_amount * r.base_take_rate * 0.01 AS DECIMAL(17,4)) AS expected_commission,
       CAST(t.gross_amount * r.base_take_rate * 0.01 - t.commission_amount AS DECIMAL(18,4))
         AS shortfall
FROM txn_ledger t JOIN pricing_rules r
  ON r.category = t.category AND r.product_type = t.product_type
WHERE t.commission_amount < t.gross_amount * r.base_take_rate * 0.01 - 0.01
ORDER BY shortfall DESC"""

DISCOUNT_USAGE_SQL = """
SELECT id, code, discount_type, discount_value, current_uses, max_uses,
       CAST(CASE WHEN max_uses IS NULL OR max_uses = 0 THEN NULL
                 ELSE round(CAST(current_uses AS DECIMAL(20,0)) * 100 / max_uses, 1) END
            AS DECIMAL(12,1)) AS usage_percentage,
       valid_until,
       CASE WHEN valid_until < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'Expired'
            WHEN max_uses IS NOT NULL AND current_uses >= max_uses THEN 'Maxed Out'
            ELSE 'Active' END AS status
FROM discount_rules ORDER BY current_uses DESC"""

INVALID_DISCOUNT_TRANSACTIONS_SQL = """
SELECT t.id, f.id AS finding_id, t.discount_code, t.gross_amount, f.leakage_type,
       f.description
FROM txn_ledger t JOIN leakage_findings f ON f.transaction_id = t.id
WHERE t.discount_code IS NOT NULL
  AND f.leakage_type IN ('expired_code', 'exceeded_uses', 'below_minimum',
                         'incorrect_discount_amount')
ORDER BY t.created_at DESC"""

FINDINGS_BY_STATUS_SQL = """
SELECT status, count(*) AS finding_count,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_amount,
       round(avg((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(created_at)) / 3600.0), 1)
         AS avg_age_hours
FROM leakage_findings GROUP BY status"""

ASSIGNEE_WORKLOAD_SQL = """
SELECT assigned_to, count(*) AS assigned_findings,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage_value,
       avg((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(assigned_at)) / 3600.0)
         AS avg_assignment_age_hours
FROM leakage_findings WHERE assigned_to IS NOT NULL GROUP BY assigned_to"""

UNASSIGNED_URGENT_FINDINGS_SQL = """
SELECT id, transaction_id, leakage_type, severity, leakage_amount, description, created_at,
       (epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(created_at)) / 3600.0
         AS hours_unassigned
FROM leakage_findings
WHERE status = 'detected' AND severity IN ('critical', 'high')
ORDER BY leakage_amount DESC"""

WEEKLY_SUMMARIES_SQL = """
SELECT report_date, total_transactions, transactions_with_leakage,
       CAST(CAST(leakage_percentage AS DECIMAL(38,2)) AS VARCHAR) || '%' AS leakage_pct,
       '$' || CAST(CAST(total_leakage_amount AS DECIMAL(38,2)) AS VARCHAR) AS total_leakage,
       total_findings, critical_findings, high_findings, top_leakage_category
FROM daily_leakage_summary WHERE report_date >= DATE '2024-03-25'
ORDER BY report_date DESC"""

LEAKAGE_TREND_SQL = """
SELECT report_date, total_transactions, transactions_with_leakage, leakage_percentage,
       total_leakage_amount
FROM daily_leakage_summary WHERE report_date >= DATE '2024-03-02'
ORDER BY report_date ASC"""

HOURLY_PROCESSING_SQL = """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour,
       count(*) AS transactions_processed,
       count(*) FILTER (WHERE has_leakage = TRUE) AS with_leakage,
       round(avg(epoch(processed_at) - epoch(created_at)), 2) AS avg_processing_seconds
FROM txn_ledger
WHERE created_at >= TIMESTAMPTZ '2024-03-24 00:00:00+00' AND processed_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC"""

TOP_SELLERS_BY_LEAKAGE_SQL = """
SELECT seller_id, count(*) AS total_transactions,
       count(*) FILTER (WHERE has_leakage = TRUE) AS transactions_with_leakage,
       CAST(round(CAST(count(*) FILTER (WHERE has_leakage = TRUE) AS DECIMAL(38,0)) * 100
                  / count(*), 1) AS DECIMAL(5,1)) AS leakage_rate,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage
FROM txn_ledger GROUP BY seller_id
HAVING count(*) FILTER (WHERE has_leakage = TRUE) > 0
ORDER BY total_leakage DESC NULLS FIRST, seller_id ASC LIMIT 10"""

ORPHANED_FINDINGS_SQL = """
SELECT f.id, f.transaction_id, f.leakage_type, f.created_at
FROM leakage_findings f
WHERE NOT EXISTS (SELECT 1 FROM txn_ledger t WHERE t.id = f.transaction_id)"""

FLAGGED_WITHOUT_FINDINGS_SQL = """
SELECT t.id, t.category, t.gross_amount, t.leakage_amount, CAST(0 AS BIGINT) AS finding_count
FROM txn_ledger t
WHERE t.has_leakage = TRUE
  AND NOT EXISTS (SELECT 1 FROM leakage_findings f WHERE f.transaction_id = t.id)"""

INACTIVE_RULES_IN_USE_SQL = """
SELECT r.category, r.product_type, r.is_active, count(*) AS recent_transactions
FROM pricing_rules r JOIN txn_ledger t
  ON t.category = r.category AND t.product_type = r.product_type
WHERE r.is_active = FALSE AND t.created_at >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
GROUP BY r.category, r.product_type, r.is_active"""

FINANCIAL_IMPACT_SQL = """
WITH ledger AS (
  SELECT count(*) AS total_transactions_analyzed,
         count(*) FILTER (WHERE has_leakage = TRUE) AS transactions_with_issues,
         CAST(sum(gross_amount) AS DECIMAL(20,2)) AS total_gross_revenue,
         CAST(sum(commission_amount) AS DECIMAL(20,2)) AS total_commission_collected,
         CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage_identified
  FROM txn_ledger),
found AS (
  SELECT count(*) AS total_findings_created,
         count(*) FILTER (WHERE status = 'recovered') AS findings_recovered,
         CAST(coalesce(sum(leakage_amount) FILTER (WHERE status = 'recovered'), 0)
              AS DECIMAL(20,2)) AS amount_recovered
  FROM leakage_findings f WHERE f.transaction_id IN (SELECT id FROM txn_ledger))
SELECT total_transactions_analyzed, transactions_with_issues, total_gross_revenue,
       total_commission_collected, total_leakage_identified,
       CAST(CASE WHEN total_gross_revenue = 0 THEN NULL
                 ELSE round(total_leakage_identified * 100 / total_gross_revenue, 2) END
            AS DECIMAL(7,2)) AS leakage_as_percent_of_revenue,
       total_findings_created, findings_recovered, amount_recovered
FROM ledger, found"""

TRANSACTIONS_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS transaction_count
FROM txn_ledger GROUP BY 1 ORDER BY 1 DESC"""

FINDINGS_BY_TYPE_AND_SEVERITY_SQL = """
SELECT leakage_type, severity, count(*) AS finding_count,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_amount
FROM leakage_findings GROUP BY 1, 2"""

LATEST_FINDINGS_SQL = """
SELECT id, transaction_id, leakage_type, created_at FROM leakage_findings
ORDER BY created_at DESC NULLS FIRST, id ASC LIMIT 10"""

LEDGER_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM pricing_rules WHERE is_active = TRUE) AS active_pricing_rules,
       (SELECT count(*) FROM discount_rules WHERE is_active = TRUE) AS active_discount_codes,
       (SELECT count(*) FROM txn_ledger) AS transactions,
       (SELECT count(*) FROM leakage_findings) AS findings,
       (SELECT count(*) FROM txn_ledger
         WHERE created_at >= TIMESTAMPTZ '2024-03-24 00:00:00+00') AS last_day_transactions,
       (SELECT count(*) FROM leakage_findings WHERE status = 'detected') AS detected_findings"""

ACTIVE_PRICING_RULES_SQL = """
SELECT id, category, product_type, base_take_rate, minimum_price
FROM pricing_rules WHERE is_active = TRUE"""

ACTIVE_DISCOUNT_CODES_SQL = """
SELECT id, code, discount_type, discount_value, current_uses, max_uses, valid_until
FROM discount_rules WHERE is_active = TRUE"""

TRANSACTION_AUDIT_SQL = """
SELECT t.id, t.category, t.gross_amount, t.commission_amount, t.has_leakage, t.leakage_amount,
       f.id AS finding_id, f.leakage_type, f.severity, f.leakage_amount AS finding_amount,
       f.status
FROM txn_ledger t LEFT JOIN leakage_findings f ON f.transaction_id = t.id
WHERE t.id LIKE 'txn_00%'"""

TABLE_SCAN_SQL = """
SELECT id, transaction_id, leakage_type, severity, leakage_amount, status, created_at
FROM leakage_findings WHERE status = 'detected' AND severity = 'critical'
ORDER BY leakage_amount DESC NULLS LAST, id LIMIT 50"""
