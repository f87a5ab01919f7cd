"""What is owed, what would change and what was refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.money import cents
from leakwatch.functions.timeutil import utc_ts
from leakwatch.operators import claims
from leakwatch.operators import commission as com
from leakwatch.operators import intake as itk
from leakwatch.operators import maintenance as mnt
from leakwatch.operators import odds
from leakwatch.operators import recovery as rec
from leakwatch.plans.validation import COMMISSION_VALIDATION_SQL
from leakwatch.sources.tables import Store

TOTAL = T.DecimalType(20, 2)
PERIOD_END = "2024-04-01 00:00:00"


def seller_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's leaks still to be recovered, line by line with a running balance."""
    s = Store(spark, root)
    return claims.seller_statements(s.leakage_findings, s.txn_ledger)


def recovery_odds(spark: SparkSession, root: str, since: str = "2024-03-01 00:00:00") -> DataFrame:
    """How likely each finding since then is to be recovered, and the money to expect from it."""
    return odds.recovery_odds(Store(spark, root).leakage_findings, utc_ts(since))


def commission_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Transactions charged far less commission than their peers, whether or not a rule exists."""
    s = Store(spark, root)
    return claims.commission_anomalies(com.score_transactions(s.txn_ledger, s.pricing_rules))


def rule_change_impact(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """Expected commission and detected leakage per product group, before and after the submitted changes."""
    s = Store(spark, root)
    changed, _ = mnt.upsert_pricing_rules(s.pricing_rules, s.pricing_rule_updates, utc_ts(as_of))
    group = ["category", "product_type"]

    def checked(rules: DataFrame, when: str) -> DataFrame:
        found = F.col("leakage_type").isNotNull()
        due = F.sum(F.col("gross_amount") * F.col("rule.base_take_rate"))
        return com.score_transactions(s.txn_ledger, rules).groupBy(*group).agg(
            F.count("*").alias("transactions"),
            F.round(F.coalesce(due, F.lit(0)) / F.lit(100), 2).cast(TOTAL).alias(f"expected_{when}"),
            F.count_if(found).alias(f"findings_{when}"),
            F.coalesce(F.sum(F.when(found, cents(F.col("leak")))), F.lit(0)).cast(TOTAL).alias(f"leakage_{when}"))

    return checked(s.pricing_rules, "before").join(checked(changed, "after").drop("transactions"), group).select(
        *group, "transactions", *(f"{name}_{when}" for name in ("expected", "findings", "leakage")
                                  for when in ("before", "after")))


def sale_time_findings(spark: SparkSession, root: str) -> DataFrame:
    """Commission findings of old and newly delivered sales under the pricing rules of their own time.

    A submitted change counts from its submission on, so it alters no result of
    an earlier sale. Sales without a time are checked by the stored rules.
    """
    s = Store(spark, root)
    new = itk.ledger_rows(itk.accepted_transactions(itk.intake(s.txn_payloads, s.txn_ledger)))
    rules, priced = mnt.rules_over_time(s.pricing_rules, s.pricing_rule_updates, s.txn_ledger.unionByName(new))
    return com.score_transactions(priced, rules).where(F.col("leakage_type").isNotNull()).select(
        F.col("id").alias("transaction_id"), "leakage_type", "severity", cents(F.col("leak")).alias("leakage_amount"),
        F.col("rule.base_take_rate").cast(T.DecimalType(5, 2)).alias("base_take_rate"))


def refused_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every refused change of a finding's status, a pricing rule or a discount code, with the reason."""
    s = Store(spark, root)
    _, moves = rec.advance_status(s.leakage_findings, s.finding_updates)
    prices = s.pricing_rule_updates.dropDuplicates().withColumn("reason", mnt.pricing_update_rejects())
    codes = s.discount_rule_updates.dropDuplicates().withColumn("reason", mnt.discount_update_rejects())
    of_code = F.when(F.col("reason") == "unknown_discount_type", F.lit("unknown_type")) \
        .otherwise(F.lit("value_out_of_range"))
    refused = F.col("reason").isNotNull()
    return moves.select(F.lit("finding").alias("feed"), F.col("update_id").cast("string").alias("item"),
                        F.col("changed_at").alias("submitted_at"), "reason") \
        .unionByName(prices.where(refused).select(
            F.lit("pricing_rule").alias("feed"), F.concat_ws("|", "category", "product_type").alias("item"),
            "submitted_at", "reason")) \
        .unionByName(codes.where(refused).select(
            F.lit("discount_rule").alias("feed"), F.col("code").alias("item"), "submitted_at",
            of_code.alias("reason")))


# DuckDB reference SQL ---------------------------------------------------------

SELLER_STATEMENTS_SQL = """
WITH claims AS (
  SELECT transaction_id, leakage_type,
         first(leakage_amount ORDER BY created_at NULLS LAST, id) AS amount_due,
         coalesce(bool_or(status IN ('recovered', 'written_off')), FALSE) AS closed
  FROM leakage_findings GROUP BY ALL)
SELECT seller_id, row_number() OVER line AS line_no, transaction_id, leakage_type,
       t.created_at AS sold_at, amount_due, CAST(sum(amount_due) OVER line AS DECIMAL(20,2)) AS balance
FROM claims JOIN txn_ledger t ON t.id = transaction_id
WHERE NOT closed AND amount_due > 0
WINDOW line AS (PARTITION BY seller_id ORDER BY t.created_at NULLS LAST, transaction_id, leakage_type
                ROWS UNBOUNDED PRECEDING)
"""

COMMISSION_ANOMALIES_SQL = f"""
WITH found AS ({COMMISSION_VALIDATION_SQL}),
sales AS (SELECT id, category, product_type, CAST(commission_amount * 100 AS BIGINT) AS charged,
                 CAST((commission_amount + net_to_seller) * 100 AS BIGINT) AS base
          FROM txn_ledger
          WHERE commission_amount >= 0 AND net_to_seller >= 0 AND commission_amount + net_to_seller > 0),
rated AS (SELECT *, (20000 * charged + base) // (2 * base) AS r FROM sales),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, product_type ORDER BY r) AS place,
                  count(*) OVER (PARTITION BY category, product_type) AS n FROM rated),
peers AS (SELECT category, product_type, min(r) FILTER (place * 4 >= n) AS q1,
                 min(r) FILTER (place * 2 >= n) AS q2, min(r) FILTER (place * 4 >= n * 3) AS q3
          FROM ranked GROUP BY ALL)
SELECT id AS transaction_id, category, product_type, CAST(r / 100 AS DECIMAL(5,2)) AS rate,
       CAST(q2 / 100 AS DECIMAL(5,2)) AS typical_rate,
       CAST(((2 * (base * q2 - 10000 * charged) + 10000) // 20000) / 100 AS DECIMAL(12,2)) AS shortfall,
       id IN (SELECT transaction_id FROM found) AS known
FROM rated JOIN peers USING (category, product_type)
WHERE 2 * r < 2 * q1 - 3 * (q3 - q1) AND base * q2 - 10000 * charged > 10000
"""
