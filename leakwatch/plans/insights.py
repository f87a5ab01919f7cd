"""Further leakage views over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.timeutil import utc_date
from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.operators import discounts as dsc
from leakwatch.operators import rules
from leakwatch.policy import CODED
from leakwatch.plans.validation import DISCOUNT_ISSUES_CTES
from leakwatch.sources.tables import Store

TOTAL = T.DecimalType(20, 2)


def week_start(day: Column) -> Column:
    """The Monday of a date's week (date arithmetic only, no time zone)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def weekly_seller_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and UTC week (Monday start): leaking transactions and the
    recorded leaked amount, for every seller-week with a leak.

    Partial aggregation before the shuffle keeps a dominant seller cheap.
    """
    s = Store(spark, root)
    leaking = s.txn_ledger.where(F.col("has_leakage") == F.lit(True))
    return (leaking.groupBy("seller_id",
                            week_start(utc_date(F.col("created_at"))).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("leaking_transactions"),
                 F.sum(F.coalesce(F.col("leakage_amount"), F.lit(0))).cast(TOTAL)
                 .alias("leaked_amount")))


def discount_code_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per discount code used in the ledger: redemptions, redemptions with
    any discount finding, findings, and the excess discount given."""
    s = Store(spark, root)
    checked = dsc.check_discounts(dsc.ledger_discount_requests(s.txn_ledger),
                                  s.discount_rules, CODED)
    total = F.aggregate("issues", F.lit(0).cast(TOTAL),
                        lambda acc, i: (acc + i["leakage_amount"]).cast(TOTAL))
    return (checked.groupBy("discount_code")
            .agg(F.count(F.lit(1)).alias("redemptions"),
                 F.count_if(F.size("issues") > 0).alias("redemptions_with_issues"),
                 F.sum(F.size("issues")).cast("bigint").alias("findings"),
                 F.sum(total).cast(TOTAL).alias("excess_discount")))


def pricing_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per (category, product_type) of the ledger: how its transactions are
    priced (``exact`` rule, category ``fallback`` or ``none``), the rule id
    used, and how many transactions and how much gross that covers."""
    s = Store(spark, root)
    exact, fallback = rules.pricing_rule_lookups(s.pricing_rules)
    t = s.txn_ledger.select("category", "product_type", "gross_amount")
    per_key = (t.groupBy("category", "product_type")
               .agg(F.count(F.lit(1)).alias("transactions"),
                    F.sum("gross_amount").cast(TOTAL).alias("gross_amount")))
    joined = (per_key
              .join(bounded_broadcast(exact), (F.col("category") == F.col("_rule_category"))
                    & (F.col("product_type") == F.col("_rule_product_type")), "left")
              .join(bounded_broadcast(fallback),
                    F.col("category") == F.col("_fallback_category"), "left"))
    priced_by = (F.when(F.col("_exact_rule").isNotNull(), F.lit("exact"))
                 .when(F.col("_fallback_rule").isNotNull(), F.lit("fallback"))
                 .otherwise(F.lit("none")))
    return joined.select(
        "category", "product_type", priced_by.alias("priced_by"),
        F.coalesce(F.col("_exact_rule.id"), F.col("_fallback_rule.id")).alias("rule_id"),
        "transactions", "gross_amount")


PRICING_RULE_COVERAGE_SQL = """
WITH active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE),
exact_rule AS (SELECT category, product_type, min(id) AS rule_id FROM active GROUP BY 1, 2),
fallback_rule AS (SELECT category, min(id) AS rule_id FROM active GROUP BY 1),
per_key AS (SELECT category, product_type, count(*) AS transactions,
                   CAST(sum(gross_amount) AS DECIMAL(20,2)) AS gross_amount
            FROM txn_ledger GROUP BY 1, 2)
SELECT k.category, k.product_type,
       CASE WHEN e.rule_id IS NOT NULL THEN 'exact'
            WHEN f.rule_id IS NOT NULL THEN 'fallback' ELSE 'none' END AS priced_by,
       coalesce(e.rule_id, f.rule_id) AS rule_id, k.transactions, k.gross_amount
FROM per_key k
LEFT JOIN exact_rule e ON e.category = k.category AND e.product_type = k.product_type
LEFT JOIN fallback_rule f ON f.category = k.category"""

WEEKLY_SELLER_LEAKAGE_SQL = """
WITH t AS (SELECT seller_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, leakage_amount
           FROM txn_ledger WHERE has_leakage = TRUE)
SELECT seller_id, CAST(d - CAST(((dayofweek(d) + 6) % 7) AS INTEGER) AS DATE) AS week_start,
       count(*) AS leaking_transactions,
       CAST(sum(coalesce(leakage_amount, 0)) AS DECIMAL(20,2)) AS leaked_amount
FROM t GROUP BY 1, 2"""

DISCOUNT_CODE_LEAKAGE_SQL = "WITH " + DISCOUNT_ISSUES_CTES + """
SELECT c.discount_code, count(*) AS redemptions,
       count(*) FILTER (WHERE i.n > 0) AS redemptions_with_issues,
       CAST(coalesce(sum(i.n), 0) AS BIGINT) AS findings,
       CAST(coalesce(sum(i.amt), 0) AS DECIMAL(20,2)) AS excess_discount
FROM checked c LEFT JOIN (
  SELECT transaction_id, count(*) AS n, sum(CAST(round(amount, 2) AS DECIMAL(10,2))) AS amt
  FROM issues GROUP BY 1) i ON i.transaction_id = c.transaction_id
GROUP BY c.discount_code"""
