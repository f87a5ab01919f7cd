"""Validation jobs over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.timeutil import utc_ts
from leakwatch.operators import commission as com
from leakwatch.operators import discounts as dsc
from leakwatch.operators import findings as fnd
from leakwatch.policy import CODED, DOCUMENTED
from leakwatch.sources.tables import Store

# The processing time of a validation run over the sample period.
DEFAULT_AS_OF = "2024-04-01 00:00:00"


def commission_validation(spark: SparkSession, root: str) -> DataFrame:
    """At most one commission finding per leaking ledger transaction."""
    s = Store(spark, root)
    return (com.commission_findings(s.txn_ledger, s.pricing_rules, CODED)
            .select("transaction_id", "leakage_type", "severity", "leakage_amount",
                    "expected_amount", "actual_amount", "status"))


def commission_loss_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Commission lost across the ledger, by finding type and severity."""
    s = Store(spark, root)
    found = com.commission_findings(s.txn_ledger, s.pricing_rules, CODED)
    return (found.groupBy("leakage_type", "severity")
            .agg(F.count("*").alias("finding_count"),
                 F.sum("leakage_amount").cast(T.DecimalType(20, 2)).alias("total_leakage")))


def marked_transactions(spark: SparkSession, root: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ledger with leak flag, amount, expected commission and rate, and
    processing time set by this run's commission check."""
    s = Store(spark, root)
    scored = com.score_transactions(s.txn_ledger, s.pricing_rules, CODED)
    return (com.mark_transactions(scored, utc_ts(as_of))
            .select("id", "has_leakage", "leakage_amount", "expected_commission",
                    "expected_rate", "processed_at"))


def discount_validation(spark: SparkSession, root: str) -> DataFrame:
    """One finding per discount issue of every coded ledger transaction."""
    s = Store(spark, root)
    checked = dsc.check_discounts(dsc.ledger_discount_requests(s.txn_ledger),
                                  s.discount_rules, CODED)
    return (dsc.discount_findings(checked)
            .select("transaction_id", "discount_code", "leakage_type", "severity",
                    "leakage_amount"))


def all_findings(spark: SparkSession, root: str) -> DataFrame:
    """Both validators' findings over the whole ledger in one set."""
    s = Store(spark, root)
    return (fnd.all_findings(s.txn_ledger, s.pricing_rules, s.discount_rules, CODED)
            .select("transaction_id", "leakage_type", "severity", "leakage_amount",
                    "expected_amount", "actual_amount", "source"))


def documented_policy_findings(spark: SparkSession, root: str) -> DataFrame:
    """Commission and discount findings under the documented policy."""
    s = Store(spark, root)
    return (fnd.all_findings(s.txn_ledger, s.pricing_rules, s.discount_rules, DOCUMENTED)
            .select("transaction_id", "leakage_type", "severity", "leakage_amount"))


def free_trial_unpaid(spark: SparkSession, root: str) -> DataFrame:
    """Priced free trials with zero gross, flagged as unpaid."""
    s = Store(spark, root)
    return com.free_trial_unpaid(s.txn_ledger, s.pricing_rules)


def grade_severity(spark: SparkSession, root: str) -> DataFrame:
    """Stored findings re-graded by the documented amount bands."""
    s = Store(spark, root)
    return (com.grade_severity(s.leakage_findings, CODED)
            .select("id", F.col("severity").alias("old_severity"), "leakage_amount",
                    "graded_severity"))


def example_custom_rules() -> tuple[com.CustomRule, ...]:
    """Two sample extensions of the commission chain.

    ``above_maximum_price``: a price over the rule's maximum, whose leaked
    commission is the gap; ``large_sale_short``: a short commission on a sale
    of 500 or more that no other rule explains.
    """
    return (
        com.CustomRule(
            leakage_type="above_maximum_price",
            condition=F.col("has_gap") & (F.col("gross_amount") > F.col("rule.maximum_price")),
            severity="high",
            amount=F.col("gap"),
            description=F.concat(F.lit("Price above the category maximum of $"),
                                 F.col("rule.maximum_price").cast("string"))),
        com.CustomRule(
            leakage_type="large_sale_short",
            condition=F.col("has_gap") & (F.col("gross_amount") >= 500),
            severity="medium",
            amount=F.col("gap"),
            description=F.lit("Commission short on a large sale")),
    )


def custom_rules(spark: SparkSession, root: str) -> DataFrame:
    """Commission findings with the sample custom rules appended to the chain."""
    s = Store(spark, root)
    return (com.commission_findings(s.txn_ledger, s.pricing_rules, CODED,
                                    example_custom_rules())
            .select("transaction_id", "leakage_type", "severity", "leakage_amount",
                    "expected_amount", "actual_amount"))


def running_discount_uses(spark: SparkSession, root: str) -> DataFrame:
    """Per redemption, the uses of its code before it and whether that
    reaches the code's limit."""
    s = Store(spark, root)
    return dsc.running_discount_uses(s.txn_ledger, s.discount_rules)


def revalidation_diff(spark: SparkSession, root: str) -> DataFrame:
    """Findings recomputed under today's rules against the stored ones."""
    s = Store(spark, root)
    computed = fnd.all_findings(s.txn_ledger, s.pricing_rules, s.discount_rules, CODED)
    return fnd.revalidation_diff(computed, s.leakage_findings)


# DuckDB reference SQL ---------------------------------------------------------

# CTEs: the commission finding of every leaking priced ledger transaction.
COMMISSION_FINDINGS_CTES = """
active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE),
exact_rule AS (SELECT category, product_type, min(id) AS rule_id FROM active GROUP BY 1, 2),
fallback_rule AS (SELECT category, min(id) AS rule_id FROM active GROUP BY 1),
priced AS (
  SELECT t.*, r.base_take_rate, r.minimum_price,
         t.gross_amount * r.base_take_rate * 0.01 AS expected,
         t.gross_amount * r.base_take_rate * 0.01 - t.commission_amount AS gap
  FROM txn_ledger t
  LEFT JOIN exact_rule e ON e.category = t.category AND e.product_type = t.product_type
  LEFT JOIN fallback_rule f ON f.category = t.category
  JOIN active r ON r.id = coalesce(e.rule_id, f.rule_id)
),
commission AS (
  SELECT id AS transaction_id,
    CASE WHEN commission_amount = 0 THEN 'missing_commission'
         WHEN coalesce(commission_rate, 0) < base_take_rate THEN 'wrong_rate'
         WHEN gross_amount < minimum_price THEN 'underpriced'
         ELSE 'unknown' END AS leakage_type,
    CASE WHEN commission_amount = 0 THEN 'critical'
         WHEN coalesce(commission_rate, 0) < base_take_rate
           THEN CASE WHEN gap > 50 THEN 'high' ELSE 'medium' END
         WHEN gross_amount < minimum_price THEN 'medium'
         ELSE 'low' END AS severity,
    CAST(round(gap, 2) AS DECIMAL(10,2)) AS leakage_amount,
    CAST(round(expected, 2) AS DECIMAL(10,2)) AS expected_amount,
    CAST(commission_amount AS DECIMAL(10,2)) AS actual_amount,
    'detected' AS status
  FROM priced WHERE gap > 0.01
)
"""

# CTEs: every discount issue of every coded ledger transaction.
DISCOUNT_ISSUES_CTES = """
code_rule AS (
  SELECT d.* FROM discount_rules d
  JOIN (SELECT code, min(id) AS id FROM discount_rules WHERE is_active = TRUE GROUP BY 1) m
    ON m.id = d.id
),
checked AS (
  SELECT t.id AS transaction_id, t.discount_code, t.gross_amount, t.created_at,
    r.id AS rule_id, r.valid_from, r.valid_until, r.max_uses, r.current_uses,
    r.minimum_purchase,
    CASE WHEN r.discount_type = 'percentage' THEN t.gross_amount * r.discount_value * 0.01
         ELSE r.discount_value END AS due,
    t.gross_amount - t.net_to_seller - t.commission_amount AS given
  FROM txn_ledger t LEFT JOIN code_rule r ON r.code = t.discount_code
  WHERE t.discount_code IS NOT NULL
),
issues AS (
  SELECT transaction_id, discount_code, 'invalid_code' AS leakage_type, 'high' AS severity,
         CAST(0 AS DECIMAL(18,6)) AS amount FROM checked WHERE rule_id IS NULL
  UNION ALL
  SELECT transaction_id, discount_code, 'expired_code', 'high', 0 FROM checked
  WHERE rule_id IS NOT NULL
    AND (created_at < valid_from OR (valid_until IS NOT NULL AND created_at > valid_until))
  UNION ALL
  SELECT transaction_id, discount_code, 'exceeded_uses', 'medium', 0 FROM checked
  WHERE rule_id IS NOT NULL AND max_uses IS NOT NULL AND current_uses >= max_uses
  UNION ALL
  SELECT transaction_id, discount_code, 'below_minimum', 'medium', 0 FROM checked
  WHERE rule_id IS NOT NULL AND gross_amount < minimum_purchase
  UNION ALL
  SELECT transaction_id, discount_code, 'incorrect_discount_amount',
         CASE WHEN given - due > 10 THEN 'high' ELSE 'medium' END,
         greatest(given - due, 0) FROM checked
  WHERE rule_id IS NOT NULL AND abs(due - given) > 0.01
),
discount AS (
  SELECT transaction_id, discount_code, leakage_type, severity,
         CAST(round(amount, 2) AS DECIMAL(10,2)) AS leakage_amount
  FROM issues
)
"""

COMMISSION_VALIDATION_SQL = "WITH " + COMMISSION_FINDINGS_CTES + "SELECT * FROM commission"

COMMISSION_LOSS_BY_TYPE_SQL = "WITH " + COMMISSION_FINDINGS_CTES + """
SELECT leakage_type, severity, count(*) AS finding_count,
       CAST(sum(leakage_amount) AS DECIMAL(20,2)) AS total_leakage
FROM commission GROUP BY 1, 2"""

MARKED_TRANSACTIONS_SQL = """
WITH active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE),
exact_rule AS (SELECT category, product_type, min(id) AS rule_id FROM active GROUP BY 1, 2),
fallback_rule AS (SELECT category, min(id) AS rule_id FROM active GROUP BY 1),
scored AS (
  SELECT t.id, r.base_take_rate,
         t.gross_amount * r.base_take_rate * 0.01 AS expected,
         t.gross_amount * r.base_take_rate * 0.01 - t.commission_amount AS gap
  FROM txn_ledger t
  LEFT JOIN exact_rule e ON e.category = t.category AND e.product_type = t.product_type
  LEFT JOIN fallback_rule f ON f.category = t.category
  LEFT JOIN active r ON r.id = coalesce(e.rule_id, f.rule_id)
)
SELECT id,
  coalesce(gap > 0.01, FALSE) AS has_leakage,
  CAST(CASE WHEN gap > 0.01 THEN round(gap, 2) ELSE 0 END AS DECIMAL(10,2)) AS leakage_amount,
  CAST(round(expected, 2) AS DECIMAL(10,2)) AS expected_commission,
  CAST(base_take_rate AS DECIMAL(5,2)) AS expected_rate,
  TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at
FROM scored"""

DISCOUNT_VALIDATION_SQL = "WITH " + DISCOUNT_ISSUES_CTES + "SELECT * FROM discount"

ALL_FINDINGS_SQL = "WITH " + COMMISSION_FINDINGS_CTES + "," + DISCOUNT_ISSUES_CTES + """
SELECT transaction_id, leakage_type, severity, leakage_amount, expected_amount,
       actual_amount, 'commission' AS source FROM commission
UNION ALL
SELECT transaction_id, leakage_type, severity, leakage_amount,
       CAST(0 AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2)), 'discount' FROM discount"""

FREE_TRIAL_UNPAID_SQL = """
WITH active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE)
SELECT t.id AS transaction_id, 'free_trial_unpaid' AS leakage_type, 'medium' AS severity,
       CAST(0 AS DECIMAL(10,2)) AS leakage_amount, CAST(NULL AS DECIMAL(10,2)) AS expected_amount
FROM txn_ledger t
WHERE t.is_free_trial = TRUE AND t.gross_amount = 0
  AND EXISTS (SELECT 1 FROM active a WHERE a.category = t.category)"""

GRADE_SEVERITY_SQL = """
SELECT id, severity AS old_severity, leakage_amount,
  CASE WHEN severity = 'critical' THEN 'critical'
       WHEN leakage_amount > 50 THEN 'high'
       WHEN leakage_amount > 10 THEN 'medium'
       ELSE 'low' END AS graded_severity
FROM leakage_findings"""

RUNNING_DISCOUNT_USES_SQL = """
WITH code_rule AS (
  SELECT d.* FROM discount_rules d
  JOIN (SELECT code, min(id) AS id FROM discount_rules WHERE is_active = TRUE GROUP BY 1) m
    ON m.id = d.id
),
ranked AS (
  SELECT t.id AS transaction_id, t.discount_code, r.max_uses,
    coalesce(r.current_uses, 0) + row_number() OVER (
      PARTITION BY t.discount_code ORDER BY t.created_at ASC NULLS LAST, t.id) - 1 AS uses_before
  FROM txn_ledger t JOIN code_rule r ON r.code = t.discount_code
)
SELECT transaction_id, discount_code, CAST(uses_before AS BIGINT) AS uses_before,
       (max_uses IS NOT NULL AND uses_before >= max_uses) AS exceeded
FROM ranked"""

REVALIDATION_DIFF_SQL = "WITH " + COMMISSION_FINDINGS_CTES + "," + DISCOUNT_ISSUES_CTES + """,
computed AS (
  SELECT transaction_id, leakage_type, severity, leakage_amount FROM commission
  UNION ALL
  SELECT transaction_id, leakage_type, severity, leakage_amount FROM discount
),
stored AS (
  SELECT transaction_id, leakage_type, severity, leakage_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, leakage_type
                                 ORDER BY created_at ASC NULLS LAST, id) AS n
    FROM leakage_findings) WHERE n = 1
)
SELECT coalesce(s.transaction_id, c.transaction_id) AS transaction_id,
       coalesce(s.leakage_type, c.leakage_type) AS leakage_type,
       CASE WHEN c.transaction_id IS NULL THEN 'missing'
            WHEN s.transaction_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       s.severity AS stored_severity, c.severity AS computed_severity,
       s.leakage_amount AS stored_amount, c.leakage_amount AS computed_amount
FROM stored s FULL OUTER JOIN computed c
  ON s.transaction_id = c.transaction_id AND s.leakage_type = c.leakage_type
WHERE c.transaction_id IS NULL OR s.transaction_id IS NULL
   OR s.severity IS DISTINCT FROM c.severity
   OR s.leakage_amount IS DISTINCT FROM c.leakage_amount"""

DOCUMENTED_POLICY_FINDINGS_SQL = """
WITH active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE),
exact_rule AS (SELECT category, product_type, min(id) AS rule_id FROM active GROUP BY 1, 2),
fallback_rule AS (SELECT category, min(id) AS rule_id FROM active GROUP BY 1),
priced AS (
  SELECT t.*, r.base_take_rate, r.minimum_price,
    (CASE WHEN t.discount_code IS NOT NULL THEN t.commission_amount + t.net_to_seller
          ELSE t.gross_amount END) * r.base_take_rate * 0.01 - t.commission_amount AS gap
  FROM txn_ledger t
  LEFT JOIN exact_rule e ON e.category = t.category AND e.product_type = t.product_type
  LEFT JOIN fallback_rule f ON f.category = t.category
  JOIN active r ON r.id = coalesce(e.rule_id, f.rule_id)
),
commission AS (
  SELECT id AS transaction_id,
    CASE WHEN is_free_trial = TRUE AND gross_amount = 0 THEN 'free_trial_unpaid'
         WHEN gap > 0.01 AND commission_amount = 0 THEN 'missing_commission'
         WHEN gap > 0.01 AND coalesce(commission_rate, 0) < base_take_rate THEN 'wrong_rate'
         WHEN gap > 0.01 AND gross_amount < minimum_price THEN 'underpriced'
         WHEN gap > 0.01 THEN 'wrong_rate'
         WHEN gross_amount < minimum_price THEN 'underpriced' END AS leakage_type,
    CASE WHEN is_free_trial = TRUE AND gross_amount = 0 THEN 'medium'
         WHEN gap > 0.01 AND commission_amount = 0 THEN 'critical'
         WHEN gap > 0.01 AND coalesce(commission_rate, 0) < base_take_rate THEN 'high'
         WHEN gap > 0.01 AND gross_amount < minimum_price THEN 'medium'
         WHEN gap > 0.01 THEN 'high'
         ELSE 'medium' END AS severity,
    CAST(CASE WHEN is_free_trial = TRUE AND gross_amount = 0 THEN 0
              WHEN gap > 0.01 THEN round(gap, 2) ELSE 0 END AS DECIMAL(10,2)) AS leakage_amount
  FROM priced
),
code_rule AS (
  SELECT d.* FROM discount_rules d
  JOIN (SELECT code, min(id) AS id FROM discount_rules WHERE is_active = TRUE GROUP BY 1) m
    ON m.id = d.id
),
lapsed AS (
  SELECT code, min(valid_until) AS lapsed_until FROM discount_rules
  WHERE is_active IS DISTINCT FROM TRUE GROUP BY code
),
checked AS (
  SELECT t.id AS transaction_id, t.gross_amount, t.created_at, r.id AS rule_id,
    r.valid_from, r.valid_until, r.max_uses, r.current_uses, r.minimum_purchase,
    l.lapsed_until,
    CASE WHEN r.discount_type = 'percentage' THEN t.gross_amount * r.discount_value * 0.01
         ELSE r.discount_value END AS due,
    t.gross_amount - t.net_to_seller - t.commission_amount AS given
  FROM txn_ledger t
  LEFT JOIN code_rule r ON r.code = t.discount_code
  LEFT JOIN lapsed l ON l.code = t.discount_code
  WHERE t.discount_code IS NOT NULL
),
discount AS (
  SELECT transaction_id, 'expired_code' AS leakage_type, 'high' AS severity,
         CAST(0 AS DECIMAL(18,6)) AS amount
  FROM checked WHERE rule_id IS NULL AND lapsed_until < created_at
  UNION ALL
  SELECT transaction_id, 'invalid_code', 'high', 0 FROM checked
  WHERE rule_id IS NULL AND NOT coalesce(lapsed_until < created_at, FALSE)
  UNION ALL
  SELECT transaction_id, 'expired_code', 'high', 0 FROM checked
  WHERE rule_id IS NOT NULL
    AND (created_at < valid_from OR (valid_until IS NOT NULL AND created_at > valid_until))
  UNION ALL
  SELECT transaction_id, 'exceeded_uses', 'medium', 0 FROM checked
  WHERE rule_id IS NOT NULL AND max_uses IS NOT NULL AND current_uses >= max_uses
  UNION ALL
  SELECT transaction_id, 'below_minimum', 'medium', 0 FROM checked
  WHERE rule_id IS NOT NULL AND gross_amount < minimum_purchase
  UNION ALL
  SELECT transaction_id, 'incorrect_discount_amount',
         CASE WHEN given - due > 0 THEN 'high' ELSE 'medium' END, greatest(given - due, 0)
  FROM checked WHERE rule_id IS NOT NULL AND abs(due - given) > 0.01
)
SELECT transaction_id, leakage_type, severity, leakage_amount FROM commission
WHERE leakage_type IS NOT NULL
UNION ALL
SELECT transaction_id, leakage_type, severity, CAST(round(amount, 2) AS DECIMAL(10,2))
FROM discount"""

CUSTOM_RULES_SQL = """
WITH active AS (SELECT * FROM pricing_rules WHERE is_active = TRUE),
exact_rule AS (SELECT category, product_type, min(id) AS rule_id FROM active GROUP BY 1, 2),
fallback_rule AS (SELECT category, min(id) AS rule_id FROM active GROUP BY 1),
priced AS (
  SELECT t.*, r.base_take_rate, r.minimum_price, r.maximum_price,
         t.gross_amount * r.base_take_rate * 0.01 AS expected,
         t.gross_amount * r.base_take_rate * 0.01 - t.commission_amount AS gap
  FROM txn_ledger t
  LEFT JOIN exact_rule e ON e.category = t.category AND e.product_type = t.product_type
  LEFT JOIN fallback_rule f ON f.category = t.category
  JOIN active r ON r.id = coalesce(e.rule_id, f.rule_id)
)
SELECT id AS transaction_id,
  CASE WHEN commission_amount = 0 THEN 'missing_commission'
       WHEN coalesce(commission_rate, 0) < base_take_rate THEN 'wrong_rate'
       WHEN gross_amount < minimum_price THEN 'underpriced'
       WHEN gross_amount > maximum_price THEN 'above_maximum_price'
       WHEN gross_amount >= 500 THEN 'large_sale_short'
       ELSE 'unknown' END AS leakage_type,
  CASE WHEN commission_amount = 0 THEN 'critical'
       WHEN coalesce(commission_rate, 0) < base_take_rate
         THEN CASE WHEN gap > 50 THEN 'high' ELSE 'medium' END
       WHEN gross_amount < minimum_price THEN 'medium'
       WHEN gross_amount > maximum_price THEN 'high'
       WHEN gross_amount >= 500 THEN 'medium'
       ELSE 'low' END AS severity,
  CAST(round(gap, 2) AS DECIMAL(10,2)) AS leakage_amount,
  CAST(round(expected, 2) AS DECIMAL(10,2)) AS expected_amount,
  CAST(commission_amount AS DECIMAL(10,2)) AS actual_amount
FROM priced WHERE gap > 0.01"""
