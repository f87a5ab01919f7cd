"""Data-quality and table-maintenance jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.functions.timeutil import as_datetime, utc_ts
from leakwatch.operators import maintenance as mnt
from leakwatch.operators import quality as q
from leakwatch.schemas import KEYS
from leakwatch.sources.tables import Store

PERIOD_END = "2024-04-01 00:00:00"


def exclude_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of sellers not on the exclusion list."""
    s = Store(spark, root)
    return (q.exclude_sellers(s.txn_ledger, s.excluded_sellers)
            .select("id", "seller_id", "category", "gross_amount", "created_at"))


def unpriced_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose category has no active pricing rule."""
    s = Store(spark, root)
    return (q.unpriced_transactions(s.txn_ledger, s.pricing_rules)
            .select("id", "seller_id", "category", "product_type", "gross_amount",
                    "created_at"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Every stored finding, valid when its transaction is in the ledger."""
    s = Store(spark, root)
    return (q.check_references(s.leakage_findings, s.txn_ledger)
            .select("id", "transaction_id", "valid"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once, for every declared key."""
    s = Store(spark, root)
    parts = [q.duplicate_keys(s.table(table), table, key)
             for table, keys in KEYS.items() for key in keys]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert_pricing_rules(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """The pricing rules after merging the submitted changes."""
    s = Store(spark, root)
    rules, _ = mnt.upsert_pricing_rules(s.pricing_rules, s.pricing_rule_updates, utc_ts(as_of))
    return rules


def upsert_discount_rules(spark: SparkSession, root: str, as_of: str = PERIOD_END) -> DataFrame:
    """The discount rules after merging the submitted code changes."""
    s = Store(spark, root)
    rules, _ = mnt.upsert_discount_rules(s.discount_rules, s.discount_rule_updates,
                                         utc_ts(as_of))
    return rules


PURGE_PATTERNS = ["test_%", "sample_%", "txn_ff%"]


def purge_transactions(spark: SparkSession, root: str,
                       patterns: list[str] | None = None) -> DataFrame:
    """What a purge of test ids removes: transactions and their findings."""
    s = Store(spark, root)
    _, _, removed = mnt.purge_transactions(s.txn_ledger, s.leakage_findings,
                                           patterns or PURGE_PATTERNS)
    return removed


def reset_discount_uses(spark: SparkSession, root: str, pattern: str = "SC00%") -> DataFrame:
    """Discount rules with the counters of matching codes zeroed."""
    s = Store(spark, root)
    return mnt.reset_discount_uses(s.discount_rules, pattern).select("id", "code", "current_uses")


def apply_retention(spark: SparkSession, root: str, as_of: str = PERIOD_END,
                    days: int = 90) -> DataFrame:
    """Rows a 90-day retention run archives: closed findings and summaries."""
    s = Store(spark, root)
    cutoff = as_datetime(as_of) - timedelta(days=days)
    _, old_findings, _, old_days = mnt.apply_retention(
        s.leakage_findings, s.daily_leakage_summary, utc_ts(cutoff), F.lit(cutoff.date()))
    return (old_findings.select(F.lit("finding").alias("kind"), F.col("id").alias("row_key"))
            .unionByName(old_days.select(F.lit("summary").alias("kind"),
                                         F.date_format("report_date", "yyyy-MM-dd")
                                         .alias("row_key"))))


def reopen_findings(spark: SparkSession, root: str, pattern: str = "txn_0%") -> DataFrame:
    """Stored findings with those of matching transactions back to detected."""
    s = Store(spark, root)
    return (mnt.reopen_findings(s.leakage_findings, pattern)
            .select("id", "transaction_id", "status", "assigned_to"))


# DuckDB reference SQL ---------------------------------------------------------

EXCLUDE_SELLERS_SQL = """
SELECT id, seller_id, category, gross_amount, created_at FROM txn_ledger t
WHERE NOT EXISTS (SELECT 1 FROM excluded_sellers e WHERE e.seller_id = t.seller_id)"""

UNPRICED_TRANSACTIONS_SQL = """
SELECT id, seller_id, category, product_type, gross_amount, created_at FROM txn_ledger t
WHERE NOT EXISTS (SELECT 1 FROM pricing_rules r
                  WHERE r.is_active = TRUE AND r.category = t.category)"""

CHECK_REFERENCES_SQL = """
SELECT f.id, f.transaction_id,
       EXISTS (SELECT 1 FROM txn_ledger t WHERE t.id = f.transaction_id) AS valid
FROM leakage_findings f"""

DUPLICATE_KEYS_SQL = """
SELECT 'txn_ledger.id' AS key_name, id AS key_value, count(*) AS occurrences
FROM txn_ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'leakage_findings.id', id, count(*) FROM leakage_findings
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'leakage_findings.(transaction_id,leakage_type)', transaction_id || '|' || leakage_type,
       count(*) FROM leakage_findings
WHERE transaction_id IS NOT NULL AND leakage_type IS NOT NULL
GROUP BY transaction_id, leakage_type HAVING count(*) > 1
UNION ALL
SELECT 'pricing_rules.(category,product_type)', category || '|' || product_type, count(*)
FROM pricing_rules WHERE category IS NOT NULL AND product_type IS NOT NULL
GROUP BY category, product_type HAVING count(*) > 1
UNION ALL
SELECT 'discount_rules.code', code, count(*) FROM discount_rules
WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'daily_leakage_summary.report_date', strftime(report_date, '%Y-%m-%d'), count(*)
FROM daily_leakage_summary WHERE report_date IS NOT NULL
GROUP BY report_date HAVING count(*) > 1"""

UPSERT_PRICING_RULES_SQL = """
WITH u AS (SELECT DISTINCT * FROM pricing_rule_updates
           WHERE base_take_rate BETWEEN 0 AND 100),
latest AS (SELECT * FROM u WHERE submitted_at = (
             SELECT max(submitted_at) FROM u u2
             WHERE u2.category = u.category AND u2.product_type = u.product_type)),
winner AS (SELECT * FROM latest l WHERE (
             SELECT count(*) FROM latest l2
             WHERE l2.category = l.category AND l2.product_type = l.product_type) = 1),
fresh AS (SELECT w.*, row_number() OVER (ORDER BY w.category, w.product_type) AS n
          FROM winner w WHERE NOT EXISTS (
            SELECT 1 FROM pricing_rules r
            WHERE r.category = w.category AND r.product_type = w.product_type))
SELECT r.id, r.category, r.product_type,
       CASE WHEN w.category IS NULL THEN r.base_take_rate ELSE w.base_take_rate END
         AS base_take_rate,
       CASE WHEN w.category IS NULL THEN r.minimum_price ELSE w.minimum_price END
         AS minimum_price,
       r.maximum_price,
       CASE WHEN w.category IS NULL THEN r.is_active ELSE w.is_active END AS is_active,
       r.created_at,
       CASE WHEN w.category IS NULL THEN r.updated_at
            ELSE TIMESTAMPTZ '2024-04-01 00:00:00+00' END AS updated_at
FROM pricing_rules r LEFT JOIN winner w
  ON w.category = r.category AND w.product_type = r.product_type
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM pricing_rules) + n, category, product_type,
       base_take_rate, minimum_price, maximum_price, is_active,
       TIMESTAMPTZ '2024-04-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00'
FROM fresh"""

UPSERT_DISCOUNT_RULES_SQL = """
WITH u AS (SELECT DISTINCT * FROM discount_rule_updates
           WHERE (discount_type = 'percentage' AND discount_value BETWEEN 0 AND 100)
              OR (discount_type = 'fixed_amount' AND discount_value >= 0)),
latest AS (SELECT * FROM u WHERE submitted_at = (
             SELECT max(submitted_at) FROM u u2 WHERE u2.code = u.code)),
winner AS (SELECT * FROM latest l
           WHERE (SELECT count(*) FROM latest l2 WHERE l2.code = l.code) = 1),
fresh AS (SELECT w.*, row_number() OVER (ORDER BY w.code) AS n FROM winner w
          WHERE NOT EXISTS (SELECT 1 FROM discount_rules r WHERE r.code = w.code))
SELECT r.id, r.code,
       CASE WHEN w.code IS NULL THEN r.discount_type ELSE w.discount_type END AS discount_type,
       CASE WHEN w.code IS NULL THEN r.discount_value ELSE w.discount_value END AS discount_value,
       CASE WHEN w.code IS NULL THEN r.minimum_purchase ELSE w.minimum_purchase END
         AS minimum_purchase,
       CASE WHEN w.code IS NULL THEN r.max_uses ELSE w.max_uses END AS max_uses,
       r.current_uses,
       CASE WHEN w.code IS NULL THEN r.valid_from ELSE w.valid_from END AS valid_from,
       CASE WHEN w.code IS NULL THEN r.valid_until ELSE w.valid_until END AS valid_until,
       CASE WHEN w.code IS NULL THEN r.is_active ELSE w.is_active END AS is_active,
       r.created_at
FROM discount_rules r LEFT JOIN winner w ON w.code = r.code
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM discount_rules) + n, code, discount_type,
       discount_value, minimum_purchase, max_uses, 0, valid_from, valid_until, is_active,
       TIMESTAMPTZ '2024-04-01 00:00:00+00'
FROM fresh"""

PURGE_TRANSACTIONS_SQL = """
WITH gone AS (SELECT id FROM txn_ledger
              WHERE id LIKE 'test_%' OR id LIKE 'sample_%' OR id LIKE 'txn_ff%')
SELECT 'transaction' AS kind, id AS row_id FROM gone
UNION ALL
SELECT 'finding', f.id FROM leakage_findings f
WHERE f.transaction_id LIKE 'test_%' OR f.transaction_id LIKE 'sample_%'
   OR f.transaction_id LIKE 'txn_ff%' OR f.transaction_id IN (SELECT id FROM gone)"""

RESET_DISCOUNT_USES_SQL = """
SELECT id, code, CASE WHEN code LIKE 'SC00%' THEN 0 ELSE current_uses END AS current_uses
FROM discount_rules"""

APPLY_RETENTION_SQL = """
SELECT 'finding' AS kind, id AS row_key FROM leakage_findings
WHERE status IN ('recovered', 'written_off')
  AND created_at < TIMESTAMPTZ '2024-01-02 00:00:00+00'
UNION ALL
SELECT 'summary', strftime(report_date, '%Y-%m-%d') FROM daily_leakage_summary
WHERE report_date < DATE '2024-01-02'"""

REOPEN_FINDINGS_SQL = """
SELECT id, transaction_id,
       CASE WHEN transaction_id LIKE 'txn_0%' THEN 'detected' ELSE status END AS status,
       CASE WHEN transaction_id LIKE 'txn_0%' THEN NULL ELSE assigned_to END AS assigned_to
FROM leakage_findings"""
