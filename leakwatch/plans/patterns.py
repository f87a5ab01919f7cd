"""Where to look for the cause of leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakwatch.operators import commission as com
from leakwatch.operators import patterns
from leakwatch.plans.validation import COMMISSION_VALIDATION_SQL
from leakwatch.sources.tables import Store


def leak_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sellers, categories, product types and codes whose combination leaks far more often than its parts."""
    s = Store(spark, root)
    return patterns.leak_patterns(com.score_transactions(s.txn_ledger, s.pricing_rules))


# DuckDB reference SQL ---------------------------------------------------------

LEAK_PATTERNS_SQL = f"""
WITH found AS ({COMMISSION_VALIDATION_SQL}),
sales AS (SELECT t.*, f.leakage_type AS leak FROM txn_ledger t LEFT JOIN found f ON f.transaction_id = t.id),
kept AS (
  SELECT m, leak, CASE WHEN m & 1 > 0 THEN seller_id END AS s, CASE WHEN m & 2 > 0 THEN category END AS c,
         CASE WHEN m & 4 > 0 THEN product_type END AS p, CASE WHEN m & 8 > 0 THEN discount_code END AS d
  FROM sales, range(16) masks(m)),
counts AS (
  SELECT m, s, c, p, d, leak, count(*) AS f, sum(count(*)) OVER (PARTITION BY m, s, c, p, d) AS n
  FROM kept
  WHERE (m & 1 = 0 OR s IS NOT NULL) AND (m & 2 = 0 OR c IS NOT NULL)
    AND (m & 4 = 0 OR p IS NOT NULL) AND (m & 8 = 0 OR d IS NOT NULL)
  GROUP BY m, s, c, p, d, leak),
often AS (SELECT * FROM counts WHERE leak IS NOT NULL AND f >= 20)
SELECT leak AS leakage_type, s AS seller_id, c AS category, p AS product_type, d AS discount_code,
       CAST(n AS BIGINT) AS transactions, f AS findings,
       CAST(((20000 * f + n) // (2 * n)) / 100 AS DECIMAL(5,2)) AS share_percent
FROM often x
WHERE m > 0 AND NOT EXISTS (
  SELECT 1 FROM often y
  WHERE y.leak = x.leak AND y.m < x.m AND y.m & x.m = y.m AND (y.s IS NULL OR y.s = x.s)
    AND (y.c IS NULL OR y.c = x.c) AND (y.p IS NULL OR y.p = x.p) AND (y.d IS NULL OR y.d = x.d)
    AND x.f * y.n < 2 * y.f * x.n)
"""
