"""Scheduled jobs: the daily summary, the recovery queue and the lifecycle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.functions.timeutil import utc_ts
from leakwatch.operators import daily
from leakwatch.operators import recovery as rec
from leakwatch.policy import CODED
from leakwatch.sources.tables import Store

PERIOD_END = "2024-04-01 00:00:00"


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily leakage summary for every date of the ledger and findings."""
    s = Store(spark, root)
    return daily.daily_summary(s.txn_ledger, s.leakage_findings)


def recovery_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest detected findings, handed round-robin to the team."""
    s = Store(spark, root)
    return (rec.recovery_assignments(s.leakage_findings, s.recovery_team, CODED)
            .select(F.col("id").alias("finding_id"), "queue_position", "transaction_id",
                    "leakage_type", "severity", "leakage_amount", "priority_score",
                    "assigned_to", "assignee_name"))


def assignment_backlog_schedule(spark: SparkSession, root: str,
                                as_of: str = PERIOD_END) -> DataFrame:
    """Four-hourly recovery runs, twenty findings each, until the backlog is clear."""
    s = Store(spark, root)
    return (rec.backlog_schedule(s.leakage_findings, s.recovery_team, utc_ts(as_of))
            .select(F.col("id").alias("finding_id"), "run", "queue_position", "assigned_to",
                    "scheduled_at"))


def advance_status(spark: SparkSession, root: str) -> DataFrame:
    """Findings moved along the lifecycle by the requested status changes."""
    s = Store(spark, root)
    advanced, _ = rec.advance_status(s.leakage_findings, s.finding_updates)
    return advanced


# DuckDB reference SQL ---------------------------------------------------------

DAILY_REPORT_SQL = """
WITH t AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM txn_ledger),
f AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM leakage_findings),
bounds AS (SELECT min(d) AS lo, max(d) AS hi
           FROM (SELECT d FROM t UNION ALL SELECT d FROM f)),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date
          FROM bounds WHERE lo IS NOT NULL),
tot AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE has_leakage = TRUE) AS k,
               sum(coalesce(leakage_amount, 0)) AS amt
        FROM t WHERE d IS NOT NULL GROUP BY d),
sev AS (SELECT d, count(*) AS n,
               count(*) FILTER (WHERE severity = 'critical') AS c,
               count(*) FILTER (WHERE severity = 'high') AS h,
               count(*) FILTER (WHERE severity = 'medium') AS m,
               count(*) FILTER (WHERE severity = 'low') AS l
        FROM f WHERE d IS NOT NULL GROUP BY d),
lk AS (SELECT * FROM t WHERE has_leakage = TRUE AND d IS NOT NULL),
cat AS (SELECT d, category FROM (
          SELECT d, category, row_number() OVER (PARTITION BY d ORDER BY sum(coalesce(leakage_amount, 0)) DESC, category) AS r
          FROM lk GROUP BY d, category) WHERE r = 1),
sel AS (SELECT d, seller_id, count(*) AS n, sum(coalesce(leakage_amount, 0)) AS amt,
               row_number() OVER (PARTITION BY d ORDER BY sum(coalesce(leakage_amount, 0)) DESC, seller_id) AS r
        FROM lk GROUP BY d, seller_id),
top_seller AS (SELECT d, seller_id FROM sel WHERE r = 1),
tops AS (SELECT d, list(struct_pack(seller_id := seller_id, count := n,
                                    amount := CAST(amt AS DECIMAL(18,2))) ORDER BY r) AS top_sellers
         FROM sel WHERE r <= 5 GROUP BY d),
kinds AS (SELECT d, CASE WHEN coalesce(leakage_type, '') = '' THEN 'unknown' ELSE leakage_type END AS kind,
                 count(*) AS n, sum(coalesce(leakage_amount, 0)) AS amt
          FROM f WHERE d IS NOT NULL GROUP BY 1, 2),
by_type AS (SELECT d, map_from_entries(list(struct_pack(k := kind, v := struct_pack(
                count := n, amount := CAST(amt AS DECIMAL(18,2)))))) AS leakage_by_type
            FROM kinds GROUP BY d)
SELECT s.report_date,
       coalesce(tot.n, 0) AS total_transactions,
       coalesce(tot.k, 0) AS transactions_with_leakage,
       CAST(CASE WHEN coalesce(tot.n, 0) = 0 THEN 0
                 ELSE round(CAST(tot.k AS DECIMAL(38,0)) * 100 / tot.n, 2) END AS DECIMAL(5,2))
         AS leakage_percentage,
       CAST(coalesce(tot.amt, 0) AS DECIMAL(18,2)) AS total_leakage_amount,
       coalesce(sev.n, 0) AS total_findings, coalesce(sev.c, 0) AS critical_findings,
       coalesce(sev.h, 0) AS high_findings, coalesce(sev.m, 0) AS medium_findings,
       coalesce(sev.l, 0) AS low_findings,
       cat.category AS top_leakage_category, top_seller.seller_id AS top_leakage_seller,
       coalesce(by_type.leakage_by_type, MAP {}) AS leakage_by_type,
       coalesce(tops.top_sellers, []) AS top_sellers
FROM spine s
LEFT JOIN tot ON tot.d = s.report_date LEFT JOIN sev ON sev.d = s.report_date
LEFT JOIN cat ON cat.d = s.report_date LEFT JOIN top_seller ON top_seller.d = s.report_date
LEFT JOIN tops ON tops.d = s.report_date LEFT JOIN by_type ON by_type.d = s.report_date"""

_QUEUE_CTES = """
team AS (SELECT email, name, row_number() OVER (ORDER BY slot, email) - 1 AS member,
                count(*) OVER () AS size FROM recovery_team),
q AS (SELECT *, row_number() OVER (ORDER BY leakage_amount DESC NULLS LAST,
                                   created_at ASC NULLS LAST, id) - 1 AS pos
      FROM leakage_findings WHERE status = 'detected')
"""

RECOVERY_ASSIGNMENT_SQL = "WITH " + _QUEUE_CTES + """
SELECT q.id AS finding_id, CAST(q.pos AS INTEGER) AS queue_position, q.transaction_id,
       q.leakage_type, q.severity, q.leakage_amount,
       CAST(q.leakage_amount * CASE q.severity WHEN 'critical' THEN 10 WHEN 'high' THEN 5
                                               WHEN 'medium' THEN 2 ELSE 1 END
            AS DECIMAL(12,2)) AS priority_score,
       t.email AS assigned_to, t.name AS assignee_name
FROM q JOIN team t ON t.member = q.pos % t.size
WHERE q.pos < 20"""

ASSIGNMENT_BACKLOG_SCHEDULE_SQL = "WITH " + _QUEUE_CTES + """
SELECT q.id AS finding_id, CAST(q.pos // 20 AS BIGINT) AS run,
       CAST(q.pos % 20 AS INTEGER) AS queue_position, t.email AS assigned_to,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' + to_hours(CAST(4 * (q.pos // 20) AS BIGINT))
         AS scheduled_at
FROM q JOIN team t ON t.member = (q.pos % 20) % t.size"""
