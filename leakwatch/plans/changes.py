"""Jobs that change stored tables.

Each takes the folder of tables and, as ``folder``, the place that holds their
changed versions; a run that names the same folder goes on from there. Without
one, a new folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.functions.timeutil import as_datetime, utc_ts
from leakwatch.operators import intake as itk
from leakwatch.operators import maintenance as mnt
from leakwatch.operators import quality
from leakwatch.operators import recovery as rec
from leakwatch.policy import CODED
from leakwatch.schemas import STATUSES
from leakwatch.sources.versions import ChangingStore

PERIOD_END = "2024-04-01 00:00:00"
PURGE_PATTERNS = ("test_%", "sample_%", "txn_ff%")


def transaction_intake(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append new transactions of the webhook log to the ledger and quarantine the rest.

    Returns the appended rows; a second run appends none.
    """
    s = ChangingStore(spark, root, folder)
    s.change(replace={"checked_webhooks": itk.intake(s.txn_payloads, s.txn_ledger)})
    checked = s.table("checked_webhooks")
    accepted = itk.accepted_transactions(checked)
    s.change(append={"txn_ledger": itk.ledger_rows(accepted)}, replace={"quarantine": itk.intake_rejects(checked)})
    return accepted


def recovery_assignment(spark: SparkSession, root: str, folder: str | None = None,
                        as_of: str = PERIOD_END) -> DataFrame:
    """Hand the twenty largest detected findings to the team and set them to investigating."""
    s = ChangingStore(spark, root, folder)
    findings = s.leakage_findings
    s.change(replace={"assignments": rec.recovery_assignments(findings, s.recovery_team, CODED)})
    assigned = s.table("assignments")
    s.change(replace={"leakage_findings": rec.apply_assignments(findings, assigned, utc_ts(as_of))})
    return assigned.select(F.col("id").alias("finding_id"), "queue_position", "transaction_id", "leakage_type",
                           "severity", "leakage_amount", "priority_score", "assigned_to", "assignee_name")


def advance_status(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Move findings along the lifecycle as requested and list the refused requests."""
    s = ChangingStore(spark, root, folder)
    findings = s.leakage_findings
    advanced, refused = rec.advance_status(findings, s.finding_updates)
    s.change(replace={"advanced_findings": advanced, "refused_status_changes": refused})
    moved = s.table("advanced_findings")
    s.change(replace={"leakage_findings": rec.apply_status_changes(findings, moved)})
    return moved


def recovery_week(spark: SparkSession, root: str, folder: str | None = None,
                  start: str = "2024-03-25 00:00:00", days: int = 7) -> DataFrame:
    """Replay the recovery desk from ``start``: a run every four hours, and the team's changes between the runs.

    Stores the findings as they stand at the end, and the refused changes
    with a reason; returns the findings that a run or an accepted change altered.
    """
    s = ChangingStore(spark, root, folder)
    findings, end = s.leakage_findings, as_datetime(start) + timedelta(days=days)
    updates = s.finding_updates.where((F.col("changed_at") >= utc_ts(start)) & (F.col("changed_at") < utc_ts(end))) \
        .dropDuplicates(["update_id"])
    s.change(replace={"week_assignments": rec.scheduled_assignments(
        findings, updates, s.recovery_team, as_datetime(start), runs=days * 6)})
    assigned = s.table("week_assignments").select("id", F.struct("assigned_to", "assigned_at").alias("_run"))
    taken = F.col("_run").isNotNull()
    handed = findings.join(F.broadcast(assigned), "id", "left") \
        .withColumn("status", F.when(taken, "investigating").otherwise(F.col("status")))
    for name in ("assigned_to", "assigned_at"):
        handed = handed.withColumn(name, F.when(taken, F.col("_run")[name]).otherwise(F.col(name)))
    # Until its run a finding was detected, and a change that moved it on would have kept it from the run.
    timed = updates.join(F.broadcast(assigned), F.col("finding_id") == F.col("id"), "left").drop("id")
    early = F.coalesce(F.col("changed_at") < F.col("_run.assigned_at"), F.lit(False))
    advanced, refused = rec.advance_status(handed, timed.where(~early).drop("_run"))
    reason = F.when(F.col("new_status").isin(*STATUSES), "disallowed_move").otherwise("unknown_status")
    refused = refused.unionByName(timed.where(early).withColumn("reason", reason).select(refused.columns))
    s.change(replace={"week_changes": advanced, "refused_status_changes": refused})
    after = rec.apply_status_changes(handed, s.table("week_changes"))
    altered = after.where(taken | F.col("_moved")).drop("_run", "_moved")
    s.change(replace={"leakage_findings": after, "week_results": altered})
    return s.table("week_results").select("id", "status", "assigned_to", "assigned_at", "resolved_at")


def check_references(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store findings with and without their transaction apart, as ``checked_findings``; returns each one's state."""
    s = ChangingStore(spark, root, folder)
    s.change(replace={"checked_findings": quality.check_references(s.leakage_findings, s.txn_ledger)}, split="valid")
    return s.table("checked_findings").select("id", "transaction_id", F.col("valid").cast("boolean").alias("valid"))


def constraint_violations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How many rows of each stored table break each of its constraints; the rows are stored apart."""
    s, counts = ChangingStore(spark, root, folder), []
    for name in ("txn_ledger", "leakage_findings", "pricing_rules", "discount_rules"):
        path = posixpath.join(s.folder, "checked", f"{name}-{uuid.uuid4().hex}")
        seen = quality.store_checked(s.table(name), name, path)
        s.change(place={f"checked_{name}": path})
        counts += [(name, rule, seen["rows"], n) for rule, n in seen.items() if rule != "rows"]
    return spark.createDataFrame(counts, "table_name string, rule string, total_rows long, violations long")


def upsert_pricing_rules(spark: SparkSession, root: str, folder: str | None = None,
                         as_of: str = PERIOD_END) -> DataFrame:
    """Merge the submitted pricing changes into the rules and list the refused ones."""
    s = ChangingStore(spark, root, folder)
    rules, refused = mnt.upsert_pricing_rules(s.pricing_rules, s.pricing_rule_updates, utc_ts(as_of))
    s.change(replace={"pricing_rules": rules, "refused_pricing_changes": refused})
    return s.pricing_rules


def upsert_discount_rules(spark: SparkSession, root: str, folder: str | None = None,
                          as_of: str = PERIOD_END) -> DataFrame:
    """Merge the submitted code changes into the discount rules and list the refused ones."""
    s = ChangingStore(spark, root, folder)
    rules, refused = mnt.upsert_discount_rules(s.discount_rules, s.discount_rule_updates, utc_ts(as_of))
    s.change(replace={"discount_rules": rules, "refused_discount_changes": refused})
    return s.discount_rules


def purge_transactions(spark: SparkSession, root: str, folder: str | None = None,
                       patterns: tuple[str, ...] = PURGE_PATTERNS) -> DataFrame:
    """Delete transactions by id pattern with their findings; returns what went."""
    s = ChangingStore(spark, root, folder)
    ledger, findings, removed = mnt.purge_transactions(s.txn_ledger, s.leakage_findings, list(patterns))
    s.change(replace={"txn_ledger": ledger, "leakage_findings": findings, "purged": removed})
    return s.table("purged")


def reset_discount_uses(spark: SparkSession, root: str, folder: str | None = None,
                        pattern: str = "SC00%") -> DataFrame:
    """Set the use counters of matching codes to zero."""
    s = ChangingStore(spark, root, folder)
    s.change(replace={"discount_rules": mnt.reset_discount_uses(s.discount_rules, pattern)})
    return s.discount_rules.select("id", "code", "current_uses")


def reopen_findings(spark: SparkSession, root: str, folder: str | None = None,
                    pattern: str = "txn_0%") -> DataFrame:
    """Send findings of matching transactions back to detected, without an assignee."""
    s = ChangingStore(spark, root, folder)
    s.change(replace={"leakage_findings": mnt.reopen_findings(s.leakage_findings, pattern)})
    return s.leakage_findings.select("id", "transaction_id", "status", "assigned_to")


def apply_retention(spark: SparkSession, root: str, folder: str | None = None,
                    as_of: str = PERIOD_END, days: int = 90) -> DataFrame:
    """Move closed findings and daily summaries past their retention to archive tables; returns their keys."""
    s = ChangingStore(spark, root, folder)
    cutoff = as_datetime(as_of) - timedelta(days=days)
    findings, old_findings, summaries, old_summaries = mnt.apply_retention(
        s.leakage_findings, s.daily_leakage_summary, utc_ts(cutoff), F.lit(cutoff.date()))
    s.change(replace={"leakage_findings": findings, "daily_leakage_summary": summaries},
             append={"archived_findings": old_findings, "archived_summaries": old_summaries})
    return old_findings.select(F.lit("finding").alias("kind"), F.col("id").alias("row_key")).unionByName(
        old_summaries.select(F.lit("summary").alias("kind"),
                             F.date_format("report_date", "yyyy-MM-dd").alias("row_key")))
