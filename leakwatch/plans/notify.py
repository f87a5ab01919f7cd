"""Notification outboxes built from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.operators import commission as com
from leakwatch.operators import daily
from leakwatch.operators import findings as fnd
from leakwatch.operators import recovery as rec
from leakwatch.operators.outbox import alert_outbox, report_outbox, task_outbox
from leakwatch.policy import CODED
from leakwatch.sources.tables import Store


def leak_alerts(spark: SparkSession, root: str) -> DataFrame:
    """A chat alert for every critical or high commission finding of the ledger."""
    s = Store(spark, root)
    found = fnd.as_stored_findings(com.commission_findings(s.txn_ledger, s.pricing_rules, CODED))
    return alert_outbox(found).select("finding_id", "transaction_id", "severity", "channel",
                                      "text")


def daily_digests(spark: SparkSession, root: str) -> DataFrame:
    """The chat digest of every daily summary of the ledger."""
    s = Store(spark, root)
    return report_outbox(daily.daily_summary(s.txn_ledger, s.leakage_findings))


def recovery_task_mail(spark: SparkSession, root: str) -> DataFrame:
    """The task e-mail of each assignment of the current recovery queue."""
    s = Store(spark, root)
    assigned = rec.recovery_assignments(s.leakage_findings, s.recovery_team, CODED)
    return task_outbox(assigned.withColumn("finding_id", F.col("id")))
