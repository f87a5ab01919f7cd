"""One full cycle: intake, both validations, the daily summary of the new
transactions' own days, and assignment of the new recovery queue.

Every stage writes its output to the run folder; later stages read the
written tables back, which also cuts the lineage between stages.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.functions.timeutil import utc_date, utc_day_start, utc_ts
from leakwatch.operators import commission as com
from leakwatch.operators import daily
from leakwatch.operators import discounts as dsc
from leakwatch.operators import findings as fnd
from leakwatch.operators import intake as itk
from leakwatch.operators import recovery as rec
from leakwatch.operators.outbox import alert_outbox, report_outbox, task_outbox
from leakwatch.policy import CODED, Policy
from leakwatch.session import work_path
from leakwatch.sources.sinks import save_daily_summary
from leakwatch.sources.tables import Store

PERIOD_END = "2024-04-01 00:00:00"


def run_cycle(spark: SparkSession, root: str, folder: str, as_of: str = PERIOD_END,
              day: str | None = None, policy: Policy = CODED) -> dict[str, str]:
    """Run the cycle over ``root`` and write its outputs under ``folder``.

    ``day`` (yyyy-MM-dd) limits intake to webhooks received that UTC day;
    by default the whole log is taken in. Returns the written paths by name.
    """
    s = Store(spark, root)
    now = utc_ts(as_of)
    paths = {name: posixpath.join(folder, name) for name in
             ["new_transactions", "quarantine", "new_findings", "alerts", "daily_summary",
              "digests", "assignments", "task_mail", "findings"]}

    payloads = s.txn_payloads
    if day:
        payloads = payloads.where(utc_date(F.col("received_at")) == F.lit(day).cast("date"))
    checked = itk.intake(payloads, s.txn_ledger)
    itk.intake_rejects(checked).write.mode("overwrite").parquet(paths["quarantine"])
    accepted = itk.ledger_rows(itk.accepted_transactions(checked))
    scored = com.score_transactions(accepted, s.pricing_rules, policy)
    com.mark_transactions(scored, now).write.mode("overwrite").parquet(paths["new_transactions"])

    new = spark.read.parquet(paths["new_transactions"])
    commission = com.commission_findings(new, s.pricing_rules, policy)
    discount = dsc.discount_findings(dsc.check_discounts(
        dsc.ledger_discount_requests(new), s.discount_rules, policy)).drop("discount_code")
    stored = s.leakage_findings
    fresh = fnd.append_findings(stored, fnd.as_stored_findings(
        commission.unionByName(discount), created_at=now))
    fresh.write.mode("overwrite").parquet(paths["new_findings"])
    new_findings = spark.read.parquet(paths["new_findings"])
    alert_outbox(new_findings.join(commission.select("transaction_id", "leakage_type"),
                                   ["transaction_id", "leakage_type"], "left_semi")) \
        .write.mode("overwrite").parquet(paths["alerts"])

    ledger = s.txn_ledger.unionByName(new.drop("expected_commission", "expected_rate"))
    findings = stored.unionByName(new_findings)
    days = new.select(utc_date(F.col("created_at")).alias("report_date")).distinct()
    bounds = new.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).first()
    if bounds.first:  # both tables are read for the days between only
        day = F.expr("INTERVAL 1 DAY")
        within = (F.col("created_at") >= utc_day_start(F.lit(bounds.first))) \
            & (F.col("created_at") < utc_day_start(F.lit(bounds.last)) + day)
        summary = daily.daily_summary(ledger.where(within), findings.where(within), spine=days)
    else:
        summary = daily.daily_summary(new.drop("expected_commission", "expected_rate"), new_findings, spine=days)
    save_daily_summary(summary, paths["daily_summary"])
    report_outbox(spark.read.parquet(paths["daily_summary"])) \
        .write.mode("overwrite").parquet(paths["digests"])

    assignments = rec.recovery_assignments(findings, s.recovery_team, policy)
    assignments.write.mode("overwrite").parquet(paths["assignments"])
    assigned = spark.read.parquet(paths["assignments"])
    task_outbox(assigned.withColumnRenamed("id", "finding_id")) \
        .write.mode("overwrite").parquet(paths["task_mail"])
    rec.apply_assignments(findings, assigned, now) \
        .write.mode("overwrite").parquet(paths["findings"])
    return paths


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """Run one cycle into a new run folder and report what each stage produced.

    One row per stage output: ``stage``, ``output`` (its folder) and ``rows``.
    """
    folder = work_path(spark, "cycles", uuid.uuid4().hex[:12])
    paths = run_cycle(spark, root, folder)
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("stage"), F.lit(path).alias("output"), "rows")
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
