"""Jobs that store what they find: marks, findings and totals, each under its day.

They write to the ``folder`` of the changing tables (see ``plans/changes.py``), so
that later jobs over it see the marked ledger and the new findings.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch import schemas
from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.functions.timeutil import utc_date, utc_ts
from leakwatch.operators import commission as com
from leakwatch.operators import daily
from leakwatch.operators import discounts as dsc
from leakwatch.operators import findings as fnd
from leakwatch.operators import intake as itk
from leakwatch.operators.outbox import alert_outbox
from leakwatch.policy import CODED, Policy
from leakwatch.sources.days import DayTable
from leakwatch.sources.versions import ChangingStore

PERIOD_END = "2024-04-01 00:00:00"
_SUMMARY = ["report_date", "total_transactions", "transactions_with_leakage", "leakage_percentage",
            "total_leakage_amount", "total_findings"]


class StoredDays:
    """The ledger by day, and partial totals of each day that later loads add to."""

    SALES = ("report_date date, seller_id string, category string, n bigint, k bigint, amt decimal(18,2), "
             "leak_amt decimal(18,2), gid bigint")
    FOUND = ("report_date date, kind string, n bigint, amt decimal(18,2), critical_findings bigint, "
             "high_findings bigint, medium_findings bigint, low_findings bigint, gid bigint")

    def __init__(self, store: ChangingStore):
        self.store = store
        table = lambda name, schema: DayTable(store.spark, posixpath.join(store.folder, "days", name), schema)
        self.ledger = table("ledger", schemas.TRANSACTIONS)
        self.sales, self.found = table("sales_totals", self.SALES), table("finding_totals", self.FOUND)

    def add_sales(self, load: str, marked: DataFrame) -> None:
        """Store marked transactions and their partial totals under ``load``."""
        self.ledger.write(marked.withColumn("day", utc_date(F.col("created_at"))), load)
        self._sum_sales(load, self.ledger.read())

    def _sum_sales(self, load: str, stored: DataFrame) -> None:
        rollup = daily.ledger_rollup(stored.where(F.col("load") == load))
        self.sales.write(rollup.withColumn("day", F.col("report_date")), load)

    def add_findings(self, findings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """Append those of ``findings`` that no stored one equals in transaction and type; returns them."""
        s, counted = self.store, self.found.read().limit(1).count()
        new = fnd.append_findings(s.leakage_findings, fnd.as_stored_findings(findings, extra=extra))
        s.change(replace={"added_findings": new})
        added = s.table("added_findings")
        if added.limit(1).count():
            if counted:
                self.count_findings(f"findings-{s.version}", added)
            s.change(append={"leakage_findings": added})
        return added

    def count_findings(self, load: str, findings: DataFrame) -> None:
        self.found.write(daily.findings_rollup(findings).withColumn("day", F.col("report_date")), load)

    def remark(self, load: str, as_of: str, policy: Policy) -> None:
        """Check a stored load again and rewrite the days on which a transaction's mark is no longer right."""
        own = self.ledger.read().where(F.col("load") == load)
        mark = F.struct("has_leakage", "leakage_amount")
        scored = com.score_transactions(own.withColumn("before", mark), self.store.pricing_rules, policy)
        changed = com.mark_transactions(scored, utc_ts(as_of)).where(~F.col("before").eqNullSafe(mark))
        if days := [row.day for row in changed.select("day").distinct().collect()]:
            rows = self.ledger.read(days).where(F.col("load") == load)
            self.ledger.write(marked(rows, self.store, as_of, policy).withColumn("day", utc_date(F.col("created_at"))), load)
            self._sum_sales(load, self.ledger.read(days))

    def summary(self, days: list[date] | None = None) -> DataFrame:
        """The daily summary of ``days``, or of the whole range, from the partial totals alone."""
        spine = None if days is None else self.store.spark.createDataFrame([(day,) for day in days], "report_date date")
        merged = [daily.materialize(daily.merged_rollup(table.read(days)), name)
                  for name, table in (("sales", self.sales), ("found", self.found))]
        return daily.summary_of_rollups(*merged, spine)

    def save_summary(self, as_of: str, days: list[date] | None = None) -> DataFrame:
        """Put the summary of ``days`` in place of the stored rows of those dates; returns it."""
        s = self.store
        s.change(replace={"new_summary": self.summary(days)})
        new = s.table("new_summary")
        known = s.daily_leakage_summary
        rows = new.withColumn("created_at", utc_ts(as_of)).select(*known.columns)
        s.change(replace={"daily_leakage_summary": known.join(new, "report_date", "left_anti").unionByName(rows)})
        return new


def marked(transactions: DataFrame, s: ChangingStore, as_of: str, policy: Policy) -> DataFrame:
    """``transactions`` as ledger rows with the marks of today's rules."""
    scored = com.score_transactions(transactions, s.pricing_rules, policy)
    return com.mark_transactions(scored, utc_ts(as_of)).select(*schemas.TRANSACTIONS.fieldNames())


def ledger_backfill(spark: SparkSession, root: str, folder: str | None = None, as_of: str = PERIOD_END,
                    policy: Policy = CODED) -> DataFrame:
    """Validate the whole ledger and keep new findings, every transaction's mark and a summary per day.

    The marked ledger is stored by day and becomes the ledger of later jobs.
    A second run adds no finding and rewrites only days on which a mark
    changed, as after a change of rules. Returns one row per date, with the
    findings that this run added on it.
    """
    s = ChangingStore(spark, root, folder)
    days, ledger = StoredDays(s), s.txn_ledger
    added = days.add_findings(fnd.all_findings(ledger, s.pricing_rules, s.discount_rules, policy))
    loads = [row.load for row in days.ledger.read().select("load").distinct().collect()]
    for load in loads:
        days.remark(load, as_of, policy)
    if not loads:
        days.add_sales("ledger", marked(ledger, s, as_of, policy))
        days.count_findings("findings", s.leakage_findings)
        s.change(place={"txn_ledger": days.ledger.path})
    per_day = added.groupBy(utc_date(F.col("created_at")).alias("report_date")).agg(F.count("*").alias("new_findings"))
    return days.save_summary(as_of).select(*_SUMMARY).join(per_day, "report_date", "left").fillna(0, "new_findings")


def late_sales(spark: SparkSession, root: str, folder: str | None = None, as_of: str = PERIOD_END,
               policy: Policy = CODED) -> DataFrame:
    """Take the webhook log's new transactions into the stored ledger and restate their days.

    Only the partial totals of those days are read, however long the ledger
    is. Where the folder holds no validated ledger yet, that comes first.
    Returns the summary of each day concerned, with its late transactions.
    """
    s = ChangingStore(spark, root, folder)
    days = StoredDays(s)
    if not days.ledger.read().limit(1).count():
        ledger_backfill(spark, root, s.folder, as_of, policy)
    s.change(replace={"checked_webhooks": itk.intake(s.txn_payloads, s.txn_ledger)})
    checked = s.table("checked_webhooks")
    new = itk.ledger_rows(itk.accepted_transactions(checked))
    s.change(replace={"late_transactions": new, "quarantine": itk.intake_rejects(checked)})
    new = s.table("late_transactions")
    if not new.limit(1).count():
        return days.summary([]).select(*_SUMMARY).withColumn("late_transactions", F.lit(0).cast("bigint"))
    days.add_sales(f"webhooks-{s.version}", marked(new, s, as_of, policy))
    days.add_findings(fnd.all_findings(new, s.pricing_rules, s.discount_rules, policy))
    per_day = new.groupBy(utc_date(F.col("created_at")).alias("report_date")).agg(F.count("*").alias("late_transactions"))
    dates = [row.report_date for row in per_day.collect()]
    return days.save_summary(as_of, dates).select(*_SUMMARY).join(per_day, "report_date")


def daily_findings_run(spark: SparkSession, root: str, folder: str | None = None, day: str = "2024-03-20",
                       policy: Policy = CODED) -> DataFrame:
    """Check one day's transactions and discount requests and store the findings not stored yet.

    Sellers on the exclusion list give none. A finding of the ledger goes
    before the same one of a request, and an earlier request before a later
    one. Requests for transactions that the ledger lacks are set apart as
    ``unmatched_requests``, and each new critical or high commission finding
    gets an alert. A second run for the day stores and returns nothing.
    """
    s = ChangingStore(spark, root, folder)
    start = utc_ts(day)
    excluded = bounded_broadcast(s.excluded_sellers.select("seller_id").distinct())
    sales = daily.day_slice(s.txn_ledger, start).join(excluded, "seller_id", "left_anti")
    findings = fnd.all_findings(sales, s.pricing_rules, s.discount_rules, policy)

    received = daily.day_slice(s.txn_payloads, start, "received_at").drop("report_date", "display_date")
    requests = itk.discount_requests(received, F.col("received_at"))
    wanted = bounded_broadcast(requests.select(F.col("transaction_id").alias("id")).distinct())
    sellers = s.txn_ledger.select("id", "seller_id").join(wanted, "id", "left_semi").withColumnRenamed("id", "transaction_id")
    s.change(replace={"day_requests": requests.join(sellers, "transaction_id", "left")})
    requests = s.table("day_requests")
    known = requests.where("seller_id is not null").join(excluded, "seller_id", "left_anti").drop("seller_id")
    asked = dsc.discount_findings(dsc.check_discounts(known, s.discount_rules, policy), extra=("payload_id",))

    # What the ledger says comes first, then requests as they came.
    turn = F.struct((F.col("source") == "request").alias("asked"), F.when(F.col("source") == "request", F.col("created_at"))
                    .alias("at"), "payload_id").alias("turn")
    both = findings.withColumn("payload_id", F.lit(None).cast("bigint")) \
        .unionByName(asked.drop("discount_code").withColumn("source", F.lit("request"))).select("*", turn)
    rest = [c for c in findings.columns if c not in ("transaction_id", "leakage_type")]
    first = both.groupBy("transaction_id", "leakage_type").agg(F.min_by(F.struct(*rest), "turn").alias("found")) \
        .select("transaction_id", "leakage_type", "found.*")
    added = StoredDays(s).add_findings(first, extra=("source",))
    s.change(replace={"unmatched_requests": requests.where("seller_id is null").drop("seller_id"),
                      "alerts": alert_outbox(added.where("source = 'commission'"))})
    return added.select("transaction_id", "leakage_type", "severity", "leakage_amount",
                        F.when(F.col("source") == "request", "request").otherwise("ledger").alias("source"))
