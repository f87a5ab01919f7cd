"""Outbox messages: one per qualifying row, with the expected content."""

from __future__ import annotations

from pyspark.sql import functions as F

from leakwatch.operators.outbox import task_outbox
from leakwatch.plans import notify, scheduled, validation


def test_alerts_cover_critical_and_high(spark, sf001):
    alerts = notify.leak_alerts(spark, sf001)
    urgent = validation.commission_validation(spark, sf001) \
        .where(F.col("severity").isin("critical", "high"))
    assert alerts.count() == urgent.count() > 0
    sample = alerts.first()
    assert sample.text.startswith(":rotating_light: " + sample.severity.upper())


def test_digest_per_day(spark, sf001):
    digests = notify.daily_digests(spark, sf001)
    assert digests.count() == scheduled.daily_report(spark, sf001).count()
    text = digests.orderBy("report_date").first().text
    assert text.startswith("Daily leakage report - ") and "Transactions with leakage:" in text


def test_task_mail_per_assignment(spark, sf001):
    mail = notify.recovery_task_mail(spark, sf001)
    assigned = scheduled.recovery_assignment(spark, sf001)
    got = sorted((r.finding_id, r.recipient) for r in mail.collect())
    assert got == sorted((r.finding_id, r.assigned_to) for r in assigned.collect())


def test_task_mail_escapes_html(spark):
    # Made-up assignment whose description carries markup.
    row = spark.createDataFrame(
        [("f1", "t1", "wrong_rate", "high", "12.50", "<b>x</b> & y", "{}", "a@x.example")],
        "finding_id string, transaction_id string, leakage_type string, severity string, "
        "leakage_amount string, description string, evidence string, assigned_to string")
    html = task_outbox(row.withColumn("leakage_amount", F.col("leakage_amount")
                                      .cast("decimal(10,2)"))).first().html
    assert "&lt;b&gt;x&lt;/b&gt; &amp; y" in html and ">HIGH<" in html
