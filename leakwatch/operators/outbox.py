"""Notification outboxes: messages as rows, for a delivery job to send.

Messages are built with column expressions; nothing is sent from a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwatch.functions.money import money_text

DASHBOARD_URL = "https://dashboard.example/findings/"
REPORT_URL = "https://dashboard.example/reports/"


def _html_escape(col: Column) -> Column:
    out = col
    for raw, safe in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]:
        out = F.replace(out, F.lit(raw), F.lit(safe))
    return out


def alert_outbox(findings: DataFrame) -> DataFrame:
    """One chat alert per critical or high finding.

    Columns: finding_id, transaction_id, severity, channel, text, payload
    (the message as JSON).
    """
    urgent = findings.where(F.col("severity").isin("critical", "high"))
    label = F.concat(F.lit(":rotating_light: "), F.upper(F.col("severity")),
                     F.lit(" revenue leak detected"))
    text = F.concat_ws(
        "\n", label,
        F.concat(F.lit("Amount: $"), money_text(F.col("leakage_amount"))),
        F.concat(F.lit("Type: "), F.col("leakage_type")),
        F.concat(F.lit("Transaction: "), F.col("transaction_id")),
        F.concat(F.lit("Details: "), F.coalesce(F.col("description"), F.lit(""))),
        F.concat(F.lit(DASHBOARD_URL), F.col("id")))
    return urgent.select(
        F.col("id").alias("finding_id"), "transaction_id", "severity",
        F.lit("#revenue-alerts").alias("channel"), text.alias("text"),
        F.to_json(F.struct(F.lit("#revenue-alerts").alias("channel"), text.alias("text")))
        .alias("payload"))


def report_outbox(summary: DataFrame) -> DataFrame:
    """One digest per summary row: long date, totals, leaking share at 1 dp,
    severity counts and a line per finding type."""
    share = F.round(F.col("leakage_percentage").cast("decimal(9,4)"), 1).cast("decimal(9,1)").cast("string")
    per_type = F.array_join(F.transform(
        F.array_sort(F.map_entries(F.col("leakage_by_type"))),
        lambda e: F.concat(F.lit("- "), e["key"], F.lit(": "), e["value"]["count"].cast("string"),
                           F.lit(" ($"), money_text(e["value"]["amount"]), F.lit(")"))), "\n")
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Daily leakage report - "),
                 F.date_format(F.col("report_date"), "EEEE, MMMM d, yyyy")),
        F.concat(F.lit("Total leakage: $"), money_text(F.col("total_leakage_amount"))),
        F.concat(F.lit("Transactions with leakage: "),
                 F.col("transactions_with_leakage").cast("string"), F.lit("/"),
                 F.col("total_transactions").cast("string"), F.lit(" ("), share, F.lit("%)")),
        F.concat(F.lit("Findings: "), F.col("total_findings").cast("string")),
        F.concat(F.lit("Critical: "), F.col("critical_findings").cast("string"),
                 F.lit(" | High: "), F.col("high_findings").cast("string"),
                 F.lit(" | Medium: "), F.col("medium_findings").cast("string")),
        F.lit("By type:"), per_type,
        F.concat(F.lit(REPORT_URL), F.date_format(F.col("report_date"), "yyyy-MM-dd")))
    return summary.select("report_date", F.lit("#revenue-reports").alias("channel"),
                          text.alias("text"))


def task_outbox(assignments: DataFrame) -> DataFrame:
    """One task e-mail per assignment, as HTML with all its values escaped.

    A sentence says what was lost and how urgent it is, in the severity's
    colour; the finding's own words, a link and the raw evidence follow.
    """
    colour = F.element_at(F.create_map(*(F.lit(x) for x in (
        "critical", "darkred", "high", "chocolate", "medium", "darkgoldenrod"))), F.col("severity"))
    amount = F.concat(F.lit("$"), money_text(F.col("leakage_amount")))
    severity = F.concat(F.lit("<b style='color:"), F.coalesce(colour, F.lit("gray")), F.lit("'>"),
                        F.upper(F.col("severity")), F.lit("</b>"))
    body = F.concat(
        F.lit("<p>"), severity, F.lit(": transaction <code>"), _html_escape(F.col("transaction_id")),
        F.lit("</code> lost us "), amount, F.lit(" ("), _html_escape(F.col("leakage_type")), F.lit(").</p><blockquote>"),
        _html_escape(F.coalesce(F.col("description"), F.lit(""))), F.lit("</blockquote><p><a href='"),
        F.lit(DASHBOARD_URL), F.col("finding_id"), F.lit("'>Open this finding</a></p><details><summary>How it was worked out"
                                                         "</summary><pre>"),
        _html_escape(F.coalesce(F.col("evidence"), F.lit("{}"))), F.lit("</pre></details>"))
    return assignments.select("finding_id", F.col("assigned_to").alias("recipient"),
                              F.concat(F.lit("To recover: "), amount, F.lit(", "), F.col("leakage_type")).alias("subject"),
                              body.alias("html"))
