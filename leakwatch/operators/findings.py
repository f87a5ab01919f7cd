"""The findings table: one set fed by both validators.

A finding's id is derived from its natural key ``(transaction_id,
leakage_type)``, so re-validating a transaction or re-running a job yields
the same id and an append can skip what is already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwatch.operators.commission import CustomRule, commission_findings
from leakwatch.operators.discounts import (check_discounts, discount_findings,
                                           ledger_discount_requests)
from leakwatch.policy import CODED, Policy

FINDING_COLUMNS = ["id", "transaction_id", "leakage_type", "severity", "leakage_amount",
                   "expected_amount", "actual_amount", "description", "status",
                   "assigned_to", "assigned_at", "resolved_at", "resolution_notes",
                   "created_at", "evidence", "updated_at"]


def finding_id(transaction_id: Column, leakage_type: Column) -> Column:
    """Deterministic id of a finding from its natural key."""
    return F.md5(F.concat_ws(":", transaction_id, leakage_type))


def all_findings(transactions: DataFrame, pricing_rules: DataFrame,
                 discount_rules: DataFrame, policy: Policy = CODED,
                 custom_rules: tuple[CustomRule, ...] = ()) -> DataFrame:
    """Commission and discount findings of the same transactions in one set.

    The two validators emit disjoint leakage types; ``source`` tells them
    apart. Discount findings carry 0 as expected and actual amounts.
    """
    commission = (commission_findings(transactions, pricing_rules, policy, custom_rules)
                  .withColumn("source", F.lit("commission")))
    discount = (discount_findings(check_discounts(ledger_discount_requests(transactions),
                                                  discount_rules, policy))
                .drop("discount_code")
                .withColumn("source", F.lit("discount")))
    return commission.unionByName(discount)


def as_stored_findings(findings: DataFrame, created_at: Column | None = None,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Shape new findings as rows of the findings table (status ``detected``),
    keeping the ``extra`` columns after the table's own."""
    created = created_at if created_at is not None else F.col("created_at")
    out = (findings
           .withColumn("id", finding_id(F.col("transaction_id"), F.col("leakage_type")))
           .withColumn("created_at", created)
           .withColumn("updated_at", created))
    for name in ["assigned_to", "resolution_notes"]:
        out = out.withColumn(name, F.lit(None).cast("string"))
    for name in ["assigned_at", "resolved_at"]:
        out = out.withColumn(name, F.lit(None).cast("timestamp"))
    return out.select(*FINDING_COLUMNS, *extra)


def append_findings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` whose natural key is not stored yet; never twice per
    (transaction, type) within ``new`` either."""
    key = ["transaction_id", "leakage_type"]
    first = Window.partitionBy(*key).orderBy(F.col("created_at").asc_nulls_last(), F.col("id"))
    fresh = (new.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n"))
    return fresh.join(stored.select(*key), key, "left_anti")


def earliest_stored_findings(stored: DataFrame) -> DataFrame:
    """One stored finding per (transaction_id, leakage_type): the earliest
    created, ties by id (re-validation repeats a finding under a new id)."""
    pick = F.struct(F.col("created_at").isNull().alias("_late"), F.col("created_at"),
                    F.col("id"))
    return (stored.groupBy("transaction_id", "leakage_type")
            .agg(F.min_by(F.struct("severity", "leakage_amount"), pick).alias("_kept"))
            .select("transaction_id", "leakage_type", "_kept.severity",
                    "_kept.leakage_amount"))


def revalidation_diff(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """New, missing and changed findings between a recomputation and the store.

    Pairs are compared by (transaction_id, leakage_type); equal pairs drop out.
    """
    key = ["transaction_id", "leakage_type"]
    comp = computed.select(*key, F.col("severity").alias("computed_severity"),
                           F.col("leakage_amount").alias("computed_amount"))
    kept = earliest_stored_findings(stored).select(
        *key, F.col("severity").alias("stored_severity"),
        F.col("leakage_amount").alias("stored_amount"))
    in_stored = F.col("_s")
    change = (F.when(F.col("_c").isNull(), F.lit("missing"))
              .when(in_stored.isNull(), F.lit("new"))
              .when(~F.col("stored_severity").eqNullSafe(F.col("computed_severity"))
                    | ~F.col("stored_amount").eqNullSafe(F.col("computed_amount")),
                    F.lit("changed")))
    both = (kept.withColumn("_s", F.lit(True))
            .join(comp.withColumn("_c", F.lit(True)), key, "full_outer"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", "stored_severity", "computed_severity",
                    "stored_amount", "computed_amount"))
