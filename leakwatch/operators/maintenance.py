"""Table maintenance as DataFrame -> DataFrame jobs.

Parquet tables take no UPDATE, DELETE or MERGE; each job returns the new
table (and what it removed or rejected) for the caller to write to a new
path or over whole partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwatch.functions.text import like_any
from leakwatch.schemas import DISCOUNT_TYPES


def _latest_per_key(updates: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """The latest update per key; a key whose latest rows tie and differ is dropped.

    Whole-row copies are removed first, so any remaining tie is a conflict.
    """
    latest = Window.partitionBy(*key)
    return (updates
            .withColumn("_max", F.max(order_col).over(latest))
            .where(F.col(order_col) == F.col("_max"))
            .withColumn("_ties", F.count(F.lit(1)).over(latest))
            .where(F.col("_ties") == 1)
            .drop("_max", "_ties"))


def _new_ids(rows: DataFrame, existing: DataFrame, order: list[str]) -> DataFrame:
    """Give new rows ids above every existing id, in ``order``.

    New keys come from a rule-change feed, so the global numbering runs over
    a small set.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = rows.withColumn("_n", F.row_number().over(Window.orderBy(*order)))
    return (numbered.crossJoin(top)
            .withColumn("id", (F.col("_top") + F.col("_n")).cast("bigint"))
            .drop("_n", "_top"))


def pricing_update_rejects() -> Column:
    rate = F.col("base_take_rate")
    return F.when(rate.isNull() | (rate < 0) | (rate > 100), F.lit("rate_out_of_range"))


def upsert_pricing_rules(rules: DataFrame, updates: DataFrame,
                         as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Merge rule changes by exact (category, product_type).

    Returns ``(new_rules, rejected)``. A matched rule takes rate, minimum and
    active flag from the latest change and keeps id, maximum_price and
    created_at; ``updated_at`` is stamped. An unseen key becomes a new rule.
    """
    key = ["category", "product_type"]
    distinct = updates.dropDuplicates()
    checked = distinct.withColumn("reason", pricing_update_rejects())
    rejected = checked.where(F.col("reason").isNotNull())
    winners = _latest_per_key(checked.where(F.col("reason").isNull()).drop("reason"),
                              key, "submitted_at")
    w = winners.select(*key, *[F.col(c).alias("_u_" + c) for c in
                               ["base_take_rate", "minimum_price", "maximum_price",
                                "is_active"]])
    merged = rules.join(w, key, "left")
    matched = F.col("_u_base_take_rate").isNotNull()
    updated = merged.select(
        "id", *key,
        F.when(matched, F.col("_u_base_take_rate")).otherwise(F.col("base_take_rate"))
        .alias("base_take_rate"),
        F.when(matched, F.col("_u_minimum_price")).otherwise(F.col("minimum_price"))
        .alias("minimum_price"),
        "maximum_price",
        F.when(matched, F.col("_u_is_active")).otherwise(F.col("is_active")).alias("is_active"),
        "created_at",
        F.when(matched, as_of).otherwise(F.col("updated_at")).alias("updated_at"))
    fresh = winners.join(rules.select(*key), key, "left_anti")
    added = _new_ids(fresh, rules, key).select(
        "id", *key, "base_take_rate", "minimum_price", "maximum_price", "is_active",
        as_of.alias("created_at"), as_of.alias("updated_at"))
    return updated.unionByName(added), rejected


def rules_over_time(rules: DataFrame, updates: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pricing rules of every period between submitted changes, and the transactions keyed to theirs.

    A period begins with each time of submission; the one before all of them
    has the stored rules. Both results carry the number of the period before
    the category, so any check that looks rules up by category finds those in
    force at the sale. All periods are merged in one pass. There are as many
    copies of the rules as periods, and both tables are small; the times, one
    a change, are the only values that pass through the driver.
    """
    valid = updates.where(pricing_update_rejects().isNull() & F.col("submitted_at").isNotNull())
    times = [row[0] for row in valid.select(F.unix_micros("submitted_at")).distinct().orderBy(F.unix_micros("submitted_at")).collect()]
    starts = F.array(*map(F.lit, times)).cast("array<bigint>")
    keyed = lambda period: F.concat(period.cast("string"), F.lit("|"), F.col("category"))
    periods = lambda first: F.explode(F.sequence(first, F.lit(len(times)))).alias("period")
    number = lambda at: F.size(F.filter(starts, lambda start: start <= F.unix_micros(at)))
    merged, _ = upsert_pricing_rules(
        rules.select("*", periods(F.lit(0))).withColumn("category", keyed(F.col("period"))).drop("period"),
        valid.select("*", periods(number("submitted_at"))).withColumn("category", keyed(F.col("period"))).drop("period"),
        F.lit(None).cast("timestamp"))
    sold = F.when(F.col("created_at").isNotNull(), number("created_at")).otherwise(0)
    return merged, transactions.withColumn("category", keyed(sold))


def discount_update_rejects() -> Column:
    kind = F.col("discount_type")
    value = F.col("discount_value")
    return (F.when(kind.isNull() | ~kind.isin(*DISCOUNT_TYPES), F.lit("unknown_discount_type"))
            .when(value.isNull(), F.lit("missing_value"))
            .when((kind == "percentage") & ((value < 0) | (value > 100)),
                  F.lit("percentage_out_of_range"))
            .when((kind == "fixed_amount") & (value < 0), F.lit("negative_fixed_amount")))


DISCOUNT_RULE_FIELDS = ["discount_type", "discount_value", "minimum_purchase", "max_uses",
                        "valid_from", "valid_until", "is_active"]


def upsert_discount_rules(rules: DataFrame, updates: DataFrame,
                          as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Merge code changes by exact code. Returns ``(new_rules, rejected)``.

    A matched code takes the seven rule fields from its latest change and
    keeps id, current_uses and created_at; an unseen code starts with 0 uses.
    """
    distinct = updates.dropDuplicates()
    checked = distinct.withColumn("reason", discount_update_rejects())
    rejected = checked.where(F.col("reason").isNotNull())
    winners = _latest_per_key(checked.where(F.col("reason").isNull()).drop("reason"),
                              ["code"], "submitted_at")
    w = winners.select("code", F.lit(True).alias("_matched"),
                       *[F.col(c).alias("_u_" + c) for c in DISCOUNT_RULE_FIELDS])
    merged = rules.join(w, "code", "left")
    matched = F.col("_matched") == F.lit(True)
    updated = merged.select(
        "id", "code",
        *[F.when(matched, F.col("_u_" + c)).otherwise(F.col(c)).alias(c)
          for c in DISCOUNT_RULE_FIELDS[:4]],
        "current_uses",
        *[F.when(matched, F.col("_u_" + c)).otherwise(F.col(c)).alias(c)
          for c in DISCOUNT_RULE_FIELDS[4:]],
        "created_at")
    fresh = winners.join(rules.select("code"), "code", "left_anti")
    added = _new_ids(fresh, rules, ["code"]).select(
        "id", "code", *DISCOUNT_RULE_FIELDS[:4], F.lit(0).alias("current_uses"),
        *DISCOUNT_RULE_FIELDS[4:], as_of.alias("created_at"))
    return updated.unionByName(added), rejected


def purge_transactions(transactions: DataFrame, findings: DataFrame,
                       patterns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete transactions whose id matches any LIKE pattern, cascading to
    their findings. Returns ``(kept_transactions, kept_findings, removed)``;
    ``removed`` lists ``(kind, row_id)``."""
    doomed = like_any(F.col("id"), patterns)
    removed_txn = transactions.where(doomed).select(F.col("id").alias("_tid"))
    kept_txn = transactions.where(~doomed)
    by_pattern = like_any(F.col("transaction_id"), patterns)
    candidates = findings.join(removed_txn, F.col("transaction_id") == F.col("_tid"), "left") \
        .withColumn("_gone", by_pattern | F.col("_tid").isNotNull())
    kept_f = candidates.where(~F.col("_gone")).drop("_tid", "_gone")
    removed_f = candidates.where(F.col("_gone"))
    removed = (removed_txn.select(F.lit("transaction").alias("kind"), F.col("_tid").alias("row_id"))
               .unionByName(removed_f.select(F.lit("finding").alias("kind"),
                                             F.col("id").alias("row_id"))))
    return kept_txn, kept_f, removed


def reset_discount_uses(rules: DataFrame, pattern: str) -> DataFrame:
    """Zero the use counter of codes matching a LIKE pattern."""
    return rules.withColumn("current_uses",
                            F.when(like_any(F.col("code"), pattern), F.lit(0))
                            .otherwise(F.col("current_uses")))


def retention_cutoff(as_of: Column, days: int) -> Column:
    return as_of - F.make_dt_interval(F.lit(days))


def apply_retention(findings: DataFrame, summaries: DataFrame, cutoff: Column,
                    cutoff_date: Column, drop_dates: list | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Archive closed findings created before ``cutoff`` and summaries dated
    before ``cutoff_date`` (plus any ``drop_dates``).

    Returns ``(kept_findings, archived_findings, kept_summaries,
    archived_summaries)``; kept and archived partition each table.
    """
    closed_old = (F.col("status").isin("recovered", "written_off")
                  & F.coalesce(F.col("created_at") < cutoff, F.lit(False)))
    old_day = F.coalesce(F.col("report_date") < cutoff_date, F.lit(False))
    if drop_dates:
        old_day = old_day | F.col("report_date").isin(*drop_dates)
    return (findings.where(~closed_old), findings.where(closed_old),
            summaries.where(~old_day), summaries.where(old_day))


def reopen_findings(findings: DataFrame, pattern: str) -> DataFrame:
    """Send findings of transactions matching a LIKE pattern back to
    ``detected`` and clear their assignee."""
    hit = like_any(F.col("transaction_id"), pattern)
    return (findings
            .withColumn("status", F.when(hit, F.lit("detected")).otherwise(F.col("status")))
            .withColumn("assigned_to", F.when(hit, F.lit(None).cast("string"))
                        .otherwise(F.col("assigned_to"))))


