"""Rule lookups: the pricing rule and the discount rule of a transaction.

Rule tables are dimensions. They are broadcast when their row count is
proven small (``bounded_broadcast``); beyond that bound the lookup stays a
shuffle join, and adaptive execution splits the hot keys of the
transaction side (a dozen platform codes take most redemptions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwatch.functions.sizing import (DEFAULT_BROADCAST_ROWS, bounded_broadcast,
                                       row_count_at_most)

PRICING_RULE_FIELDS = ["id", "category", "product_type", "base_take_rate",
                       "minimum_price", "maximum_price"]
DISCOUNT_RULE_FIELDS = ["id", "code", "discount_type", "discount_value", "minimum_purchase",
                        "max_uses", "current_uses", "valid_from", "valid_until"]


def active_rules(rules: DataFrame) -> DataFrame:
    """Rows switched on; a NULL flag is off."""
    return rules.where(F.col("is_active") == F.lit(True))


def pricing_rule_lookups(pricing_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact ``(category, product_type)`` rules and per-category fallbacks.

    Both come from active rules only. The fallback of a category is its
    lowest-id active rule, so an unknown product type of a known category is
    still priced.
    """
    active = active_rules(pricing_rules)
    rule = F.struct(*[F.col(c) for c in PRICING_RULE_FIELDS])
    exact = (active.groupBy(F.col("category").alias("_rule_category"),
                            F.col("product_type").alias("_rule_product_type"))
             .agg(F.min_by(rule, F.col("id")).alias("_exact_rule")))
    fallback = (active.groupBy(F.col("category").alias("_fallback_category"))
                .agg(F.min_by(rule, F.col("id")).alias("_fallback_rule")))
    return exact, fallback


def attach_pricing_rule(transactions: DataFrame, pricing_rules: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``rule``: the exact active rule, else the category's lowest-id one.

    Comparison is exact and case-sensitive. ``rule`` is NULL when the
    category has no active rule.
    """
    exact, fallback = pricing_rule_lookups(pricing_rules)
    exact = bounded_broadcast(exact, max_broadcast_rows)
    fallback = bounded_broadcast(fallback, max_broadcast_rows)
    joined = (transactions
              .join(exact, (F.col("category") == F.col("_rule_category"))
                    & (F.col("product_type") == F.col("_rule_product_type")), "left")
              .join(fallback, F.col("category") == F.col("_fallback_category"), "left"))
    return (joined
            .withColumn("rule", F.coalesce(F.col("_exact_rule"), F.col("_fallback_rule")))
            .drop("_rule_category", "_rule_product_type", "_exact_rule",
                  "_fallback_category", "_fallback_rule"))


def discount_rule_lookup(discount_rules: DataFrame) -> DataFrame:
    """One row per code: its lowest-id active rule and its latest lapse.

    ``_lapsed_until`` is the earliest ``valid_until`` among the code's
    inactive rules; the documented policy reads a code whose only rules are
    inactive and lapsed as expired rather than unknown.
    """
    rule = F.struct(*[F.col(c) for c in DISCOUNT_RULE_FIELDS])
    is_active = F.col("is_active") == F.lit(True)
    return (discount_rules
            .groupBy(F.col("code").alias("_rule_code"))
            .agg(F.min_by(F.when(is_active, rule), F.when(is_active, F.col("id")))
                 .alias("discount_rule"),
                 F.min(F.when(~F.coalesce(is_active, F.lit(False)), F.col("valid_until")))
                 .alias("_lapsed_until")))


# A code with at least this many redemptions is joined apart (see below).
DEFAULT_HOT_KEY_ROWS = 5_000_000


def attach_discount_rule(requests: DataFrame, discount_rules: DataFrame,
                         code_col: str = "discount_code",
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                         hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Add ``discount_rule`` (NULL when the code has no active rule) and
    ``_lapsed_until``. Codes match exactly: case, spaces and Unicode matter.

    A lookup proven small is broadcast. Otherwise the join is split by key
    heat: codes with at least ``hot_key_rows`` redemptions (found by a
    partially aggregated count, so there are at most rows / hot_key_rows of
    them) meet a broadcast of just their own rules, and only the remaining
    rows are shuffled against the full lookup. A platform code holding a
    third of all redemptions then never lands in one task.
    """
    lookup = discount_rule_lookup(discount_rules)
    on = F.col(code_col) == F.col("_rule_code")
    if row_count_at_most(lookup, max_broadcast_rows):
        return requests.join(F.broadcast(lookup), on, "left").drop("_rule_code")
    hot = (requests.where(F.col(code_col).isNotNull()).groupBy(F.col(code_col).alias("_hot"))
           .count().where(F.col("count") >= hot_key_rows).select("_hot"))
    hot_lookup = lookup.join(F.broadcast(hot), F.col("_rule_code") == F.col("_hot"),
                             "left_semi")
    is_hot = requests.join(F.broadcast(hot), F.col(code_col) == F.col("_hot"), "left")
    hot_rows = (is_hot.where(F.col("_hot").isNotNull()).drop("_hot")
                .join(F.broadcast(hot_lookup), on, "left"))
    cold_rows = (is_hot.where(F.col("_hot").isNull()).drop("_hot")
                 .join(lookup, on, "left"))
    return hot_rows.unionByName(cold_rows).drop("_rule_code")
