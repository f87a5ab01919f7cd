"""Categories and codes that miss their rule by their spelling alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwatch.functions.money import cents
from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.operators.commission import score_transactions
from leakwatch.operators.discounts import check_discounts
from leakwatch.operators.rules import active_rules
from leakwatch.policy import CODED, Policy

# The full-width forms of the ASCII characters from ! to ~.
_FULL_WIDTH = range(0xFF01, 0xFF5F)
_TO_ASCII = 0xFEE0


def plain_spelling(text: Column) -> Column:
    """``text`` in lower-case ASCII forms, with letters and decimal digits only."""
    narrow = F.translate(text, "".join(map(chr, _FULL_WIDTH)), "".join(chr(c - _TO_ASCII) for c in _FULL_WIDTH))
    return F.regexp_replace(F.lower(narrow), r"[^\p{L}\p{Nd}]", "")


def misspelled_values(transactions: DataFrame, column: str, rules: DataFrame, key: str) -> DataFrame:
    """Values of ``column`` that equal no rule's ``key`` but are spelt like that of an active one.

    One row per value: value, transactions and suggestions, the keys it may
    mean. The ledger is counted by value first, so only distinct values are joined.
    """
    used = transactions.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")) \
        .agg(F.count(F.lit(1)).alias("transactions"))
    unknown = used.join(rules.select(F.col(key).alias("value")), "value", "left_anti") \
        .withColumn("plain", plain_spelling(F.col("value"))).where("plain <> ''")
    meant = active_rules(rules).select(F.col(key).alias("meant"), plain_spelling(F.col(key)).alias("plain"))
    return unknown.join(meant, "plain").groupBy("value", "transactions") \
        .agg(F.sort_array(F.collect_set("meant")).alias("suggestions"))


def _respelt(transactions: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The transactions with a value that has one suggestion, with that in its place and the old one as ``value``."""
    fixes = values.where(F.size("suggestions") == 1).select(F.col("value"), F.col("suggestions")[0].alias("_meant"))
    return transactions.join(bounded_broadcast(fixes), F.col(column) == F.col("value")) \
        .withColumn(column, F.col("_meant")).drop("_meant")


def hidden_commission_leaks(transactions: DataFrame, values: DataFrame, pricing_rules: DataFrame,
                            policy: Policy = CODED) -> DataFrame:
    """Per misspelt category: findings and leakage that its transactions have under the rule they mean."""
    scored = score_transactions(_respelt(transactions, "category", values), pricing_rules, policy)
    return scored.where(F.col("leakage_type").isNotNull()).groupBy("value") \
        .agg(F.count(F.lit(1)).alias("findings"), F.sum(cents(F.col("leak"))).alias("leakage"))


def hidden_discount_leaks(transactions: DataFrame, values: DataFrame, discount_rules: DataFrame,
                          policy: Policy = CODED) -> DataFrame:
    """Per misspelt discount code: findings and leakage that its redemptions have under the rule they mean."""
    requests = _respelt(transactions, "discount_code", values).select(
        F.col("id").alias("transaction_id"), "discount_code", "gross_amount", "commission_amount", "net_to_seller",
        F.col("created_at").alias("used_at"), "value")
    return check_discounts(requests, discount_rules, policy).select("value", F.explode("issues").alias("issue")) \
        .groupBy("value").agg(F.count(F.lit(1)).alias("findings"), F.sum("issue.leakage_amount").alias("leakage"))
