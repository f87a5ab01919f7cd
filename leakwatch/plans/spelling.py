"""Which misspelt keys keep transactions from their rule, and what that hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.operators import spelling
from leakwatch.sources.tables import Store


def misspelled_keys(spark: SparkSession, root: str) -> DataFrame:
    """Categories and discount codes that only their spelling parts from a rule.

    Where one active key fits, its transactions are validated once more with
    it, to show the findings that the spelling hides; where several fit, that
    is left open (NULL). One row per field and value.
    """
    s = Store(spark, root)
    found = None
    for field, rules, key, leaks in (
            ("category", s.pricing_rules, "category", spelling.hidden_commission_leaks),
            ("discount_code", s.discount_rules, "code", spelling.hidden_discount_leaks)):
        # Cut off here, or the ledger would be counted again for each use.
        values = spelling.misspelled_values(s.txn_ledger, field, rules, key).checkpoint()
        hidden = leaks(s.txn_ledger, values, rules)
        clear = F.size("suggestions") == 1
        rows = values.join(hidden, "value", "left").select(
            F.lit(field).alias("field"), "value", "suggestions", "transactions",
            F.when(clear, F.coalesce("findings", F.lit(0))).cast("bigint").alias("findings"),
            F.when(clear, F.coalesce("leakage", F.lit(0))).cast("decimal(20,2)").alias("leakage"))
        found = rows if found is None else found.unionByName(rows)
    return found
