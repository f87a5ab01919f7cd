"""Data-quality operators: keys, references, exclusions and unpriced rows.

Plain Parquet tables enforce no keys or constraints, so these checks run as
jobs and split rows instead of refusing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.operators.rules import active_rules
from leakwatch.schemas import TABLES


def duplicate_keys(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Key values of ``table`` that occur more than once; NULL keys skipped.

    ``key_name`` is ``table.col`` or ``table.(a,b)``; ``key_value`` joins the
    parts with ``|`` (dates as yyyy-MM-dd).
    """
    cols = [F.col(c) for c in key]
    name = f"{table}.{key[0]}" if len(key) == 1 else f"{table}.({','.join(key)})"
    not_null = cols[0].isNotNull()
    for c in cols[1:]:
        not_null = not_null & c.isNotNull()
    return (df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("key_name"),
                    F.concat_ws("|", *[c.cast("string") for c in cols]).alias("key_value"),
                    "occurrences"))


def check_references(findings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every finding with ``valid``: its transaction exists in the ledger."""
    ids = transactions.select(F.col("id").alias("_tid")).distinct() \
        .withColumn("_found", F.lit(True))
    return (findings.join(ids, F.col("transaction_id") == F.col("_tid"), "left")
            .withColumn("valid", F.coalesce(F.col("_found"), F.lit(False)))
            .drop("_tid", "_found"))


def split_references(findings: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): findings with and without their transaction."""
    ids = transactions.select(F.col("id").alias("_tid"))
    cond = F.col("transaction_id") == F.col("_tid")
    return (findings.join(ids, cond, "left_semi"), findings.join(ids, cond, "left_anti"))


def exclude_sellers(transactions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Transactions of sellers not on the exclusion list (exact match)."""
    listed = bounded_broadcast(excluded.select(F.col("seller_id").alias("_sid")).distinct())
    return transactions.join(listed, F.col("seller_id") == F.col("_sid"), "left_anti")


def unpriced_transactions(transactions: DataFrame, pricing_rules: DataFrame) -> DataFrame:
    """Transactions whose category has no active pricing rule (exact match)."""
    priced = bounded_broadcast(
        active_rules(pricing_rules).select(F.col("category").alias("_cat")).distinct())
    return transactions.join(priced, F.col("category") == F.col("_cat"), "left_anti")


def _violations(checks: list[tuple[str, Column]]) -> Column:
    """array of the names of the failed checks; a check that is NULL passes."""
    return F.array_compact(F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name))
                                     for name, failed in checks]))


def _not_null(cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"{c}_missing", F.col(c).isNull()) for c in cols]


def _longer(limits: dict[str, int]) -> list[tuple[str, Column]]:
    return [(f"{c}_too_long", F.length(F.col(c)) > n) for c, n in limits.items()]


def constraint_checks(table: str) -> list[tuple[str, Column]]:
    """The row constraints of a stored table as (name, failed) pairs."""
    if table == "txn_ledger":
        return (_not_null(["id", "seller_id", "buyer_id", "category", "product_type",
                           "gross_amount", "commission_amount", "net_to_seller"])
                + _longer({"id": 100, "seller_id": 100, "buyer_id": 100, "category": 100,
                           "product_type": 50, "discount_code": 50})
                + [("gross_amount_negative", F.col("gross_amount") < 0),
                   ("commission_amount_negative", F.col("commission_amount") < 0),
                   ("net_to_seller_negative", F.col("net_to_seller") < 0),
                   ("commission_rate_out_of_range",
                    (F.col("commission_rate") < 0) | (F.col("commission_rate") > 100)),
                   ("unbalanced", F.col("gross_amount") <
                    F.col("commission_amount") + F.col("net_to_seller") - F.lit(1))])
    if table == "leakage_findings":
        return (_not_null(["transaction_id", "leakage_type", "severity", "leakage_amount"])
                + _longer({"transaction_id": 100, "leakage_type": 50, "severity": 20,
                           "status": 20, "assigned_to": 100})
                + [("severity_unknown",
                    ~F.col("severity").isin("critical", "high", "medium", "low")),
                   ("status_unknown", ~F.col("status").isin(
                       "detected", "investigating", "recovering", "recovered",
                       "written_off"))])
    if table == "pricing_rules":
        return (_not_null(["category", "product_type", "base_take_rate"])
                + _longer({"category": 100, "product_type": 50})
                + [("base_take_rate_out_of_range",
                    (F.col("base_take_rate") < 0) | (F.col("base_take_rate") > 100))])
    if table == "discount_rules":
        kind, value = F.col("discount_type"), F.col("discount_value")
        return (_not_null(["code", "discount_type", "discount_value"])
                + _longer({"code": 50, "discount_type": 20})
                + [("discount_type_unknown", ~kind.isin("percentage", "fixed_amount")),
                   ("percentage_out_of_range",
                    (kind == "percentage") & ((value < 0) | (value > 100))),
                   ("fixed_amount_negative", (kind == "fixed_amount") & (value < 0))])
    raise ValueError(f"no constraints declared for {table}")


def check_constraints(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry ``violations``.

    Plain Parquet tables enforce no CHECK constraints, so a writer runs this
    before appending and quarantines what fails.
    """
    checked = df.withColumn("violations", _violations(constraint_checks(table)))
    return (checked.where(F.size("violations") == 0).drop("violations"),
            checked.where(F.size("violations") > 0))


def store_checked(df: DataFrame, table: str, path: str) -> dict[str, int]:
    """Write ``df`` to ``path``, rows that keep the table's constraints apart from those that break one.

    They lie in the folders ``valid=true`` and ``valid=false``, the latter with
    their ``violations``. Spark counts the rows and each broken rule while it
    writes; returns those counts by rule, and all rows as ``rows``.
    """
    rules = constraint_checks(table)
    seen = Observation()
    broken = {name: F.count_if(F.coalesce(failed, F.lit(False))).alias(name) for name, failed in rules}
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *broken.values()) \
        .withColumn("violations", _violations(rules)).withColumn("valid", F.size("violations") == 0) \
        .write.partitionBy("valid").parquet(path)
    return seen.get


# Column defaults of the stored tables; ``None`` means NULL, "as_of" the load time.
DEFAULTS = {
    "pricing_rules": {"minimum_price": "0.00", "is_active": True, "created_at": "as_of",
                      "updated_at": "as_of"},
    "discount_rules": {"minimum_purchase": "0.00", "current_uses": 0, "valid_from": "as_of",
                       "is_active": True, "created_at": "as_of"},
    "txn_ledger": {"is_free_trial": False, "has_leakage": False, "leakage_amount": "0.00",
                   "created_at": "as_of"},
    "leakage_findings": {"status": "detected", "created_at": "as_of"},
    "daily_leakage_summary": {"total_transactions": 0, "transactions_with_leakage": 0, "total_leakage_amount": "0.00",
                              "total_findings": 0, "critical_findings": 0, "high_findings": 0, "medium_findings": 0,
                              "low_findings": 0, "created_at": "as_of"},
}


def apply_defaults(df: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Add the table's absent columns with their defaults, typed as declared.

    Only missing columns are filled: an explicit NULL stays NULL.
    """
    schema = TABLES[table]
    out = df
    for field in schema.fields:
        if field.name in df.columns:
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = as_of if default == "as_of" else F.lit(default)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                      *[c for c in df.columns if c not in schema.fieldNames()])
