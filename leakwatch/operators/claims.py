"""What sellers owe, and charges far below those of comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.operators.recovery import END_STATES

_DAY_MICROS = 86_400_000_000


def seller_statements(findings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every open claim of each seller, numbered by time of sale, with a running balance.

    Repeated findings of one transaction and type are one claim, closed as soon
    as one of them is. Lines are numbered within a seller's day and start from
    the totals of the days before, so a large seller is spread over many tasks.
    """
    earliest = F.struct(F.col("created_at").isNull().alias("late"), "created_at", "id")
    claims = findings.groupBy("transaction_id", "leakage_type").agg(
        F.min_by("leakage_amount", earliest).alias("amount_due"),
        F.bool_or(F.coalesce(F.col("status").isin(*END_STATES), F.lit(False))).alias("closed")) \
        .where("not closed and amount_due > 0")
    sales = ledger.select(F.col("id").alias("transaction_id"), "seller_id", F.col("created_at").alias("sold_at"))
    lines = claims.join(sales, "transaction_id").withColumn("day", F.coalesce(
        F.floor(F.unix_micros("sold_at") / F.lit(_DAY_MICROS)), F.lit(1 << 40)))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("seller_id", "day").agg(F.count("*").alias("n"), F.sum("amount_due").alias("due")) \
        .select("seller_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
                F.coalesce(F.sum("due").over(earlier), F.lit(0)).alias("due_before"))
    in_day = Window.partitionBy("seller_id", "day").orderBy(
        F.col("sold_at").asc_nulls_last(), "transaction_id", "leakage_type") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.join(days, ["seller_id", "day"]).select(
        "seller_id", (F.col("lines_before") + F.count("*").over(in_day)).alias("line_no"), "transaction_id",
        "leakage_type", "sold_at", "amount_due",
        (F.col("due_before") + F.sum("amount_due").over(in_day)).cast(T.DecimalType(20, 2)).alias("balance"))


def commission_anomalies(scored: DataFrame) -> DataFrame:
    """Transactions charged far less commission than others of their category and product type.

    ``scored`` is the ledger after the commission check. Rates are whole
    hundredths of a percent, so a group's quartiles come from its counts per
    rate, at most 10,001 of them, and not from a sort of its rows.
    """
    group = ["category", "product_type"]
    cents = lambda name: (F.col(name) * 100).cast("long")
    rows = scored.where("commission_amount >= 0 and net_to_seller >= 0 and commission_amount + net_to_seller > 0") \
        .select("id", *group, cents("commission_amount").alias("charged"),
                (cents("commission_amount") + cents("net_to_seller")).alias("base"),
                F.col("leakage_type").isNotNull().alias("known")) \
        .withColumn("rate", F.expr("(20000 * charged + base) div (2 * base)"))
    counts = rows.groupBy(*group, "rate").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.select(*group, "rate", F.sum("n").over(up_to).alias("seen"), F.sum("n").over(whole).alias("all"))
    quartiles = reached.groupBy(*group).agg(*(
        F.min(F.when(F.col("seen") * 4 >= F.col("all") * k, F.col("rate"))).alias(f"q{k}") for k in (1, 2, 3)))
    return rows.join(quartiles, group).withColumn("short", F.expr("base * q2 - 10000 * charged")) \
        .where("2 * rate < 2 * q1 - 3 * (q3 - q1) and short > 10000").select(
            F.col("id").alias("transaction_id"), *group,
            (F.col("rate") / F.lit(100)).cast(T.DecimalType(5, 2)).alias("rate"),
            (F.col("q2") / F.lit(100)).cast(T.DecimalType(5, 2)).alias("typical_rate"),
            (F.expr("(2 * short + 10000) div 20000").cast(T.DecimalType(14, 0)) / F.lit(100))
            .cast(T.DecimalType(12, 2)).alias("shortfall"), "known")
