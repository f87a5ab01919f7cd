"""How likely a finding is to be recovered, learned from closed cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A group's recovered share counts as much as that of so many cases of the wider group it belongs to.
PRIOR_CASES = 20


def recovery_odds(findings: DataFrame, since: Column) -> DataFrame:
    """``odds`` that each finding created from ``since`` on ends recovered, not written off.

    Learned from findings created and closed before that time. The estimate is
    the recovered share among closed findings of the same type and like amount
    (within a factor of two), drawn towards the share of the type, and that
    towards the share of all, the fewer cases there are. A type or amount
    never seen takes the share of the wider group; without any closed case the
    odds are even. Only what is known at detection is used.

    Returns finding_id, leakage_amount, odds (six decimals) and expected_amount.
    """
    amount = F.col("leakage_amount").cast("double")
    # Types may be missing, so both keys lie in structs, which compare missing values as equal.
    kind = F.struct("leakage_type").alias("kind")
    size = F.struct(F.when(amount > 0, F.floor(F.log2(amount))).alias("power")).alias("size")
    cases = findings.where((F.col("created_at") < since) & (F.col("resolved_at") < since)
                           & F.col("status").isin("recovered", "written_off")) \
        .groupBy(kind, size).agg(F.count_if(F.col("status") == "recovered").alias("won"), F.count("*").alias("n")) \
        .checkpoint()
    won, n = cases.agg(F.coalesce(F.sum("won"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    overall = F.lit((won + 1) / (n + 2))
    drawn = lambda won, n, wider: (won + PRIOR_CASES * wider) / (n + PRIOR_CASES)
    of_kind = Window.partitionBy("kind")
    learned = cases.withColumn("of_kind", drawn(F.sum("won").over(of_kind), F.sum("n").over(of_kind), overall)) \
        .withColumn("of_size", drawn(F.col("won"), F.col("n"), F.col("of_kind")))
    odds = F.round(F.coalesce("of_size", "of_kind", overall), 6)
    return findings.where(F.col("created_at") >= since).select(F.col("id").alias("finding_id"), "leakage_amount", kind, size) \
        .join(learned.select("kind", "size", "of_size"), ["kind", "size"], "left") \
        .join(learned.select("kind", "of_kind").distinct(), "kind", "left") \
        .select("finding_id", "leakage_amount", odds.alias("odds"),
                F.round(F.col("leakage_amount") * odds.cast(T.DecimalType(7, 6)), 2).cast(T.DecimalType(10, 2))
                .alias("expected_amount"))
