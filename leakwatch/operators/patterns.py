"""Where leaks concentrate: attribute values that leak more often together than apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTES = ("seller_id", "category", "product_type", "discount_code")
_EXACT = T.DecimalType(38, 0)


def _parts(values: Column) -> Column:
    """All combinations that keep some of the ``values`` (a struct) and drop the rest, itself and the empty one included.

    A missing value is no value, so keeping or dropping it is the same combination.
    """
    return F.array_distinct(F.array(*(
        F.struct(*((values[name] if kept >> i & 1 else F.lit(None).cast("string")).alias(name)
                   for i, name in enumerate(ATTRIBUTES))) for kept in range(1 << len(ATTRIBUTES)))))


def leak_patterns(scored: DataFrame, min_findings: int = 20, lift: int = 2) -> DataFrame:
    """Combinations of one to four attribute values that leak ``lift`` times as often as each of their parts.

    ``scored`` has a row per transaction with the ``ATTRIBUTES`` and a
    leakage_type, null without a finding. Equal rows are counted first, so
    what is spread over the 16 combinations are counts, and a frequent value
    meets its combinations already summed up. A combination with enough
    findings has only parts with enough findings, so the comparison reads
    the frequent ones alone. Shares are compared by whole numbers.
    """
    values = F.struct(*(F.col(name) for name in ATTRIBUTES))
    cells = scored.groupBy(*ATTRIBUTES, "leakage_type").agg(F.count("*").alias("n")) \
        .select(F.explode(_parts(values)).alias("held"), "leakage_type", "n")
    counted = cells.groupBy("held", "leakage_type").agg(F.sum("n").alias("n"))
    # A combination has one count for each type of finding, so its list stays short.
    by_type = F.collect_list(F.struct("leakage_type", F.col("n").alias("findings")))
    frequent = counted.groupBy("held").agg(F.sum("n").alias("transactions"), by_type.alias("types")) \
        .select("held", "transactions", F.inline("types")) \
        .where(F.col("leakage_type").isNotNull() & (F.col("findings") >= min_findings)).checkpoint()
    parts = frequent.select(F.col("held").alias("part"), "leakage_type", F.col("findings").alias("part_findings"),
                            F.col("transactions").alias("part_transactions"))
    exact = lambda name: F.col(name).cast(_EXACT)
    stands_out = exact("findings") * exact("part_transactions") >= lift * exact("part_findings") * exact("transactions")
    share = F.expr("(20000 * findings + transactions) div (2 * transactions)")
    return frequent.withColumn("part", F.explode(_parts(F.col("held")))).where(F.col("part") != F.col("held")) \
        .join(parts, ["part", "leakage_type"]).groupBy("held", "leakage_type", "transactions", "findings") \
        .agg(F.bool_and(stands_out).alias("stands_out")).where("stands_out") \
        .select("leakage_type", "held.*", "transactions", "findings",
                (share.cast(T.DecimalType(20, 0)) / 100).cast(T.DecimalType(5, 2)).alias("share_percent"))
