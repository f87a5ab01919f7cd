"""A dense 0-based rank over a total order, computed without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the row's 0-based position in ``order`` (a total order).

    A window without PARTITION BY would pull every row into one task. Here
    the rows are range-partitioned and sorted, each row takes its partition
    index and local position from ``monotonically_increasing_id``, and the
    per-partition counts (one small row per partition) are prefix-summed and
    joined back. The sorted result is checkpointed to the shared checkpoint
    folder so that both uses see the same partitioning, even after an
    executor is lost.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_mono", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mono"), _LOCAL_BITS))
               .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
               .drop("_mono")
               .checkpoint(eager=True))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .select("_part", "_offset")
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
