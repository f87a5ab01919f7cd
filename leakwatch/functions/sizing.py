"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a rule table may hold and still be shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap whatever
    the table size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when its row count is bounded.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed partitions of the other side.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df
