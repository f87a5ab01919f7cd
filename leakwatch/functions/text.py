"""Text predicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_any(col: Column, patterns: list[str] | tuple[str, ...] | str) -> Column:
    """SQL LIKE against any of ``patterns`` (``%`` any run, ``_`` one character).

    Case-sensitive. NULL input never matches.
    """
    if isinstance(patterns, str):
        patterns = [patterns]
    if not patterns:
        return F.lit(False)
    match = reduce(lambda a, b: a | b, [col.like(p) for p in patterns])
    return F.coalesce(match, F.lit(False))
