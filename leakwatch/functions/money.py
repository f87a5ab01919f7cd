"""Exact decimal money arithmetic.

Amounts stay decimals end to end: doubles flip the one-cent tolerance test
on a small share of rows. Rounding is half up, once, at the output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



def dec(value: str | Decimal | int) -> Column:
    """A decimal literal."""
    return F.lit(Decimal(str(value)))


def cents(col: Column, precision: int = 10) -> Column:
    """Round half up to cents and type as decimal(precision, 2)."""
    return F.round(col, 2).cast(T.DecimalType(precision, 2))


def percent_of(amount: Column, percent: Column) -> Column:
    """``amount x percent / 100``, exact (scale grows instead of rounding)."""
    return amount * percent * F.lit(Decimal("0.01"))


def ratio_percent(part: Column, whole: Column, scale: int, precision: int = 5) -> Column:
    """``100 x part / whole`` rounded half up to ``scale`` places; NULL if whole is 0.

    Computed on decimals so that the rounding is exact.
    """
    pct = F.try_divide(part.cast(T.DecimalType(38, 0)) * F.lit(Decimal(100)),
                       F.when(whole != 0, whole.cast(T.DecimalType(38, 0))))
    return F.round(pct, scale).cast(T.DecimalType(precision, scale))


def money_text(col: Column) -> Column:
    """Two decimals, no grouping commas: ``1234.5`` -> ``'1234.50'``."""
    return F.round(col, 2).cast(T.DecimalType(38, 2)).cast("string")


def plain_number_text(col: Column) -> Column:
    """A decimal as a plain number, trailing zeros dropped: 12.50 -> '12.5', 15.00 -> '15'."""
    text = col.cast("string")
    return F.when(text.contains("."),
                  F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
                  ).otherwise(text)
