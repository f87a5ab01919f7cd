"""Typed reads of the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema, so that column pruning and filter pushdown reach the scan
and a drifted file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch import schemas


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema.

    ``fmt`` is ``parquet`` (the default), ``json`` (one object per line) or
    ``csv`` (with a header); the declared schema is applied in every case,
    so nothing is inferred and timestamps parse as ISO 8601.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(table_path(root, name, fmt))


class Store:
    """The stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def scan_table(spark: SparkSession, root: str, name: str,
               where: Column | str | None = None,
               order_by: list[Column | str] | None = None,
               limit: int | None = None,
               columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Typed read of a stored table with a caller's filter, order and limit.

    Stands in for the REST reads of a hosted database: the filter and the
    projection are pushed into the Parquet scan; an order with a limit plans
    as a single top-k (TakeOrderedAndProject) instead of a full sort.
    """
    df = read_table(spark, root, name, fmt)
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    if columns:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df
