"""Tables kept in one folder a day, so that a job reads and rewrites only the days it needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.sources.id_index import read_or_empty
from leakwatch.sources.sinks import overwrite_partitions


class DayTable:
    """A Parquet table partitioned by ``day`` and by ``load``, the name of what brought the rows.

    Writing a load again replaces its own rows of the days that it has, and
    nothing else, so a load that is repeated after a failure counts once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.path, self.columns = spark, path, schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("load", T.StringType())])

    def read(self, days: list[date | None] | None = None) -> DataFrame:
        """The rows of ``days`` (None among them: rows without a day), or of all; Spark opens no other folder."""
        rows = read_or_empty(self.spark, self.path, self.schema)
        if days is None:
            return rows
        wanted = F.col("day").isin([day for day in days if day])
        return rows.where(wanted | F.col("day").isNull() if None in days else wanted)

    def write(self, rows: DataFrame, load: str) -> None:
        """Keep ``rows``, which have their ``day``, as those of ``load``.

        Spark first brings the rows of a day together, and splits a day too large for one task.
        """
        overwrite_partitions(rows.select(*self.columns, "day", F.lit(load).alias("load")).hint("rebalance", F.col("day")),
                             self.path, ["day", "load"])
