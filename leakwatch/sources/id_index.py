"""Ids in buckets, so that a few of them are found without reading all."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.sources.sinks import overwrite_partitions

# Enough for some hundred million ids; an index keeps the number it was begun with.
BUCKETS = 64


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of its schema before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


class IdIndex:
    """A table of rows by ``id``, each in the folder of its bucket and of the batch that wrote it.

    ``fields`` are the columns beside ``id``. A lookup names the buckets of
    the ids it wants, at most ``buckets`` small numbers, and Spark lists and
    reads no other folder.
    """

    def __init__(self, spark: SparkSession, path: str, fields: str = "", buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.schema = ", ".join(filter(None, ["id string", fields, "bucket int", "batch_id bigint"]))

    def bucket(self, id_column: Column) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(self.buckets)).cast("int")

    def buckets_of(self, ids: DataFrame) -> list[int]:
        """The buckets that hold the ``id`` values of ``ids``."""
        return sorted(row[0] for row in ids.select(self.bucket(F.col("id"))).distinct().collect())

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Keep ``rows`` as what the batch wrote, in place of what an earlier try of it did."""
        filled = rows.withColumns({"bucket": self.bucket(F.col("id")), "batch_id": F.lit(batch_id).cast("bigint")})
        overwrite_partitions(filled.repartition("bucket").sortWithinPartitions("bucket", "id"),
                             self.path, ["bucket", "batch_id"])

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def lookup(self, buckets: list[int], before: int | None = None) -> DataFrame:
        """All rows in ``buckets`` that batches before ``before`` wrote."""
        rows = self.read().where(F.col("bucket").isin(buckets))
        return rows if before is None else rows.where(F.col("batch_id") < F.lit(before))


class LedgerIds:
    """The ids of a stored table, indexed file by file.

    ``refresh`` reads only files that came since the last time. If a file
    that was indexed has gone, its ids may have gone too, and a new
    generation of the index is built from all files.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def refresh(self, table: DataFrame) -> IdIndex:
        log = posixpath.join(self.folder, "files")
        seen = read_or_empty(self.spark, log, "generation int, batch int, file string")
        last = seen.agg(F.max("generation"), F.max("batch")).first()
        generation, batch = last[0] or 0, 0 if last[1] is None else last[1] + 1
        known = {row.file for row in seen.where(F.col("generation") == generation).select("file").collect()}
        files = set(table.inputFiles())
        if known - files:
            generation, known = generation + 1, set()
        index = IdIndex(self.spark, posixpath.join(self.folder, f"generation-{generation}"), buckets=self.buckets)
        if new := sorted(files - known):
            index.write(self.spark.read.schema("id string").parquet(*new).where("id is not null"), batch)
            self.spark.createDataFrame([(generation, batch, file) for file in new], seen.schema) \
                .coalesce(1).write.mode("append").parquet(log)
        return index
