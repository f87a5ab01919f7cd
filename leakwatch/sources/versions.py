"""Stored tables that jobs may change, kept as versions beside the original ones."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch import schemas
from leakwatch.session import work_path
from leakwatch.sources.tables import Store, table_path

_LOG = "version long, name string, path string"
# Names the folder in which changes last from one job to the next.
TABLES_FOLDER = "spark.leakwatch.tables.dir"


class ChangingStore(Store):
    """The tables of ``root`` with the changes that jobs wrote under ``folder``.

    A table is a list of Parquet folders. A change writes new folders first and
    then adds one small file to the log of versions, which names the folders of
    every changed table. Readers see the version before or the one after,
    for all tables together; a change that fails leaves no trace in the log.
    One job at a time may change a store. Old folders stay for open readers.

    Without ``folder``, the setting ``spark.leakwatch.tables.dir`` names it; where
    that is unset too, the changes go to a new folder and concern no other job.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None):
        super().__init__(spark, root)
        shared = spark.conf.get(TABLES_FOLDER, None)
        if shared:  # tables of different roots lie apart
            shared = posixpath.join(shared, hashlib.sha1(root.encode()).hexdigest()[:16])
        self.folder = folder or shared or work_path(spark, "tables", uuid.uuid4().hex)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        try:
            log = self.spark.read.schema(_LOG).parquet(posixpath.join(self.folder, "log"))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return 0, {}
        last = log.agg(F.max("version")).first()[0] or 0
        paths: dict[str, list[str]] = {}
        for row in log.where(F.col("version") == last).orderBy("name", "path").collect():
            paths.setdefault(row.name, []).append(row.path)
        return last, paths

    @property
    def version(self) -> int:
        """How many changes the tables have seen."""
        return self._current()[0]

    def table(self, name: str) -> DataFrame:
        """A stored table, or another output that a job wrote, as it is now."""
        paths = self._current()[1].get(name) or [table_path(self.root, name)]
        if name not in schemas.TABLES:
            return self.spark.read.parquet(*paths)
        # A table that is kept by day has the day as one more column.
        return self.spark.read.schema(schemas.TABLES[name]).parquet(*paths).select(*schemas.TABLES[name].fieldNames())

    def change(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
               place: dict[str, str] | None = None, split: str | None = None) -> None:
        """Replace whole tables and append rows to others, all in one step.

        ``place`` names folders that a job keeps itself as the new place of a
        table; ``split`` names a column by whose values the rows lie in folders apart.
        """
        version, paths = self._current()
        paths |= {name: [path] for name, path in (place or {}).items()}
        for changes, keep in ((replace or {}, False), (append or {}, True)):
            for name, rows in changes.items():
                path = posixpath.join(self.folder, name, uuid.uuid4().hex)
                if name in schemas.TABLES:
                    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])
                (rows.write.partitionBy(split) if split else rows.write).parquet(path)
                before = paths.get(name) or ([table_path(self.root, name)] if name in schemas.TABLES else [])
                paths[name] = [*before, path] if keep else [path]
        rows = [(version + 1, name, path) for name, held in paths.items() for path in held]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append") \
            .parquet(posixpath.join(self.folder, "log"))
