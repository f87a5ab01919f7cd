"""Shards of near-equal size through a fixed set of virtual slots."""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(doc_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, for ever the same whatever the number of shards."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def slot_loads(docs: DataFrame, slots: int = SLOTS) -> pa.Table:
    """Bytes and rows of every slot (slot, bytes, rows): at most ``slots`` rows."""
    return docs.groupBy(virtual_slot(F.col("doc_id"), slots).alias("slot")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"), F.count("*").alias("rows")).toArrow()


def rebalance(shard_of: np.ndarray, loads: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot-to-shard map until no single move brings two shards closer.

    Slots move from the fullest shard to the emptiest, each time the one that
    comes closest to half their difference. All other slots stay where they
    are, so growing to more shards moves little more than the new share.
    """
    shard_of = shard_of.copy()
    totals = np.bincount(shard_of, loads, shards)
    settled = np.zeros(shards, bool)  # shards whose slots are all too large to move
    while not settled.all():
        full, empty = int(np.where(settled, -1, totals).argmax()), int(totals.argmin())
        gap = totals[full] - totals[empty]
        movable = np.flatnonzero((shard_of == full) & (loads > 0) & (loads < gap))
        if not len(movable):
            settled[full] = True
            continue
        slot = movable[np.abs(loads[movable] - gap / 2).argmin()]
        shard_of[slot] = empty
        totals[full] -= loads[slot]
        totals[empty] += loads[slot]
    return shard_of


class SlotMap:
    """The versions of a slot-to-shard map, each a small table of its own in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def save(self, version: int, shard_of: np.ndarray) -> DataFrame:
        """Store a version that does not exist yet, and return it."""
        path = posixpath.join(self.folder, f"version={version}")
        rows = pa.table({"slot": np.arange(len(shard_of), dtype=np.int32), "shard": shard_of.astype(np.int32)})
        self.spark.createDataFrame(rows).coalesce(1).write.mode("error").parquet(path)
        return self.load(version)

    def latest(self) -> tuple[int, np.ndarray | None]:
        """The last version and each slot's shard in it; 0 and None before the first."""
        try:
            rows = self.spark.read.schema("slot int, shard int, version int").parquet(self.folder)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return 0, None
        version = rows.agg(F.max("version")).first()[0]
        return version, self.load(version).orderBy("slot").toArrow().column("shard").to_numpy()

    def load(self, version: int) -> DataFrame:
        """slot and shard of one version."""
        return self.spark.read.schema("slot int, shard int").parquet(
            posixpath.join(self.folder, f"version={version}"))


def shard_documents(docs: DataFrame, shards: int, slot_map: SlotMap, slots: int = SLOTS) -> DataFrame:
    """Deal all ``docs`` (doc_id, text) out to ``shards`` shards of near-equal bytes.

    Documents are hashed into ``slots`` virtual slots by doc_id and the bytes
    of each slot are summed up. The latest version of the slot map, rebalanced
    by those bytes, is stored as the next one and decides, so most slots stay
    in their shard when documents or shards are added. The first version deals
    the slots out in turn. A
    document counts its text's UTF-8 bytes and one more, so null and empty
    texts are spread as well.

    One row per row of ``docs``: row (all its columns), virtual_slot, shard
    and place, the row's number in its shard from 0, in the order of slot and
    doc_id. Rows without a doc_id share a slot, and so do repeated ones.
    """
    found = slot_loads(docs, slots)
    loads, rows = np.zeros(slots), np.zeros(slots, np.int64)
    loads[found.column("slot").to_numpy()] = found.column("bytes").to_numpy()
    rows[found.column("slot").to_numpy()] = found.column("rows").to_numpy()
    version, before_it = slot_map.latest()
    if before_it is None:
        version, before_it = 1, np.arange(slots) % shards
        slot_map.save(version, before_it)
    # Slots of shards that are no longer wanted start from the first ones.
    shard_of = rebalance(np.where(before_it < shards, before_it, np.arange(slots) % shards), loads, shards)
    before = np.zeros(slots, np.int64)
    for shard in range(shards):
        own = shard_of == shard
        before[own] = np.cumsum(rows[own]) - rows[own]
    starts = docs.sparkSession.createDataFrame(pa.table({"slot": np.arange(slots, dtype=np.int32), "before": before}))
    # One row a slot: the joined table has a fixed bound.
    slots_table = slot_map.save(version + 1, shard_of).join(starts, "slot").withColumnRenamed("slot", "virtual_slot")
    in_slot = Window.partitionBy("virtual_slot").orderBy("row.doc_id", F.xxhash64("row.text"))
    return docs.select(F.struct("*").alias("row"), virtual_slot(F.col("doc_id"), slots).alias("virtual_slot")) \
        .withColumn("nth", F.row_number().over(in_slot)) \
        .join(F.broadcast(slots_table), "virtual_slot") \
        .select("row", "virtual_slot", "shard", (F.col("before") + F.col("nth") - 1).alias("place"))
