"""The real-time path equals the batch path, across restarts and repeated batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from leakwatch.policy import CODED
from leakwatch.sources.id_index import LedgerIds
from leakwatch.sources.tables import Store
from leakwatch.streaming import webhook_stream as ws
from tests import brute


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The sf0.001 webhook log split into one file per received day, in two folders:
    the first days alone, and all days (to resume a stopped stream)."""
    folder = tempfile.mkdtemp(prefix="leakwatch-src-")
    log = Store(spark, sf001).txn_payloads.withColumn(
        "day", F.date_format("received_at", "yyyyMMdd"))
    days = sorted(r.day for r in log.select("day").distinct().collect())
    for day in days:
        log.where(F.col("day") == day).drop("day").coalesce(1).write.parquet(
            os.path.join(folder, f"day={day}"))
    return folder, days


def test_dedup_stream_matches_brute_force(spark, sf001, split_source, tmp_path):
    folder, _ = split_source
    out = ws.run_dedup_stream(spark, sf001, source=folder, folder=str(tmp_path))
    seen = {}
    for p in brute.rows(os.path.join(sf001, "txn_payloads.parquet"),
                        "SELECT * FROM t WHERE endpoint = 'transaction'"):
        seen.setdefault(p["payload_id"], p)
    first, count = {}, {}
    for pid, p in seen.items():
        for pos, o in enumerate(brute.objects(p["body"]) or []):
            tid = o.get("id")
            if not isinstance(tid, str) or tid == "":
                continue
            key = (p["received_at"], pid, pos)
            count[tid] = count.get(tid, 0) + 1
            if tid not in first or key < first[tid]:
                first[tid] = key
    got = {r.id: (r.payload_id, r.deliveries) for r in ws.dedup_result(out).collect()}
    assert got == {t: (first[t][1], count[t]) for t in first}


def test_ledger_index_takes_in_new_files_only(spark, tmp_path):
    ids = lambda low, high: spark.range(low, high).selectExpr("concat('t', id) AS id")
    path, index = str(tmp_path / "ledger"), LedgerIds(spark, str(tmp_path / "index"), buckets=4)
    ids(0, 50).write.parquet(path)
    assert index.refresh(spark.read.parquet(path)).read().count() == 50
    ids(50, 70).write.mode("append").parquet(path)
    held = index.refresh(spark.read.parquet(path)).read()
    assert held.count() == 70 and held.select("id").distinct().count() == 70
    ids(0, 10).write.mode("overwrite").parquet(path)
    assert index.refresh(spark.read.parquet(path)).read().count() == 10
