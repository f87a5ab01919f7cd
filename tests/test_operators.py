"""Small operators on made-up rows: defaults, selection, append, splits, slices."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal as D

from pyspark.sql import functions as F

from leakwatch.functions.ordering import global_rank
from leakwatch.functions.timeutil import utc_ts
from leakwatch.operators import daily, quality
from leakwatch.schemas import TRANSACTIONS
from leakwatch.sources.tables import Store

T0 = datetime(2024, 3, 10, 12, 0, tzinfo=timezone.utc)


def _ledger(spark, ids, created=T0):
    return spark.createDataFrame(
        [(i, "s", "b", "c", "p", D("10"), D("1"), D("10"), D("9"), None, False, False,
          D("0"), created, None) for i in ids], TRANSACTIONS)


def test_apply_defaults_fills_only_absent_columns(spark):
    # Made-up rule rows: one with an explicit NULL minimum, one without the column.
    partial = spark.createDataFrame([(1, "c", "p", D("10"), None)],
                                    "id bigint, category string, product_type string, "
                                    "base_take_rate decimal(5,2), minimum_price decimal(10,2)")
    [row] = quality.apply_defaults(partial, "pricing_rules", utc_ts(T0)).collect()
    assert row.minimum_price is None and row.is_active is True
    assert row.created_at.replace(tzinfo=timezone.utc) == T0
    bare = spark.createDataFrame([(1, "c", "p", D("10"))],
                                 "id bigint, category string, product_type string, "
                                 "base_take_rate decimal(5,2)")
    [row] = quality.apply_defaults(bare, "pricing_rules", utc_ts(T0)).collect()
    assert row.minimum_price == D("0.00")


def test_split_references_partitions_findings(spark):
    ledger = _ledger(spark, ["a"])
    findings = spark.createDataFrame([("f1", "a"), ("f2", "gone"), ("f3", "a")],
                                     "id string, transaction_id string")
    valid, rejected = quality.split_references(findings, ledger)
    assert sorted(r.id for r in valid.collect()) == ["f1", "f3"]
    assert [r.id for r in rejected.collect()] == ["f2"]


def test_day_slice_is_half_open(spark):
    start = datetime(2024, 3, 10, tzinfo=timezone.utc)
    rows = _ledger(spark, ["in"], created=start).unionByName(
        _ledger(spark, ["out"], created=datetime(2024, 3, 11, tzinfo=timezone.utc)))
    [row] = daily.day_slice(rows, utc_ts(start)).collect()
    assert row.id == "in" and row.display_date == "Sunday, March 10, 2024"


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000) \
        .repartition(7)
    ranked = global_rank(df, [F.col("k").desc()], "r").collect()
    assert sorted((r.r, r.k) for r in ranked) == [(i, 4999 - i) for i in range(5000)]


def test_command_line_lists_every_job():
    from leakwatch.__main__ import jobs
    names = set(jobs())
    assert {"commission_validation", "daily_report", "stream_findings", "end_to_end_run",
            "transaction_intake", "financial_impact", "upsert_pricing_rules"} <= names
    assert len(names) >= 68


def test_scan_reads_json_and_csv_copies(spark, sf001, tmp_path):
    from leakwatch.sources.tables import read_table, scan_table
    rules = read_table(spark, sf001, "discount_rules")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    rules.write.option("timestampFormat", micros).json(str(tmp_path / "discount_rules.json"))
    rules.write.option("header", "true").option("timestampFormat", micros) \
        .csv(str(tmp_path / "discount_rules.csv"))
    want = sorted(map(tuple, rules.where("is_active").orderBy("id").collect()))
    for fmt in ("json", "csv"):
        got = scan_table(spark, str(tmp_path), "discount_rules", where="is_active", fmt=fmt)
        assert sorted(map(tuple, got.collect())) == want, fmt


def test_one_pass_stores_good_and_refused_rows_and_counts_rules(spark, sf001, tmp_path):
    rules = Store(spark, sf001).pricing_rules
    wrong = rules.limit(3).withColumn("base_take_rate", F.lit(-1).cast("decimal(5,2)"))
    seen = quality.store_checked(rules.union(wrong), "pricing_rules", str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert seen["rows"] == rules.count() + 3 and seen["base_take_rate_out_of_range"] == 3 == stored.where("not valid").count()
