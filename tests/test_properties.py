"""Properties that hold for any input: checked on the shipped and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakwatch.operators import findings as fnd
from leakwatch.operators import recovery as rec
from leakwatch.plans import scheduled, validation
from leakwatch.sources.tables import Store

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_commission_finding_per_transaction(spark, request, folder):
    found = validation.commission_validation(spark, request.getfixturevalue(folder))
    assert found.groupBy("transaction_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_invalid_code_stands_alone(spark, request, folder):
    found = validation.discount_validation(spark, request.getfixturevalue(folder))
    per = found.groupBy("transaction_id").agg(
        F.count_if(F.col("leakage_type") == "invalid_code").alias("invalid"),
        F.count(F.lit(1)).alias("n"))
    assert per.where("invalid > 0 AND n > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_severity_counts_add_up(spark, request, folder):
    days = scheduled.daily_report(spark, request.getfixturevalue(folder))
    bad = days.where(F.col("total_findings") < F.col("critical_findings")
                     + F.col("high_findings") + F.col("medium_findings")
                     + F.col("low_findings"))
    assert bad.count() == 0
    typed = days.select("total_findings", F.aggregate(
        F.map_values("leakage_by_type"), F.lit(0).cast("bigint"),
        lambda acc, v: acc + v["count"]).alias("by_type"))
    assert typed.where(F.col("total_findings") != F.col("by_type")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_assignee_loads_differ_by_at_most_one(spark, request, folder):
    s = Store(spark, request.getfixturevalue(folder))
    for policy_size in (20, 7):
        policy = rec.CODED.with_(queue_size=policy_size)
        loads = [r["count"] for r in rec.recovery_assignments(
            s.leakage_findings, s.recovery_team, policy).groupBy("assigned_to").count().collect()]
        assert max(loads) - min(loads) <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_repartitioning_changes_nothing(spark, request, folder):
    s = Store(spark, request.getfixturevalue(folder))
    cols = ["transaction_id", "leakage_type", "severity", "leakage_amount", "source"]
    plain = fnd.all_findings(s.txn_ledger, s.pricing_rules, s.discount_rules).select(*cols)
    shuffled = fnd.all_findings(s.txn_ledger.repartition(13, "seller_id"), s.pricing_rules,
                                s.discount_rules.repartition(3)).select(*cols)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, shuffled.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rerun_gives_the_same_findings(spark, request, folder):
    root = request.getfixturevalue(folder)
    first = sorted(map(tuple, validation.all_findings(spark, root).collect()))
    assert first == sorted(map(tuple, validation.all_findings(spark, root).collect()))
