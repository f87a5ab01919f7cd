"""Seller statements, unusual charges, the effect of rule changes and refused changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from leakwatch.plans import claims, validation
from leakwatch.sources.tables import Store
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["seller_statements", "commission_anomalies"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(claims, name)(spark, root), root, getattr(claims, name.upper() + "_SQL"))


def test_impact_before_equals_the_commission_check(spark, sf001):
    got = claims.rule_change_impact(spark, sf001).agg(
        F.sum("transactions"), F.sum("findings_before"), F.sum("leakage_before")).first()
    found = validation.commission_validation(spark, sf001).agg(F.count("*"), F.sum("leakage_amount")).first()
    assert tuple(got) == (Store(spark, sf001).txn_ledger.count(), *found)


def test_refused_changes_carry_their_reasons(spark, sf001):
    got = {(r.feed, r.reason) for r in claims.refused_changes(spark, sf001).collect()}
    assert got <= {("finding", "unknown_finding"), ("finding", "unknown_status"), ("finding", "disallowed_move"),
                   ("pricing_rule", "rate_out_of_range"), ("discount_rule", "unknown_type"),
                   ("discount_rule", "value_out_of_range")}
    assert {feed for feed, _ in got} == {"finding", "pricing_rule", "discount_rule"}
