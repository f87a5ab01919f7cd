"""Combinations of values that leak more often than their parts."""

from __future__ import annotations

import pytest

from leakwatch.operators.patterns import leak_patterns
from leakwatch.plans import patterns
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(patterns.leak_patterns(spark, root), root, patterns.LEAK_PATTERNS_SQL)


def test_only_the_smallest_cause_is_named(spark):
    """Seller s1 leaks in one category only; a missing code is no value."""
    rows = [("s1", "books", "new", None, "underpriced")] * 30 + [("s1", "games", "new", None, None)] * 60 \
        + [("s2", "books", "new", "", None)] * 90 + [("s2", "games", None, "", "underpriced")] * 5
    table = spark.createDataFrame(
        rows, "seller_id string, category string, product_type string, discount_code string, leakage_type string")
    assert [tuple(row)[:7] for row in leak_patterns(table).collect()] == [
        ("underpriced", "s1", "books", None, None, 30, 30)]
    assert not leak_patterns(table.where("false")).count()
