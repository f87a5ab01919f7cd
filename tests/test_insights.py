"""Further leakage views against their reference SQL."""

from __future__ import annotations

import pytest

from leakwatch.plans import insights
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["weekly_seller_leakage", "discount_code_leakage",
                                  "pricing_rule_coverage"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    n = assert_same_rows(getattr(insights, name)(spark, root), root,
                         getattr(insights, name.upper() + "_SQL"))
    assert n > 0
