"""Quality and maintenance jobs against their reference SQL."""

from __future__ import annotations

import pytest

from leakwatch.plans import upkeep as u
from tests.oracle import assert_same_rows

NAMES = ["exclude_sellers", "unpriced_transactions", "check_references", "duplicate_keys",
         "upsert_pricing_rules", "upsert_discount_rules", "purge_transactions",
         "reset_discount_uses", "apply_retention", "reopen_findings"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(u, name)(spark, root), root, getattr(u, name.upper() + "_SQL"))
