"""Validators against their reference SQL, on the shipped tables and the odd copy."""

from __future__ import annotations

import pytest

from leakwatch.plans import validation as v
from tests.oracle import assert_same_rows

CASES = [
    (v.commission_validation, v.COMMISSION_VALIDATION_SQL),
    (v.commission_loss_by_type, v.COMMISSION_LOSS_BY_TYPE_SQL),
    (v.marked_transactions, v.MARKED_TRANSACTIONS_SQL),
    (v.discount_validation, v.DISCOUNT_VALIDATION_SQL),
    (v.all_findings, v.ALL_FINDINGS_SQL),
    (v.free_trial_unpaid, v.FREE_TRIAL_UNPAID_SQL),
    (v.grade_severity, v.GRADE_SEVERITY_SQL),
    (v.running_discount_uses, v.RUNNING_DISCOUNT_USES_SQL),
    (v.revalidation_diff, v.REVALIDATION_DIFF_SQL),
    (v.documented_policy_findings, v.DOCUMENTED_POLICY_FINDINGS_SQL),
    (v.custom_rules, v.CUSTOM_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    n = assert_same_rows(job(spark, root), root, sql)
    assert n > 0


def test_both_sample_rules_find_something(spark, sf01):
    kinds = {row[0] for row in v.custom_rules(spark, sf01).select("leakage_type").distinct().collect()}
    assert {rule.leakage_type for rule in v.example_custom_rules()} <= kinds
