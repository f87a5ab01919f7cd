"""Golden and boundary cases of both validators, under both policies.

All rows here are made up for the test: a small rule set and one
transaction per case.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from leakwatch.operators import commission as com
from leakwatch.operators import quality
from leakwatch.policy import CODED, DOCUMENTED
from leakwatch.schemas import DISCOUNT_RULES, PRICING_RULES, TRANSACTIONS

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# slot: (category, product_type, rate, minimum, active); id = slot + 1
PRICING = {
    0: ("photography", "service", "15", "50", True),
    1: ("photography", "digital_product", "20", "25", True),
    2: ("consulting", "service", "12.5", "100", True),
    3: ("design", "service", "18", "75", True),
    4: ("writing", "service", "10", "30", True),
    5: ("video", "service", "15", "150", True),
    6: ("software", "digital_product", "25", "50", True),
    7: ("music", "service", "12", "40", False),
}

# id: (code, type, value, minimum, max_uses, uses, from_days, until_days, active)
DISCOUNTS = {
    1: ("SAVE10", "percentage", "10", "50", 100, 15, -30, 60, True),
    2: ("EXPIRED", "percentage", "15", "100", 50, 20, -180, -30, False),
    3: ("MAXED", "fixed_amount", "10", "50", 10, 10, -60, 30, True),
    4: ("VIP20", "percentage", "20", "200", 20, 5, -10, 90, True),
    5: ("FIXED5", "fixed_amount", "5", "25", None, 8, -20, 40, True),
    6: ("LAPSED", "percentage", "10", "0", 1000, 3, -90, -15, True),
    7: ("OPENEND", "percentage", "5", "0", None, 0, -90, None, True),
    8: ("EDGE", "percentage", "10", "0", 1000, 0, 0, 10, True),
    9: ("ALLBAD", "percentage", "10", "200", 5, 5, -90, -1, True),
}


@pytest.fixture(scope="module")
def rules(spark):
    pricing = spark.createDataFrame(
        [(slot + 1, c, p, D(r), D(m), None, a, AS_OF, AS_OF)
         for slot, (c, p, r, m, a) in PRICING.items()], PRICING_RULES)
    discounts = spark.createDataFrame(
        [(i, code, t, D(v), D(m), mx, u, AS_OF + timedelta(days=f),
          None if until is None else AS_OF + timedelta(days=until), a, AS_OF)
         for i, (code, t, v, m, mx, u, f, until, a) in DISCOUNTS.items()], DISCOUNT_RULES)
    return pricing, discounts


def _txn(spark, rows):
    """rows: (id, slot or (category, product_type), gross, commission, rate, net, code, trial)"""
    out = []
    for tid, slot, gross, comm, rate, net, code, trial in rows:
        cat, ptype = (PRICING[slot][0], PRICING[slot][1]) if isinstance(slot, int) else slot
        out.append((tid, "seller_1", "buyer_1", cat, ptype, D(gross), D(comm),
                    None if rate is None else D(rate), D(net), code, trial, False, D("0"),
                    AS_OF, None))
    return spark.createDataFrame(out, TRANSACTIONS)


def _commission(spark, rules, rows, policy):
    found = com.commission_findings(_txn(spark, rows), rules[0], policy).collect()
    return {r.transaction_id: (r.leakage_type, r.severity, r.leakage_amount) for r in found}


COMMISSION_CASES = [
    # id, slot, gross, commission, rate, net, code, trial, coded, documented
    ("clean", 0, "100", "15", "15", "85", None, False, None, None),
    ("case1", 0, "100", "0", "0", "100", None, False,
     ("missing_commission", "critical", "15.00"), ("missing_commission", "critical", "15.00")),
    ("case2", 0, "100", "10", "10", "90", None, False,
     ("wrong_rate", "medium", "5.00"), ("wrong_rate", "high", "5.00")),
    ("case3", 0, "30", "4.50", "15", "25.50", None, False,
     None, ("underpriced", "medium", "0.00")),
    ("case4", 2, "0", "0", "0", "0", None, True, None, ("free_trial_unpaid", "medium", "0.00")),
    ("case5", 0, "100", "12", "15", "88", None, False,
     ("unknown", "low", "3.00"), ("wrong_rate", "high", "3.00")),
    ("discounted", 0, "100", "13.50", "15", "76.50", "SAVE10", False,
     ("unknown", "low", "1.50"), None),
    ("large", 5, "5000", "750", "15", "4250", None, False, None, None),
    ("digital", 1, "100", "20", "20", "80", None, False, None, None),
    ("batch_a", 0, "150", "22.50", "15", "127.50", None, False, None, None),
    ("batch_b", 0, "200", "0", "0", "200", None, False,
     ("missing_commission", "critical", "30.00"), ("missing_commission", "critical", "30.00")),
]


@pytest.mark.parametrize("policy", [CODED, DOCUMENTED], ids=["coded", "documented"])
def test_commission_golden_cases(spark, rules, policy):
    got = _commission(spark, rules, [c[:8] for c in COMMISSION_CASES], policy)
    want = {}
    for case in COMMISSION_CASES:
        expected = case[8] if policy is CODED else case[9]
        if expected:
            want[case[0]] = (expected[0], expected[1], D(expected[2]))
    assert got == want


def test_commission_boundaries(spark, rules):
    got = _commission(spark, rules, [
        ("gap_001", 0, "100", "14.99", "15", "85.01", None, False),
        ("gap_002", 0, "100", "14.98", "15", "85.02", None, False),
        ("wr_50", 0, "1000", "100", "10", "900", None, False),
        ("wr_5001", 0, "1000", "99.99", "10", "900.01", None, False),
        ("over", 0, "100", "20", "20", "80", None, False),
        ("null_rate", 0, "100", "10", None, "90", None, False),
        ("zero_below_min", 0, "40", "0", "0", "40", None, False),
        ("fallback", ("photography", "bundle"), "100", "10", "10", "90", None, False),
        ("no_rule", 7, "100", "0", "0", "100", None, False),
    ], CODED)
    assert got == {
        "gap_002": ("unknown", "low", D("0.02")),
        "wr_50": ("wrong_rate", "medium", D("50.00")),
        "wr_5001": ("wrong_rate", "high", D("50.01")),
        "null_rate": ("wrong_rate", "medium", D("5.00")),
        "zero_below_min": ("missing_commission", "critical", D("6.00")),
        "fallback": ("wrong_rate", "medium", D("5.00")),
    }
    unpriced = quality.unpriced_transactions(
        _txn(spark, [("no_rule", 7, "1", "0", "0", "1", None, False)]), rules[0])
    assert [r.id for r in unpriced.collect()] == ["no_rule"]


DISCOUNT_CASES = [
    ("case6", "SAVE10", "100", "13.50", "76.50", set(), set()),
    ("case7", "EXPIRED", "100", "13.50", "76.50", {("invalid_code", "high", "0.00")},
     {("expired_code", "high", "0.00")}),
    ("case8", "MAXED", "100", "13.50", "76.50", {("exceeded_uses", "medium", "0.00")},
     {("exceeded_uses", "medium", "0.00")}),
    ("case9", "SAVE10", "30", "3.82", "23.18", {("below_minimum", "medium", "0.00")},
     {("below_minimum", "medium", "0.00")}),
    ("case10", "SAVE10", "100", "12.75", "72.25",
     {("incorrect_discount_amount", "medium", "5.00")},
     {("incorrect_discount_amount", "high", "5.00")}),
    ("example", "EXPIRED", "100", "13.50", "71.50", {("invalid_code", "high", "0.00")},
     {("expired_code", "high", "0.00")}),
]


def test_constraint_quarantine(spark):
    rows = _txn(spark, [("ok", 0, "100", "15", "15", "86", None, False),
                        ("bad", 0, "100", "15", "101", "86.01", None, False)])
    valid, rejected = quality.check_constraints(rows, "txn_ledger")
    assert [r.id for r in valid.collect()] == ["ok"]
    [bad] = rejected.collect()
    assert set(bad.violations) == {"commission_rate_out_of_range", "unbalanced"}
