"""Recovery odds on cases that closed later, and on findings unlike any closed one."""

from __future__ import annotations

import os
from datetime import datetime

from leakwatch.functions.timeutil import utc_ts
from leakwatch.operators.odds import recovery_odds
from leakwatch.plans import claims
from leakwatch.sources.tables import Store
from tests.conftest import data_root

SINCE = datetime(2024, 3, 1)


def test_later_cases_are_foreseen(spark):
    root = os.path.join(data_root(), "sf0.1")
    findings = {row.id: row for row in Store(spark, root).leakage_findings.collect()}
    won = {key: float(row.status == "recovered") for key, row in findings.items() if row.status in ("recovered", "written_off")}
    known = [won[key] for key, row in findings.items()
             if key in won and row.created_at and row.created_at < SINCE and row.resolved_at and row.resolved_at < SINCE]
    rows = claims.recovery_odds(spark, root).collect()
    assert {row.finding_id for row in rows} == {k for k, row in findings.items() if row.created_at and row.created_at >= SINCE}
    closed = [(row.odds, won[row.finding_id]) for row in rows if row.finding_id in won]
    share = sum(known) / len(known)
    assert len(closed) > 1000
    assert sum((odds - end) ** 2 for odds, end in closed) < 0.8 * sum((share - end) ** 2 for _, end in closed)
    assert all(abs(float(row.leakage_amount) * row.odds - float(row.expected_amount)) <= 0.0051 for row in rows)


def test_unknown_types_take_the_overall_share(spark, odd):
    findings = Store(spark, odd).leakage_findings
    assert all(0 < row.odds < 1 for row in claims.recovery_odds(spark, odd).collect())
    none_closed = recovery_odds(findings.where("status = 'detected'"), utc_ts(SINCE))
    assert {row.odds for row in none_closed.collect()} == {0.5}
