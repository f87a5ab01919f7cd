"""The full cycle writes consistent outputs."""

from __future__ import annotations

from leakwatch.plans import cycle


def test_end_to_end_run_reports_every_stage(spark, sf001):
    rows = {r.stage: r.rows for r in cycle.end_to_end_run(spark, sf001).collect()}
    assert rows["assignments"] == 20 and rows["new_transactions"] > 0
