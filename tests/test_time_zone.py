"""Results do not depend on the session time zone: days and hours are UTC."""

from __future__ import annotations

import pytest

from leakwatch.plans import insights, reports, scheduled, validation
from tests.oracle import assert_same_rows

JOBS = [(reports.transactions_per_day, reports.TRANSACTIONS_PER_DAY_SQL),
        (reports.hourly_processing, reports.HOURLY_PROCESSING_SQL),
        (scheduled.daily_report, scheduled.DAILY_REPORT_SQL),
        (insights.weekly_seller_leakage, insights.WEEKLY_SELLER_LEAKAGE_SQL),
        (validation.discount_validation, validation.DISCOUNT_VALIDATION_SQL)]


@pytest.fixture
def pacific(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_result_in_another_zone(pacific, sf001, job, sql):
    assert assert_same_rows(job(pacific, sf001), sf001, sql) > 0
