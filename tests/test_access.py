"""SQL by name over the stored tables and views."""

from __future__ import annotations

import pytest

from leakwatch.plans import changes, reports
from leakwatch.plans.access import OPEN_FINDINGS_PER_DAY_SQL, TABLE_NAMES, VIEWS, sql_access
from leakwatch.sources.tables import Store
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_default_statement_equals_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(sql_access(spark, root), root, OPEN_FINDINGS_PER_DAY_SQL)


def test_all_tables_and_views_answer_by_name(spark, sf001):
    s = Store(spark, sf001)
    expected = {name: s.table(table).count() for name, table in TABLE_NAMES.items()} \
        | {name: view(spark, sf001).count() for name, view in VIEWS.items()}
    statement = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in expected)
    assert {row.name: row.n for row in sql_access(spark, sf001, statement).collect()} == expected
    assert not {table.name for table in spark.catalog.listTables()} & set(expected)


def test_values_stay_values_and_own_views_stay(spark, sf001):
    spark.range(3).createOrReplaceTempView("transactions")
    try:
        text = "x' OR '1' = '1"
        found = sql_access(spark, sf001, "SELECT :text AS text, count(*) AS n FROM transactions WHERE seller_id = :text",
                           {"text": text}).first()
        assert (found.text, found.n) == (text, 0)
        assert spark.table("transactions").count() == 3
    finally:
        spark.catalog.dropTempView("transactions")


def test_views_show_what_jobs_changed(spark, sf001, tmp_path):
    changes.recovery_assignment(spark, sf001, str(tmp_path))
    statement = "SELECT count(*) AS n FROM active_high_value_findings WHERE status = 'investigating' AND assigned_at IS NOT NULL"
    with pytest.raises(Exception, match="assigned_at"):
        sql_access(spark, sf001, statement)  # the view has the columns of its report
    open_now = sql_access(spark, sf001, "SELECT id FROM active_high_value_findings WHERE status = 'investigating'", folder=str(tmp_path))
    before = reports.active_high_value_findings(spark, sf001).where("status = 'investigating'")
    assert open_now.count() > before.count()
