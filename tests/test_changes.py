"""Jobs that change stored tables, run again and stopped halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakwatch.plans import changes, upkeep
from leakwatch.sources.tables import Store
from leakwatch.sources.versions import ChangingStore
from tests.oracle import assert_same_rows


def test_second_intake_appends_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path)
    before = ChangingStore(spark, sf001, folder).txn_ledger.count()
    new = changes.transaction_intake(spark, sf001, folder).count()
    assert new > 0
    assert changes.transaction_intake(spark, sf001, folder).count() == 0
    assert ChangingStore(spark, sf001, folder).txn_ledger.count() == before + new


def test_second_recovery_run_takes_the_next_findings(spark, sf001, tmp_path):
    runs = [{r.finding_id for r in changes.recovery_assignment(spark, sf001, str(tmp_path)).collect()}
            for _ in range(2)]
    assert len(runs[0]) == len(runs[1]) == 20 and not runs[0] & runs[1]


def test_failed_change_leaves_the_tables_readable(spark, sf001, tmp_path):
    store = ChangingStore(spark, sf001, str(tmp_path))
    before = store.discount_rules.count()
    broken = store.discount_rules.withColumn("code", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        store.change(replace={"pricing_rules": store.pricing_rules.limit(0), "discount_rules": broken})
    assert store.discount_rules.count() == before and store.pricing_rules.count() > 0


def test_status_changes_reach_the_stored_findings(spark, sf001, tmp_path):
    moved = {r.id: r.status for r in changes.advance_status(spark, sf001, str(tmp_path)).collect()}
    stored = {r.id: r.status for r in ChangingStore(spark, sf001, str(tmp_path)).leakage_findings.collect()}
    assert moved and all(stored[i] == status for i, status in moved.items())


@pytest.mark.parametrize("name", ["upsert_pricing_rules", "upsert_discount_rules", "purge_transactions",
                                  "reset_discount_uses", "reopen_findings", "apply_retention"])
def test_changed_tables_match_reference_sql(spark, odd, name):
    assert_same_rows(getattr(changes, name)(spark, odd), odd, getattr(upkeep, name.upper() + "_SQL"))


def test_findings_without_their_transaction_are_stored_apart(spark, odd, tmp_path):
    found = changes.check_references(spark, odd, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, upkeep.check_references(spark, odd).collect()))
    folders = {part for file in found.inputFiles() for part in file.split("/") if part.startswith("valid=")}
    assert folders == {"valid=true", "valid=false"}


def test_constraints_of_the_stored_tables(spark, odd, tmp_path):
    found = {(row.table_name, row.rule): row.violations for row in changes.constraint_violations(spark, odd, str(tmp_path)).collect()}
    ledger = Store(spark, odd).txn_ledger
    assert found["txn_ledger", "gross_amount_negative"] == ledger.where("gross_amount < 0").count()
    assert found["leakage_findings", "status_unknown"] == Store(spark, odd).leakage_findings.where(
        "status not in ('detected', 'investigating', 'recovering', 'recovered', 'written_off')").count()
