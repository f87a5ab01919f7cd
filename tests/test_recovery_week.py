"""A week at the recovery desk against a replay event by event."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from leakwatch.operators.recovery import ALLOWED_MOVES
from leakwatch.plans.changes import recovery_week
from leakwatch.sources.tables import Store
from leakwatch.sources.versions import ChangingStore

START = datetime(2024, 3, 25)


def replayed(store: Store) -> tuple[dict, set]:
    found = {row.id: row.asDict() for row in store.leakage_findings.collect()}
    team = [row.email for row in store.recovery_team.orderBy("slot").collect()]
    updates = {row.update_id: row for row in store.finding_updates.collect()
               if START <= row.changed_at < START + timedelta(days=7)}
    events = [(START + timedelta(hours=4 * run), 0, "", None) for run in range(42)]
    events += [(row.changed_at, 1, row.update_id, row) for row in updates.values()]
    changed, refused = set(), set()
    for at, _, _, update in sorted(events, key=lambda event: event[:3]):
        if update is None:
            queue = sorted((-row["leakage_amount"], row["created_at"] or datetime.max, row["id"]) for row in found.values()
                           if row["status"] == "detected" and (row["created_at"] or at) <= at)
            for place, (_, _, key) in enumerate(queue[:20]):
                found[key] |= {"status": "investigating", "assigned_to": team[place % len(team)], "assigned_at": at}
                changed.add(key)
        elif (row := found.get(update.finding_id)) and (row["status"], update.new_status) in ALLOWED_MOVES:
            row["status"] = update.new_status
            if update.new_status in ("recovered", "written_off"):
                row["resolved_at"] = at
            changed.add(row["id"])
        else:
            refused.add(update.update_id)
    names = ("id", "status", "assigned_to", "assigned_at", "resolved_at")
    return {key: tuple(found[key][name] for name in names) for key in changed}, refused


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_equals_a_replay_event_by_event(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    rows = recovery_week(spark, root, str(tmp_path / "tables")).collect()
    expected, refused = replayed(Store(spark, root))
    assert len(rows) == len(expected) and {row.id: tuple(row) for row in rows} == expected
    after = ChangingStore(spark, root, str(tmp_path / "tables"))
    assert {row.update_id for row in after.table("refused_status_changes").collect()} == refused
    assert {row.id: row.status for row in after.leakage_findings.collect() if row.id in expected} == {
        key: row[1] for key, row in expected.items()}
