"""Daily summary and recovery jobs against reference SQL and brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from leakwatch.plans import scheduled as sch
from tests import brute
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["daily_report", "recovery_assignment",
                                  "assignment_backlog_schedule"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    n = assert_same_rows(getattr(sch, name)(spark, root), root,
                         getattr(sch, name.upper() + "_SQL"))
    assert n > 0


LEVEL = {"detected": 0, "investigating": 1, "recovering": 2, "recovered": 3, "written_off": 3}


def _brute_advance(root):
    findings = {f["id"]: f for f in brute.rows(os.path.join(root, "leakage_findings.parquet"))}
    updates = {}
    for u in brute.rows(os.path.join(root, "finding_updates.parquet")):
        updates.setdefault(u["update_id"], u)
    per = defaultdict(list)
    for u in updates.values():
        per[u["finding_id"]].append(u)
    out = {}
    for fid, ups in per.items():
        if fid not in findings:
            continue
        f = findings[fid]
        status, resolved, notes, n = f["status"], f["resolved_at"], f["resolution_notes"], 0
        for u in sorted(ups, key=lambda u: (u["changed_at"], u["update_id"])):
            new = u["new_status"]
            if new in LEVEL and status in LEVEL and LEVEL[new] == LEVEL[status] + 1:
                status, n = new, n + 1
                if new in ("recovered", "written_off"):
                    resolved, notes = u["changed_at"], u["notes"]
        if n:
            out[fid] = (status, resolved, notes, n)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_advance_status_matches_sequential_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = _brute_advance(root)
    got = {r.id: r for r in sch.advance_status(spark, root).collect()}
    assert set(got) == set(want)
    for fid, (status, resolved, notes, n) in want.items():
        r = got[fid]
        assert (r.status, r.resolution_notes, r.accepted_updates) == (status, notes, n)
        if resolved is None:
            assert r.resolved_at is None
        else:
            assert r.resolved_at == resolved.astimezone(
                __import__("datetime").timezone.utc).replace(tzinfo=None)
