"""Preference pairs against their reference SQL. The conversations are made up."""

from __future__ import annotations

import duckdb
import pytest

from leakwatch.llm.preferences import PREFERENCE_PAIRS_SQL, preference_pairs

ASK, TURNS = {"role": "user", "content": "Hi"}, "array<struct<role string, content string>>"


def reply(text, role="assistant"):
    return {"role": role, "content": text}


def check(spark, path):
    table = duckdb.connect()
    table.execute(f"CREATE VIEW preference_pairs AS SELECT * FROM read_parquet('{path}')")
    plain = lambda row: (row[0], [tuple(turn.values() if isinstance(turn, dict) else turn) for turn in row[1]], *row[2:])
    found = sorted(plain(tuple(row)) for row in preference_pairs(spark.read.parquet(path)).collect())
    assert found == sorted(plain(row) for row in table.execute(PREFERENCE_PAIRS_SQL).fetchall())
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tables_equal_reference_sql(spark, request, folder):
    assert check(spark, f"{request.getfixturevalue(folder)}/preference_pairs.parquet")


def test_unusable_and_contradicting_rows(spark, tmp_path):
    good, bad, other = [ASK, reply("Yes")], [ASK, reply("No")], [ASK, reply("Maybe")]
    rows = [(5, good, bad), (3, good, bad), (4, bad, good), (3, good, bad),  # two against one: the pair 3 stays
            (6, good, other), (7, other, good),  # a draw
            (8, good, good), (9, good, None), (10, None, None), (11, good, []), (12, good, [ASK]), (13, good, [ASK, None]),
            (14, good, [ASK, reply(None)]), (15, good, [ASK, reply("　 \n")]), (16, good, [ASK, reply("No", "Assistant")]),
            (17, [reply("a"), reply("b")], [reply("a"), reply("c")]), (18, [ASK, reply("x")], [ASK, reply("x ")]),
            (19, [ASK, reply("​")], [ASK, reply("y")])]
    spark.createDataFrame(rows, f"pair_id long, chosen {TURNS}, rejected {TURNS}").write.parquet(str(tmp_path / "t"))
    assert [(row[0], row[-1]) for row in check(spark, f"{tmp_path}/t/*.parquet")] == [(3, 2), (18, 1), (19, 1)]
