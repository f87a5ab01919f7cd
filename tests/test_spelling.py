"""Misspelt keys: their findings against the validation SQL over a ledger with the spelling put right."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from leakwatch.operators.spelling import plain_spelling
from leakwatch.plans.spelling import misspelled_keys
from leakwatch.plans.validation import COMMISSION_VALIDATION_SQL, DISCOUNT_VALIDATION_SQL


def plain(text: str) -> str:
    narrow = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text)
    return "".join(c for c in narrow.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def expected(root: str) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("txn_ledger", "pricing_rules", "discount_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    out = {}
    for field, rules, key, sql in (("category", "pricing_rules", "category", COMMISSION_VALIDATION_SQL),
                                   ("discount_code", "discount_rules", "code", DISCOUNT_VALIDATION_SQL)):
        known, active = set(), defaultdict(set)
        for value, on in con.execute(f"SELECT {key}, is_active FROM {rules}").fetchall():
            known.add(value)
            if on:
                active[plain(value)].add(value)
        used = con.execute(f"SELECT {field}, count(*) FROM txn_ledger WHERE {field} IS NOT NULL GROUP BY 1").fetchall()
        found = {value: (sorted(active[plain(value)]), n) for value, n in used
                 if value not in known and plain(value) and active.get(plain(value))}
        con.execute("CREATE OR REPLACE TABLE fixes (value VARCHAR, meant VARCHAR)")
        con.executemany("INSERT INTO fixes VALUES (?, ?)",
                        [(value, meant[0]) for value, (meant, _) in found.items() if len(meant) == 1] or [("", "")])
        right = duckdb.connect()
        right.execute("SET TimeZone = 'UTC'")
        for name in ("pricing_rules", "discount_rules"):
            right.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
        ledger = con.sql(f"SELECT t.* REPLACE (f.meant AS {field}), t.{field} AS before "
                         f"FROM txn_ledger t JOIN fixes f ON t.{field} = f.value").to_arrow_table()
        right.register("held", ledger)
        right.execute("CREATE VIEW txn_ledger AS SELECT * FROM held")
        leaks = dict((row[0], row[1:]) for row in right.execute(
            f"SELECT before, count(*), sum(v.leakage_amount) FROM ({sql}) v JOIN held h ON h.id = v.transaction_id GROUP BY 1").fetchall())
        for value, (meant, n) in found.items():
            hidden = leaks.get(value, (0, Decimal(0))) if len(meant) == 1 else (None, None)
            out[field, value] = (meant, n, *hidden)
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_misspelled_keys(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = {(row.field, row.value): tuple(row)[2:] for row in misspelled_keys(spark, root).collect()}
    assert found and found == expected(root)


def test_plain_spelling(spark):
    # Full-width and spaced forms, a zero-width space, other scripts and no letter at all.
    texts = ["ＳＡＶＥ１０", " save_10 ", "SAVE​10", "Été 5", "٣٤", "²½", "--", "", "ＡＢ～"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in rows.select(plain_spelling(rows.text)).collect()] == [plain(text) for text in texts]
