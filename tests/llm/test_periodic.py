"""Periodic runs against a search of every period at every place. All texts are made up."""

from __future__ import annotations

import random

from leakwatch.llm.periodic import collapse_periodic_runs


def runs_of(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            part = words[first:first + length]
            if length >= max(min_words, 2 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((first, length, period))
            first = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts() -> list[str | None]:
    rng, out = random.Random(2), []
    for size in [*range(40), *[60] * 60, 700]:
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(size)]
        if size % 2 and size > 3:
            at, period = rng.randrange(size - 3), rng.randrange(1, 9)
            words = [words[i if i < at else min(size - 1, at + (i - at) % period)] for i in range(size)]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out + [None, "", " \t\n", "é " * 3000, "a b " * 14, "a b c " * 5 + "d e " * 8 + "f " * 11, out[-1], " x y\fx y\vx y\rx y x y x y x"]


def test_runs_equal_brute_force(spark):
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {row.doc_id: row for row in collapse_periodic_runs(table).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        # The long text of one word has one run; every other period repeats that one.
        expected = runs_of(words, 12) if len(words) < 3000 else [(0, 3000, 1)]
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [(run.start, run.length, run.period) for run in found[doc_id].runs] == expected
        assert found[doc_id].collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()
    assert any(len(row.runs) > 1 for row in found.values())
    assert not collapse_periodic_runs(table.where("false")).count()
