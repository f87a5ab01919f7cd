"""Near-duplicate vectors against all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from leakwatch.llm import caps
from leakwatch.llm.caps import CapCode, near_duplicate_vectors


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def near_copies(rows, cosine, rng):
    aside = rng.normal(size=rows.shape)
    aside = unit(aside - (aside * rows).sum(-1, keepdims=True) * rows)
    return cosine * rows + np.sqrt(1 - cosine ** 2) * aside


@pytest.mark.parametrize("cap_rows", [16, 1024])
def test_links_equal_brute_force(spark, monkeypatch, cap_rows):
    monkeypatch.setattr(caps, "CAP_ROWS", cap_rows)
    rng = np.random.default_rng(3)
    rows = unit(rng.normal(size=(300, 24)))
    group = near_copies(np.repeat(rows[:1], 120, 0), 0.975, rng)  # some of its pairs lie below the limit
    chain = np.array([rows[1] * np.cos(a) + near_copies(rows[1], 0.0, np.random.default_rng(4)) * np.sin(a)
                      for a in np.arange(0, 3, 0.2)])
    vectors = [*rows, *near_copies(rows[100:200], 0.95, rng), *group, *chain, rows[5], rows[5], 7 * rows[6]]
    table = [(i, x.tolist(), i % 2 if i < 300 else 0) for i, x in enumerate(vectors)]
    size = len(table)
    table += [(size, None, 1), (size + 1, [0.0] * 24, 1), (size + 2, [0.0] * 24, 1), (size + 3, [float("nan")] * 24, 1),
              (size + 4, [None] * 24, 1), (size + 5, rows[7].tolist(), None), (size + 6, [], 1), (size + 7, [1.0], 1),
              (size + 8, [2.0], 1)]
    label = np.array([x[2] for x in table[:size]])
    linked = (unit(np.array(vectors)) @ unit(np.array(vectors)).T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(size)
    for _ in range(size):
        root = np.minimum(root, np.where(linked, root, size).min(1))
    expected = {i: (int(linked[i].sum()), int(root[i])) for i in range(size)}
    expected |= {i: (0, i) for i in range(size, size + 7)} | {size + 7: (1, size + 7), size + 8: (1, size + 7)}
    out = near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    assert all(row.kept == (row.component_id == row.vec_id) for row in out)
    assert {row.vec_id: (row.n_links, row.component_id) for row in out} == expected


def test_near_vectors_share_a_cap():
    """At the smallest cosine and with the most codewords."""
    rng, code = np.random.default_rng(6), CapCode(64, caps._MOST_CODES)
    rows = unit(rng.normal(size=(2000, 64)))
    found = zip(code.decode(rows), code.decode(near_copies(rows, 0.93, rng)))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in found]) > 0.98


def test_no_vectors(spark):
    assert not near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count()
