"""The tree of shared beginnings against a dictionary of all beginnings. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from leakwatch.llm.prefix_trie import DoubleArray, conversation_paths, ending_digests, prefix_tree


def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "hi", "é", "thanks", None, "no", f"t{rng.random()}"]))
    out = {i: [turn() for _ in range(rng.randrange(7))] for i in range(300)}
    shared = [("system", "Be brief."), ("user", "hi")]
    out |= {i: shared + [turn() for _ in range(rng.randrange(4))] for i in range(300, 700)}
    return out | {i: shared * 3 for i in range(700, 800)} | {800: [("user", "again")] * 400, 801: []}


def nodes_of(conversations: dict[int, list[tuple]]) -> dict[tuple, dict]:
    """All nodes by their turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[path]]
        size = len(path[-1][1].encode()) if path else 0
        out[path] = {
            "conv_id": min(members[path]), "depth": len(path), "n_convs": len(members[path]), "n_children": len(below),
            "parent_conv_id": min(members[path[:-1]]) if path else None, "n_leaves": sum(x["n_leaves"] for x in below) or 1,
            "saved_bytes": (len(members[path]) - 1) * size + sum(x["saved_bytes"] for x in below),
            "ends_sha256": hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if ends[path] else None}
    return out


@pytest.mark.parametrize("shard_turns", [40, 1_000_000])
def test_tree_equals_brute_force(spark, shard_turns):
    known = conversations()
    rows = [(i, turns, "x") for i, turns in known.items()] + [(802, None, "x"), (None, [("user", "lost")], "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, path string")
    paths = conversation_paths(table.repartition(5))
    found = prefix_tree(paths, shard_turns).join(ending_digests(paths), "ends", "left").drop("ends").collect()
    expected = nodes_of(known | {802: []}).values()
    order = lambda row: sorted(row.items(), key=str)
    assert sorted(map(str, map(order, (row.asDict() for row in found)))) == sorted(map(str, map(order, expected)))
    assert not prefix_tree(paths.where("false")).count()


def test_children_far_apart_find_free_cells():
    """Few children with distant turn ids, as replies that follow many prompts have."""
    trie, rng = DoubleArray(4), np.random.default_rng(1)
    parents = trie.add(np.zeros(200, np.int64), np.arange(200))
    pairs = [(parent, turn) for parent in parents for turn in {0, int(rng.integers(200, 5000)), int(rng.integers(200, 5000))}]
    nodes = trie.add(*np.array(pairs).T)
    assert len(set(nodes.tolist())) == len(pairs) and not set(nodes.tolist()) & set(parents.tolist())
    assert all(trie.check[node] == parent and trie.base[parent] + turn == node for node, (parent, turn) in zip(nodes, pairs))
    assert trie.end < 3 * 5000
