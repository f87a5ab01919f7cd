"""The tree of all beginnings that conversations share, as double-array tries."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A path holds so many bytes a turn: the MD5 of its role and text, and the length of its text.
_TURN = 20
_DIGEST = 16
# A trie is built for each stretch of sorted paths with about so many turns.
SHARD_TURNS = 1_000_000
_PIECE_IDS = 100_000

_NODE_SCHEMA = ("path binary, parent_path binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved_bytes long, ends binary")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """conv_id and ``path`` of each of ``conversations`` (conv_id, turns: array of role and text).

    One path is the beginning of another exactly if the conversation is.
    Null roles and texts count as empty, null ``turns`` as none;
    conversations without a conv_id are left out.
    """
    def digest(turn):
        role, text = (F.coalesce(turn[field], F.lit("")) for field in ("role", "text"))
        length = F.octet_length(role).cast("string")
        return F.concat(F.md5(F.concat(length, F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.unhex(F.array_join(F.transform("turns", digest), "")), F.lit(b"")).alias("path"))


class DoubleArray:
    """A trie in two arrays: the child of node s by turn c lies at base[s] + c, where check names s."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self.end = 1

    def _reserve(self, size: int) -> None:
        more = max(0, size - len(self.check)) and max(size, 2 * len(self.check)) - len(self.check)
        self.base = np.append(self.base, np.zeros(more, np.int64))
        self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _first_fit(self, turns: np.ndarray) -> int:
        """The lowest base at which all of a node's children find a free cell."""
        span = int(turns[-1] - turns[0])
        self._reserve(self.end + span + 1)
        free = np.append(np.flatnonzero(self.check[:self.end] < 0), self.end)
        for at in range(0, len(free), 4096):
            bases = free[at:at + 4096] - turns[0]
            for turn in turns:
                bases = bases[self.check[bases + turn] < 0]
            if len(bases):
                return int(bases[0])
        raise AssertionError("the cells after the last one are free")

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Add the children (parent, turn), those of a parent in a row, and return their nodes."""
        heads = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(heads, len(parents)))
        low, high = np.minimum.reduceat(turns, heads), np.maximum.reduceat(turns, heads)
        width, owner = high - low + 1, parents[heads]
        for group in np.flatnonzero(width > 4 * counts):
            own = np.sort(turns[heads[group]:heads[group] + counts[group]])
            self.base[owner[group]] = base = self._first_fit(own)
            self.check[base + own] = owner[group]
            self.end = max(self.end, int(base + own[-1]) + 1)
        several = (counts > 1) & (width <= 4 * counts)
        ends = self.end + np.cumsum(width[several])
        self.base[owner[several]] = ends - width[several] - low[several]
        among = np.repeat(several, counts)
        self.end = int(ends[-1]) if len(ends) else self.end
        self._reserve(self.end)
        self.check[self.base[parents[among]] + turns[among]] = parents[among]
        # Nodes with one child, which are most, fill the cells left free.
        single = counts == 1
        wanted = int(single.sum())
        cells = np.flatnonzero(self.check[:self.end] < 0)[:wanted]
        cells = np.append(cells, self.end + np.arange(wanted - len(cells)))
        self.end = max(self.end, int(cells[-1]) + 1) if wanted else self.end
        self._reserve(self.end)
        self.base[owner[single]] = cells - low[single]
        self.check[cells] = owner[single]
        return self.base[parents] + turns


def _dense_turns(digests: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Turn ids from 0, by depth of first appearance, so that siblings mostly follow each other."""
    level = np.argsort(depth, kind="stable")
    order = np.lexsort(digests[level].T)
    turns = digests[level[order]]
    heads = np.append(True, (turns[1:] != turns[:-1]).any(1))
    number = np.empty(int(heads.sum()), np.int64)
    number[np.argsort(order[heads])] = np.arange(len(number))
    ids = np.empty(len(depth), np.int64)
    ids[level[order]] = number[np.cumsum(heads) - 1]
    return ids


def _shard_nodes(paths: list[bytes], copies: np.ndarray, first: np.ndarray, ends: pa.Array,
                 open_left: int, open_right: int) -> pa.RecordBatch:
    """The nodes of a shard's sorted, distinct ``paths``, with the sums of their subtrees.

    The shard before has the first ``open_left`` turns of the first path as
    well, the one after the first ``open_right`` of the last. Such nodes come
    with their path, to be merged, and each counts where it begins.
    """
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // _TURN
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, _TURN)
    sizes = flat[:, _DIGEST:].copy().view(">u4")[:, 0].astype(np.int64)
    ids = _dense_turns(flat[:, :_DIGEST].copy().view(np.uint64), np.arange(len(flat)) - np.repeat(starts, lengths))

    trie, node, levels = DoubleArray(len(flat) + 1), np.zeros(len(paths), np.int64), [np.zeros(1, np.int64)]
    weights, active = [np.zeros(1, np.int64)], np.arange(len(paths))
    shared, continued, before = {0: b""}, {0} if open_right >= 0 else set(), {0} if open_left >= 0 else set()
    while len(active := active[lengths[active] >= len(levels)]):
        depth = len(levels)
        at = starts[active] + depth - 1
        new = np.append(True, (np.diff(node[active]) != 0) | (np.diff(ids[at]) != 0))
        added = trie.add(node[active[new]], ids[at[new]])
        node[active] = added[np.cumsum(new) - 1]
        levels.append(added)
        weights.append(sizes[at[new]])
        for row, limit, which in ((0, open_left, before), (len(paths) - 1, open_right, continued)):
            if depth <= min(limit, lengths[row]):
                which.add(int(node[row]))
                shared[int(node[row])] = paths[row][:depth * _TURN]

    size = len(trie.check)
    convs, leaves, children, saved = (np.zeros(size, np.int64) for _ in range(4))
    smallest = np.full(size, np.iinfo(np.int64).max)
    inner, begins = np.zeros(size, bool), np.ones(size, np.int64)
    convs[node], smallest[node] = copies, first
    inner[list(continued)], begins[list(before)] = True, 0
    for depth in range(len(levels) - 1, -1, -1):  # CHECK leads from each level to the one above
        nodes, parents = levels[depth], trie.check[levels[depth]]
        leaves[nodes] += ~inner[nodes]
        saved[nodes] += (convs[nodes] - begins[nodes]) * weights[depth]
        if depth:
            inner[parents] = True
            for total, own in ((convs, convs), (leaves, leaves), (saved, saved), (children, begins)):
                np.add.at(total, parents, own[nodes])
            np.minimum.at(smallest, parents, smallest[nodes])

    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    known = np.zeros(size, np.int64)
    known[list(shared)] = np.arange(1, len(shared) + 1)
    texts = pa.array([None, *shared.values()], pa.binary())
    above = np.where(np.arange(len(nodes)) > 0, known[parents], 0)
    ending = np.full(size, -1)
    ending[node] = np.arange(len(paths))
    return pa.RecordBatch.from_arrays([
        texts.take(pa.array(known[nodes])), texts.take(pa.array(above)),
        pa.array(np.repeat(np.arange(len(levels)), [len(level) for level in levels])), pa.array(smallest[nodes]),
        pa.array(smallest[parents], mask=(above > 0) | (np.arange(len(nodes)) == 0)),
        *(pa.array(column[nodes]) for column in (convs, children, leaves, saved)),
        ends.take(pa.array(ending[nodes], mask=ending[nodes] < 0)),
    ], [column.split()[0] for column in _NODE_SCHEMA.split(", ")])


def _common_turns(a: bytes, b: bytes) -> int:
    turns = 0
    while a[turns * _TURN:(turns + 1) * _TURN] == b[turns * _TURN:(turns + 1) * _TURN] != b"":
        turns += 1
    return turns


def prefix_tree(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths``; see ``conversation_paths``.

    Equal paths are merged and counted first. The distinct ones are sorted
    into shards of near-equal size, so a beginning that very many
    conversations share spreads over many tasks. Each shard packs its paths
    into a double-array trie. Only the nodes on a shard's first and last path
    can belong to a neighbour as well, and those are merged at the end.

    One row per node, from the root without turns: conv_id, the smallest
    member; depth; parent_conv_id (null for the root); n_convs, the
    conversations that begin so; n_children; n_leaves, the childless nodes
    below, itself included; saved_bytes, the text that storing each shared
    turn once saves in its subtree; ends, the MD5 of the path of those
    conversations that end here, null if none does. Rows that share a conv_id
    count one by one. An empty table gives no rows.
    """
    turns = paths.agg(F.sum(F.length("path")) / _TURN).first()[0] or 0
    shards = paths.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("first")) \
        .repartitionByRange(int(turns // shard_turns) + 1, "path").sortWithinPartitions("path") \
        .select(F.spark_partition_id().alias("shard"), "path", "copies", "first",
                F.unhex(F.md5("path")).alias("ends")).checkpoint()
    # Two paths a shard reach the driver, and two numbers a shard go back.
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("shard").collect()
    common = [_common_turns(a.high, b.low) for a, b in zip(edges, edges[1:])]
    opened = {row.shard: pair for row, pair in zip(edges, zip([-1, *common], [*common, -1]))}

    def built(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield _shard_nodes(table.column("path").to_pylist(), table.column("copies").to_numpy(),
                               table.column("first").to_numpy(), table.column("ends").combine_chunks(),
                               *opened[table.column("shard")[0].as_py()])

    nodes = shards.mapInArrow(built, _NODE_SCHEMA).checkpoint()
    totals = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = nodes.where("path is not null").groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in totals), F.max("ends").alias("ends"))
    columns = ["parent_path", "depth", "conv_id", "parent_conv_id", *totals, "ends"]
    every = nodes.where("path is null").select(columns).union(
        shared.withColumn("parent_path", F.expr(f"if(depth > 0, substring(path, 1, length(path) - {_TURN}), null)"))
        .withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    # At most two paths of nodes a shard.
    above = F.broadcast(shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above")))
    return every.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *totals, "ends")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``ends`` (the MD5 of a path) and ``ends_sha256``, of the ids of all conversations with it.

    The ids are hashed in ascending order as decimals joined by commas. A
    hash can only be taken in order, so the ids of a hot path are joined into
    long pieces in many tasks, and one task reads through those.
    """
    def joined(batches):
        for batch in batches:
            ends = batch.column("ends").to_pylist()
            ids = batch.column("conv_id").to_pylist()
            heads = [i for i in range(len(ends)) if not i or ends[i] != ends[i - 1]]
            spans = [(a, min(a + _PIECE_IDS, b)) for head, b in zip(heads, [*heads[1:], len(ends)])
                     for a in range(head, b, _PIECE_IDS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ends[a] for a, _ in spans], pa.binary()), pa.array([ids[a] for a, _ in spans], pa.int64()),
                 pa.array([ids[b - 1] for _, b in spans], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())],
                ["ends", "first", "last", "piece"])

    def hashed(batches):
        last, digest, done = None, None, []
        for batch in batches:
            for key, piece in zip(batch.column("ends").to_pylist(), batch.column("piece").to_pylist()):
                if key == last:
                    digest.update(b"," + piece.encode())
                    continue
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in
                                              enumerate((pa.binary(), pa.string()))], ["ends", "ends_sha256"])
            done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["ends", "ends_sha256"])

    return paths.select(F.unhex(F.md5("path")).alias("ends"), "conv_id") \
        .repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id") \
        .mapInArrow(joined, "ends binary, first long, last long, piece string") \
        .repartition("ends").sortWithinPartitions("ends", "first", "last") \
        .mapInArrow(hashed, "ends binary, ends_sha256 string")
