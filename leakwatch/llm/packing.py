"""Packing token ids into sequences of near-equal fill by largest differencing."""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwatch.llm.tokens import encode_texts, load_encoder, runs_of, tokenizer_path

PACKED_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")
_TASK_BITS = 33


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by Karmarkar-Karp differencing into ``windows`` parts.

    Every item starts as a partial partition of its own. The two partial
    partitions with the largest imbalance are merged, the fullest parts of
    one onto the emptiest of the other, until one partition is left.
    """
    order = count()
    first = np.zeros((len(sizes), windows), np.int64)
    first[:, 0] = sizes
    heap = [(-int(size), next(order), loads, item)
            for item, (size, loads) in enumerate(zip(sizes, first))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        merged = a + b[::-1]  # loads run from the fullest part to the emptiest
        ranks = np.argsort(-merged, kind="stable")
        loads = merged[ranks]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), next(order), loads, (left, right, ranks)))
    window = np.zeros(len(sizes), np.int64)
    stack = [(heap[0][3], np.arange(windows))] if heap else []
    while stack:  # from the last merge down to the items, which fill part 0 of their own
        node, where = stack.pop()
        if isinstance(node, tuple):
            left, right, ranks = node
            parts = np.empty(windows, np.int64)
            parts[ranks] = where
            stack += [(left, parts), (right, parts[::-1])]
        else:
            window[node] = where[0]
    return window


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item: as few near-equal windows as hold ``capacity`` each.

    The count starts at what the total needs and rises while the fullest
    window exceeds the capacity. No item may be larger than the capacity.
    """
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes, windows).max(initial=0) <= capacity:
            return window
        windows += 1


class _Packer:
    """Cuts a task's documents into pieces and packs the pieces, one group of windows at a time."""

    def __init__(self, capacity: int, piece_tokens: int, group_windows: int):
        self.capacity, self.piece, self.group = capacity, min(piece_tokens, capacity), group_windows
        self.sequence = TaskContext.get().partitionId() << _TASK_BITS
        self.waiting: list[tuple] = []
        self.waiting_tokens = 0

    def full_windows(self, doc_id, ids: np.ndarray) -> list[tuple]:
        """The pieces of a document that fill a window alone; the rest waits for its group."""
        total, done = len(ids), []
        cut = total - total % self.capacity
        for start in range(0, cut, self.capacity):
            done.append((doc_id, start, self.capacity, ids[start:start + self.capacity].tobytes(),
                         total, self.sequence, 0))
            self.sequence += 1
        for start in range(cut, total, self.piece):
            part = ids[start:start + self.piece]
            self.waiting.append((doc_id, start, len(part), part.tobytes(), total))
            self.waiting_tokens += len(part)
        return done

    def pack_waiting(self) -> list[tuple]:
        if not self.waiting:
            return []
        sizes = np.array([piece[2] for piece in self.waiting])
        windows = near_equal_windows(sizes, self.capacity)
        order = np.argsort(windows, kind="stable")
        done, offset, last = [], 0, -1
        for i in order:
            offset = 0 if windows[i] != last else offset
            last = windows[i]
            done.append((*self.waiting[i], self.sequence + int(last), offset))
            offset += int(sizes[i])
        self.sequence += int(windows.max()) + 1
        self.waiting, self.waiting_tokens = [], 0
        return done

    def ready(self) -> bool:
        return self.waiting_tokens >= self.group * self.capacity


def pack_documents(docs: DataFrame, capacity: int = 2048, piece_tokens: int = 512,
                   group_windows: int = 128, end_id: int = 1,
                   vocabulary: str | None = None) -> DataFrame:
    """Pack the ids of all ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is that
    id alone. What fills whole windows is cut off first; the rest is cut into
    pieces of at most ``piece_tokens`` and packed by differencing together
    with the other pieces of its task, ``group_windows`` windows at a time.
    So nothing is shuffled, a task holds one group, and a lost task packs its
    own documents again. Shorter pieces leave less padding, longer ones keep
    more context together.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in
    the sequence. Repeated rows are packed once each; other columns of
    ``docs`` are left out; an empty table gives no rows.
    """
    path = tokenizer_path(vocabulary)
    names = [c.split()[0] for c in PACKED_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def rows_out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def pack(batches):
        encoder, packer = load_encoder(path), _Packer(capacity, piece_tokens, group_windows)
        for batch in batches:
            for run in runs_of(batch):
                flat, lengths = encode_texts(encoder, run.column("text"))
                ends = np.cumsum(lengths)
                flat = np.insert(flat, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                done = []
                for doc_id, start, end in zip(run.column("doc_id").to_pylist(), ends - lengths - 1, ends):
                    done += packer.full_windows(doc_id, flat[start:end])
                    if packer.ready():
                        done += packer.pack_waiting()
                if done:
                    yield rows_out(done)
        if done := packer.pack_waiting():
            yield rows_out(done)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack, PACKED_SCHEMA)
