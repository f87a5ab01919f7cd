"""Exact top-k search by integer inner product over a bit-sliced index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from leakwatch.llm.vectors import search_blocks

# Bits of each attribute that the slices keep; the rest is settled row by row.
SLICE_BITS = 7


def add_slices(columns: list[list[int]]) -> list[int]:
    """The bit slices of a sum. ``columns[w]`` holds the bitmaps that count ``2 ** w`` each.

    Full adders turn three bitmaps of a weight into one of that weight and a
    carry, for all rows at once.
    """
    total, weight = [], 0
    while weight < len(columns):
        column = columns[weight]
        if len(column) > 1 and weight + 1 == len(columns):
            columns.append([])
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            c = column.pop() if column else 0
            odd = a ^ b
            column.append(odd ^ c)
            columns[weight + 1].append((a & b) | (odd & c))
        total.append(column[0] if column else 0)
        weight += 1
    return total


def top_rows(slices: list[int], rows: int, k: int, slack: int) -> int:
    """The bitmap of those ``rows`` whose sum is at most ``slack`` below the k-th largest.

    From the most significant slice downward, rows with the bit set are
    preferred while at least ``k`` remain; what is left at the end holds the
    k-th largest sum. A second descent takes all rows from the limit upward.
    """
    chosen, tied, kth = 0, rows, 0
    for weight in range(len(slices) - 1, -1, -1):
        ones = tied & slices[weight]
        if chosen.bit_count() + ones.bit_count() >= k:
            tied, kth = ones, kth | 1 << weight
        else:
            chosen, tied = chosen | ones, tied ^ ones
    limit, above, equal = max(0, kth - slack), 0, rows
    for weight in range(len(slices) - 1, -1, -1):
        ones = equal & slices[weight]
        if limit >> weight & 1:
            equal = ones
        else:
            above, equal = above | ones, equal ^ ones
    return above | equal


def _bit_sliced(rows: np.ndarray, scale: int):
    """The slices of a block's quantised components, and the search over them."""
    values = np.floor(scale * rows).astype(np.int64)
    low = int(values.min())
    cut = max(0, int(values.max() - low).bit_length() - SLICE_BITS)
    coarse = (values - low) >> cut
    bits = max(1, int(coarse.max()).bit_length())
    everyone = (1 << len(values)) - 1
    bitmap = lambda flags: int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
    slices = [[bitmap(coarse[:, d] >> b & 1) for b in range(bits)] for d in range(values.shape[1])]
    inverse = [[everyone ^ plane for plane in planes] for planes in slices]

    def find(query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        weights = np.floor(scale * query).astype(np.int64)
        columns: list[list[int]] = [[] for _ in range(int(abs(weights).max()).bit_length() + bits)]
        for weight, planes, inverted in zip(weights.tolist(), slices, inverse):
            size, at = abs(weight), 0
            while size:  # a product is the slices, shifted to each set bit of the weight
                if size & 1:
                    for b, plane in enumerate(planes if weight > 0 else inverted):
                        columns[at + b].append(plane)
                size, at = size >> 1, at + 1
        # What the slices leave out changes no score by more than this many of their units.
        slack = -(-((1 << cut) - 1) * int(abs(weights).sum()) // (1 << cut))
        among = everyone if own < 0 else everyone ^ (1 << own)
        chosen = top_rows(add_slices(columns), among, k, slack)
        flags = np.frombuffer(chosen.to_bytes(-(-len(values) // 8), "little"), np.uint8)
        found = np.flatnonzero(np.unpackbits(flags, bitorder="little"))
        return found, values[found] @ weights

    return find


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both hold vec_id and embedding; each component x counts as
    ``floor(scale * x)``. In each block of rows the leading bits of the
    components lie in bitmaps, one for each component and bit. A query's
    weighted sum comes from bitmap additions alone; the top rows are read off
    from the most significant slice downward, and those near the boundary are
    settled by their exact score. Zero vectors take part; see
    ``search_blocks`` for the columns returned, ties and unusable vectors.
    """
    return search_blocks(vectors, queries, k, "long", lambda rows: _bit_sliced(rows, scale), allow_zero=True)
