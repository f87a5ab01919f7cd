"""Approximate nearest neighbours by inner product, by counting hash collisions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from leakwatch.llm.vectors import search_blocks

PROJECTIONS = 32
# A row is verified once it lies in the query's window on this share of the projections.
THRESHOLD = 0.5
# The windows reach this many times the distance of the last wanted row: one that near is missed once in 50 times.
REACH = 1.0
# The first windows hold about this share of a block, and each widening makes them so many times wider.
_FIRST = 0.2
_GROWTH = 1.5


def _projected(rows: np.ndarray, seed: int = 11):
    """Each projection of a block as a sorted array, and the search over them.

    One more component gives all rows the same norm and is 0 in a query, so
    the nearest row is the one with the largest inner product.
    """
    count = len(rows)
    norms = np.einsum("ij,ij->i", rows, rows)
    longest = norms.max()
    lines = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, PROJECTIONS))
    places = (rows @ lines[:-1] + np.sqrt(np.maximum(0, longest - norms))[:, None] * lines[-1]).T
    order = np.argsort(places, axis=1)
    # The sorted arrays lie one behind the other, each on a stretch of its own, so one search serves them all.
    ends = np.take_along_axis(places, order[:, [0, -1]], 1)
    middle, stretch = ends.mean(1), 4 * np.arange(PROJECTIONS)
    half = max((ends[:, 1] - ends[:, 0]).max() / 2, np.sqrt(longest) * 1e-9)
    on_line = lambda values: np.clip((values - middle) / half, -1.5, 1.5) + stretch
    order = order.ravel()
    line_of = np.repeat(np.arange(PROJECTIONS), count)
    flat = ((places[line_of, order] - middle[line_of]) / half) + stretch[line_of]
    inside = np.empty_like(order)
    need = int(np.ceil(THRESHOLD * PROJECTIONS))

    def find(query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        # A query of the rows' norm has the same nearest rows, at smaller distances.
        scale = np.sqrt(longest / (query @ query))
        centre = query @ lines[:-1] * scale
        others = count - (own >= 0)
        hits, scores, left = np.zeros(count, np.int64), np.full(count, -np.inf), np.ones(count, bool)
        if own >= 0:
            left[own] = False
        low = high = flat.searchsorted(on_line(centre))
        ahead = np.minimum(high + int(_FIRST * count / 2), count * np.arange(1, PROJECTIONS + 1) - 1)
        radius = max(half * np.median(np.abs(flat[ahead] - on_line(centre))), half * 1e-3)
        while True:  # virtual rehashing: the same arrays, with wider windows around the query
            wider_low = flat.searchsorted(on_line(centre - radius))
            wider_high = flat.searchsorted(on_line(centre + radius), "right")
            met = [order[a:b] for a, b in zip([*wider_low, *high], [*low, *wider_high])]
            size = (low - wider_low + wider_high - high).sum()
            hits += np.bincount(np.concatenate(met, out=inside[:size]), minlength=count)
            low, high = wider_low, wider_high
            met = np.flatnonzero(left & (hits >= need))
            scores[met], left[met] = rows.take(met, 0) @ query, False
            others -= len(met)
            last = np.partition(scores, -k)[-k] if k < count else -np.inf
            if not others:
                break
            wider = radius * _GROWTH
            if last > -np.inf:
                # Many equal or close rows fill any count before nearer ones are met, so the distance decides.
                wider = min(wider, REACH * np.sqrt(max(0, 2 * (longest - last * scale))))
            if wider <= radius:
                break
            radius = wider
        # BLAS sums in its own order, so it only narrows the choice; all ties at its end stay.
        rounding = 4 * len(query) * np.finfo(float).eps * np.sqrt(longest * (query @ query))
        found = np.flatnonzero((scores > -np.inf) & (scores >= last - rounding))
        return found, (rows[found] * query).sum(1)

    return find


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both hold vec_id and embedding. Every block of rows is projected on
    random lines and each projection sorted. Windows centred on the query
    widen on all lines together, and each widening reads only the rows that
    enter them; a row that lies in enough windows is verified by its inner
    product in double precision. They widen until the distance of the
    ``k``-th row is well covered, so a large group of equal or close vectors
    does not end the search early. Each search starts afresh, so a query finds
    the same rows whatever was asked before it. Every row is indexed and no
    list is cut short. See ``search_blocks`` for the columns returned, ties
    and unusable vectors; zero vectors take no part.
    """
    return search_blocks(vectors, queries, k, "double", _projected)
