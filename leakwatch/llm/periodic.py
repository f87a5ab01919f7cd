"""Periodic runs of words: stretches of a text that repeat themselves."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are searched together until they hold so many words; a longer text is searched alone.
_BATCH_WORDS = 1 << 17
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """The rank of every suffix by its first 1, 2, 4, ... symbols, until all ranks differ.

    Equal ranks mean equal symbols. A suffix whose rank is its own already
    takes no part in later rounds. The last ranks are the inverse suffix array.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.append(True, np.diff(words[order]) != 0)
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    levels, step = [rank.copy()], 1
    tied = order[~(heads & np.append(heads[1:], True))]
    while len(tied):
        after = rank[np.minimum(tied + step, size)]
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        old = rank[tied]
        group = np.append(True, np.diff(old) != 0)
        heads = group | np.append(True, np.diff(after) != 0)
        at = np.arange(len(tied))
        rank[tied] = old + at[heads][np.cumsum(heads) - 1] - at[group][np.cumsum(group) - 1]
        levels.append(rank.copy())
        tied, step = tied[~(heads & np.append(heads[1:], True))], 2 * step
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes ``a`` and ``b`` have in common."""
    a, b, size = a.copy(), b.copy(), len(levels[0]) - 1
    first = a.copy()
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]) & (a < size) & (b < size)
        a[same] += 1 << level
        b[same] += 1 << level
    return a - first


def _first_below(lows: list[np.ndarray], at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The first place from ``at`` on whose value is below ``limit``; ``lows[j]`` holds minima of 2 ** j places."""
    at = at.copy()
    for level in range(len(lows) - 1, -1, -1):
        pass_by = lows[level][np.minimum(at, len(lows[level]) - 1)] >= limit
        at[pass_by & (at < len(lows[level]))] += 1 << level
    return at


def _minima(values: np.ndarray, longest: int) -> list[np.ndarray]:
    lows, width = [values], 1
    while 2 * width <= min(longest, len(values)):
        lows.append(np.minimum(lows[-1][:-width], lows[-1][width:]))
        width *= 2
    return lows


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square ``uu`` in ``words`` that the next word does not carry on.

    Each place in the LCP array joins two neighbouring parts of an LCP
    interval whose suffixes share exactly ``depth`` words. Every suffix i of
    the smaller part looks up the ranks of i + depth and i - depth: if one
    lies in the other part, two equal stretches of ``depth`` words touch and
    branch after the second. A suffix is looked up only as often as its part
    at least doubles.
    """
    size = len(words)
    if not size:
        return words, words
    levels = _suffix_ranks(words)
    rank = levels[-1]
    suffixes = np.empty(size, np.int64)
    suffixes[rank[:size]] = np.arange(size)
    depth = np.zeros(size + 1, np.int64)  # depth[k]: words shared by the suffixes at places k - 1 and k
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    depth[near] = _common(levels, suffixes[near - 1], suffixes[near])
    places = np.flatnonzero(depth)
    if not len(places):
        return places, places
    edges = np.flatnonzero(depth == 0)
    longest = int(np.diff(edges).max())  # no interval reaches further than this
    limit = depth[places]
    end = _first_below(_minima(depth, longest), places + 1, limit)
    start = size - _first_below(_minima(depth[::-1].copy(), longest), size - places + 1, limit + 1)
    # Parts: [start, place) and [place, end). Of equal depths the first place splits first.
    left = places - start <= end - places
    low, high = np.where(left, start, places), np.where(left, places, end)
    other_low, other_high = np.where(left, places, start), np.where(left, end, places)
    lengths = high - low
    which = np.repeat(np.arange(len(places)), lengths)
    own = suffixes[np.repeat(low - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]
    step, found = limit[which], []
    for other, first in ((own + step, own), (own - step, own - step)):
        there = np.where((other >= 0) & (other < size), rank[np.clip(other, 0, size - 1)], -1)
        hit = (there >= other_low[which]) & (there < other_high[which])
        found.append((first[hit], step[hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def periodic_runs(words: np.ndarray, min_words: int) -> np.ndarray:
    """All maximal runs in ``words`` of at least ``min_words``, as rows (start, length, period).

    A run ends where its last square branches. That square is rotated to the
    left as long as the word before it equals the one a period later; the
    places passed make up the run.
    """
    start, period = branching_squares(words)
    order = np.lexsort((period, start + 2 * period))
    start, period = start[order], period[order]
    # Most squares are two equal words in a row: drop those whose run stops short of the wanted length.
    missing = np.maximum(0, min_words - 2 * period)
    start, period, missing = (x[start >= missing] for x in (start, period, missing))
    for back in range(1, min_words - 1):
        held = missing < back
        asked = np.flatnonzero(~held)
        held[asked] = words[start[asked] - back] == words[start[asked] - back + period[asked]]
        start, period, missing = start[held], period[held], missing[held]
    runs, last_end, inner = [], -1, []
    for first, step in zip(start.tolist(), period.tolist()):
        end = first + 2 * step
        if end != last_end:
            last_end, inner = end, []
        # A square whose half repeats a shorter one belongs to that one's run.
        if any(step % p == 0 and s <= first for s, p in inner):
            continue
        width = 64
        while first:
            width = min(2 * width, first)
            differs = np.flatnonzero(words[first - width:first] != words[first - width + step:first + step])
            if len(differs):
                first -= width - 1 - int(differs[-1])
                break
            first -= width
        inner.append((first, step))
        runs.append((first, step, end - first))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _searched(texts: list[list[bytes]], min_words: int) -> list[np.ndarray]:
    """The runs of each text; all are searched at once, with words numbered anew for each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = []
    following = count()
    for text in texts:
        known = defaultdict(following.__next__)
        numbers.append(np.fromiter(map(known.__getitem__, text), np.int64, len(text)))
    ends = np.cumsum(lengths)
    runs = periodic_runs(np.concatenate(numbers), min_words) if len(numbers) else np.empty((0, 3), np.int64)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - lengths)[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that some run repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    kept, at = [], 0
    cuts = runs[:, 0] + runs[:, 2]
    order = np.argsort(cuts)
    for cut, end in zip(cuts[order].tolist(), (runs[:, 0] + runs[:, 1])[order].tolist()):
        if cut > at:
            kept += words[at:cut]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def collapse_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find the periodic runs in each of ``docs`` (doc_id, text) and the text without their repeats.

    Words end at ASCII white space and are numbered from 0. A run is a stretch
    of words in which those ``period`` apart are equal, with no smaller period,
    at least two periods and ``min_words`` long, and as long as it can be. The
    suffix array and LCP array of many texts together give all squares that
    branch; see ``branching_squares``. A text is searched whole, and nothing
    is shuffled.

    One row per row of ``docs``: doc_id, runs (start, length and period, by
    start and period) and collapsed, the words that no run holds after its
    first period, joined by single spaces. Null, empty and blank texts have no
    runs and collapse to an empty text; repeated rows and rows without a
    doc_id return as they came; other columns are left out.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def rows_out(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _searched(texts, min_words)
        flat = np.concatenate(runs)
        values = pa.StructArray.from_arrays([pa.array(column.copy()) for column in flat.T], fields=list(kind.value_type))
        offsets = np.append(0, np.cumsum([len(one) for one in runs])).astype(np.int32)
        collapsed = pa.array([_collapsed(*pair) for pair in zip(texts, runs)], pa.binary())
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, values).cast(kind),
                                           pa.Array.from_buffers(pa.string(), len(collapsed), collapsed.buffers())],
                                          ["doc_id", "runs", "collapsed"])

    def searched(batches):
        for batch in batches:
            held, size, first = [], 0, 0
            for at, text in enumerate(batch.column("text")):
                held.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                size += len(held[-1])
                if size >= _BATCH_WORDS or at + 1 == batch.num_rows:
                    yield rows_out(batch.column("doc_id").slice(first, len(held)), held)
                    held, size, first = [], 0, at + 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(searched, f"doc_id long, runs {RUN_TYPE}, collapsed string")
