"""Range asymmetric numeral systems over many interleaved lanes."""

from __future__ import annotations

import numpy as np

PRECISION = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)
_MAX_LANES = 4096
_LANE_IDS = 256


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Static frequencies that sum to ``2 ** PRECISION``, at least 1 for each id that occurs."""
    counts = np.bincount(ids)
    seen = counts > 0
    room = (1 << PRECISION) - int(seen.sum())
    if room < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    table = np.where(seen, 1 + counts * room // max(1, len(ids)), 0).astype(np.uint64)
    if len(ids):
        table[counts.argmax()] += np.uint64((1 << PRECISION) - int(table.sum()))
    return table


def encode(ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lane states and words of one block; id i belongs to lane ``i % lanes``.

    The block is written from its end, all lanes at a time, so that it reads
    forward from the states.
    """
    lanes = int(np.clip(len(ids) // _LANE_IDS, 1, _MAX_LANES))
    starts = np.cumsum(table) - table
    states, words = np.full(lanes, _LOW), []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        row = ids[at:at + lanes]
        frequency, state = table[row], states[:len(row)]
        spill = state >= frequency << np.uint64(63 - PRECISION)
        words.append(state[spill].astype(np.uint32))
        state = np.where(spill, state >> _WORD, state)
        quotient = state // frequency
        states[:len(row)] = (quotient << _SHIFT) + (state - quotient * frequency) + starts[row]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)


def decode(count: int, states: np.ndarray, words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block that ``encode`` wrote."""
    symbols = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))
    starts = np.cumsum(table) - table
    ids, states, lanes, read = np.empty(count, np.uint32), states.copy(), len(states), 0
    for at in range(0, count, lanes):
        state = states[:count - at]
        slot = state & _MASK
        row = symbols[slot]
        state = table[row] * (state >> _SHIFT) + slot - starts[row]
        short = np.flatnonzero(state < _LOW)
        state[short] = (state[short] << _WORD) | words[read:read + len(short)]
        read += len(short)
        states[:len(state)] = state
        ids[at:at + lanes] = row
    return ids
