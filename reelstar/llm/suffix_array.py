"""Repeated byte strings from a Burrows-Wheeler transform.

The common prefixes of neighbouring suffixes are derived by increasing length:
the interval of each string is extended to the left by every byte before it, and where an
extended interval ends first, the neighbours there part after as many bytes as the
string has. The expansion stops at the wanted length; neighbours not parted by
then share at least that much.
"""

from __future__ import annotations

import numpy as np

# Ends each text; no UTF-8 text holds it.
BARRIER = b"\xff"


def sorted_rotations(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations, sorted by at least their first ``depth`` bytes (prefix doubling)."""
    n, key, width = len(codes), codes.astype(np.uint64), 1
    while width < 8:
        key = (key << np.uint64(8 * width)) | np.roll(key, -width)
        width *= 2
    order = np.argsort(key, kind="stable")
    slots, rank, key = np.arange(n), np.empty(n, np.int64), key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        if width >= depth or not len(slots):
            return order
        at = order[slots]
        key = (rank[at] << 32) | rank[(at + width) % n]
        within = np.argsort(key, kind="stable")
        order[slots], key = at[within], key[within]
        width *= 2


def shared_prefixes(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each slot of ``order``, whether it shares ``length`` bytes with the slot before."""
    n, first = len(codes), codes[order]
    by_byte = np.argsort(codes[order - 1], kind="stable")
    left = np.empty(n, np.int64)  # slot of the rotation that starts one byte earlier
    left[by_byte] = np.arange(n)
    parted, owner = np.zeros(n + 1, bool), np.full(n + 1, -1)
    parted[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(lows):
            break
        sizes = highs - lows
        interval = np.repeat(np.arange(len(lows)), sizes)
        to = left[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - lows, sizes)]
        owner[to] = interval
        after = np.minimum(to + 1, n - 1)
        ends = (owner[to + 1] != interval) | (first[after] != first[to])
        begins = (owner[to - 1] != interval) | (first[to - 1] != first[to])
        owner[to] = -1
        lows, highs = np.sort(to[begins]), np.sort(to[ends]) + 1
        fresh = ~parted[highs]
        lows, highs = lows[fresh], highs[fresh]
        parted[highs] = True
    return ~parted[:n]


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every ``length`` bytes that also start elsewhere in ``texts``."""
    codes = np.frombuffer(BARRIER.join([*texts, b""]), np.uint8)
    order = sorted_rotations(codes, length)
    same = shared_prefixes(codes, order, length)
    starts = np.sort(order[same | np.append(same[1:], False)])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length < offsets[text + 1]
    return text[inside], (starts - offsets[text])[inside]
