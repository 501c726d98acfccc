"""Cuckoo filters over arrays: small sets that may say yes by mistake, never no, and that can forget.

A member is a 16-bit print in one of two buckets, ``home`` or the bucket that :func:`other_bucket` gives. When both
are full, a print that is in the way moves to its own other bucket.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS, SLOTS = 17, 4
# Members that fit in one filter with room to spare.
CAPACITY = 3 << BUCKET_BITS
SPREAD = 0x5BD1E995
_TRIES = 1000


def empty() -> np.ndarray:
    return np.zeros((1 << BUCKET_BITS, SLOTS), np.uint16)


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()


def other_bucket(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return bucket ^ (prints.astype(np.int64) * SPREAD & ((1 << BUCKET_BITS) - 1))


def holds(table: np.ndarray, home: np.ndarray, prints: np.ndarray) -> np.ndarray:
    both = np.concatenate([table[home], table[other_bucket(home, prints)]], axis=1)
    return (both == prints[:, None]).any(axis=1)


def add(table: np.ndarray, home: np.ndarray, prints: np.ndarray) -> None:
    """Put different members that the filter doesn't hold into it, all at once."""
    bucket, prints = home.copy(), prints.astype(np.uint16)
    for turn in range(_TRIES):
        if not len(bucket):
            return
        order = np.argsort(bucket, kind="stable")
        bucket, prints = bucket[order], prints[order]
        new = np.append(True, bucket[1:] != bucket[:-1])
        rank = np.arange(len(bucket)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        taken = table[bucket] != 0
        room = SLOTS - taken.sum(axis=1)
        fits = rank < room
        free = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
        table[bucket[fits], free] = prints[fits]
        # The first one that finds a bucket full takes a place there; what it drives out looks for another.
        first = ~fits & (room == 0) & (rank == 0)
        slot = (bucket[first] * 7 + turn * 5) // 3 % SLOTS
        out = table[bucket[first], slot]
        table[bucket[first], slot] = prints[first]
        prints[first] = out
        bucket, prints = other_bucket(bucket[~fits], prints[~fits]), prints[~fits]
    raise ValueError("the filter is too full")


def remove(table: np.ndarray, home: np.ndarray, prints: np.ndarray) -> None:
    """Take out different members that the filter holds."""
    other = other_bucket(home, prints)
    for _ in range(2):
        # Equal prints in one bucket are one member, so each member finds a place of its own.
        found = table[home] == prints[:, None]
        here = found.any(axis=1)
        table[home[here], found[here].argmax(axis=1)] = 0
        home = other = other[~here]
        prints = prints[~here]
