"""Content-anchored segments: where two documents may share a long run.

Texts are treated as arrays of 64-bit symbols (bytes or hashed words). Every
window of ``length`` symbols is filed under the smallest hash of its ``gram``-
symbol pieces. Equal windows have equal pieces, so they share that anchor
wherever they stand, and only windows with a common anchor need comparing.
Neighbouring windows mostly share an anchor in one place; such a run is one segment.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
PIECE = 1 << 19
PLACE = np.uint64((1 << 20) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order says nothing of their content."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.full(size, BASE, np.uint64)
    back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    ones[0] = back[0] = 1
    return np.cumprod(ones, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


class RollingHash:
    """Hashes of any run of symbols from one array of prefix sums, modulo 2^64."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(12, int(len(symbols) + 1).bit_length())
        powers, self.back = _powers(size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:len(symbols)], out=self.sums[1:], dtype=np.uint64)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def grams(self, gram: int) -> np.ndarray:
        n = len(self.sums) - gram
        return mix((self.sums[gram:] - self.sums[:n]) * self.back[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor, start, end and content hash of each segment of one text.

    A segment covers the windows that begin in ``[start, end - length]``. Long
    texts are taken in overlapping pieces, so memory stays bounded; a cut
    only splits a segment in two.
    """
    found = []
    for at in range(0, max(0, len(symbols) - length + 1), PIECE):
        part = symbols[at:at + PIECE + length - 1]
        hashes = RollingHash(part)
        width = length - gram + 1
        grams = hashes.grams(gram)
        # The place takes the lowest bits, so that of equal pieces the first one counts.
        least = sliding_min((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), width)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        sizes = np.diff(np.append(starts, len(least)))
        ends = starts + sizes + length - 1
        found.append((grams[least[starts] & PLACE], starts + at, ends + at, hashes.runs(starts, ends)))
    if not found:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


_BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_symbols(data: bytes) -> np.ndarray:
    return _BYTE_SYMBOLS[np.frombuffer(data, np.uint8)]


def word_symbols(data: bytes) -> np.ndarray:
    """Hashes of the words that ASCII white space parts, as ``bytes.split`` finds them."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    found = [np.zeros(0, np.uint64)]
    at = 0
    while at < len(starts):  # whole words of about a piece at a time
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE)))
        low = starts[at]
        hashes = RollingHash(_BYTE_SYMBOLS[raw[low:ends[to - 1]]])
        found.append(hashes.runs(starts[at:to] - low, ends[at:to] - low))
        at = to
    return np.concatenate(found)
