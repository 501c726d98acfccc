"""Repeated word runs from suffix trees that are built one group of prefixes at a time.

Suffixes are grouped by their first word, and groups too large for a tree
by as many more words as it takes. Each group's tree is then small: its sorted
leaves and the words that neighbours share. The leaves below an inner node as deep as
the wanted length are repeats of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelstar.llm.segments import word_symbols

# Suffixes of one tree, at most, unless they share all their words.
TREE_LEAVES = 1 << 15


def prefix_groups(words: np.ndarray, starts: np.ndarray, length: int, most: int) -> Iterator[np.ndarray]:
    """The suffixes that may share ``length`` words with another, in groups of whole
    prefixes. A suffix alone with its prefix is left out."""
    todo = [(starts, 0)]
    while todo:
        at, depth = todo.pop()
        if depth == length:
            yield at
            continue
        at = at[np.argsort(words[at + depth], kind="stable")]
        key = words[at + depth]
        firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(at) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(firsts, len(at)))
        todo += [(at[a:a + n], depth + 1) for a, n in zip(firsts[sizes > most], sizes[sizes > most])]
        small = (sizes > 1) & (sizes <= most)
        kept = at[np.repeat(small, sizes)]
        full = np.cumsum(sizes[small])
        cuts = full[np.flatnonzero(np.diff(full // most))]
        yield from (part for part in np.split(kept, cuts) if len(part))


def deep_leaves(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Leaves of the tree of ``starts`` that lie below an inner node ``length`` words deep."""
    rows = np.lib.stride_tricks.sliding_window_view(words, length)[starts].astype(">u4")
    order = np.argsort(rows.view(f"V{4 * length}").ravel(), kind="stable")
    rows = rows[order]
    shared = (rows[1:] == rows[:-1]).all(axis=1)
    return starts[order[np.append(False, shared) | np.append(shared, False)]]


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and first word of every run of ``length`` words that also starts elsewhere in ``texts``."""
    hashes = [word_symbols(t) for t in texts]
    words = np.unique(np.concatenate(hashes), return_inverse=True)[1].astype(np.uint32)
    offsets = np.cumsum([0, *map(len, hashes)])
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(words)) + length <= offsets[text + 1])
    found = [deep_leaves(words, group, length) for group in prefix_groups(words, starts, length, TREE_LEAVES)]
    at = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
    return text[at], at - offsets[text[at]]
