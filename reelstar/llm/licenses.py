"""License scans: named phrases, and short notices found in spite of small edits.

A notice with at most ``errors`` edits, cut into ``errors + 1`` pieces, keeps at
least one piece whole. So exact piece hits (seeds) show every place worth a look,
and only there does the regex library match with a bound on edits.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Short forms in which documents name their license, as lower-case words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "this work is licensed under the gnu general public license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# Words that tell licenses apart: no edit may touch them.
TELLING = {"apache", "mit", "gnu", "cc", "by", "sa", "nd", "nc", "mozilla"}
# One edit is allowed for each so many characters of a notice.
CHARS_PER_EDIT = 12

# Every byte that is no lower-case letter or digit and no part of a non-ASCII character becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str | None) -> str:
    """The text's words, ASCII lower-cased and joined by single spaces."""
    return b" ".join((text or "").encode().translate(_PLAIN).split()).decode()


@lru_cache(maxsize=4)
def _prepared(notices: tuple[tuple[str, str], ...]) -> list[tuple]:
    """For each notice: label, length, allowed edits, seeds with their offsets, the bounded pattern and its telling words."""
    found = []
    for notice, label in notices:
        errors = len(notice) // CHARS_PER_EDIT
        cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        seeds = [(notice[a:b], a) for a, b in zip(cuts, cuts[1:])]
        found.append((label, len(notice), errors, seeds,
                      regex.compile(f"(?b)(?<![^ ])(?:{regex.escape(notice)}){{e<={errors}}}(?![^ ])"),
                      TELLING & set(notice.split())))
    return found


@lru_cache(maxsize=1 << 14)
def _matches(pattern, window: str) -> list[tuple[int, int, int]]:
    """First and end character and edits of what matches in one window; documents repeat their windows."""
    return [(*m.span(), sum(m.fuzzy_counts)) for m in pattern.finditer(window)]


def find_notices(words: str, notices: dict[str, str] = NOTICES) -> Iterator[tuple[str, int, int, int, float]]:
    """Label, first and end character in ``words``, edits and likeness of each notice found.

    A seed gives one window, the notice's length and the allowed edits around
    it. Of a notice's matches that overlap, the one with the fewest edits stays; of different notices, the longest.
    """
    matches = []
    for label, size, errors, seeds, pattern, telling in _prepared(tuple(notices.items())):
        windows = set()
        for seed, offset in seeds:
            at = words.find(seed)
            while at >= 0:
                windows.add(max(0, at - offset - errors - 1))
                at = words.find(seed, at + 1)
        found = {(edits, start + a, start + b) for start in windows
                 for a, b, edits in _matches(pattern, words[start:start + size + 3 * errors + 2])
                 if (not start or a) and (start + b == len(words) or b < size + 3 * errors + 2)
                 and telling <= set(words[start + a:start + b].split(" "))}
        end = -1
        for edits, a, b in sorted(found, key=lambda x: (x[1], x[0])):
            if a >= end:
                matches.append((-size, a, b, label, edits))
                end = b
    taken: list[tuple[int, int]] = []
    for size, a, b, label, edits in sorted(matches):
        at = bisect(taken, (a, b))
        if (not at or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):
            taken.insert(at, (a, b))
            yield label, a, b, edits, 1 + edits / size


@lru_cache(maxsize=4)
def _phrases(phrases: tuple[str, ...]):
    return re.compile(f"(?<![^ ])(?=({'|'.join(map(re.escape, sorted(phrases, key=len, reverse=True)))})(?![^ ]))")


def _word_numbers(words: str, places: list[int]) -> dict[int, int]:
    """Number of spaces before each place, in one pass over the text."""
    found, last, n = {}, 0, 0
    for at in sorted(places):
        n += words.count(" ", last, at)
        found[at], last = n, at
    return found


def scan_text(text: str | None, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> tuple:
    words = plain_words(text)
    n_words = words.count(" ") + 1 if words else 0
    places = [(m.start(), m[1]) for m in _phrases(tuple(phrases)).finditer(words)]
    matches = list(find_notices(words, notices))
    number = _word_numbers(words, [*(x for m in matches for x in m[1:3]), *(at for at, _ in places[:1] + places[-1:])])
    spans = [(label, number[a], number[b] + 1, edits, likeness) for label, a, b, edits, likeness in matches]
    starts = [number[at] for at, _ in places[:1] + places[-1:]]
    base = sorted({phrases[p] for _, p in places})
    labels = sorted({*base, *(s[0] for s in spans)})
    score = 1.0 if places else max((s[4] for s in spans), default=0.0)
    return (n_words, len(places), starts[0] if starts else None, starts[-1] if starts else None, ",".join(base),
            ",".join(labels), score, spans)


RESULT = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, labels string, "
          "score double, notices array<struct<label:string,first_word:long,end_word:long,edits:long,likeness:double>>")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
         notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the phrase places (count, first and last
    start, in words from 0), all ``labels``, a ``score`` from 0 to 1, and each
    notice with its words, edits and likeness.

    A null or empty text has no words and no labels. Other columns are left out.
    """
    result = T.StructType([docs.schema[doc_id], *T._parse_datatype_string(RESULT)])

    def run(frames):
        for frame in frames:
            rows = [(key, *scan_text(value, phrases, notices))
                    for key, value in zip(frame[doc_id].astype(object), frame[text])]
            yield pd.DataFrame(rows, columns=result.names).astype(
                {"first_word": "Int64", "last_word": "Int64"})

    return docs.select(doc_id, text).mapInPandas(run, result)
