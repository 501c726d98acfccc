import random
import re

from reelstar.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hits = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
            if words[k:k + len(phrase.split())] == phrase.split()]
    return (len(words), len(hits), min(hits, default=[None])[0], max(hits, default=[None])[0],
            ",".join(sorted({x for _, x in hits})))


def test_phrases_equal_plain_search(spark, sf01):
    made = [None, "", "MIT-License, mit\nLICENSE", "xmit license", "the GNU General  Public License mit licenses",
            "é mit license", "Apache License " * 900, "mit\x00license\x7f"]
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(made, 1)], "doc_id long, text string").union(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text"))
    texts = dict(map(tuple, docs.collect()))
    for r in licenses.scan(docs).collect():
        assert tuple(r)[1:6] == plain(texts[r.doc_id])
        assert set(filter(None, r.phrase_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_edited_notices_are_found():
    notice = "permission is hereby granted free of charge to any person obtaining a copy"
    allowed, rng = len(notice) // licenses.CHARS_PER_EDIT, random.Random(3)
    for _ in range(300):
        chars = list(notice)
        for at in rng.sample(range(1, len(notice) - 1), allowed):
            chars[at] = rng.choice(["", "x", chars[at] + "e"])
        found = list(licenses.find_notices("some words " + "".join(chars) + " and more"))
        assert ("mit", True) in {(label, edits <= allowed) for label, _, _, edits, _ in found}


def test_span_names_the_words():
    *_, score, spans = licenses.scan_text("A b. Relased under the MIT licence!")
    label, first, end, edits, _ = spans[0]
    assert (label, first, end, edits) == ("mit", 2, 7, 2)
    assert 0 < score < 1


def test_words_that_tell_licenses_apart_must_stand():
    for text, labels in [("Licensed under CC BY-ND 4.0", "cc-by-nd"), ("Released under the MPL license", ""), ("Licenced under CC BY 4.0", "cc-by"),
                         ("licensed under CC-BY-NC-SA", "cc-by-nc-sa"), ("Relesed under the MIT license", "mit"),
                         ("licensed under cc by nc. Licensed under CC BY", "cc-by,cc-by-nc")]:
        assert licenses.scan_text(text)[5] == labels, text
