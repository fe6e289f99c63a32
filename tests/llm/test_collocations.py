"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from episcope.llm.collocations import collocations


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = []
    for (lang, *words), a in found.items():
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        phrase = " ".join(words)
        inside = lambda p: p[0] == lang and len(p) > len(words) + 1 and f" {phrase} " in f" {' '.join(p[1:])} "
        if not any(100 * b >= 80 * a for p, b in found.items() if inside(p)):
            out.append((lang, -score, -a, phrase.encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def test_equals_plain_counting(spark):
    """Small groups, so that frequent words, pairs and triples all have longer prefixes."""
    rng = random.Random(8)
    parts = ["the", "The", "of", "of the", "a", "é", "\x1c", "New York City", "new york", "x", "  ", "\t", ".", "\n", ", ", "\r", "zz zz"]
    rows = [(rng.choice(["en", "fr", None, ""]), " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", "the of " * 3000)] + [("de", "only twice here")] * 2
    docs = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(4)
    for words, top in ((500, 40), (10**6, 2000)):
        found = collocations(docs, least=20, top=top, block_words=2 * words, group_words=words).collect()
        assert sorted(map(tuple, found)) == sorted(plain(rows, 20, top))


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []
