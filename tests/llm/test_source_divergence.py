"""Source divergence against a plain evaluation of the whole count matrix."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from episcope.llm.source_divergence import LEAF_COLUMNS, Quadtree, distance, divergences, source_divergence


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, docs, langs = defaultdict(Counter), Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(words)
        langs[lang].update(words)
        docs.update((lang, w) for w in set(words))
    kept = defaultdict(list)
    for (lang, term), n in docs.items():
        if n >= least:
            kept[lang].append(term)

    def shares(terms: list[str], count: Counter) -> dict[str, int]:
        total = sum(count[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

    out = []
    for (lang, source), count in counts.items():
        p, q = shares(kept[lang], count), shares(kept[lang], langs[lang])
        parts = {"term": [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept[lang] if count[t] and p[t] > q[t]], "pair": []}
        for other in [s for x, s in counts if x == lang and s != source]:
            q = shares(kept[lang], counts[lang, other])
            parts["pair"].append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept[lang])))
        for part, items in parts.items():
            ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, *x, i + 1) for i, x in enumerate(ordered) if part == "pair" or i < top]
    return sorted(out)


def test_equals_plain_evaluation(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß中", k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(600):
        source = rng.choice([None, "", *"stuvwxyz", "é"])
        own = words[:30] + words[30 + 40 * (i % 9) : 70 + 40 * (i % 9)]
        rows.append((rng.choice(["en", "de", None]), source, rng.choice(" -1_").join(rng.choices(own, k=rng.randint(0, 40))).title()))
    rows += [("fr", "a", "alone"), ("fr", "b", None), ("it", "only", ""), ("en", "long", "word " * 50_000)] + [("en", "s", "copied text")] * 5
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, source string, text string, n int, p string").repartition(4)
    for block in (64, 16_384):
        assert sorted(map(tuple, source_divergence(docs, top_terms=20, block_terms=block).collect())) == plain(rows, 3, 20)
    assert source_divergence(docs.limit(0)).collect() == []


def test_more_sources_than_one_task_compares(spark):
    rows = [("en", f"s{i}", f"common word{chr(97 + i % 7)}") for i in range(530)]
    found = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string")).filter("source in ('s0', 's529')")
    want = [r for r in plain(rows, 3, 200) if r[1] in ("s0", "s529")]
    assert sorted(map(tuple, found.collect())) == want


def test_traversal_prices_empty_quadrants():
    rng = np.random.default_rng(1)
    width = 5 * LEAF_COLUMNS + 3

    def tree(rows: int, cells: int) -> Quadtree:
        place = rng.choice(rows * width // 3, cells, replace=False)
        return Quadtree(rng.integers(1, 50, rows), place // width, place % width, rng.integers(1, 10**9, cells), width)

    one, two = tree(37, 60), tree(20, 5)
    assert (divergences(one, two) == distance(one.cells[:, None], two.cells[None]).sum(2)).all()
