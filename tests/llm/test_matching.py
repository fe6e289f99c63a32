"""Near duplicates, benchmark leaks and the pipeline."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

import corpus_pipeline
from episcope.llm.bag_minhash import overlap, signatures
from episcope.llm.components import components, hubs
from episcope.llm.decontamination import benchmark_leaks
from episcope.llm.near_duplicates import around_leaders, elements, near_duplicates, to_compare, without_near_duplicates
from episcope.llm.storage import saved

from .conftest import SCHEMA, article


def test_signatures_estimate_the_weighted_overlap():
    rng = np.random.default_rng(1)
    found = []
    for _ in range(40):
        shared, a, b = (rng.integers(1, 2**62, n).astype(np.uint64) for n in (60, 20, 20))
        one = np.concatenate([np.repeat(shared, 5), a])
        two = np.concatenate([np.repeat(shared, 3), b])
        x, y = signatures([one, two], 256)
        found.append((x == y).mean())
    assert abs(np.mean(found) - 180 / 340) < 0.02


def test_components_follow_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_components_of_stars_take_no_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("episcope.llm.components.saved", lambda df, name: stored.append(name) or saved(df, name))
    links = spark.createDataFrame([(1, 5), (6, 1), (2, 7), (7, 2)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {1: 1, 5: 1, 6: 1, 2: 2, 7: 2}
    assert stored == ["links"]


def test_hubs_are_of_the_same_component(spark):
    links = [(50, i) for i in range(40)] + [(39, 60), (70, 71), (71, 72), (72, 73), (73, 74), (74, 75)]
    found = {r.node: r.root for r in hubs(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 50 for i in [*range(40), 50, 60])
    assert set(found) == {*range(40), 50, 60, *range(70, 76)} and all(found[i] >= 70 for i in range(70, 76))


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, rows):
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        base = article(rng, 10).split(" ")
        for edits in (0, 1, 2, 4, 12, 30):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, j in combinations(range(len(texts)), 2):
        if overlap(texts[i], texts[j]) >= 0.8:
            parent[max(root(i), root(j))] = min(root(i), root(j))
    found = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: root(i) for i in range(len(texts))}
    odd = near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in odd if r.doc_id is not None}
    assert len(odd) == len(rows) and classes[104] == 3 and classes[105] == 5 and classes[101] == classes[102] == 100
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.class_id for r in odd})
    assert near_duplicates(no_docs).collect() == []


def test_near_duplicates_within_a_family_of_one_template(spark):
    """All texts overlap by 0.75 through their template; pairs that share more overlap by 0.82."""
    rng = random.Random(10)
    words = lambda n: " ".join(f"{rng.getrandbits(40):x}" for _ in range(n))
    template = words(180)
    texts = [f"{template} {words(30)}" for _ in range(2000)]
    for _ in range(500):
        shared = f"{template} {words(10)}"
        texts += [f"{shared} {words(20)}", f"{shared} {words(20)}"]
    assert overlap(*texts[:2]) < 0.76 and 0.8 < overlap(*texts[-2:]) < 0.83
    found = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - (i >= 2000 and i % 2) for i in range(3000)}


def test_texts_unlike_their_leader_are_matched_in_one_turn(spark, monkeypatch):
    """Copies of a text with 1 to 7 words changed; those with many match only some others. Smaller tasks find the same."""
    rng = random.Random(12)
    base = [f"{rng.getrandbits(40):x}" for _ in range(200)]
    texts = []
    for i in range(240):
        copy = list(base)
        for at in rng.sample(range(200), 1 + i % 7):
            copy[at] = f"{rng.getrandbits(40):x}"
        texts += [" ".join(copy)] if i % 12 else [" ".join(copy), " ".join([*copy[:-1], "changed"])]
    sets = [elements(t) for t in texts]
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, j in combinations(range(len(texts)), 2):
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if shared / (len(sets[i]) + len(sets[j]) - shared) >= 0.8:
            parent[max(root(i), root(j))] = min(root(i), root(j))
    expected = {i: root(i) for i in range(len(texts))}
    assert 20 < len(set(expected.values())) < 200
    stored = []
    monkeypatch.setattr("episcope.llm.near_duplicates.saved", lambda df, name: stored.append(name) or saved(df, name))
    df = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    classes = lambda: {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert classes() == expected and stored.count("pairs") == 1
    monkeypatch.setattr("episcope.llm.near_duplicates.LOOKED_UP", 20_000)
    monkeypatch.setattr("episcope.llm.near_duplicates.TOGETHER", 3000)
    assert classes() == expected and stored.count("pairs") > 2


def test_few_texts_outside_a_large_class_meet_it_without_a_leader(spark):
    """Texts 0 to 999 are of one class already, the others of none."""
    members = [(i, 0 if i < 1000 else i, 5, 100, 7) for i in range(1003)] + [(i, 0, 5, 100, 8) for i in range(1000)]
    pairs = to_compare(spark.createDataFrame(members, "node long, root long, meetings long, length int, bucket long")).collect()
    assert sorted((r.node, r.leader) for r in pairs) == [(i, j) for i in range(1000, 1003) for j in range(i)]
    assert not any(r.led for r in pairs)


def test_large_buckets_that_overlap_have_one_leader(spark):
    """Text 0 meets the most others but is in one of the two buckets only."""
    members = [(i, i, 90 if i == 0 else 50 + i % 7, 100, 7) for i in range(60)] + [(i, i, 50 + i % 7, 100, 8) for i in range(10, 70)]
    members = spark.createDataFrame(members, "node long, root long, meetings long, length int, bucket long")
    pairs = to_compare(members, shared_leaders=True).collect()
    assert sorted((r.node, r.leader, r.led) for r in pairs) == [(i, 0, True) for i in range(1, 70)]


def test_texts_of_a_leader_meet_in_no_more_elements_than_needed(spark):
    """All have elements 1 to 5; those of their own come first, and no other text meets there."""
    rows = [(9000, i, 5, 100, i, 4, [1, 2, 3, 4, 5, *range(10 * i + 10, 10 * i + 14)]) for i in range(400)]
    rows += [(9000, 400, 5, 100, 400, 2, [1, 2, 77777]), (9000, 401, 5, 100, 401, 2, [3, 4, 77777]), (9000, 402, 5, 100, 402, 0, [])]
    results = spark.createDataFrame(rows, "leader long, node long, meetings long, length int, root long, spare int, beyond array<int>")
    found = defaultdict(set)
    for r in around_leaders(results).collect():
        found[r.bucket].add(r.node)
    assert list(found.values()) == [{400, 401}]


def test_texts_with_the_same_elements_meet_once(spark, monkeypatch):
    """Texts 0 to 2 share elements 10 to 49, texts 3 and 4 of one class 50 to 89, texts 2 and 5 only 90."""
    held = [range(10, 50), range(10, 50), [*range(10, 50), 90], range(50, 90), range(50, 90), [-7, 90], [-7]]
    rows = [(9000, i, 5, 100, 3 if i == 4 else i, len(e), [*e]) for i, e in enumerate(held)]
    results = spark.createDataFrame(rows, "leader long, node long, meetings long, length int, root long, spare int, beyond array<int>")
    together = around_leaders(results).collect()
    buckets = lambda found: {frozenset(r.node for r in found if r.bucket == b) for b in {r.bucket for r in found}}
    assert buckets(together) == {frozenset(x) for x in ((0, 1, 2), (2, 5), (5, 6))} and len(together) == 7
    monkeypatch.setattr("episcope.llm.near_duplicates.TOGETHER", 70)
    assert buckets(around_leaders(results).collect()) == buckets(together)


def test_leaks_are_found_in_any_order(spark, docs, no_docs):
    rng = random.Random(6)
    items = [article(rng, 3) for _ in range(8)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (None, "short one")], "item_id long, text string")
    lines = items[1].split("\n")
    made = [
        (0, f"{article(rng)}\n{items[0].upper()}\n{article(rng)}"),
        (1, "\n".join([lines[2], article(rng, 1), lines[0], article(rng, 1), lines[1]])),
        (2, f"{article(rng)} {' '.join(items[2].split()[:12])}"),
        (3, " ".join(f"{t}" for t in items[3:5])),
    ]
    found = defaultdict(set)
    df = spark.createDataFrame([(i, t, "", "") for i, t in made], SCHEMA)
    for r in benchmark_leaks(df, benchmark, block=5).collect():
        found[r.doc_id] |= {x.item_id for x in r.leaks}
    assert found == {0: {0}, 1: {1}, 2: set(), 3: {3, 4}}
    assert benchmark_leaks(docs, benchmark).filter("size(leaks) > 0").count() == 0
    assert benchmark_leaks(no_docs, benchmark).collect() == []
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_pipeline_keeps_clean_documents(spark, rows, tmp_path):
    rng = random.Random(8)
    item = article(rng, 3)
    made = [*rows, (200, f"{article(rng)}\n{item}", "x", None)]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(30)) - {3, 4} <= packed and not packed & {100, 101, 102, 103, 200}
