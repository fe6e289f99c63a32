"""Quality rules, line deduplication, credentials and the learned scores."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from episcope.llm.credentials import credentials, listed
from episcope.llm.line_dedup import line_dedup
from episcope.llm.quality_model import quality_scores
from episcope.llm.quality_rules import quality_rules
from episcope.llm.toxicity import toxicity_scores

from .conftest import SCHEMA, article, sentence


def test_quality_rules_judge_lines_first(spark, docs, no_docs, rows):
    rng = random.Random(2)
    prose, menu = article(rng, 4), "Home | News | Sport | About | Contact\nLog in | Sign up | Help | Terms"
    repeated = " ".join(["this phrase has eight words and comes again."] * 6)
    made = [(1, f"{menu}\n{prose}", "", ""), (2, f"{menu}\n" * 8 + "A short rest of text.", "", ""), (3, repeated, "", "")]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(made, SCHEMA)).collect()}
    assert found[1].kept and found[1].clean_text == prose
    assert not found[2].kept and not found[3].kept
    assert found[3].n_repeat_words == found[3].n_words == 48 and found[2].n_dup_lines == 14
    odd = quality_rules(docs).collect()
    assert len(odd) == len(rows) and not any(r.kept for r in odd if r.doc_id in (100, 101, 102, 103))
    assert quality_rules(no_docs).collect() == []


def test_line_dedup_removes_later_copies_of_passages(spark, docs, no_docs, rows):
    rng = random.Random(3)
    passage = article(rng, 5)
    made = [(i, f"{article(rng, 3)}\n{passage}\n{article(rng, i)}", "", "") for i in range(1, 6)]
    found = {r.doc_id: r for r in line_dedup(spark.createDataFrame(made, SCHEMA)).collect()}
    assert found[1].text == made[0][1] and found[1].removed_lines == 0
    for i in range(2, 6):
        assert found[i].text == made[i - 1][1].replace(f"\n{passage}", "") and found[i].removed_lines == 5
    odd = {r.doc_id: r for r in line_dedup(docs).collect()}
    assert line_dedup(docs).count() == len(rows)
    assert odd[100].text is None and odd[105].text == "" and odd[5].text == rows[5][1]
    assert line_dedup(no_docs).collect() == []


def test_line_dedup_removes_passages_of_short_lines(spark):
    rng = random.Random(12)
    for _ in range(5):
        passage = "\n".join(sentence(rng, rng.randint(2, 5)) for _ in range(17))
        made = [(i, f"{article(rng, 3)}\n{passage}\n{article(rng, 3)}", "", "") for i in (1, 2)]
        found = {r.doc_id: r.text for r in line_dedup(spark.createDataFrame(made, SCHEMA)).collect()}
        assert found == {1: made[0][1], 2: made[1][1].replace(f"\n{passage}", "")}


def test_credentials_link_weak_parts(spark, docs, no_docs):
    # All credentials are made up for the test.
    token = "aB3" + "xY7z" * 8
    made = {
        1: f"é password = hunter22; AKIA{'Q' * 16} with {token} at https://db.example.org/x",
        2: f"only {token} and https://db.example.org/x",
        3: f"AKIA{'Q' * 16}" + " far" * 200 + f" {token}",
        4: "token: abc secret:token :abcdefgh " + "0f" * 12,
    }
    df = spark.createDataFrame([(k, v, "", "") for k, v in made.items()], SCHEMA)
    found = {r.doc_id: r.spans for r in credentials(df).select("doc_id", listed(F.concat("base_spans", "linked_spans")).alias("spans")).collect()}
    start = made[1].index(token)
    assert found[1] == f"assign:2:21,access:23:43,token:{start}:{start + len(token)},endpoint:{start + len(token) + 4}:{len(made[1])}"
    assert found[2] == "" and found[3] == "access:0:20" and found[4] == f"hex:{len(made[4]) - 24}:{len(made[4])}"
    assert credentials(docs).filter("size(base_spans) > 0").count() == 0 and credentials(no_docs).collect() == []


def test_credentials_link_long_spans(spark):
    # All credentials are made up for the test.
    access, token = f"AKIA{'Q' * 16}", "aB3" + "xY7z" * 300
    made = {k: f"{'.' * k} {token} {access}" for k in range(0, 900, 90)} | {1: f'{access} secret = "{token}"', 2: f"{access} https://db.example.org/{'x' * 900} {token}"}
    df = spark.createDataFrame([(k, v, "", "") for k, v in made.items()], SCHEMA)
    found = {r.doc_id: r.spans for r in credentials(df).select("doc_id", listed(F.col("linked_spans")).alias("spans")).collect()}
    assert found.pop(1) == "" and found.pop(2) == "endpoint:21:944"
    assert found == {k: f"token:{k + 1}:{k + 1 + len(token)}" for k in range(0, 900, 90)}


def labelled_documents(spark, bad):
    rng = random.Random(4)
    texts = [(i, bad(rng) if i % 4 == 0 else article(rng, 4), "", "") for i in range(400)]
    return spark.createDataFrame(texts, SCHEMA), texts


def accuracy(found, wrong_label):
    held = [r for r in found if r.held_out]
    return sum(r.predicted == (wrong_label if r.doc_id % 4 == 0 else 1 - wrong_label) for r in held) / len(held)


def test_quality_scores_on_held_out_documents(spark, no_docs):
    docs, _ = labelled_documents(spark, lambda rng: article(rng, 2) + "\n" + article(rng, 4).upper().replace(" ", " ## "))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    odd = docs.unionByName(docs.sparkSession.createDataFrame([(None, None, "", ""), (900, "", "", "")], SCHEMA))
    found = quality_scores(odd, labels).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found) and accuracy(found, 0) > 0.95
    assert quality_scores(no_docs, labels).collect() == []


def test_toxicity_scores_on_held_out_documents(spark, no_docs):
    # Insults are put into invented text for the test.
    docs, _ = labelled_documents(spark, lambda rng: article(rng, 2) + " you " + rng.choice(["moron", "grubliest", "grublier"]) + ". " + article(rng, 2))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    odd = docs.unionByName(docs.sparkSession.createDataFrame([(None, None, "", ""), (900, "", "", "")], SCHEMA))
    found = toxicity_scores(odd, labels, trees=5).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found) and accuracy(found, 1) > 0.95
    assert Counter(r.score for r in toxicity_scores(docs, labels.limit(0)).collect()) == {0.0: 400}
    assert toxicity_scores(no_docs, labels).collect() == []


def test_a_filter_by_the_verdict_takes_the_measures_once(docs):
    kept = quality_rules(docs).filter("kept").select("doc_id", "clean_text")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("all rights reserved") == 1
