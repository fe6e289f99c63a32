"""Stored models: reloading them, using them for new cases, and how their weights change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from episcope.plans import cases, registry
from episcope.session import run_path


def test_model_versions_end_in_the_stored_weights(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    rows = cases.online_model_versions(spark, data_dir).filter("model = 'positive'").collect()
    last = max(r.version for r in rows)
    stored = cases.stored_model(spark, data_dir, "positive").first()
    by_version = {}
    for r in rows:
        by_version.setdefault(r.version, {})[r.feature] = r
    assert sorted(by_version) == list(range(last + 1)) and last == -(-(stored.n - stored.n_warm) // 100)
    assert {r.rows_learned for r in by_version[0].values()} == {stored.n_warm}
    assert {r.rows_learned for r in by_version[last].values()} == {stored.n}
    for name, r in by_version[last].items():
        assert r.change == pytest.approx(r.weight - by_version[last - 1][name].weight)
    # The margins of raw features under the stored weights are those of the standardised ones.
    weights = cases.stored_weights(spark, data_dir, "positive")
    monkeypatch.setitem(cases.ONLINE_MODELS, "positive", None)
    assert cases.stored_weights(spark, data_dir, "positive") == weights
    training = spark.read.parquet(run_path(spark, "online_svm/positive", data_dir) + "/positions").limit(5).collect()
    import json
    mean, std, names = (json.loads(stored[c]) for c in ("mean", "std", "features"))
    for row in training:
        want = by_version[last]["intercept"].weight + sum(
            by_version[last][f].weight * (x - m) / s for f, x, m, s in zip(names, row.x, mean, std))
        assert weights["intercept"] + sum(weights[f] * x for f, x in zip(names, row.x)) == pytest.approx(want)


def test_a_form_sent_again_gets_the_same_id_and_no_second_row(spark, data_root):
    """Made-up forms: two without an id that differ in one empty text, one of them sent twice."""
    forms = spark.read.parquet(f"{data_root}/sf0.001/case_registrations.parquet").limit(1)
    given = forms.withColumn("case_id", F.lit("C-1"))
    nameless = forms.withColumn("case_id", F.lit(None).cast("string"))
    sick = nameless.withColumn("symptoms", F.array(F.lit(" Nose Bleeding "), F.lit("nose bleeding"), F.lit("Fever")))
    sent = given.union(nameless).union(nameless).union(nameless.withColumn("lga", F.lit(""))).union(sick)
    first = registry.case_intake(spark, f"{data_root}/sf0.001", sent).collect()
    assert len(first) == 4 and len({r.case_id for r in first}) == 4
    assert [r.case_id for r in first if r.id_given] == ["C-1"]
    again = registry.case_intake(spark, f"{data_root}/sf0.001", sent.union(sent)).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    plain = [r for r in first if r.lga != "" and r.n_symptoms != 2]
    assert len({r.pred_risk for r in plain}) == 1  # equal features, equal predictions


def test_states_are_ranked_within_each_disease(spark, data_root):
    rows = registry.outbreak_monitor_job(spark, f"{data_root}/sf0.001").collect()
    assert len({(r.disease, r.state) for r in rows}) == len(rows) > 0
    assert len({r.disease for r in rows}) > 1
    for disease in {r.disease for r in rows}:
        assert max(r.pct for r in rows if r.disease == disease) > 0.75
