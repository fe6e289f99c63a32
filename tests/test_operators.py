"""Hand-worked cases for the operators, including empty, null and one-row inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from episcope.functions import cfr, lenient_int, yes_flag
from episcope.operators import features as Fe
from episcope.operators import linelist as L
from episcope.operators import metrics as M
from episcope.operators import national as N
from episcope.operators import notify as Nt
from episcope.operators import risk as R
from episcope.operators import scaling as S
from episcope.sources import read_disease_csvs


def test_cfr_rounds_exact_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 160), (3, 160), (None, 5)], "d long, c long")
    got = [r[0] for r in df.select(cfr("d", "c")).collect()]
    assert got == [0.0312, 0.0, 0.0062, 0.0188, 0.0]


def test_weekly_report_normalization_drops_undated_and_week_53(spark):
    df = spark.createDataFrame(
        [("lassa_fever", 2019.0, 1.0, 5.0, float("nan"), None),
         ("lassa_fever", 2020.0, 53.0, 1.0, 1.0, 1.0),
         ("lassa_fever", None, 3.0, 1.0, 1.0, 1.0),
         ("lassa_fever", 2019.0, 1.0, 5.0, float("nan"), None)],
        "disease string, epi_year double, epi_week double, confirmed_cases double, "
        "suspected_cases double, deaths double")
    rows = N.normalize_weekly_reports(df).collect()
    assert len(rows) == 1
    assert rows[0]["date"] == dt.date(2018, 12, 31)
    assert (rows[0]["confirmed"], rows[0]["suspected"], rows[0]["deaths"]) == (5, 0, 0)


def test_lenient_year_and_month(spark):
    df = spark.createDataFrame([(" 2019", "x"), ("2020.0", "0"), ("", "15"), ("unknown", "03")],
                               "y string, m string")
    rows = df.select(lenient_int("y").alias("y"), lenient_int("m").alias("m")).collect()
    assert [r["y"] for r in rows] == [2019, 2020, None, None]
    assert [r["m"] for r in rows] == [None, 0, 15, 3]
    odd = spark.createDataFrame([("3000000000",), ("-1e12",), ("inf",), ("NaN",)], "y string").select(lenient_int("y"))
    assert [r[0] for r in odd.collect()] == [2**31 - 1, -(2**31), None, None]


def test_a_mistyped_year_stops_no_job(spark, data_root):
    line_list = spark.read.parquet(f"{data_root}/sf0.001/line_list.parquet").limit(20)
    states = spark.read.parquet(f"{data_root}/sf0.001/states.parquet")
    mistyped = line_list.withColumn("date_report_years", F.when(F.col("serial") % 2 == 0, "20190115").otherwise("999999999"))
    mistyped = mistyped.withColumn("serial", -1 - F.col("serial"))
    events = lambda rows: sorted(L.monthly_events(L.normalize_line_list(rows, states)).collect())
    assert events(line_list.unionByName(mistyped)) == events(line_list) != []


def test_a_signal_is_logged_once_a_month(spark):
    outbox = spark.createDataFrame(
        [("mpox", "A", "HIGH", "[HIGH] mpox", "a@example.org", "Dashboard", "Delivered", 0)],
        "disease string, location string, severity string, subject string, recipient string, method string, status string, acknowledged int",
    )
    ids = [Nt.outbox_to_log(outbox, F.lit(month)).first()["id"] for month in (1, 1, 2)]
    assert ids[0] == ids[1] != ids[2]


def test_disease_csvs_are_read_by_header_and_missing_files_skipped(spark, tmp_path):
    (tmp_path / "mpox.csv").write_text("state,date,week,confirmed\nA,2024-01-01,1,3\nB,2024-01-08,x,\n")
    files = {"mpox": f"{tmp_path}/mpox.csv", "cholera": f"{tmp_path}/cholera.csv"}
    rows, missing = read_disease_csvs(spark, files)
    found = rows.orderBy("date").select("disease", "date", "state", "week", "confirmed", "deaths").collect()
    assert [tuple(r) for r in found] == [("mpox", dt.date(2024, 1, 1), "A", 1, 3, None), ("mpox", dt.date(2024, 1, 8), "B", None, None, None)]
    assert missing == ["cholera"]
    assert read_disease_csvs(spark, {})[0].count() == 0


def test_disease_csvs_keep_their_text(spark, tmp_path):
    texts = ['a "quoted" name', 'ends in "quotes" and \\', "two\nlines", "two\r\nlines", " padded ", "", "a,b", "007", "é中", "\\", "null", None]
    quoted = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    body = "".join(f"{quoted(t)},{i},2024-02-30\n" for i, t in enumerate(texts))
    (tmp_path / "mpox.csv").write_bytes(("lga,confirmed,date\n" + body).encode())
    rows, _ = read_disease_csvs(spark, {"mpox": f"{tmp_path}/mpox.csv"})
    found = rows.orderBy("confirmed").collect()
    assert [r.lga for r in found] == texts
    assert {r.date for r in found} == {None}


def test_daily_to_weekly_clips_after_summing(spark):
    df = spark.createDataFrame(
        [(" loc-1 ", "mpox", "2024-01-01", 5.0, 0.0), ("LOC-1", "mpox", "2024-01-02", -2.0, None),
         ("LOC-1", "mpox", "2024-01-08", 1.0, 0.0), ("loc-1", "mpox", "2024-01-09", -4.0, 0.0),
         ("LOC-1", "mpox", "bad", 9.0, 0.0)],
        "location string, disease string, date string, new_cases double, new_deaths double")
    rows = sorted(N.daily_to_weekly(df).collect(), key=lambda r: r["week"])
    assert [(r["location"], r["week"], r["confirmed"]) for r in rows] == [
        ("LOC-1", 1, 3), ("LOC-1", 2, 0)]


def test_yes_flags(spark):
    df = spark.createDataFrame([(" yes ",), ("No",), (None,), ("YES",), ("Unknown",)], "v string")
    assert [r[0] for r in df.select(yes_flag("v")).collect()] == [1, 0, 0, 1, 0]


def _series(spark, values, key="a"):
    start = dt.date(2020, 1, 6)
    rows = [(key, start + dt.timedelta(weeks=i), 2020, i + 1, v, 0, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, date date, year int, week int, confirmed long, "
                                       "suspected long, deaths long")


def test_past_and_trailing_rolling_means(spark):
    df = Fe.with_past_rolling(_series(spark, [1, 2, 3, 4, 5]), ["k"])
    rows = df.orderBy("date").collect()
    assert [r["roll4_mean"] for r in rows][:4] == [None] * 4
    assert rows[4]["roll4_mean"] == pytest.approx(2.5)
    assert rows[4]["roll4_std"] == pytest.approx(1.290994, abs=1e-6)
    trailing = N.national_anomaly_features(_series(spark, [1, 2, 3, 4, 5]), ["k"])
    assert [r["roll4_mean"] for r in trailing.orderBy("date").collect()] == [1, 1.5, 2, 2.5, 3.5]


def test_spike_label_flags_only_the_spike(spark):
    values = [2, 3, 2, 4, 30, 3, 2, 4, 3, 2, 3, 2]
    df = _series(spark, values)
    rows = N.label_spikes(df, keys=["k"]).orderBy("date").collect()
    assert [r["confirmed"] for r in rows if r["is_outbreak"] == 1] == [30]


def test_quantile_label_and_outbreak_frame(spark):
    rows = []
    serial = 0
    for state, counts in (("A", [10, 20, 30, 40]), ("B", [1, 2, 3, 4])):
        for mo, n in enumerate(counts, start=1):
            for i in range(n):
                serial += 1
                rows.append((serial, state, 2020, mo, 1, 0))
    df = spark.createDataFrame(rows, "serial long, state string, yr int, mo int, positive int, "
                                     "hotspot int")
    frame = {(r["state"], r["mo"]): r for r in L.outbreak_frame(df).collect()}
    assert frame[("A", 3)]["roll3"] == pytest.approx(15) and frame[("A", 4)]["roll3"] == 20
    assert frame[("A", 3)]["trend"] == 10 and frame[("A", 4)]["trend"] == 10
    assert frame[("B", 3)]["roll3"] == pytest.approx(1.5) and frame[("B", 4)]["trend"] == 1
    assert [m for (s, m), r in frame.items() if r["outbreak"] == 1 and s == "A"] == [4]
    assert set(m for (s, _m) in frame for m in [s]) == {"A", "B"}
    assert len(frame) == 4


def test_rank_risk_average_rank_percentile(spark):
    risks = [1, 1, 2, 3, 3]
    df = spark.createDataFrame([(f"S{i}", r, 0.0, 0) for i, r in enumerate(risks)],
                               "state string, confirmed long, trend double, hotspot int")
    out = R.rank_risk(df, "d", {"intercept": 0.0, "confirmed": 1.0}).orderBy("state").collect()
    assert [round(r["pct"], 9) for r in out] == [0.3, 0.3, 0.6, 0.9, 0.9]
    assert [r["level"] for r in out] == ["LOW", "LOW", "MEDIUM", "HIGH", "HIGH"]
    same = spark.createDataFrame([(f"S{i}", 5, 0.0, 0) for i in range(4)],
                                 "state string, confirmed long, trend double, hotspot int")
    assert {r["pct"] for r in R.rank_risk(same, "d", {"confirmed": 1.0}).collect()} == {0.625}


def test_triage_levels_and_confidence(spark):
    states = spark.createDataFrame([("X", False)], "state string, hotspot boolean")
    out = []
    for m in (0.0, 0.8, 0.81):
        cases = spark.createDataFrame([("c", "X", "25-64", [], 0, 0)],
                                      "case_id string, state string, age_group string, "
                                      "symptoms array<string>, rodent_contact int, known_contact int")
        w = {"diagnosis": {"intercept": m}, "outcome": {"intercept": 0.0}}
        out.append(R.triage(cases, states, w).first())
    assert [r["risk_level"] for r in out] == ["LOW", "MEDIUM", "HIGH"]
    assert [r["confidence"] for r in out] == [0.5, 0.69, 0.69]
    assert [r["action"] for r in out] == ["Monitor", "Investigate", "Notify NCDC"]


def test_forecast_metrics_worked_example(spark):
    df = spark.createDataFrame([("d", 0.0, 2.0), ("d", 10.0, 8.0), ("d", None, 1.0)],
                               "disease string, actual double, predicted double")
    r = M.forecast_metrics(df).first()
    assert (r["n"], r["mae"], r["rmse"]) == (2, 2.0, 2.0)
    assert r["mape"] == pytest.approx(110.0)


def test_roc_auc_ties_and_one_class(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("a", 2.0, 0), ("a", 2.0, 1), ("a", 3.0, 1),
                                ("b", 1.0, 1), ("b", 2.0, 1)], "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in M.roc_auc(df, by="g").collect()}
    assert got == {"a": 0.875, "b": None}


def test_roc_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("g", float(rnd.randint(0, 30)), rnd.randint(0, 1)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = M.roc_auc(df, by="g", buckets=8).first()["auc"]
    assert got == pytest.approx(brute, abs=1e-12)


def test_classification_metrics_zero_denominators(spark):
    df = spark.createDataFrame([("d", False, 0), ("d", False, 0)], "disease string, f boolean, y int")
    r = M.classification_metrics(df, flag="f", label="y").first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_class_weights_balanced(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    got = {r["class"]: r["weight"] for r in S.class_weights(df, "label").collect()}
    assert got == {1: 2.0, 0: pytest.approx(4 / 6)}


def test_fan_out_without_receipts(spark):
    signals = spark.createDataFrame([("d", "A", "HIGH"), ("d", "B", "MEDIUM"), ("d", "C", "LOW")],
                                    "disease string, location string, severity string")
    # Made-up roster for the test; one member has no e-mail address.
    roster = spark.createDataFrame([("n1", "r", "a@example.org"), ("n2", "r", "b@example.org"),
                                    ("n3", "r", None)], "name string, role string, email string")
    rows = Nt.fan_out(signals, roster).collect()
    assert len(rows) == 4
    assert {(r["method"], r["status"]) for r in rows} == {("Dashboard", "Delivered")}
    assert rows[0]["subject"].startswith("[") and "outbreak signal — " in rows[0]["subject"]


def test_empty_inputs_give_empty_results(spark):
    empty = spark.createDataFrame([], "disease string, state string, date date, year int, "
                                      "week int, suspected long, confirmed long, deaths long, "
                                      "cfr double, is_outbreak int")
    from episcope.operators import panel as P
    assert P.case_series(empty, "x").count() == 0
    assert P.top_states(empty).count() == 0
    r = P.summary(empty, None, "x").first()
    assert (r["total_confirmed"], r["cfr"], r["states_affected"], r["anomalies"]) == (0, 0.0, 0, 0)


def test_flags_of_answers_give_the_same_features(spark):
    from episcope.operators import linelist as L
    from episcope.sources.schemas import SCHEMAS
    columns = [f.name for f in SCHEMAS["line_list"]]
    known = {"date_report_years": "2020", "fever_new": " yes ", "blood_urine": "YES", "nose_bleeding": "No",
             "burial_of_case": "\tYes"}
    rows = spark.createDataFrame([(i, *[known.get(c) for c in columns[1:]]) for i in (1, 1, 2)], SCHEMAS["line_list"])
    states = spark.createDataFrame([("Edo", "South South", 6.5, 5.9, True)], SCHEMAS["states"])
    found = L.case_features(L.normalize_line_list(L.with_flags(rows), states)).collect()
    assert sorted(found) == sorted(L.case_features(L.normalize_line_list(rows, states)).collect())
    assert [(r.serial, r.n_symptoms, r.n_hemorrhagic, r.exposure_flags) for r in sorted(found)] == [
        (1, 2, 1, [0, 1, 0, 0]), (2, 2, 1, [0, 1, 0, 0])]


def test_models_of_cases_learn_from_features_stored_once(spark, tmp_path):
    from episcope.plans import cases
    from episcope.sources.schemas import SCHEMAS
    columns = [f.name for f in SCHEMAS["line_list"]]
    known = {"date_report_years": "2020", "case_classification_recode": "positive", "outcome_case": "Recovered"}
    rows = [(i, *[known.get(c) for c in columns[1:]]) for i in range(3)]
    spark.createDataFrame(rows, SCHEMAS["line_list"]).write.parquet(f"{tmp_path}/line_list.parquet")
    spark.createDataFrame([("Edo", "South South", 6.5, 5.9, True)], SCHEMAS["states"]).write.parquet(f"{tmp_path}/states.parquet")
    for target in ("positive", "deceased"):
        training, _ = cases.case_training_rows(spark, str(tmp_path), target)
        assert training.count() == 3
        assert all("case_features" in f and "line_list" not in f for f in training.inputFiles())
