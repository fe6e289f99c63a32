"""Small examples of features, alert views and registry operators, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from episcope.operators import features, linelist, metrics, national, registry, scaling
from episcope.operators.forecast import predict_stored, rollout_row
from episcope.plans import alerts, forecast

START = dt.date(2023, 1, 2)
PANEL = ("disease string, state string, date date, year int, week int, suspected long, confirmed long, "
         "deaths long, cfr double, is_outbreak int")
WEATHER = "year int, week int, state string, temp_mean double, rainfall_sum double"


def day(week: int) -> dt.date:
    return START + dt.timedelta(weeks=week - 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Fourteen weeks of two states: A has as many cases as the week's number, B twice as many."""
    rows = [("mpox", s, day(w), 2023, w, 0, w * k, 0, 0.0, int(w == 14 and s == "B")) for w in range(1, 15) for s, k in (("A", 1), ("B", 2))]
    return spark.createDataFrame(rows, PANEL)


@pytest.fixture(scope="module")
def weather(spark):
    """State B has no weather in the last week."""
    return spark.createDataFrame([(2023, w, s, 20.0 + w, t) for w in range(1, 15) for s, t in (("A", 4.0), ("B", 6.0)) if (w, s) != (14, "B")], WEATHER)


def test_missing_weather_is_the_mean_of_the_week_number(spark):
    rows = [("mpox", "A", 2023, 1), ("mpox", "B", 2023, 1), ("mpox", "A", 2024, 1), ("mpox", "B", 2023, 2)]
    rows = spark.createDataFrame(rows, "disease string, state string, year int, week int")
    known = spark.createDataFrame([(2023, 1, "A", 20.0, 5.0), (2024, 1, "A", 30.0, 1.0), (2023, 1, "C", 99.0, 99.0)], WEATHER)
    joined = features.join_weather(rows, known)
    order = ["year", "week", "state"]
    assert [r.temp_mean for r in joined.orderBy(*order).collect()] == [20.0, None, None, 30.0]
    filled = features.impute_weather(joined).orderBy(*order).collect()
    assert [(r.temp_mean, r.rainfall_sum) for r in filled] == [(20.0, 5.0), (25.0, 3.0), (None, None), (30.0, 1.0)]


def test_lags_count_rows_and_deviations_compare_week_numbers(spark):
    rows = [("A", day(1), 1, 4), ("A", day(3), 3, 5), ("A", day(53), 1, 8), ("B", day(1), 1, 7)]
    rows = spark.createDataFrame(rows, "state string, date date, week int, confirmed int")
    found = features.with_seasonal_deviation(features.with_lags(rows, ["state"], [1, 2]), ["state"]).orderBy("state", "date").collect()
    assert [(r.lag_1, r.lag_2, r.seasonal_dev) for r in found] == [(None, None, -2.0), (4.0, None, 0.0), (5.0, 4.0, 2.0), (None, None, 0.0)]


def test_codes_follow_the_alphabet_and_years_their_split(spark):
    rows = spark.createDataFrame([("x", "B", 2014), ("x", "A", 2015), ("x", None, 2021), ("x", "B", 2022), ("y", "B", 2023)], "disease string, state string, year int")
    found = features.split_by_year(features.encode_category(rows, "state", "disease")).orderBy("year").collect()
    assert [(r.state_code, r.split) for r in found] == [(1, "test"), (0, "train"), (-1, "train"), (1, "val"), (0, "test")]


def test_feature_table_starts_with_the_thirteenth_week(panel, weather):
    found = features.feature_table(panel, weather).orderBy("state", "date").collect()
    assert [(r.state, r.week) for r in found] == [("A", 13), ("A", 14), ("B", 13), ("B", 14)]
    first, last = found[0], found[3]
    assert [first[f"lag_{k}"] for k in (1, 2, 3, 4, 8, 12)] == [12, 11, 10, 9, 5, 1]
    assert first.roll4_mean == 10.5 and first.roll4_std == pytest.approx(math.sqrt(5 / 3))
    assert first.woy_sin == pytest.approx(1.0) and first.woy_cos == pytest.approx(0.0, abs=1e-12)  # a quarter of the year
    assert (first.seasonal_dev, first.state_code, first.split) == (0.0, 0, "test")
    assert (last.state_code, last.temp_mean, last.rainfall_sum) == (1, 34.0, 4.0)  # from state A


def test_forecast_features_add_up_the_states(panel, weather):
    filled = features.weather_panel(panel, weather)
    weeks = features.national_weekly(filled).orderBy("date").collect()
    assert [r.confirmed for r in weeks] == [3 * w for w in range(1, 15)]
    assert (weeks[0].rainfall_sum, weeks[13].rainfall_sum, weeks[12].is_outbreak, weeks[13].is_outbreak) == (5.0, 4.0, 0, 1)
    found = features.forecast_features(filled).orderBy("date").collect()
    assert [r.week for r in found] == [13, 14]
    assert [found[0][f"lag_{k}"] for k in (1, 2, 4, 8, 12)] == [36, 33, 27, 15, 3] and found[0].roll4_mean == 31.5


def test_sequences_end_before_their_target(panel):
    found = features.make_sequences(panel.filter("state = 'A' and week <= 4"), ["confirmed", "week"], ["disease"], length=2).orderBy("date").collect()
    assert [(r.target, r.steps) for r in found] == [(3, [[1, 1], [2, 2]]), (4, [[2, 2], [3, 3]])]


def test_scalers_are_fitted_on_the_chosen_rows(spark):
    rows = spark.createDataFrame([("x", 1.0, 0, True), ("x", 3.0, 0, True), ("x", 100.0, 9, False)], "disease string, a double, confirmed int, train boolean")
    found = {r.column: (r["mean"], r["std"]) for r in scaling.standardize_fit(rows, ["a"], fit_where=F.col("train")).collect()}
    assert found == {"a": (2.0, 1.0), "target": (0.0, 1.0)}


def test_future_weeks_use_predictions_and_usual_weather():
    names = ["lag_1", "lag_4", "lag_12", "roll4_mean", "woy_sin", "temp_mean", "confirmed"]
    row = rollout_row([float(i) for i in range(1, 13)], 13, {13: (25.0, 3.0)}, names, 12.0)
    assert row == [12.0, 9.0, 1.0, 10.5, pytest.approx(1.0), 25.0, 12.0]


def test_forecasts_continue_the_series_with_widening_intervals(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    run = forecast.published_run(spark, data_dir)
    rows = run.collect()
    known = forecast.forecast_feature_build(spark, data_dir)
    for disease in {r.disease for r in rows}:
        own = [r for r in rows if r.disease == disease]
        errors = [r.actual - r.predicted for r in own if r.kind == "backtest"]
        mean = sum(errors) / len(errors)
        sigma = math.sqrt(sum((e - mean) ** 2 for e in errors) / len(errors))
        ahead = sorted((r for r in own if r.kind == "forecast"), key=lambda r: r.horizon)
        for h, r in enumerate(ahead, 1):
            assert r.upper_ci - r.predicted == pytest.approx(1.96 * sigma * math.sqrt(h), abs=0.11)
            assert r.lower_ci == pytest.approx(max(0.0, 2 * r.predicted - r.upper_ci), abs=0.21)
        last = sorted(known.filter(F.col("disease") == disease).collect(), key=lambda r: r.date)[-12:]
        assert [r.week for r in ahead] == [(last[-1].week + h - 1) % 52 + 1 for h in (1, 2, 3, 4)]
        steps = [[float(r[c]) for c in features.SEQUENCE_FEATURES] for r in last]
        next_week = spark.createDataFrame([(disease, last[-1].date, 0, steps)], "disease string, date date, target long, steps array<array<double>>")
        alone = predict_stored(next_week, run.filter("kind = 'model'").select("disease", "model")).first()
        assert ahead[0].predicted == pytest.approx(alone.predicted, abs=0.051)


def test_national_series_joins_both_feeds(spark):
    reports = spark.createDataFrame([("mpox", 2024.0, 2.0, 5.0, 6.0, 1.0)], "disease string, epi_year double, epi_week double, confirmed_cases double, suspected_cases double, deaths double")
    daily = spark.createDataFrame([("l1", "mpox", "2024-01-08", 3.0, 0.0), ("l2", "mpox", "2024-01-14", 5.0, 2.0)], "location string, disease string, date string, new_cases double, new_deaths double")
    found = {r.source: r for r in national.national_series(reports, daily).collect()}
    assert {k: (r.date, r.confirmed, r.suspected, r.deaths, r.cfr, r.is_modeled) for k, r in found.items()} == {
        "weekly_reports": (dt.date(2024, 1, 8), 5, 6, 1, 0.2, False),
        "daily_reports": (dt.date(2024, 1, 8), 8, 0, 2, 0.25, False),
    }


def test_fractions_cut_each_series_in_time_order(spark):
    rows = spark.createDataFrame([("x", "s", day(w), 2023, w, 0, 0, 0) for w in range(10, 0, -1)], "disease string, source string, date date, year int, week int, confirmed int, suspected int, deaths int")
    found = national.fraction_split(rows).orderBy("date").collect()
    assert [r.split for r in found] == ["train"] * 7 + ["val"] + ["test"] * 2 and [r.position for r in found] == list(range(10))


@pytest.fixture
def published(spark, monkeypatch):
    """Alerts of two weeks in two states; A has the highest burden."""
    rows = [
        ("mpox", day(1), 2023, 1, "A", 5, -0.2, True, "HIGH", "a1"), ("mpox", day(1), 2023, 1, "B", 3, 0.1, False, "NORMAL", "b1"),
        ("mpox", day(2), 2023, 2, "A", 1, 0.0, True, "MEDIUM", "a2"), ("mpox", day(2), 2023, 2, "B", 0, 0.2, False, "NORMAL", "b2"),
        ("cholera", day(3), 2023, 3, "B", 9, -0.5, True, "HIGH", "c3"),
    ]
    table = spark.createDataFrame(rows, "disease string, date date, year int, week int, state string, confirmed long, anomaly_score double, is_anomaly boolean, severity string, description string")
    monkeypatch.setattr(alerts, "published_alerts", lambda spark, data_dir: table)
    monkeypatch.setattr(alerts, "state_panel", lambda spark, data_dir: table.withColumn("deaths", F.lit(1).cast("long")))


def test_alert_views(spark, published):
    series = alerts.anomaly_series(spark, "", "mpox").orderBy("date").collect()
    assert [tuple(r) for r in series] == [(day(1), 8, -0.2, True, "HIGH", 1), (day(2), 1, 0.0, True, "MEDIUM", 1)]
    status = alerts.recent_status(spark, "", "mpox").orderBy("date").collect()
    assert [tuple(r) for r in status] == [(day(1), 8, "HIGH", "Amber"), (day(2), 1, "MEDIUM", "Amber")]
    assert [r.status for r in alerts.recent_status(spark, "", "mpox", "B", n=1).collect()] == ["Green"]
    newest = alerts.recent_alerts(spark, "").orderBy("rank").collect()
    assert [(r["rank"], r.description) for r in newest] == [(1, "c3"), (2, "a2"), (3, "a1")]
    assert alerts.recent_alerts(spark, "", limit=0).count() == 1
    hot = alerts.hotspot_timeline(spark, "").orderBy("date").collect()
    assert [(r.disease, r.state, r.confirmed) for r in hot] == [("mpox", "A", 5), ("mpox", "A", 1), ("cholera", "B", 9)]
    assert tuple(alerts.summary_kpis(spark, "", "mpox", year=2023).first()) == (9, 0.4444, 2, 2)
    assert alerts.summary_kpis(spark, "", "mpox", year=2022).first().anomalies == 0


def test_forecast_view_scorecard_and_comparison(spark, monkeypatch):
    rows = [("mpox", h, h, 10.0 * h, 5.0, 4.0 + 2 * h, 1.0 * h, 2.0, 3.0) for h in (2, 1, 3)]
    table = spark.createDataFrame(rows, "disease string, horizon int, week int, predicted double, lower_ci double, upper_ci double, mae double, rmse double, mape double")
    monkeypatch.setattr(forecast, "published_forecasts", lambda spark, data_dir: table)
    found = forecast.forecast_view(spark, "", "mpox", weeks=2).orderBy("horizon").collect()
    assert [(r.horizon, r.predicted, r.band, r.mae) for r in found] == [(1, 10.0, 1.0, 1.0), (2, 20.0, 3.0, 1.0)]
    mape = spark.createDataFrame([("a", 24.9), ("b", 25.0), ("c", 1.0), ("d", 2.0)], "disease string, mape double")
    f1 = spark.createDataFrame([("a", 0.65), ("b", 0.7), ("c", 0.1), ("d", 0.9)], "disease string, f1 double")
    card = {(r.disease, r.model): (r.value, r["pass"]) for r in metrics.scorecard(mape, f1).collect()}
    assert card["ALL", "forecast"] == (3.0, True) and card["ALL", "anomaly"] == (2.0, False)
    assert card["b", "forecast"] == (25.0, False) and card["a", "anomaly"] == (0.65, False)
    one, two = (spark.createDataFrame([v], "auc double, f1 double") for v in ((0.75, 0.5), (0.5, None)))
    assert {r.metric: (r.a_value, r.b_value, r["diff"]) for r in metrics.compare_models(one, two).collect()} == {"auc": (0.75, 0.5, 0.25), "f1": (0.5, None, None)}


def test_patient_features(spark):
    """A made-up patient; columns that are absent or unclear count as no."""
    names = ["fever_new", "bleeding_gums", "rodents_excreta", "age_group2", "sex_new2", "area_type_new", "geopolitical_zone"]
    rows = spark.createDataFrame([(1, 3, 1, " YES ", "Yes", "yes", "65+", "2.0", "urban", "Upper Ridge North")], "serial long, mo int, hotspot int, " + ", ".join(f"{n} string" for n in names))
    r = linelist.case_features(rows).first()
    assert (r.symptom_flags, r.n_symptoms, r.n_hemorrhagic, r.exposure_flags) == ([1, 1], 2, 1, [1, 0, 0, 0])
    assert (r.age_ord, r.sex_f, r.urban, r.hotspot, r.zone) == (3, 1, 1, 1, "Upper Ridge ")
    assert r.month_sin == pytest.approx(1.0) and r.month_cos == pytest.approx(0.0, abs=1e-12)


def test_case_records_and_outgoing_events(spark):
    """Made-up records of three cases."""
    file = "array<struct<filename:string,content_type:string,size:bigint,file_id:string>>"
    rows = [("C1", dt.datetime(2024, 1, 1), None, None, None), ("C1", dt.datetime(2024, 1, 2), "note", {"pcr_result": "x"}, [("f", None, 1, "i")]), ("C2", dt.datetime(2024, 1, 1), "", None, None)]
    records = spark.createDataFrame(rows, f"case_id string, created_at timestamp, clinical_notes string, lab_info map<string,string>, files {file}")
    built = registry.build_case_records(records).orderBy("case_id", "created_at").collect()
    assert [(r.clinical_notes, r.lab_info, len(r.files)) for r in built] == [("", {}, 0), ("note", {"pcr_result": "x"}, 1), ("", {}, 0)]
    found = registry.lookup_case_records(records, spark.createDataFrame([("C1",), ("C1",), ("C9",)], "case_id string"))
    assert sorted((r.case_id, r.n_files) for r in found.collect()) == [("C1", 0), ("C1", 1)]
    cases = spark.createDataFrame([("C1", dt.datetime(2024, 1, 1, 5, 6, 7, 80), "A", "l", "mpox", dt.date(2024, 1, 1), ['a "b"', "é"])], "case_id string, created_at timestamp, state string, lga string, disease string, report_date date, symptoms array<string>")
    event = registry.outgoing_events(cases, spark.createDataFrame([("C1", "HIGH")], "case_id string, risk_level string")).first()
    assert tuple(event) == ("C1", "2024-01-01T05:06:07.000080", "A", "l", "mpox", "HIGH", "2024-01-01", '["a \\"b\\"", "é"]')


def test_stores_are_reconciled_case_by_case(spark):
    """Made-up cases: one agrees, one has a later event of another area, one has no date, three lack a store."""
    day = dt.date(2024, 1, 2)
    registrations = spark.createDataFrame(
        [("C-1", "A", "A-1", "mpox", day), ("C-1", "A", "A-1", "mpox", day), ("C-2", "A", "A-1", "mpox", day),
         ("C-3", "A", "A-1", "mpox", None), ("C-4", "A", "A-1", "mpox", day)],
        "case_id string, state string, lga string, disease string, report_date date")
    events = spark.createDataFrame(
        [("C-1", "A", "A-1", "mpox", "2024-01-02"), ("C-2", "A", "A-1", "mpox", "2024-01-02"),
         ("C-2", "A", "A-2", "mpox", "2024-01-02"), ("C-3", "A", "A-1", "mpox", "2024-01-02"),
         ("C-5", "A", "A-1", "mpox", "2024-01-02")],
        "case_id string, state string, lga string, disease string, report_date string")
    records = spark.createDataFrame([("C-1",), ("C-1",), ("C-6",)], "case_id string")
    found = {r.case_id: tuple(r)[1:] for r in registry.reconcile_stores(registrations, records, events).collect()}
    assert found == {
        "C-1": (True, True, 1, "complete"), "C-2": (True, False, 2, "mismatch"), "C-3": (True, False, 1, "mismatch"),
        "C-4": (True, False, 0, "unpublished"), "C-5": (False, False, 1, "unregistered"),
        "C-6": (False, True, 0, "unregistered")}
