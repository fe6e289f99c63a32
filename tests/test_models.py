"""Learned operators: planted anomalies, separable classes, gradients and repeatability."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from episcope.operators.lstm import LstmRegressor


def _planted(spark, n=400, spikes=(50, 150, 300)):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        base = [rnd.gauss(10, 1), rnd.gauss(5, 0.5), rnd.gauss(0, 1)]
        if i in spikes:
            base = [80.0, 5.0, 40.0]
        rows.append(("d", f"s{i % 7}", dt.date(2020, 1, 6) + dt.timedelta(weeks=i), *base,
                     1 if i in spikes else 0))
    return spark.createDataFrame(rows, "disease string, state string, date date, a double, "
                                       "b double, c double, label int")


def test_lstm_gradients_match_finite_differences():
    m = LstmRegressor(3, hidden=4, dense=3, dropout=0.0, seed=1)
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(5, 4, 3)), rng.normal(size=5)
    _, g = m.gradients(X, y)
    for name in ("W1", "b2", "Wd", "Wo"):
        p = m.params[name]
        idx = tuple(0 for _ in p.shape)
        old = p[idx]
        p[idx] = old + 1e-6
        up = np.mean((m.predict(X) - y) ** 2)
        p[idx] = old - 1e-6
        down = np.mean((m.predict(X) - y) ** 2)
        p[idx] = old
        assert (up - down) / 2e-6 == pytest.approx(g[name][idx], rel=1e-4, abs=1e-7)


def test_lstm_beats_the_training_mean_on_a_seasonal_series():
    t = np.arange(400)
    series = np.sin(2 * np.pi * t / 26) + 0.05 * np.random.default_rng(1).normal(size=400)
    X = np.stack([series[i - 12:i, None] for i in range(12, 400)])
    y = series[12:400]
    model = LstmRegressor(1, hidden=8, dense=8, seed=3)
    model.fit(X[:300], y[:300], X[300:340], y[300:340], epochs=60, patience=10)
    mse = np.mean((model.predict(X[340:]) - y[340:]) ** 2)
    assert mse < np.mean((y[:300].mean() - y[340:]) ** 2) * 0.5


def test_lstm_round_trips_through_json():
    m = LstmRegressor(2, hidden=3, dense=2, seed=4)
    X = np.random.default_rng(2).normal(size=(4, 5, 2))
    again = LstmRegressor.from_json(m.to_json())
    assert np.allclose(m.predict(X), again.predict(X))


def test_forecast_backtest_pairs_every_test_week_with_its_actual(spark, data_root):
    from episcope.operators import features as Fe
    from episcope.plans import forecast
    from episcope.plans.weekly import forecast_feature_build

    data_dir = f"{data_root}/sf0.001"
    forecast.forecast_run(spark, data_dir, epochs=2, patience=1)
    got = forecast.forecast_backtest(spark, data_dir)
    want = (Fe.make_sequences(forecast_feature_build(spark, data_dir))
            .filter(F.col("split") == "test").select("disease", "date", "target"))
    both = got.join(want, ["disease", "date"], "full_outer")
    assert both.count() == want.count() > 0
    assert both.filter(F.col("actual").isNull() | F.col("target").isNull()).count() == 0
    assert both.filter(F.col("actual") != F.col("target")).count() == 0
    assert got.filter((F.col("predicted") < 0) | F.col("mae").isNull()).count() == 0
