"""Forecast jobs: national forecasters per disease, their views, scorecard and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators import anomaly as A
from episcope.operators import features as Fe
from episcope.operators import forecast as Fc
from episcope.operators import metrics as M
from episcope.operators import national as N
from episcope.operators import scaling as S
from episcope.operators import weather as Wx
from episcope.plans import alerts as AL
from episcope.plans.weekly import (DEFAULT_DISEASE, forecast_feature_build,
                                   national_series_frame, weekly_weather_table)
from episcope.session import run_path
from episcope.sources import publish_table
from episcope.sources.sinks import published_or_build

FORECAST_COLUMNS = ["disease", "horizon", "week", "predicted", "lower_ci", "upper_ci", "mae",
                    "rmse", "mape"]
NO_WEATHER_FEATURES = ["lag_1", "lag_2", "lag_4", "lag_8", "lag_12", "roll4_mean", "roll4_std",
                       "woy_sin", "woy_cos", "confirmed"]


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler parameters per disease and column, fitted on the training years."""
    feats = forecast_feature_build(spark, data_dir)
    return S.standardize_fit(feats, Fe.SEQUENCE_FEATURES, ["disease"],
                             F.col("year").between(2015, 2021))


def _climatology(spark: SparkSession, data_dir: str) -> dict:
    clim = Wx.weather_climatology(weekly_weather_table(spark, data_dir))
    rows = clim.filter(F.col("state").isNull()).collect()
    return {int(r["week"]): (r["temp_mean"], r["rainfall_sum"]) for r in rows}


def forecast_run(spark: SparkSession, data_dir: str, hidden: int = 64, epochs: int = 250,
                 patience: int = 20, seed: int = 42, publish: bool = True) -> DataFrame:
    """Train per-disease forecasters and return all their output rows (stored once)."""
    feats = forecast_feature_build(spark, data_dir)
    feats = publish_table(feats, run_path(spark, "forecast_features", data_dir))
    scalers = Fc.scaler_table(S.standardize_fit(feats, Fe.SEQUENCE_FEATURES, ["disease"],
                                                F.col("year").between(2015, 2021)), ["disease"])
    seqs = Fe.make_sequences(feats)
    out = Fc.fit_forecasters(seqs, feats, ["disease"], Fe.SEQUENCE_FEATURES, scalers,
                             _climatology(spark, data_dir), horizon=4, hidden=hidden,
                             epochs=epochs, patience=patience, seed=seed)
    return publish_table(out, run_path(spark, "forecast_run", data_dir), partition_by=("kind",))


def forecast_job(spark: SparkSession, data_dir: str, hidden: int = 64, epochs: int = 250,
                 patience: int = 20, seed: int = 42) -> DataFrame:
    """Publish 4-week forecasts with intervals and test metrics, plus the models."""
    run = forecast_run(spark, data_dir, hidden, epochs, patience, seed)
    publish_table(run.filter(F.col("kind") == "model").select("disease", "model"),
                  run_path(spark, "forecast_models", data_dir))
    forecasts = run.filter(F.col("kind") == "forecast").select(*FORECAST_COLUMNS)
    return publish_table(forecasts, run_path(spark, "forecasts", data_dir))


def published_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the forecast run last published for ``data_dir``, trained when absent."""
    return published_or_build(spark, run_path(spark, "forecast_run", data_dir),
                              lambda: forecast_run(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-step test predictions of each disease's forecaster beside the actual counts.

    One row per disease and test week, from the forecast run last published for
    ``data_dir`` (trained when absent), so the back-test can be plotted beside
    the forecast; the disease's test MAE, RMSE and MAPE are repeated on each row.
    """
    return published_run(spark, data_dir).filter(F.col("kind") == "backtest").select(
        "disease", "date", "actual", "predicted", "mae", "rmse", "mape")


def published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows as last published by the forecast job for ``data_dir`` (built when absent)."""
    return published_or_build(spark, run_path(spark, "forecasts", data_dir),
                              lambda: forecast_job(spark, data_dir))


def forecast_view(spark: SparkSession, data_dir: str, disease: str = DEFAULT_DISEASE,
                  weeks: int = 4, state=None) -> DataFrame:
    """First horizons of one disease's forecast with the first row's metrics.

    The forecasts are national, so a ``state`` argument does not change them.
    """
    rows = published_forecasts(spark, data_dir).filter(F.col("disease") == disease)
    n = rows.count()
    keep = max(1, min(int(weeks), n))
    first = rows.orderBy("horizon").limit(1)
    top = rows.orderBy("horizon").limit(keep)
    # The first row's metrics are one-row scalar subqueries.
    return top.select(
        "horizon", "week", "predicted", "lower_ci", "upper_ci",
        F.greatest(F.col("upper_ci") - F.col("lower_ci"), F.lit(0.0)).alias("band"),
        *[first.select(m).scalar().alias(m) for m in ("mae", "rmse", "mape")])


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per disease for the published forecast and anomaly models."""
    first = (published_forecasts(spark, data_dir).filter(F.col("horizon") == 1)
             .select("disease", "mape"))
    alerts = AL.published_alerts(spark, data_dir)
    f1 = M.classification_metrics(alerts, flag="is_anomaly", label="is_outbreak").select(
        "disease", "f1")
    return M.scorecard(first, f1)


def national_validation_job(spark: SparkSession, data_dir: str, hidden: int = 64,
                            epochs: int = 200, patience: int = 20, trees: int = 300,
                            seed: int = 42) -> DataFrame:
    """Forecast and anomaly quality on the harmonised national series, per series."""
    keys = ["disease", "source"]
    series = publish_table(national_series_frame(spark, data_dir),
                           run_path(spark, "validation_series", data_dir))
    n_rows = series.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    feats = Fe.with_lags(series, keys, Fe.NATIONAL_LAGS)
    feats = Fe.with_week_cycle(Fe.with_past_rolling(feats, keys))
    required = [f"lag_{k}" for k in Fe.NATIONAL_LAGS] + ["roll4_mean", "roll4_std"]
    for c in required:
        feats = feats.filter(F.col(c).isNotNull())
    feats = N.fraction_split(feats, keys)
    scalers = Fc.scaler_table(S.standardize_fit(feats, NO_WEATHER_FEATURES, keys,
                                                F.col("split") == "train"), keys)
    seqs = Fe.make_sequences(feats, NO_WEATHER_FEATURES, keys)
    seqs = N.fraction_split(seqs.withColumn("year", F.year("date")).withColumn(
        "week", F.weekofyear("date")).withColumn("confirmed", F.col("target")).withColumn(
        "suspected", F.lit(0)).withColumn("deaths", F.lit(0)).drop("split"), keys)
    out = Fc.fit_forecasters(seqs.select(*keys, "date", "target", "split", "steps"), feats, keys,
                             NO_WEATHER_FEATURES, scalers, horizon=0, hidden=hidden,
                             epochs=epochs, patience=patience, seed=seed)
    mape = out.filter(F.col("kind") == "model").select(*keys, "mape")
    anomaly_rows = N.national_anomaly_features(series, keys)
    forest = A.fit_isolation_forest(anomaly_rows, keys, AL.FOREST_FEATURES, ["date", "year", "week"],
                                    trees=trees, seed=seed)
    scored = A.score_isolation_forest(anomaly_rows, forest, keys, AL.FOREST_FEATURES)
    best = A.tune_threshold(scored, keys, label="is_outbreak").select(*keys, "f1")
    report = n_rows.join(mape, keys, "left").join(best, keys, "left").select(
        *keys, F.col("n_rows").cast("long"), "mape", "f1")
    return publish_table(report, run_path(spark, "validation_metrics", data_dir))
