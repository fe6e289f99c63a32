"""Evaluation of the stored forecasters and anomaly forests, without fitting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators import anomaly as A
from episcope.operators import features as Fe
from episcope.operators import forecast as Fc
from episcope.operators import metrics as M
from episcope.plans import alerts as AL
from episcope.plans import forecast as Fp
from episcope.session import run_path


def _long(found: DataFrame, trained: DataFrame, model: str, metrics: list[str]) -> DataFrame:
    """One row per disease and metric, with the value found now and the one stored in training."""
    both = trained.select("disease", *[F.col(m).alias(f"_{m}") for m in metrics]).join(
        found.select("disease", *metrics), "disease", "left")
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                                        F.col(f"_{m}").cast("double").alias("trained_value"))
                               for m in metrics]))
    return both.select("disease", F.lit(model).alias("model"), rows.alias("r")).select(
        "disease", "model", "r.*")


def forecaster_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of the stored forecasters on the stored features."""
    run = Fp.published_run(spark, data_dir)
    models = run.filter(F.col("kind") == "model")
    features = spark.read.parquet(run_path(spark, "forecast_features", data_dir))
    tests = Fe.make_sequences(features).filter(F.col("split") == "test")
    predicted = Fc.predict_stored(tests, models.select("disease", "model"))
    return _long(M.forecast_metrics(predicted), models, "forecast", ["mae", "rmse", "mape"])


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stored forests with their stored offsets and thresholds."""
    AL.published_alerts(spark, data_dir)
    stored = lambda name: spark.read.parquet(run_path(spark, name, data_dir))
    offsets = stored("forest_scores").groupBy("disease").agg(F.first("score_offset").alias("score_offset"))
    scored = A.score_isolation_forest(stored("forest_input"), stored("forest"), ["disease"],
                                      AL.FOREST_FEATURES, offsets=offsets)
    graded = A.assign_severity(scored, stored("anomaly_thresholds"))
    found = M.classification_metrics(graded, flag="is_anomaly", label="is_outbreak")
    return _long(found, stored("alert_metrics"), "anomaly", ["precision", "recall", "f1"])


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every reloaded model beside those stored when it was trained.

    Models are trained only if none are stored for the tables as they are now.
    """
    rows = forecaster_evaluation(spark, data_dir).unionByName(forest_evaluation(spark, data_dir))
    met = F.when(F.col("metric") == "mape", F.col("value") < 25).when(
        F.col("metric") == "f1", F.col("value") > 0.65)
    return rows.withColumn("target_met", met)
