"""Anomaly jobs of the weekly pipeline: forest scores, thresholds, severity, alert views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episcope.operators import anomaly as A
from episcope.operators import metrics as M
from episcope.operators import panel as P
from episcope.plans.weekly import DEFAULT_DISEASE, feature_frame, state_panel
from episcope.session import run_path
from episcope.sources import publish_table
from episcope.sources.sinks import published_or_build

FOREST_FEATURES = ["confirmed", "roll4_mean", "seasonal_dev", "cfr", "spike_ratio"]
ALERT_COLUMNS = ["disease", "date", "year", "week", "state", "confirmed", "anomaly_score",
                 "is_anomaly", "severity", "description"]


def spike_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows scored by the negated spike ratio (9 places), labelled by is_outbreak."""
    f = feature_frame(spark, data_dir)
    score = F.bround(-(F.col("confirmed") / (F.col("roll4_mean") + 1)), 9)
    return f.withColumn("score", score).withColumn("label", F.col("is_outbreak"))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold per disease among 80 spike-score quantiles."""
    return A.tune_threshold(spike_scored_rows(spark, data_dir), label="label")


def severity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = spike_scored_rows(spark, data_dir)
    thresholds = A.tune_threshold(scored, label="label")
    return A.assign_severity(scored, thresholds)


def severity_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH / MEDIUM / NORMAL grade of every spike-scored state-week."""
    graded = severity_frame(spark, data_dir)
    return graded.select("disease", "state", "date", F.bround("score", 4).alias("score"),
                         "is_anomaly", "severity")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-based metrics of the graded flags against the outbreak label."""
    return M.classification_metrics(severity_frame(spark, data_dir), flag="is_anomaly",
                                    label="is_outbreak")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the spike ratio against the outbreak label per disease."""
    scored = spike_scored_rows(spark, data_dir).withColumn("_neg", -F.col("score"))
    return M.roc_auc(scored, score="_neg", label="label")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the naive last-week forecast (lag_1) per disease."""
    f = feature_frame(spark, data_dir)
    return M.forecast_metrics(f, actual="confirmed", predicted="lag_1")


def _forest_input(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feature_frame(spark, data_dir)
    return f.withColumn("spike_ratio", F.col("confirmed") / (F.col("roll4_mean") + 1))


def forest_scores(features: DataFrame, trees: int = 300, seed: int = 42,
                  forest_path: str | None = None, scored_path: str | None = None) -> DataFrame:
    """Fit (and optionally persist) a forest per disease and score every row.

    With ``scored_path`` the scores are stored once, so later threshold and
    grading passes read files instead of re-running the scoring tasks.
    """
    forest = A.fit_isolation_forest(features, ["disease"], FOREST_FEATURES, ["state", "date"],
                                    trees=trees, seed=seed)
    if forest_path:
        forest = publish_table(forest, forest_path, partition_by=("disease",))
    else:
        forest = forest.cache()
    scored = A.score_isolation_forest(features, forest, ["disease"], FOREST_FEATURES)
    return publish_table(scored, scored_path) if scored_path else scored


def isolation_forest_scores(spark: SparkSession, data_dir: str, trees: int = 300,
                            seed: int = 42) -> DataFrame:
    """Per-disease isolation-forest score of every feature row (lower = more anomalous)."""
    features = publish_table(_forest_input(spark, data_dir),
                             run_path(spark, "forest_input", data_dir))
    scored = forest_scores(features, trees, seed, run_path(spark, "forest", data_dir),
                           run_path(spark, "forest_scores", data_dir))
    return scored.select("disease", "state", "date", "score")


def alerts_frame(spark: SparkSession, data_dir: str, trees: int = 300, seed: int = 42) -> DataFrame:
    """Scored, thresholded and graded state-weeks with alert descriptions.

    Features, forests, scores and thresholds are published under the
    workspace (keyed by the data folder) as they are produced.
    """
    features = publish_table(_forest_input(spark, data_dir),
                             run_path(spark, "forest_input", data_dir))
    scored = forest_scores(features, trees, seed, run_path(spark, "forest", data_dir),
                           run_path(spark, "forest_scores", data_dir))
    scored = scored.withColumn("label", F.col("is_outbreak"))
    thresholds = publish_table(A.tune_threshold(scored, label="label"),
                               run_path(spark, "anomaly_thresholds", data_dir))
    graded = A.assign_severity(scored, thresholds)
    graded = graded.withColumn("anomaly_score", F.bround("score", 4))
    return A.describe_alerts(graded)


def anomaly_alert_job(spark: SparkSession, data_dir: str, trees: int = 300,
                      seed: int = 42) -> DataFrame:
    """Publish alerts for every state-week, the forests, thresholds and F1 per disease."""
    alerts = alerts_frame(spark, data_dir, trees, seed)
    published = publish_table(alerts.select(*ALERT_COLUMNS, "is_outbreak"),
                              run_path(spark, f"alerts/trees={trees}-seed={seed}", data_dir))
    report = M.classification_metrics(published, flag="is_anomaly", label="is_outbreak")
    publish_table(report, run_path(spark, "alert_metrics", data_dir))
    return published.select(*ALERT_COLUMNS)


def published_alerts(spark: SparkSession, data_dir: str, trees: int = 300,
                     seed: int = 42) -> DataFrame:
    """Alert rows that the alert job published for the tables as they are now, else built."""
    path = run_path(spark, f"alerts/trees={trees}-seed={seed}", data_dir)

    def build() -> DataFrame:
        anomaly_alert_job(spark, data_dir, trees, seed)
        return spark.read.parquet(path)
    return published_or_build(spark, path, build)


def summary_kpis(spark: SparkSession, data_dir: str, disease=DEFAULT_DISEASE, state=None,
                 year: int = 2024) -> DataFrame:
    """Headline figures of one disease (and optionally state)."""
    return P.summary(state_panel(spark, data_dir), published_alerts(spark, data_dir), disease,
                     state, year)


def anomaly_series(spark: SparkSession, data_dir: str, disease=DEFAULT_DISEASE,
                   state=None) -> DataFrame:
    """Per-date anomaly view of one disease."""
    return A.anomaly_series(P.scope(published_alerts(spark, data_dir), disease, state))


def hotspot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of each disease's highest-burden state."""
    top = P.top_states(state_panel(spark, data_dir), 1).select("disease", "state")
    alerts = published_alerts(spark, data_dir)
    return alerts.join(top, ["disease", "state"], "left_semi").select(
        "disease", "date", "state", "confirmed", "anomaly_score", "severity")


def recent_alerts(spark: SparkSession, data_dir: str, disease=None, state=None,
                  limit: int = 20) -> DataFrame:
    """Newest flagged state-weeks; limit clamped to 1..200."""
    limit = max(1, min(int(limit), 200))
    rows = P.scope(published_alerts(spark, data_dir), disease, state).filter(F.col("is_anomaly"))
    w = Window.orderBy(F.desc("date"), F.asc("disease"), F.asc("state"))
    top = rows.orderBy(F.desc("date"), F.asc("disease"), F.asc("state")).limit(limit)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "disease", "date", "state", "confirmed", "anomaly_score", "severity",
        "description")


def recent_status(spark: SparkSession, data_dir: str, disease=DEFAULT_DISEASE, state=None,
                  n: int = 26) -> DataFrame:
    """Last ``n`` dated points of the anomaly series with the latest traffic-light status."""
    series = A.anomaly_series(P.scope(published_alerts(spark, data_dir), disease, state))
    latest = series.orderBy(F.desc("date")).limit(n)
    w = Window.orderBy(F.desc("date"))
    newest = F.first("severity").over(w.rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing))
    status = F.when(newest == "HIGH", "Red").when(newest == "MEDIUM", "Amber").otherwise("Green")
    return latest.select("date", "cases", "severity", status.alias("status"))
