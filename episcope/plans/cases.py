"""Jobs of the case pipeline: line list, case features, outbreak frames, models and risk."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope.operators import linelist as L
from episcope.operators import metrics as M
from episcope.operators import risk as R
from episcope.operators import scaling as S
from episcope.operators import svm as V
from episcope.session import run_path
from episcope.sources import publish_once, publish_table, read_table
from episcope.sources.sinks import published_or_build

DEFAULT_DISEASE = "lassa_fever"


def normalized_line_list(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    """Normalised line list with its flags, optionally limited to a year range."""
    rows = L.normalize_line_list(L.with_flags(read_table(spark, data_dir, "line_list")),
                                 read_table(spark, data_dir, "states"))
    if years is not None:
        lo, hi = (years, years) if isinstance(years, int) else years
        rows = rows.filter(F.col("yr").between(lo, hi))
    return rows


def line_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the normalised line list (one row per serial)."""
    rows = normalized_line_list(spark, data_dir).select(*L.NORMALIZED_COLUMNS)
    return publish_table(rows, run_path(spark, "line_list_normalized", data_dir))


def case_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient feature vectors of the normalised line list."""
    return L.case_features(normalized_line_list(spark, data_dir))


def monthly_history_events(spark: SparkSession, data_dir: str,
                           disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Seed the surveillance-events table with monthly history, once."""
    events = L.monthly_events(normalized_line_list(spark, data_dir), disease)
    stored = publish_once(events, run_path(spark, "surveillance_events_history", data_dir),
                          ["state", "report_date", "disease", "source"])
    return stored.filter(F.col("disease") == disease)


def outbreak_frame(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    return L.outbreak_frame(normalized_line_list(spark, data_dir, years))


def outbreak_frame_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-month outbreak frame."""
    return outbreak_frame(spark, data_dir)


# ---------------------------------------------------------------- learners

def _zones(features: DataFrame) -> list[str]:
    """Frozen, sorted zone categories of a training set (a small dimension)."""
    return sorted(r["zone"] for r in features.select("zone").distinct().collect())


def with_label(cases: DataFrame, target: str) -> DataFrame:
    """Cases that carry the diagnosis ('positive') or outcome ('deceased') label."""
    if target == "positive":
        return cases.filter(F.col("case_classification_recode").isNotNull())
    return cases.filter(F.col("outcome_known") == 1)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, order and labels of all cases, stored once for the models that learn from them."""
    path = run_path(spark, "case_features", data_dir)
    keep = ("ord", "positive", "deceased", "outcome_known", "case_classification_recode")
    return published_or_build(spark, path, lambda: publish_table(
        L.case_features(normalized_line_list(spark, data_dir), keep), path))


def case_vector(zones: list[str]) -> tuple[Column, list[str]]:
    """The features of a case as one array, with one flag per zone, and their names."""
    x = F.concat(
        F.col("symptom_flags").cast("array<double>"),
        F.array(F.col("n_symptoms").cast("double"), F.col("n_hemorrhagic").cast("double")),
        F.col("exposure_flags").cast("array<double>"),
        F.array(*[F.col(c).cast("double") for c in ("age_ord", "sex_f", "urban", "hotspot")]),
        F.array(*[F.when(F.col("zone") == z, 1.0).otherwise(0.0) for z in zones] or
                [F.lit(0.0)]).cast("array<double>"),
        F.array("month_sin", "month_cos"))
    names = [*L.LINE_LIST_SYMPTOMS, "n_symptoms", "n_hemorrhagic", *L.EXPOSURE_COLUMNS, "age_ord",
             "sex_f", "urban", "hotspot", *([f"zone_{z}" for z in zones] or ["zone_"]),
             "month_sin", "month_cos"]
    return x, names


def case_training_rows(spark: SparkSession, data_dir: str,
                       target: str) -> tuple[DataFrame, list[str]]:
    """(serial, x, ord, label) rows of the diagnosis ('positive') or outcome ('deceased') model.

    Comes with the names of the features in ``x``.
    """
    feats = with_label(stored_features(spark, data_dir), target)
    x, names = case_vector(_zones(feats))
    return feats.select("serial", x.alias("x"), "ord", F.col(target).alias("label")), names


def outbreak_training_rows(spark: SparkSession, data_dir: str,
                           features=L.FRAME_FEATURES) -> DataFrame:
    frame = outbreak_frame(spark, data_dir)
    x = F.array(*[F.col(c).cast("double") for c in features])
    return frame.select("state", "ord", x.alias("x"), F.col("outbreak").alias("label"))


def _online_result(spark: SparkSession, data_dir: str, rows: DataFrame, order, name: str,
                   features: list[str], bucket_width=None) -> DataFrame:
    work = run_path(spark, f"online_svm/{name}", data_dir)
    scored, summary = V.online_svm(rows, "x", "label", order, work, bucket_width=bucket_width)
    auc = M.roc_auc(scored, by=None, score="margin", label="label")
    f1 = M.classification_metrics(scored.withColumn("_f", F.col("margin") > 0), by=None,
                                  flag="_f", label="label").select("f1")
    model = spark.createDataFrame(
        [(name, json.dumps(summary["mean"]), json.dumps(summary["std"]),
          json.dumps(summary["state"]), summary["dim"], json.dumps(features), summary["n"],
          summary["n_warm"])],
        "model string, mean string, std string, state string, dim int, features string, n long, "
        "n_warm long")
    publish_table(model, f"{work}/model")
    # Both metrics are one-row aggregates; F1 is attached as a scalar subquery.
    result = auc.select(
        F.lit(name).alias("model"), F.lit(summary["n_warm"]).cast("long").alias("n_warm"),
        F.lit(summary["n_scored"]).cast("long").alias("n_scored"), "auc",
        f1.scalar().alias("f1"))
    return publish_table(result, run_path(spark, f"model_metrics/{name}", data_dir))


def diagnosis_online_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prequential online SVM for the positive label."""
    rows, features = case_training_rows(spark, data_dir, "positive")
    return _online_result(spark, data_dir, rows, ["ord", "serial"], "positive", features,
                          bucket_width=1 << 16)


def death_online_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prequential online SVM for the deceased label."""
    rows, features = case_training_rows(spark, data_dir, "deceased")
    return _online_result(spark, data_dir, rows, ["ord", "serial"], "deceased", features,
                          bucket_width=1 << 16)


def outbreak_online_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prequential online SVM for the state-month outbreak label."""
    return _online_result(spark, data_dir, outbreak_training_rows(spark, data_dir),
                          ["ord", "state"], "outbreak", L.FRAME_FEATURES)


def event_outbreak_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbreak model on the features that surveillance events of any disease have."""
    return _online_result(spark, data_dir,
                          outbreak_training_rows(spark, data_dir, L.EVENT_FEATURES),
                          ["ord", "state"], "outbreak_events", L.EVENT_FEATURES)


ONLINE_MODELS = {"positive": diagnosis_online_svm, "deceased": death_online_svm,
                 "outbreak": outbreak_online_svm, "outbreak_events": event_outbreak_svm}


def stored_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored row of an online model; it is trained only if none is stored for the tables."""
    path = f"{run_path(spark, f'online_svm/{name}', data_dir)}/model"

    def train() -> DataFrame:
        ONLINE_MODELS[name](spark, data_dir)
        return spark.read.parquet(path)
    return published_or_build(spark, path, train)


def stored_weights(spark: SparkSession, data_dir: str, name: str) -> dict[str, float]:
    """Intercept and weight per feature of a stored online model, for features as they are."""
    row = stored_model(spark, data_dir, name).first()
    features, mean, std, state = (json.loads(row[c]) for c in ("features", "mean", "std", "state"))
    return V.raw_weights(features, mean, std, state)


def online_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged weights of the three online models after every block, with their changes."""
    parts = []
    for name in ("positive", "deceased", "outbreak"):
        model = stored_model(spark, data_dir, name).first()
        work = run_path(spark, f"online_svm/{name}", data_dir)
        versions = V.model_versions(spark, work, json.loads(model["features"]), model["n"],
                                    model["n_warm"])
        parts.append(versions.select(F.lit(name).alias("model"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def outbreak_batch_svm(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Batch SVM on the first 70% of state-months in time order, tested on the rest."""
    frame = publish_table(V.global_positions(outbreak_frame(spark, data_dir), ["ord", "state"]),
                          run_path(spark, "batch_svm/frame", data_dir))
    n = frame.count()
    cut = int(n * 0.7)
    train = frame.filter(F.col("position") < cut).cache()
    test = frame.filter(F.col("position") >= cut)
    scored, coef, intercept, mean, std = V.batch_svm(train, test, L.FRAME_FEATURES, "outbreak",
                                                     c=c)
    train.unpersist()
    params = spark.createDataFrame(
        [("outbreak_batch", json.dumps(L.FRAME_FEATURES), json.dumps(coef), intercept,
          json.dumps(mean), json.dumps(std))],
        "model string, features string, coefficients string, intercept double, "
        "mean string, std string")
    publish_table(params, run_path(spark, "batch_svm/outbreak", data_dir))
    scored = publish_table(scored.select("position", "outbreak", "margin"),
                           run_path(spark, "batch_svm/scored", data_dir))
    auc = M.roc_auc(scored, by=None, score="margin", label="outbreak")
    f1 = M.classification_metrics(scored.withColumn("_f", F.col("margin") > 0), by=None,
                                  flag="_f", label="outbreak").select("f1")
    # Both metrics are one-row aggregates; F1 is attached as a scalar subquery.
    result = auc.select(
        F.lit("outbreak_batch").alias("model"), F.lit(cut).cast("long").alias("n_train"),
        F.lit(n - cut).cast("long").alias("n_test"), "auc", f1.scalar().alias("f1"),
        F.lit(len(L.FRAME_FEATURES)).cast("int").alias("n_features"))
    return publish_table(result, run_path(spark, "model_metrics/outbreak_batch", data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online versus batch outbreak model metrics side by side (from the published runs)."""
    online = published_or_build(spark, run_path(spark, "model_metrics/outbreak", data_dir),
                                lambda: outbreak_online_svm(spark, data_dir))
    batch = published_or_build(spark, run_path(spark, "model_metrics/outbreak_batch", data_dir),
                               lambda: outbreak_batch_svm(spark, data_dir))
    return M.compare_models(online, batch)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the three online models' training sets."""
    parts = []
    for name in ("positive", "deceased"):
        rows = with_label(normalized_line_list(spark, data_dir), name).select(F.col(name).alias("label"))
        parts.append(S.class_weights(rows, "label").withColumn("model", F.lit(name)))
    parts.append(S.class_weights(outbreak_training_rows(spark, data_dir).select("label"),
                                 "label").withColumn("model", F.lit("outbreak")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("model", "class", "n_class", "weight")


# ---------------------------------------------------------------- risk

def outbreak_risk_curve(spark: SparkSession, data_dir: str, years=None,
                        weights=R.OUTBREAK_WEIGHTS) -> DataFrame:
    """Outbreak margin of every state-month (year filter applied before the lags)."""
    return R.outbreak_risk(outbreak_frame(spark, data_dir, years), weights)


def latest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = normalized_line_list(spark, data_dir)
    return R.latest_per_series(L.outbreak_frame(norm), norm)


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's latest frame month and the latest report month overall."""
    return latest_frame(spark, data_dir).select("state", "yr", "mo", "confirmed", "trend",
                                                "last_report")


def state_risk_ranking(spark: SparkSession, data_dir: str, disease: str = DEFAULT_DISEASE,
                       weights=R.OUTBREAK_WEIGHTS) -> DataFrame:
    """Rank states by the outbreak margin of their latest month."""
    return R.rank_risk(latest_frame(spark, data_dir), disease, weights)


def risk_signals(spark: SparkSession, data_dir: str, disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Outbreak signals for HIGH-ranked states."""
    return R.risk_signals(state_risk_ranking(spark, data_dir, disease))


def case_triage(spark: SparkSession, data_dir: str, weights=R.TRIAGE_WEIGHTS) -> DataFrame:
    """Triage of every registered case."""
    cases = read_table(spark, data_dir, "case_registrations").dropDuplicates(["case_id"])
    return R.triage(cases, read_table(spark, data_dir, "states"), weights)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("T", "json")]
