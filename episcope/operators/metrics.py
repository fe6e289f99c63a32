"""Model evaluation as grouped aggregates: errors, confusion counts, ROC AUC, scorecards.

ROC AUC is exact (ties count one half) and avoids sorting a whole group in
one task: scores are first cut into range buckets by approximate quantiles,
negatives below each bucket come from a window over the small bucket table,
and the exact ranking happens only inside a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def forecast_metrics(df: DataFrame, by=("disease",), actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE and MAPE = 100 * mean(|e| / max(actual, 1)); null pairs are skipped."""
    e = F.col(predicted).cast("double") - F.col(actual).cast("double")
    rows = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    aggs = [F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            (F.lit(100.0) * F.avg(F.abs(e) / F.greatest(F.col(actual).cast("double"),
                                                          F.lit(1.0)))).alias("mape")]
    keys = _keys(by)
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_metrics(df: DataFrame, by=("disease",), flag: str = "flag",
                           label: str = "label") -> DataFrame:
    """Precision, recall, F1 (0 when undefined), accuracy, counts and positive rate."""
    f = F.col(flag).cast("boolean")
    y = F.col(label).cast("int") == 1
    aggs = [F.count("*").alias("n"), F.count_if(y).alias("positives"),
            F.count_if(f).alias("flagged"), F.count_if(f & y).alias("_tp"),
            F.count_if(~f & ~y).alias("_tn")]
    keys = _keys(by)
    c = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    precision = _safe_div(F.col("_tp"), F.col("flagged"))
    recall = _safe_div(F.col("_tp"), F.col("positives"))
    c = c.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.select(
        *keys, F.col("n").cast("long"), F.col("positives").cast("long"),
        F.col("flagged").cast("long"), "precision", "recall", f1.alias("f1"),
        _safe_div(F.col("_tp") + F.col("_tn"), F.col("n")).alias("accuracy"),
        _safe_div(F.col("positives"), F.col("n")).alias("positive_rate"))


def roc_auc(df: DataFrame, by=("disease",), score: str = "score", label: str = "label",
            buckets: int = 64) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half; null with one class."""
    keys = _keys(by)
    gk = keys or ["_all"]
    x = df.select(*keys, F.col(score).cast("double").alias("_s"),
                  F.col(label).cast("int").alias("_y"))
    if not keys:
        x = x.withColumn("_all", F.lit(1))
    x = x.filter(F.col("_s").isNotNull() & F.col("_y").isNotNull())
    levels = [i / buckets for i in range(1, buckets)]
    limits = F.percentile_approx("_s", levels, 10000).alias("_b")
    # One group: its limits are a scalar, since a join on a constant would be a cartesian product.
    bounded = (x.join(x.groupBy(*keys).agg(limits), keys) if keys
               else x.withColumn("_b", x.agg(limits).scalar()))
    xb = bounded.withColumn(
        "_bucket", F.size(F.filter("_b", lambda b: b < F.col("_s"))))
    per_score = xb.groupBy(*gk, "_bucket", "_s").agg(
        F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    per_bucket = per_score.groupBy(*gk, "_bucket").agg(F.sum("_neg").alias("_nb"))
    before = F.coalesce(F.sum("_nb").over(
        Window.partitionBy(*gk).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    offsets = per_bucket.withColumn("_neg_before", before).drop("_nb")
    inner = F.coalesce(F.sum("_neg").over(
        Window.partitionBy(*gk, "_bucket").orderBy("_s")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = (per_score.join(offsets, gk + ["_bucket"])
              .withColumn("_below", F.col("_neg_before") + inner))
    agg = within.groupBy(*gk).agg(
        F.sum(F.col("_pos") * F.col("_below") + 0.5 * F.col("_pos") * F.col("_neg"))
        .alias("_num"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                 F.col("_num") / (F.col("_p").cast("double") * F.col("_q")))
    return agg.select(*keys, (F.col("_p") + F.col("_q")).cast("long").alias("n"),
                      auc.alias("auc"))


def scorecard(forecast: DataFrame, anomaly: DataFrame, mape_target: float = 25.0,
              f1_target: float = 0.65, share_needed: float = 0.75) -> DataFrame:
    """Pass or fail per disease and model, plus an 'ALL' row per model.

    ``forecast`` holds (disease, mape), ``anomaly`` holds (disease, f1).  The
    ALL row's value is the number of passing diseases and it passes when at
    least ``share_needed`` of them pass (3 of 4).
    """
    rows = (forecast.select("disease", F.lit("forecast").alias("model"),
                            F.col("mape").cast("double").alias("value"),
                            (F.col("mape") < mape_target).alias("pass"))
            .unionByName(anomaly.select("disease", F.lit("anomaly").alias("model"),
                                        F.col("f1").cast("double").alias("value"),
                                        (F.col("f1") > f1_target).alias("pass"))))
    overall = rows.groupBy("model").agg(
        F.count_if(F.col("pass")).alias("_passes"), F.count("*").alias("_n"))
    overall = overall.select(
        F.lit("ALL").alias("disease"), "model", F.col("_passes").cast("double").alias("value"),
        (F.col("_passes") >= F.ceil(F.col("_n") * share_needed)).alias("pass"))
    return rows.unionByName(overall)


def compare_models(a: DataFrame, b: DataFrame, metrics: Sequence[str] = ("auc", "f1")) -> DataFrame:
    """Metrics of two one-row runs side by side (full outer join on the metric name)."""
    def long(df: DataFrame, name: str) -> DataFrame:
        present = [m for m in metrics if m in df.columns]
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
            for m in present])).alias("_m")).select("_m.metric", F.col("_m.v").alias(name))
    joined = long(a, "a_value").join(long(b, "b_value"), "metric", "full_outer")
    return joined.select("metric", "a_value", "b_value",
                         (F.col("a_value") - F.col("b_value")).alias("diff"))
