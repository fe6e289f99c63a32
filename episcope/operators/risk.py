"""Risk scoring from linear margins: outbreak risk curves, state ranking, triage.

Margins are dot products written as Column expressions, so scoring stays in
generated code.  Weights are parameters with the published defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import cyclical, strip
from episcope.operators.linelist import age_ordinal

# Default outbreak-margin weights: intercept and per-feature weights.
OUTBREAK_WEIGHTS = {"intercept": -1.0, "confirmed": 0.05, "trend": 0.1, "hotspot": 0.5}
# Default triage weights for the diagnosis (d) and outcome (o) margins.
TRIAGE_WEIGHTS = {
    "diagnosis": {"intercept": -1.5, "n_symptoms": 0.3, "n_hemorrhagic": 0.6, "hotspot": 0.5,
                  "rodent_contact": 0.4, "known_contact": 0.4},
    "outcome": {"intercept": -1.2, "n_hemorrhagic": 0.5, "age_ord": 0.3},
}
# Actions per risk level.
ACTIONS = {"HIGH": "Notify NCDC", "MEDIUM": "Investigate", "LOW": "Monitor"}


def linear_margin(weights: dict[str, float]) -> F.Column:
    """``intercept + sum(w_i * x_i)`` as one Column expression."""
    expr = F.lit(float(weights.get("intercept", 0.0)))
    for name, w in weights.items():
        if name != "intercept":
            expr = expr + F.lit(float(w)) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return expr


def _action(level: F.Column) -> F.Column:
    return (F.when(level == "HIGH", ACTIONS["HIGH"]).when(level == "MEDIUM", ACTIONS["MEDIUM"])
            .otherwise(ACTIONS["LOW"]))


def outbreak_risk(frame: DataFrame, weights: dict[str, float] = OUTBREAK_WEIGHTS) -> DataFrame:
    """Outbreak margin of every state-month (rounded to 6 places) and its flag."""
    m = F.bround(linear_margin(weights), 6)
    return frame.select("state", F.make_date("yr", "mo", F.lit(1)).alias("month"),
                        "confirmed", m.alias("margin"), (m > 0).alias("flagged"))


def latest_per_series(frame: DataFrame, normalized: DataFrame) -> DataFrame:
    """Each state's own latest frame row and the latest report month overall."""
    latest = frame.groupBy("state").agg(
        F.max_by(F.struct("yr", "mo", "confirmed", "trend", "hotspot"), "ord").alias("_r"))
    last = normalized.agg(F.max(F.struct("yr", "mo")).alias("_m")).select(
        F.make_date("_m.yr", "_m.mo", F.lit(1)).alias("last_report"))
    # ``last`` is a one-row aggregate, attached as a scalar subquery.
    return latest.select(
        "state", "_r.yr", "_r.mo", "_r.confirmed", "_r.trend", "_r.hotspot",
        last.scalar().alias("last_report"))


def rank_risk(latest: DataFrame, disease: str | None = "lassa_fever",
              weights: dict[str, float] = OUTBREAK_WEIGHTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rank states by outbreak margin into HIGH / MEDIUM / LOW.

    Without ``disease``, states are ranked within the diseases of that column;
    ``keep`` names columns carried along.

    pct = (rank + (ties - 1) / 2) / n with the lowest rank for ties, i.e. the
    average rank over n; the window runs over one row per state.
    """
    named = latest if disease is None else latest.withColumn("disease", F.lit(disease))
    scored = named.withColumn("margin", F.bround(linear_margin(weights), 6))
    g = Window.partitionBy("disease")
    r = F.rank().over(g.orderBy("margin"))
    ties = F.count("*").over(Window.partitionBy("disease", "margin"))
    n = F.count("*").over(g)
    ranked = scored.withColumn("pct", (r + (ties - 1) / 2.0) / n)
    level = (F.when(F.col("pct") >= 0.75, "HIGH").when(F.col("pct") >= 0.40, "MEDIUM")
             .otherwise("LOW"))
    ranked = ranked.withColumn("level", level)
    arrow = F.when(F.col("trend") > 0, "↑").when(F.col("trend") < 0, "↓").otherwise("→")
    return ranked.select(
        "disease", "state", "margin", "pct", "level",
        (F.lit(0.5) + F.lit(0.49) * F.col("pct")).alias("confidence"), arrow.alias("arrow"),
        _action(F.col("level")).alias("action"), F.col("confirmed").alias("recent"), *keep)


def latest_event_months(events: DataFrame, states: DataFrame, least_months: int = 3) -> DataFrame:
    """Latest month of each disease and state with its outbreak features, from surveillance events.

    Months without events do not count; series with fewer than ``least_months`` are left out.
    """
    months = events.filter(F.col("state").isNotNull() & F.col("report_date").isNotNull()).groupBy(
        "disease", "state", F.trunc("report_date", "month").alias("month")).agg(
        F.sum("new_cases").cast("long").alias("confirmed"))
    series = Window.partitionBy("disease", "state").orderBy("month")
    confirmed = F.col("confirmed").cast("double")
    sin, cos = cyclical(F.month("month"), 12.0)
    framed = months.select(
        "*", F.lag(confirmed, 1).over(series).alias("lag1"), F.lag(confirmed, 2).over(series).alias("lag2"),
        F.avg(confirmed).over(series.rowsBetween(-3, -1)).alias("roll3"), sin.alias("sin"),
        cos.alias("cos"), F.row_number().over(series).alias("_n"))
    columns = [c for c in framed.columns if c not in ("disease", "state")]
    latest = framed.groupBy("disease", "state").agg(F.max_by(F.struct(*columns), "month").alias("_r"))
    hot = states.select("state", F.when(F.col("hotspot"), 1).otherwise(0).alias("hotspot"))
    return (latest.filter(F.col("_r._n") >= least_months).select("disease", "state", "_r.*")
            .withColumn("trend", F.col("lag1") - F.col("lag2")).join(hot, "state", "left")
            .fillna(0, subset=["hotspot"]))


def risk_signals(ranked: DataFrame) -> DataFrame:
    """HIGH-ranked states as outbreak signals naming the state and its recent count."""
    return ranked.filter(F.col("level") == "HIGH").select(
        "disease", F.col("state").alias("location"), F.lit("HIGH").alias("severity"),
        F.format_string("Outbreak risk HIGH in %s: %d confirmed cases in the latest month",
                        "state", "recent").alias("message"))


def symptom_counts(symptoms: F.Column) -> tuple[F.Column, F.Column]:
    """(distinct symptoms after strip + lower-case, how many mention bleeding/blood)."""
    cleaned = F.array_distinct(F.filter(
        F.transform(symptoms, lambda x: F.lower(strip(x))), lambda x: x.isNotNull()))
    bleeding = F.filter(cleaned, lambda x: x.contains("bleed") | x.contains("blood"))
    return F.size(cleaned), F.size(bleeding)


def grade_diagnosis(margin: F.Column) -> tuple[F.Column, F.Column, F.Column, F.Column]:
    """Label, risk level, confidence and action that follow from a diagnosis margin."""
    level = F.when(margin > 0.8, "HIGH").when(margin > 0, "MEDIUM").otherwise("LOW")
    confidence = F.bround(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(margin))), 2)
    return F.when(margin > 0, "LIKELY").otherwise("unlikely"), level, confidence, _action(level)


def triage(cases: DataFrame, states: DataFrame, weights=TRIAGE_WEIGHTS) -> DataFrame:
    """Triage label, level, confidence, action and outcome severity per case."""
    hot = states.select(F.col("state"), F.when(F.col("hotspot"), 1).otherwise(0).alias("hotspot"))
    s, h = symptom_counts(F.col("symptoms"))
    base = (cases.join(hot, "state", "left")
            .withColumn("n_symptoms", s).withColumn("n_hemorrhagic", h)
            .withColumn("age_ord", age_ordinal("age_group"))
            .withColumn("hotspot", F.coalesce("hotspot", F.lit(0))))
    d = F.bround(linear_margin(weights["diagnosis"]), 2)
    o = F.bround(linear_margin(weights["outcome"]), 2)
    out = base.select("case_id", d.alias("diagnosis_margin"), o.alias("outcome_margin"))
    label, level, confidence, action = grade_diagnosis(F.col("diagnosis_margin"))
    return out.select(
        "case_id", "diagnosis_margin", "outcome_margin", label.alias("pred_label"),
        level.alias("risk_level"), confidence.alias("confidence"), action.alias("action"),
        F.when(F.col("outcome_margin") > 0, "elevated").otherwise("lower").alias("severity"))
