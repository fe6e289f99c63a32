"""Patient line list: normalisation, case feature vectors and state-month frames.

The line list arrives as text exactly as exported.  Normalisation is one
projection of lenient casts; the canonical state comes from a join to the
small ``states`` dimension.  The state-month frame is a grouped aggregate
followed by windows partitioned by state, each holding at most one row per
month of the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import cyclical, lenient_int, strip, yes_flag
from episcope.sources.schemas import EXPOSURE_COLUMNS, SCHEMAS, SYMPTOM_COLUMNS

# Age bands of the line list and their ordinal codes; other values map to 1.
AGE_ORDINALS = {"0-14": 0, "15-24": 1, "25-64": 2, "65+": 3}
NORMALIZED_COLUMNS = ["serial", "yr", "mo", "ord", "state", "positive", "deceased",
                      "outcome_known"]
FRAME_COLUMNS = ["state", "yr", "mo", "ord", "confirmed", "reports", "lag1", "lag2", "roll3",
                 "trend", "outbreak", "hotspot", "sin", "cos"]
FRAME_FEATURES = ["lag1", "lag2", "roll3", "trend", "hotspot", "sin", "cos", "confirmed",
                  "reports"]
# Frame features that surveillance events of any disease have too.
EVENT_FEATURES = FRAME_FEATURES[:7]
# Symptom columns in the order of the line list, which is that of the symptom flags.
LINE_LIST_SYMPTOMS = [f.name for f in SCHEMAS["line_list"] if f.name in SYMPTOM_COLUMNS]


def canonical_states(states: DataFrame) -> DataFrame:
    """Lookup of lower-cased state name -> canonical name and hotspot flag."""
    return states.select(F.lower("state").alias("_key"), F.col("state").alias("_canon"),
                         F.when(F.col("hotspot"), 1).otherwise(0).alias("_hot"))


def with_flags(line_list: DataFrame) -> DataFrame:
    """The line list with its symptom and exposure answers as two short arrays of 0 and 1.

    Rows are much smaller so, which counts when they are shuffled.  An absent exposure column gives 0.
    """
    present = line_list.columns
    flag = lambda c: (yes_flag(c) if c in present else F.lit(0)).cast("tinyint")
    symptoms = [c for c in present if c in SYMPTOM_COLUMNS]
    others = [c for c in present if c not in SYMPTOM_COLUMNS and c not in EXPOSURE_COLUMNS]
    return line_list.select(*others, F.array(*map(flag, symptoms)).cast("array<tinyint>").alias("symptom_flags"),
                            F.array(*map(flag, EXPOSURE_COLUMNS)).alias("exposure_flags"))


def normalize_line_list(line_list: DataFrame, states: DataFrame) -> DataFrame:
    """Lenient year and month, ordering key, labels and canonical state.

    Rows with the same serial are copies, so de-duplication keys on serial.
    A row without a calendar year (a number from 1 to 9999) is dropped; a
    missing month becomes 6, others are clipped to 1-12.  Keeps the other
    columns for the feature builder.
    """
    rows = line_list.dropDuplicates(["serial"])
    yr = lenient_int("date_report_years")
    mo = F.least(F.greatest(F.coalesce(lenient_int("date_report_months"), F.lit(6)),
                            F.lit(1)), F.lit(12))
    rows = rows.withColumn("yr", yr).filter(F.col("yr").between(1, 9999)).withColumn("mo", mo)
    trimmed = strip("State_new")
    rows = rows.withColumn("_state_trim", trimmed)
    rows = rows.join(canonical_states(states), F.lower(F.col("_state_trim")) == F.col("_key"),
                     "left")
    outcome = F.col("outcome_case")
    return rows.select(
        "*",
        (F.col("yr") * 12 + F.col("mo")).cast("int").alias("ord"),
        F.coalesce(F.col("_canon"), F.col("_state_trim")).alias("state"),
        F.when(F.lower("case_classification_recode") == "positive", 1).otherwise(0)
        .alias("positive"),
        F.when(outcome == "Deceased", 1).otherwise(0).alias("deceased"),
        F.when(outcome.isin("Recovered", "Deceased"), 1).otherwise(0).alias("outcome_known"),
        F.coalesce(F.col("_hot"), F.lit(0)).alias("hotspot"),
    ).drop("_key", "_canon", "_hot", "_state_trim")


def age_ordinal(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(1)
    for band, code in reversed(list(AGE_ORDINALS.items())):
        expr = F.when(col == band, code).otherwise(expr)
    return expr


def case_features(normalized: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The patient feature vector of each normalised line-list row.

    Takes rows with or without the arrays of :func:`with_flags`; those hold the
    symptoms of ``LINE_LIST_SYMPTOMS``.  Symptom flags follow table order;
    ``n_hemorrhagic`` counts the symptom columns whose name mentions bleeding or
    blood; an absent exposure column gives 0; the zone is its first 12
    characters, ``'missing'`` when null.  ``keep`` names normalised columns
    carried along (such as the order key and a label), so training rows need no
    join back to the line list.
    """
    present = set(normalized.columns)
    symptoms = LINE_LIST_SYMPTOMS
    if "symptom_flags" not in present:
        symptoms = [c for c in normalized.columns if c in SYMPTOM_COLUMNS]
        normalized = with_flags(normalized)
    flags = F.col("symptom_flags")
    bleeding = [flags[i].cast("int") for i, c in enumerate(symptoms) if "bleed" in c or "blood" in c]
    area = F.col("area_type_new") if "area_type_new" in present else F.lit(None)
    zone = F.col("geopolitical_zone") if "geopolitical_zone" in present else F.lit(None)
    s, c = cyclical("mo", 12.0)
    return normalized.select(
        "serial", *keep,
        flags.cast("array<int>").alias("symptom_flags"),
        F.aggregate(flags, F.lit(0), lambda n, flag: n + flag).alias("n_symptoms"),
        sum(bleeding, F.lit(0)).alias("n_hemorrhagic"),
        F.col("exposure_flags").cast("array<int>").alias("exposure_flags"),
        age_ordinal("age_group2").cast("int").alias("age_ord"),
        F.when(strip("sex_new2").try_cast("double") == 2.0, 1).otherwise(0).alias("sex_f"),
        F.when(F.upper(area).startswith("U"), 1).otherwise(0).alias("urban"),
        F.col("hotspot").cast("int").alias("hotspot"),
        F.coalesce(F.substring(zone, 1, 12), F.lit("missing")).alias("zone"),
        s.alias("month_sin"), c.alias("month_cos"))


def monthly_events(normalized: DataFrame, disease: str = "lassa_fever") -> DataFrame:
    """Surveillance events per state-month: positives and 'Deceased' outcomes."""
    agg = (normalized.filter(F.col("state").isNotNull())
           .groupBy("state", "yr", "mo")
           .agg(F.sum("positive").cast("long").alias("new_cases"),
                F.sum("deceased").cast("long").alias("deaths")))
    return agg.select("state", F.make_date("yr", "mo", F.lit(1)).alias("report_date"),
                      F.lit(disease).alias("disease"), "new_cases", "deaths",
                      F.lit("historical").alias("source"))


def _state_months(normalized: DataFrame) -> DataFrame:
    return (normalized.filter(F.col("state").isNotNull())
            .groupBy("state", "yr", "mo")
            .agg(F.sum("positive").cast("long").alias("confirmed"),
                 F.count("*").cast("long").alias("reports"),
                 F.max("hotspot").cast("int").alias("hotspot"))
            .withColumn("ord", (F.col("yr") * 12 + F.col("mo")).cast("int")))


def label_quantile_outbreaks(df: DataFrame, keys=("state",), col: str = "confirmed",
                             q: float = 0.70, floor: float = 3.0) -> DataFrame:
    """Outbreak when the value exceeds max(interpolated q-quantile of the series, floor).

    The quantile is an exact ``percentile`` per series key, joined back;
    cut-off and value are compared at 9 decimals so that float noise in the
    interpolation cannot flip an exact tie.
    """
    cut = df.groupBy(*keys).agg(F.percentile(F.col(col).cast("double"), q).alias("_q"))
    out = df.join(cut, list(keys), "left")
    limit = F.bround(F.greatest(F.col("_q"), F.lit(floor)), 9)
    return out.withColumn("outbreak", F.when(F.bround(F.col(col).cast("double"), 9) > limit, 1)
                          .otherwise(0)).drop("_q")


def outbreak_frame(normalized: DataFrame, drop_first: int = 2) -> DataFrame:
    """State-month outbreak frame with lags, past mean, trend, label and month cycle."""
    months = label_quantile_outbreaks(_state_months(normalized))
    w = Window.partitionBy("state").orderBy("ord")
    conf = F.col("confirmed").cast("double")
    s, c = cyclical("mo", 12.0)
    framed = (months
              .withColumn("lag1", F.lag(conf, 1).over(w))
              .withColumn("lag2", F.lag(conf, 2).over(w))
              .withColumn("roll3", F.avg(conf).over(w.rowsBetween(-3, -1)))
              .withColumn("trend", F.col("lag1") - F.col("lag2"))
              .withColumn("sin", s).withColumn("cos", c)
              .withColumn("_rn", F.row_number().over(w)))
    return framed.filter(F.col("_rn") > drop_first).select(*FRAME_COLUMNS)
