"""Case registry: registered cases, their events and nested documents.

Every write is keyed so that a rerun or a replayed micro-batch replaces or
skips rows instead of duplicating them; identifiers are hashes of a caller's
unique key rather than random numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.functions import cyclical, strip
from episcope.operators.linelist import LINE_LIST_SYMPTOMS, age_ordinal
from episcope.operators.risk import grade_diagnosis

CASE_COLUMNS = ["case_id", "report_date", "state", "lga", "disease", "n_symptoms",
                "has_documents", "n_files", "created_at"]
EVENT_COLUMNS = ["id", "report_date", "state", "lga", "disease", "new_cases", "deaths",
                 "temperature", "rainfall", "source", "created_at"]


def stable_id(prefix: str, *parts: Column | str, digits: int = 32) -> Column:
    """``prefix`` + upper-case hex digest of the parts: the same key gives the same id."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string")
            for p in parts]
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(F.concat_ws("|", *cols), 256),
                                                       1, digits)))


def distinct_symptoms(symptoms: Column) -> Column:
    """Number of distinct symptoms after stripping and lower-casing."""
    cleaned = F.filter(F.transform(symptoms, lambda x: F.lower(strip(x))),
                       lambda x: x.isNotNull())
    return F.size(F.array_distinct(cleaned))


def first_submissions(registrations: DataFrame) -> DataFrame:
    """One row per case_id: the earliest submission (repeats are identical)."""
    cols = [c for c in registrations.columns if c != "case_id"]
    best = registrations.groupBy("case_id").agg(
        F.min_by(F.struct(*cols), "created_at").alias("_r"))
    return best.select("case_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def record_summary(records: DataFrame) -> DataFrame:
    """Per case_id: has a record, and the number of distinct attached file ids."""
    files = records.select("case_id", F.explode_outer("files.file_id").alias("_fid"))
    return files.groupBy("case_id").agg(
        F.lit(1).alias("has_documents"), F.count_distinct("_fid").cast("int").alias("n_files"))


def register_cases(registrations: DataFrame, records: DataFrame) -> DataFrame:
    """Case rows with symptom counts and document flags."""
    cases = first_submissions(registrations)
    joined = cases.join(record_summary(records), "case_id", "left")
    return joined.select(
        "case_id", "report_date", "state", "lga", "disease",
        distinct_symptoms(F.col("symptoms")).cast("int").alias("n_symptoms"),
        F.coalesce("has_documents", F.lit(0)).cast("int").alias("has_documents"),
        F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"),
        "created_at", "symptoms", "age_group", "sex", "rodent_contact", "known_contact",
        "flooding", "rodent_activity", "travel", "temperature", "rainfall")


def cases_to_events(cases: DataFrame) -> DataFrame:
    """One surveillance event per registered case (new_cases 1, deaths 0)."""
    return cases.select(
        stable_id("E-", F.lit("registration"), "case_id").alias("id"), "report_date", "state",
        "lga", "disease", F.lit(1).cast("long").alias("new_cases"),
        F.lit(0).cast("long").alias("deaths"), "temperature", "rainfall",
        F.lit("registration").alias("source"), "created_at")


def history_to_events(history: DataFrame) -> DataFrame:
    """Monthly history rows in the surveillance-event layout."""
    return history.select(
        stable_id("E-", "source", "disease", "state", "report_date").alias("id"),
        "report_date", "state", F.lit(None).cast("string").alias("lga"), "disease",
        "new_cases", "deaths", F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("double").alias("rainfall"), "source",
        F.lit(None).cast("timestamp").alias("created_at"))


def build_case_records(records: DataFrame) -> DataFrame:
    """Nested case records with defaults: notes '' and an empty lab map."""
    return records.select(
        "case_id", "created_at", F.coalesce("clinical_notes", F.lit("")).alias("clinical_notes"),
        F.coalesce("lab_info", F.create_map().cast("map<string,string>")).alias("lab_info"),
        F.coalesce("files", F.array().cast(records.schema["files"].dataType)).alias("files"))


def lookup_case_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """All records whose case_id is in ``ids`` (a semi join), with n_files."""
    nested = build_case_records(records).join(ids.select("case_id").distinct(), "case_id",
                                              "left_semi")
    return nested.select("case_id", "created_at", "clinical_notes", "lab_info",
                         F.size("files").cast("int").alias("n_files"))


def outgoing_events(cases: DataFrame, triage: DataFrame) -> DataFrame:
    """Outgoing case event per registered case; every field as text (times in UTC), symptoms as JSON."""
    created = F.to_utc_timestamp("created_at", F.current_timezone())
    quoted = F.transform("symptoms", lambda x: F.regexp_extract(F.to_json(F.array(x)),
                                                                r"^\[(.*)\]$", 1))
    symptoms = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return cases.join(triage.select("case_id", "risk_level"), "case_id").select(
        "case_id", F.date_format(created, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ts"),
        "state", "lga", "disease", "risk_level",
        F.date_format("report_date", "yyyy-MM-dd").alias("report_date"),
        symptoms.alias("symptoms"))


def monthly_trend(events: DataFrame, state=None, disease=None, years=None) -> DataFrame:
    """Cases and deaths per calendar month; months without events are absent."""
    rows = events.filter(F.col("report_date").isNotNull())
    if state:
        rows = rows.filter(F.col("state") == state)
    if disease:
        rows = rows.filter(F.col("disease") == disease)
    if years is not None:
        lo, hi = (years, years) if isinstance(years, int) else years
        rows = rows.filter(F.year("report_date").between(lo, hi))
    return rows.groupBy(F.trunc("report_date", "month").alias("month")).agg(
        F.sum("new_cases").cast("long").alias("cases"), F.sum("deaths").cast("long").alias("deaths"))


INTAKE_COLUMNS = ["case_id", "id_given", "created_at", "report_date", "state", "lga", "disease",
                  "n_symptoms", "pred_label", "pred_risk", "pred_confidence", "recommendation",
                  "alert_status"]


def identified(submissions: DataFrame) -> DataFrame:
    """Submitted forms, once each, with ``id_given`` and a case_id for those that came without one.

    The id is a hash of everything the form says, so a form that is sent again
    gets the same id.  Null, empty text and an empty list count as different.
    """
    said = [F.unix_micros(c).alias(c) if t.startswith("timestamp") else F.col(c)
            for c, t in submissions.dtypes if c != "case_id"]
    digest = F.sha2(F.to_json(F.struct(*said), {"ignoreNullFields": "false"}), 256)
    made = F.concat(F.lit("C-"), F.upper(F.substring(digest, 1, 32)))
    return submissions.distinct().withColumn("id_given", F.col("case_id").isNotNull()).withColumn(
        "case_id", F.coalesce("case_id", made))


def _symptom_name(text: Column) -> Column:
    return F.replace(F.replace(F.lower(strip(text)), F.lit(" "), F.lit("_")), F.lit("_new"), F.lit(""))


def form_features(zones: list[str]) -> dict[str, Column]:
    """Features of the diagnosis model from a submitted form joined with its state; unknown ones are 0."""
    said = F.transform(F.coalesce("symptoms", F.array().cast("array<string>")), _symptom_name)
    names = {c: c.lower().replace("_new", "") for c in LINE_LIST_SYMPTOMS}
    flags = {c: F.coalesce(F.array_contains(said, n), F.lit(False)).cast("int") for c, n in names.items()}
    matched = lambda wanted: F.size(F.array_intersect(said, F.array(*[F.lit(n) for n in wanted])))
    sin, cos = cyclical(F.month("report_date"), 12.0)
    zone = F.coalesce(F.substring("zone", 1, 12), F.lit("missing"))
    return flags | {
        "n_symptoms": matched(names.values()),
        "n_hemorrhagic": matched([n for c, n in names.items() if "bleed" in c or "blood" in c]),
        "rodents_excreta": F.col("rodent_contact"), "contact_with_source_case_new": F.col("known_contact"),
        "age_ord": age_ordinal("age_group"), "sex_f": (strip("sex").try_cast("double") == 2).cast("int"),
        "hotspot": F.col("hotspot").cast("int"), "month_sin": sin, "month_cos": cos,
    } | {f"zone_{z}": (zone == z).cast("int") for z in zones}


def take_in(submissions: DataFrame, states: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Case rows of submitted forms with the prediction of a diagnosis model.

    ``weights`` holds its intercept and the weight of each feature by name.
    """
    forms = identified(submissions).join(states.select("state", "zone", "hotspot"), "state", "left")
    features = form_features([f[5:] for f in weights if f.startswith("zone_")])
    margin = F.lit(weights["intercept"])
    for name, weight in weights.items():
        if name in features:
            margin = margin + F.lit(weight) * F.coalesce(features[name].cast("double"), F.lit(0.0))
    label, level, confidence, action = grade_diagnosis(F.col("pred_risk"))
    return forms.withColumn("pred_risk", F.bround(margin, 2)).select(
        "*", distinct_symptoms(F.col("symptoms")).cast("int").alias("n_symptoms"),
        label.alias("pred_label"), confidence.alias("pred_confidence"),
        action.alias("recommendation"), level.alias("alert_status")).select(*INTAKE_COLUMNS)


def lab_results(records: DataFrame) -> DataFrame:
    """Latest PCR result of each case: case_id and ``lab_positive`` (at equal times, positive wins)."""
    result = F.lower(strip(F.col("lab_info")["pcr_result"]))
    known = records.select("case_id", "created_at", result.alias("result")).filter(
        F.col("result").isin("positive", "negative"))
    return known.groupBy("case_id").agg(
        F.max(F.struct("created_at", F.col("result") == "positive"))["col2"].alias("lab_positive"))


def lab_agreement(triaged: DataFrame, records: DataFrame) -> DataFrame:
    """Share of PCR-positive cases per disease and risk level of triaged cases."""
    rows = triaged.join(lab_results(records), "case_id", "left")
    counted = rows.groupBy("disease", "risk_level").agg(
        F.count("*").alias("cases"), F.count("lab_positive").alias("tested"),
        F.count_if("lab_positive").alias("lab_positive"))
    return counted.withColumn("positivity", F.col("lab_positive") / F.nullif("tested", F.lit(0)))


def reconcile_stores(registrations: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """Whether the registry, the document store and the distinct valid stream events agree on each case.

    ``status`` is the first that applies: 'unregistered', 'unpublished' (no
    event), 'mismatch' (an event names another place, disease or date than the
    registration, or the registration has no date) or 'complete'.
    """
    facts = lambda date: F.struct("state", "lga", "disease", date.alias("report_date"))
    registered = registrations.dropDuplicates(["case_id"]).select(
        "case_id", facts(F.col("report_date").cast("string")).alias("facts"))
    # All events agree with the registration if the least and the greatest do.
    told = events.groupBy("case_id").agg(F.count("*").alias("events"), F.min(facts(F.col("report_date"))).alias("least"),
                                         F.max(facts(F.col("report_date"))).alias("greatest"))
    stored = records.select("case_id").distinct().withColumn("has_record", F.lit(True))
    cases = registered.join(told, "case_id", "full_outer").join(stored, "case_id", "full_outer")
    agree = (F.col("facts.report_date").isNotNull() & F.col("facts").eqNullSafe(F.col("least"))
             & F.col("facts").eqNullSafe(F.col("greatest")))
    status = (F.when(F.col("facts").isNull(), "unregistered").when(F.col("events").isNull(), "unpublished")
              .when(agree, "complete").otherwise("mismatch"))
    return cases.select("case_id", F.col("facts").isNotNull().alias("registered"),
                        F.coalesce("has_record", F.lit(False)).alias("has_record"),
                        F.coalesce("events", F.lit(0)).cast("long").alias("events"), status.alias("status"))
