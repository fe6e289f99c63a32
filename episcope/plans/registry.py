"""Jobs of the case registry, the case dashboard and the notification log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episcope.operators import linelist as L
from episcope.operators import notify as N
from episcope.operators import registry as G
from episcope.operators import risk as R
from episcope.plans.cases import (DEFAULT_DISEASE, case_triage, normalized_line_list,
                                  state_risk_ranking, stored_weights)
from episcope.session import log_path, run_path
from episcope.sources import publish_once, publish_table, read_table
from episcope.streaming.case_stream import valid_events


def registered_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.register_cases(read_table(spark, data_dir, "case_registrations"),
                            read_table(spark, data_dir, "case_records"))


def publish_registrations(cases: DataFrame, records: DataFrame, base: str) -> DataFrame:
    """Write cases, registration events and nested records under ``base``; rerun-safe."""
    stored = publish_table(cases, f"{base}/cases")
    publish_once(G.cases_to_events(stored), f"{base}/surveillance_events", ["id"])
    publish_table(G.build_case_records(records), f"{base}/case_records")
    return stored


def case_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register submitted cases with their events and nested documents."""
    records = read_table(spark, data_dir, "case_records")
    stored = publish_registrations(registered_cases(spark, data_dir), records,
                                   log_path(spark, "registry", data_dir))
    return stored.select(*G.CASE_COLUMNS)


def case_record_lookup(spark: SparkSession, data_dir: str,
                       disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Nested records of the registered cases of one disease."""
    ids = read_table(spark, data_dir, "case_registrations").filter(F.col("disease") == disease)
    return G.lookup_case_records(read_table(spark, data_dir, "case_records"), ids)


def recent_cases(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Most recently registered cases, newest first."""
    cases = registered_cases(spark, data_dir)
    top = cases.orderBy(F.desc("created_at"), F.desc("case_id")).limit(limit)
    w = Window.orderBy(F.desc("created_at"), F.desc("case_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "case_id", "created_at", "report_date", "state", "lga", "disease",
        "n_symptoms", "has_documents")


def surveillance_events(spark: SparkSession, data_dir: str,
                        disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Monthly history plus one event per registered case."""
    history = L.monthly_events(normalized_line_list(spark, data_dir), disease)
    return G.history_to_events(history).unionByName(
        G.cases_to_events(registered_cases(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str, state=None, disease=None,
                  years=None) -> DataFrame:
    """Cases and deaths per calendar month across history and registrations."""
    return G.monthly_trend(surveillance_events(spark, data_dir), state, disease, years)


def outbreak_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbreak risk ranking of the states for every disease with events.

    All diseases are scored by one stored model, trained only when absent.
    """
    latest = R.latest_event_months(surveillance_events(spark, data_dir),
                                   read_table(spark, data_dir, "states"))
    ranked = R.rank_risk(latest, None, stored_weights(spark, data_dir, "outbreak_events"), ("month",))
    return publish_table(
        ranked.select("disease", "state", "month", "recent", "margin", "pct", "level", "confidence",
                      "arrow", "action"), run_path(spark, "outbreak_monitor", data_dir))


def case_intake(spark: SparkSession, data_dir: str, submissions: DataFrame) -> DataFrame:
    """Publish the case rows of submitted forms, with ids and the stored diagnosis model's prediction.

    The model is that of the line list in ``data_dir``, trained only when absent.
    """
    cases = G.take_in(submissions, read_table(spark, data_dir, "states"),
                      stored_weights(spark, data_dir, "positive"))
    return publish_table(cases, run_path(spark, "case_intake", data_dir))


def triage_lab_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often triaged cases turn out PCR-positive, per disease and risk level."""
    diseases = read_table(spark, data_dir, "case_registrations").select("case_id", "disease")
    triaged = case_triage(spark, data_dir).join(diseases.dropDuplicates(["case_id"]), "case_id")
    return G.lab_agreement(triaged, read_table(spark, data_dir, "case_records"))


def case_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every case across the registry, the document store and the case stream."""
    return G.reconcile_stores(read_table(spark, data_dir, "case_registrations"),
                              read_table(spark, data_dir, "case_records"),
                              valid_events(read_table(spark, data_dir, "case_events")))


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the case dashboard."""
    norm = normalized_line_list(spark, data_dir)
    ll = norm.agg(F.count("*").alias("cases"), F.sum("positive").cast("long").alias("positives"),
                  F.count_distinct("state").alias("states"),
                  F.min("yr").alias("first_year"), F.max("yr").alias("last_year"))
    history = L.monthly_events(norm).agg(F.count("*").alias("_h"))
    regs = registered_cases(spark, data_dir).agg(F.count("*").alias("registrations"))
    alerts = read_table(spark, data_dir, "notifications").distinct().agg(
        F.least(F.count("*"), F.lit(1000)).cast("long").alias("alerts"))
    recs = read_table(spark, data_dir, "case_records").agg(
        F.count("*").alias("records"), F.coalesce(F.sum(F.size("files")), F.lit(0))
        .cast("long").alias("files"))
    # Each count is a one-row aggregate, attached as a scalar subquery.
    registrations = regs.scalar()
    return ll.select(
        F.col("cases").cast("long"), "positives", F.col("states").cast("long"),
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        (history.scalar() + registrations).cast("long").alias("events"),
        registrations.cast("long").alias("registrations"), alerts.scalar().alias("alerts"),
        recs.select("records").scalar().cast("long").alias("records"),
        recs.select("files").scalar().alias("files"))


def case_events_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing case events of the registered cases, written to the outgoing folder."""
    regs = read_table(spark, data_dir, "case_registrations")
    cases = registered_cases(spark, data_dir)
    triage = R.triage(regs.dropDuplicates(["case_id"]), read_table(spark, data_dir, "states"))
    events = G.outgoing_events(cases, triage)
    return publish_table(events, run_path(spark, "outgoing_case_events", data_dir), fmt="json")


# ---------------------------------------------------------------- notifications

def notification_acknowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledgement state of every logged notification."""
    return N.acknowledge(read_table(spark, data_dir, "notifications"),
                         read_table(spark, data_dir, "acknowledgements"))


def pending_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unacknowledged notifications per recipient and severity."""
    return N.pending(notification_acknowledge(spark, data_dir))


def alerts_per_day(spark: SparkSession, data_dir: str, last: int = 1000) -> DataFrame:
    """Notifications per day among the newest thousand."""
    return N.alerts_per_day(read_table(spark, data_dir, "notifications"), last)


def recent_notifications(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Newest notifications for the dashboard feed."""
    return N.newest(read_table(spark, data_dir, "notifications"), limit).select(
        "rank", *[c for c in N.LOG_COLUMNS if c != "message"])


def notification_fanout(spark: SparkSession, data_dir: str, disease: str = DEFAULT_DISEASE,
                        receipts: DataFrame | None = None) -> DataFrame:
    """Outbox of HIGH and MEDIUM state signals for every recipient; logged once per report month."""
    ranked = state_risk_ranking(spark, data_dir, disease)
    signals = ranked.select("disease", F.col("state").alias("location"),
                            F.col("level").alias("severity"))
    outbox = N.fan_out(signals, read_table(spark, data_dir, "recipients"), receipts)
    stored = publish_table(outbox, run_path(spark, "outbox", data_dir))
    month = normalized_line_list(spark, data_dir).agg(F.max("ord")).scalar()
    publish_once(N.outbox_to_log(stored, month), log_path(spark, "notification_log", data_dir),
                 ["id"])
    return stored
