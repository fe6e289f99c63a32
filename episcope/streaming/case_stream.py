"""Case event stream: decoding, de-duplication, live counts and stream registration.

Each job is a checkpointed streaming query run with an ``availableNow``
trigger, so stopping and restarting resumes from the last committed batch.
Stateful counts are written in update mode through ``foreachBatch`` into an
append-only log with one folder per batch id: a replayed batch overwrites
its own folder, and readers resolve each key to its value in the newest
batch.  Redeliveries are removed by streaming ``dropDuplicates`` on the
event's content (every field but the arrival number); there is no watermark
because late events, however old, must still count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.functions import strip
from episcope.operators import registry as G
from episcope.operators import risk as R
from episcope.session import checkpoint_path, table_path
from episcope.sources import read_table
from episcope.sources.sinks import path_exists
from episcope.sources.tables import stream_table, table_location

ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
ZONE = r"(Z|T.*[+-]\d{2}:\d{2})$"
EVENT_FIELDS = ["case_id", "ts", "state", "lga", "disease", "risk_level", "symptoms",
                "report_date"]


def decode_events(events: DataFrame) -> DataFrame:
    """Parse event times; adds ``event_ts`` and ``valid`` (parsable time and a case id).

    A time without a zone is in UTC, whatever the session's zone.
    """
    text = F.regexp_replace(strip("ts"), " ", "T")
    # A zone is only understood after seconds.
    text = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    zoned = F.when(text.rlike(ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.when(text.rlike(ISO_TS), F.try_to_timestamp(zoned))
    return events.withColumn("event_ts", parsed).withColumn(
        "valid", F.col("event_ts").isNotNull() & F.col("case_id").isNotNull())


def valid_events(events: DataFrame) -> DataFrame:
    """Valid events with redeliveries (same content, new arrival number) removed."""
    return decode_events(events).filter("valid").dropDuplicates(EVENT_FIELDS)


def with_month(events: DataFrame) -> DataFrame:
    """Report month of each event (report date, or the UTC event time when unparsable)."""
    utc = F.to_utc_timestamp("event_ts", F.current_timezone())
    day = F.coalesce(F.try_to_date(strip("report_date"), "yyyy-MM-dd"), F.to_date(utc))
    return events.withColumn("month", F.trunc(day, "month"))


def _source_tag(spark: SparkSession, data_dir: str, name: str) -> str:
    digest = hashlib.sha1(table_location(data_dir, "case_events").encode()).hexdigest()[:12]
    return f"{name}-{digest}"


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_log_sink(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    return sink


def resolve_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Latest value of every key in an update log (one folder per batch id)."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c not in ("batch_id", "batch")]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def quarantine_sink(path: str) -> Callable[[DataFrame, int], None]:
    return _batch_log_sink(path)


def _quarantine(spark: SparkSession, data_dir: str, tag: str) -> None:
    bad = decode_events(stream_table(spark, data_dir, "case_events")).filter(~F.col("valid"))
    _run(bad.drop("valid", "event_ts"), _batch_log_sink(table_path(spark, f"{tag}/quarantine")),
         checkpoint_path(spark, f"{tag}/quarantine"), mode="append")


def case_stream_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid events and distinct cases per disease over the whole stream."""
    tag = _source_tag(spark, data_dir, "case_stream_tally")
    _quarantine(spark, data_dir, tag)
    per_case = (valid_events(stream_table(spark, data_dir, "case_events"))
                .groupBy("disease", "case_id").agg(F.count("*").alias("events")))
    log = table_path(spark, f"{tag}/per_case")
    _run(per_case, _batch_log_sink(log), checkpoint_path(spark, f"{tag}/per_case"))
    state = resolve_updates(spark, log, ["disease", "case_id"])
    if state is None:
        return spark.createDataFrame([], "disease string, events bigint, cases bigint")
    return state.groupBy("disease").agg(F.sum("events").cast("long").alias("events"),
                                        F.count("*").cast("long").alias("cases"))


def stream_state_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live distinct-event and HIGH-risk counts per (state, disease, report month)."""
    tag = _source_tag(spark, data_dir, "state_month_counts")
    _quarantine(spark, data_dir, tag)
    counts = (with_month(valid_events(stream_table(spark, data_dir, "case_events")))
              .groupBy("state", "disease", "month")
              .agg(F.count("*").alias("events"),
                   F.count_if(F.col("risk_level") == "HIGH").alias("high_risk")))
    log = table_path(spark, f"{tag}/counts")
    _run(counts, _batch_log_sink(log), checkpoint_path(spark, f"{tag}/counts"))
    state = resolve_updates(spark, log, ["state", "disease", "month"])
    if state is None:
        return spark.createDataFrame(
            [], "state string, disease string, month date, events bigint, high_risk bigint")
    return state.select("state", "disease", "month", F.col("events").cast("long"),
                        F.col("high_risk").cast("long"))


def _registration_sink(spark: SparkSession, data_dir: str, base: str):
    registrations = read_table(spark, data_dir, "case_registrations")
    records = read_table(spark, data_dir, "case_records")
    states = read_table(spark, data_dir, "states")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("case_id").distinct()
        if path_exists(spark, f"{base}/cases"):
            # A case belongs to the batch that named it first, in a replay too.
            known = spark.read.schema("case_id string, batch int").parquet(f"{base}/cases")
            ids = ids.join(known.filter(F.col("batch") < batch_id), "case_id", "left_anti")
        # Stored once, as each table below needs them.
        ids.write.mode("overwrite").parquet(f"{base}/named/batch={batch_id}")
        ids = spark.read.schema("case_id string").parquet(f"{base}/named/batch={batch_id}")
        regs = registrations.join(ids, "case_id", "left_semi")
        # A record waits until an event finds its case registered.
        recs = records.join(ids, "case_id", "left_semi").join(regs, "case_id", "left_semi")
        cases = G.register_cases(regs, recs).withColumn("batch_id", F.lit(batch_id).cast("long"))
        folder = f"batch={batch_id}"
        cases.write.mode("overwrite").parquet(f"{base}/cases/{folder}")
        stored = spark.read.parquet(f"{base}/cases/{folder}")
        G.cases_to_events(stored).write.mode("overwrite").parquet(f"{base}/events/{folder}")
        G.build_case_records(recs).write.mode("overwrite").parquet(f"{base}/records/{folder}")
        triage = R.triage(regs.dropDuplicates(["case_id"]), states)
        (G.outgoing_events(stored, triage).write.mode("overwrite")
         .json(f"{base}/outgoing/{folder}"))
    return sink


def stream_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cases named by valid stream events, idempotently per micro-batch.

    Cases, events, records and outgoing events of a case are written by the
    first batch that names it, so later events of the case add no rows.
    """
    tag = _source_tag(spark, data_dir, "stream_registration")
    base = table_path(spark, tag)
    events = valid_events(stream_table(spark, data_dir, "case_events")).select("case_id")
    _run(events, _registration_sink(spark, data_dir, base),
         checkpoint_path(spark, f"{tag}/register"), mode="append")
    if not path_exists(spark, f"{base}/cases"):
        return G.register_cases(read_table(spark, data_dir, "case_registrations").limit(0),
                                read_table(spark, data_dir, "case_records").limit(0)
                                ).select(*G.CASE_COLUMNS)
    return spark.read.parquet(f"{base}/cases").select(*G.CASE_COLUMNS)
