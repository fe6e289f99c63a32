"""Notification outbox and log: fan-out, acknowledgements and dashboard feeds.

The log is append-only; acknowledgement state is resolved at read time by
joining the acknowledgement log, so re-applying an acknowledgement is a
no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.operators.registry import stable_id

LOG_COLUMNS = ["id", "ts", "disease", "location", "severity", "message", "recipient", "method",
               "status", "acknowledged"]


def fan_out(signals: DataFrame, recipients: DataFrame, receipts: DataFrame | None = None
            ) -> DataFrame:
    """One notification per (signal, recipient) for HIGH and MEDIUM signals.

    Signals are few (one per disease and state), so they are attached to each
    recipient as one array; the roster may have any size.  Without receipts
    every row goes to the dashboard as delivered; a receipt (subject, email,
    outcome) of 'sent' means e-mail delivered and 'failed' means dashboard /
    failed.
    """
    kept = signals.filter(F.col("severity").isin("HIGH", "MEDIUM"))
    listed = kept.agg(F.collect_list(F.struct("disease", "location", "severity"))).scalar()
    roster = recipients.filter(F.col("email").isNotNull()).select("email").distinct()
    rows = roster.select(F.col("email").alias("recipient"), F.explode(listed).alias("_signal"))
    rows = rows.select("_signal.*", "recipient")
    rows = rows.withColumn("subject", F.format_string(
        "[%s] %s outbreak signal — %s", "severity", "disease", "location"))
    if receipts is not None:
        r = receipts.select("subject", F.col("email").alias("recipient"),
                            F.lower("outcome").alias("_outcome"))
        rows = rows.join(r, ["subject", "recipient"], "left")
        method = F.when(F.col("_outcome") == "sent", "Email").otherwise("Dashboard")
        status = F.when(F.col("_outcome") == "failed", "Failed").otherwise("Delivered")
    else:
        method, status = F.lit("Dashboard"), F.lit("Delivered")
    return rows.select("disease", "location", "severity", "subject", "recipient",
                       method.alias("method"), status.alias("status"),
                       F.lit(0).alias("acknowledged"))


def outbox_to_log(outbox: DataFrame, period: Column, ts_col=None) -> DataFrame:
    """Outbox rows in the log layout with ids hashed from period, subject and recipient.

    ``period`` is the report month of the signals: the same signal is logged
    once a month, and again when the next month still gives it.
    """
    ts = ts_col if ts_col is not None else F.current_timestamp()
    return outbox.select(
        stable_id("N-", period, "subject", "recipient", digits=16).alias("id"), ts.alias("ts"),
        "disease", "location", "severity", F.col("subject").alias("message"), "recipient",
        "method", "status", "acknowledged")


def resolve_log(notifications: DataFrame) -> DataFrame:
    """One row per id: exact repeats once, otherwise the latest ts then larger message."""
    others = [c for c in notifications.columns if c not in ("id", "ts", "message")]
    best = notifications.groupBy("id").agg(
        F.max(F.struct("ts", "message", *others)).alias("_r"))
    return best.select("id", "_r.ts", *[F.col(f"_r.{c}").alias(c) for c in others],
                       "_r.message")


def acknowledge(notifications: DataFrame, acks: DataFrame) -> DataFrame:
    """Acknowledgement state of every notification after applying the ack log."""
    log = resolve_log(notifications)
    first = acks.groupBy(F.col("notification_id").alias("id")).agg(
        F.min("acked_at").alias("acked_at"))
    joined = log.join(first, "id", "left")
    acked = F.when((F.col("acknowledged") == 1) | F.col("acked_at").isNotNull(), 1).otherwise(0)
    return joined.select("id", "ts", "disease", "location", "severity", "recipient", "status",
                         acked.alias("acknowledged"), "acked_at")


def pending(acknowledged: DataFrame) -> DataFrame:
    """Unacknowledged notifications per (recipient, severity) with the oldest time."""
    return (acknowledged.filter(F.col("acknowledged") == 0)
            .groupBy("recipient", "severity")
            .agg(F.count("*").alias("pending"), F.min("ts").alias("oldest")))


def newest(notifications: DataFrame, limit: int) -> DataFrame:
    """Distinct log rows, newest first (ts then id descending), first ``limit`` with rank."""
    top = (notifications.distinct().orderBy(F.desc("ts"), F.desc("id")).limit(limit))
    w = Window.orderBy(F.desc("ts"), F.desc("id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def alerts_per_day(notifications: DataFrame, last: int = 1000) -> DataFrame:
    """Rows per UTC day among the newest ``last`` distinct notifications."""
    utc = F.to_utc_timestamp("ts", F.current_timezone())
    return (newest(notifications, last).groupBy(F.to_date(utc).alias("day"))
            .agg(F.count("*").alias("alerts")))
