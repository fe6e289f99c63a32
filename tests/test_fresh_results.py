"""Stored results follow their input, and limits on size are gone."""

from __future__ import annotations

from pyspark.sql import functions as F

from episcope.operators import metrics, notify
from episcope.plans import cases
from episcope.session import run_path
from episcope.sources.sinks import publish_table
from episcope.streaming.case_stream import decode_events


def test_history_follows_a_corrected_line_list(spark, data_root, tmp_path):
    line_list = spark.read.parquet(f"{data_root}/sf0.001/line_list.parquet")
    path = f"{tmp_path}/line_list.parquet"
    spark.read.parquet(f"{data_root}/sf0.001/states.parquet").write.parquet(f"{tmp_path}/states.parquet")
    line_list.filter("serial % 2 = 0").write.parquet(path)
    total = lambda: cases.monthly_history_events(spark, str(tmp_path)).agg(F.sum("new_cases")).first()[0]
    half, before = total(), run_path(spark, "any", str(tmp_path))
    line_list.write.mode("overwrite").parquet(path)
    assert run_path(spark, "any", str(tmp_path)) != before
    assert total() == cases.monthly_history_events(spark, f"{data_root}/sf0.001").agg(F.sum("new_cases")).first()[0] > half


def test_fan_out_reaches_any_number_of_recipients(spark):
    signals = spark.createDataFrame([("mpox", "A", "HIGH"), ("mpox", "B", "LOW"), ("mpox", "C", "MEDIUM")],
                                    "disease string, location string, severity string")
    recipients = spark.range(10_001).select(F.concat(F.col("id").cast("string"), F.lit("@example.org")).alias("email"))
    assert notify.fan_out(signals, recipients).count() == 20_002
    assert notify.fan_out(signals.limit(0), recipients).count() == 0


def test_ungrouped_auc_has_no_cartesian_product(spark, capsys):
    scored = spark.range(2000).select((F.col("id") % 50 / 50).alias("score"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1024")
    try:
        metrics.roc_auc(scored, by=None).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_days_are_utc_days_in_any_session(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = ids.select("id", F.expr("timestamp'2024-05-02 01:00:00Z'").alias("ts"))
        days = notify.alerts_per_day(log).select(F.col("day").cast("string"), "alerts").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(d) for d in days] == [("2024-05-02", 2)]


def test_published_tables_keep_their_schema(spark, tmp_path):
    df = spark.createDataFrame([("01", 1, None), ("02", 2, None)], "disease string, n int, note string")
    assert sorted(publish_table(df, f"{tmp_path}/a", partition_by=["disease"]).collect()) == sorted(df.collect())
    assert publish_table(df.limit(0), f"{tmp_path}/b", partition_by=["disease"]).collect() == []
    assert publish_table(df, f"{tmp_path}/c", fmt="json").schema == df.schema


def test_iso_times_of_any_precision_are_valid(spark):
    times = ["2024-01-02T10:00:00Z", "2024-01-02T10:00", "2024-01-02 10:00:00.5", "2024-01-02T11:00:00+01:00", "02.01.2024", None]
    events = spark.createDataFrame([("c", t) for t in times], "case_id string, ts string")
    assert [r.valid for r in decode_events(events).collect()] == [True] * 4 + [False] * 2
