"""Case stream jobs: restart without double counting, redeliveries once, late events kept."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from episcope.session import WORKSPACE_CONF
from episcope.streaming import case_stream as C

COLUMNS = ["seq", "case_id", "ts", "state", "lga", "disease", "risk_level", "symptoms",
           "report_date"]

# Made-up events: a redelivery (same content, new seq), a late event, a bad timestamp,
# a missing case id and a space-separated timestamp.
FIRST = [
    (0, "C-1", "2024-01-02T10:00:00.000001", "A", "A-1", "cholera", "HIGH", '["fever"]', "2024-01-02"),
    (1, "C-2", "2024-01-03 11:00:00", "A", "A-1", "cholera", "LOW", "[]", "2024-01-03"),
    (2, "C-3", "not a time", "B", "B-1", "mpox", "HIGH", "[]", "2024-01-03"),
    (3, None, "2024-01-04T00:00:00", "B", "B-1", "mpox", "HIGH", "[]", "2024-01-04"),
]
SECOND = [
    (4, "C-1", "2024-01-02T10:00:00.000001", "A", "A-1", "cholera", "HIGH", '["fever"]', "2024-01-02"),
    (5, "C-4", "2023-11-20T08:00:00", "A", "A-2", "cholera", "HIGH", "[]", "2023-11-20"),
    (6, "C-2", "2024-02-03T11:00:00", "A", "A-1", "cholera", None, "[]", "bad"),
]


def _write(folder, name, rows):
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(COLUMNS)},
                     schema=pa.schema([("seq", pa.int64())] + [(c, pa.string()) for c in COLUMNS[1:]]))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / name)


def test_tally_and_month_counts_survive_restart(spark, tmp_path):
    spark.conf.set(WORKSPACE_CONF, str(tmp_path / "workspace"))
    try:
        events = tmp_path / "landing" / "case_events.parquet"
        _write(events, "part-0.parquet", FIRST)
        data_dir = str(tmp_path / "landing")
        first = {r["disease"]: (r["events"], r["cases"]) for r in C.case_stream_tally(spark, data_dir).collect()}
        assert first == {"cholera": (2, 2)}
        _write(events, "part-1.parquet", SECOND)
        tally = {r["disease"]: (r["events"], r["cases"]) for r in C.case_stream_tally(spark, data_dir).collect()}
        assert tally == {"cholera": (4, 3)}
        again = {r["disease"]: (r["events"], r["cases"]) for r in C.case_stream_tally(spark, data_dir).collect()}
        assert again == tally
        months = {(r["state"], str(r["month"])): (r["events"], r["high_risk"])
                  for r in C.stream_state_month_counts(spark, data_dir).collect()}
        assert months == {("A", "2024-01-01"): (2, 1), ("A", "2023-11-01"): (1, 1),
                          ("A", "2024-02-01"): (1, 0)}
    finally:
        spark.conf.unset(WORKSPACE_CONF)


def _registration_tables(spark, workspace, data_root, batches):
    """Registers made-up events of real cases, batch after batch; returns the rows of every stored table."""
    spark.conf.set(WORKSPACE_CONF, str(workspace / "work"))
    landing = workspace / "landing"
    try:
        landing.mkdir(parents=True)
        for name in ("case_registrations", "case_records", "states"):
            (landing / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
        for i, events in enumerate(batches):
            _write(landing / "case_events.parquet", f"part-{i}.parquet", events)
            result = C.stream_registration(spark, str(landing))
        (base,) = (workspace / "work" / "tables").glob("stream_registration-*")
        tables = {name: spark.read.parquet(f"{base}/{name}") for name in ("cases", "events", "records")}
        tables["outgoing"] = spark.read.json(f"{base}/outgoing")
        tables["result"] = result
        return {name: sorted(map(str, t.drop("batch", "batch_id").collect())) for name, t in tables.items()}
    finally:
        spark.conf.unset(WORKSPACE_CONF)


def test_cases_named_in_two_batches_are_registered_once(spark, tmp_path, data_root):
    cases = spark.read.parquet(f"{data_root}/sf0.001/case_records.parquet").join(
        spark.read.parquet(f"{data_root}/sf0.001/case_registrations.parquet"), "case_id", "left_semi")
    one, two = [r[0] for r in cases.select("case_id").distinct().orderBy("case_id").limit(2).collect()]
    event = lambda seq, case, hour: (seq, case, f"2024-01-02T{hour:02}:00:00", "A", "A-1", "mpox", "LOW", "[]", "2024-01-02")
    first, second = [event(0, one, 10)], [event(1, one, 11), event(2, two, 12)]
    apart = _registration_tables(spark, tmp_path / "apart", data_root, [first, second])
    at_once = _registration_tables(spark, tmp_path / "at_once", data_root, [first + second])
    assert apart == at_once
    assert len(apart["cases"]) == len(apart["events"]) == len(apart["outgoing"]) == 2 <= len(apart["records"])


def test_times_without_zone_are_utc_in_any_session(spark):
    rows = [("C-1", "2024-02-01T01:00:00", None), ("C-2", "2024-02-01 01:00Z", None), ("C-3", "2024-02-01T01:00:00+02:00", None),
            ("C-4", "2024-02-01T01:00", None)]
    events = spark.createDataFrame(rows, "case_id string, ts string, report_date string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = C.with_month(C.decode_events(events)).orderBy("case_id").select(F.col("month").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in months] == ["2024-02-01", "2024-02-01", "2024-01-01", "2024-02-01"]
