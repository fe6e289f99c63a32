"""Learns the diagnosis model from the line list as it grows, scoring each case before learning from it.

Cases arrive in the order of their serial number.  Each micro-batch numbers its
labelled cases after those before it, learns the blocks that are now complete
and scores its own cases with the version before their block.  The model's
versions, the numbered cases and the scores are stored per batch, and a replayed
batch overwrites what it wrote, so no case is learned twice and the result does
not depend on where the stream was cut or stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.operators import linelist as L
from episcope.operators.online_learner import OnlineLearner
from episcope.operators.svm import global_positions
from episcope.plans.cases import case_vector
from episcope.session import checkpoint_path, source_tag, table_path
from episcope.sources import publish_table, read_table
from episcope.sources.sinks import path_exists
from episcope.sources.tables import stream_table

BLOCK = 100
ROWS = "serial bigint, position bigint, x array<double>, label int"
SCORES = "serial bigint, version bigint, label int, margin double, predicted int"
PROGRESS = "rows bigint, last_serial bigint"


def _learning_sink(spark: SparkSession, data_dir: str, base: str) -> Callable[[DataFrame, int], None]:
    states = read_table(spark, data_dir, "states")
    # The zones of the country are known before any case; a case with another text has none.
    zones = sorted(r[0] for r in states.select(F.substring("zone", 1, 12)).distinct().collect())
    x, names = case_vector(zones)
    learner = OnlineLearner(spark, f"{base}/learner", BLOCK, BLOCK)
    blocks = lambda rows: max(0, rows - BLOCK) // BLOCK

    def before(batch_id: int) -> tuple[int, int | None]:
        """How many cases the earlier batches numbered, and the last serial."""
        if not path_exists(spark, f"{base}/progress"):
            return 0, None
        done = spark.read.schema(f"{PROGRESS}, batch bigint").parquet(f"{base}/progress")
        last = done.filter(F.col("batch") < batch_id).agg(F.max("rows"), F.max("last_serial")).first()
        return last[0] or 0, last[1]

    def sink(batch: DataFrame, batch_id: int) -> None:
        known, last_serial = before(batch_id)
        # A copy of a case may follow it in the next batch.
        fresh = batch if last_serial is None else batch.filter(F.col("serial") > last_serial)
        labelled = L.normalize_line_list(L.with_flags(fresh), states).filter("case_classification_recode is not null")
        folder = f"batch={batch_id}"
        # Numbering reads the cases twice, so their features are stored first.
        cases = publish_table(L.case_features(labelled, keep=("positive",)).select(
            "serial", x.alias("x"), F.col("positive").alias("label"), F.floor(F.col("serial") / 65536).alias("span")),
            f"{base}/cases/{folder}")
        numbered = global_positions(cases, ["span", "serial"]).withColumn("position", F.col("position") + known)
        numbered.select("serial", "position", "x", "label").write.mode("overwrite").parquet(f"{base}/rows/{folder}")
        new = spark.read.schema(ROWS).parquet(f"{base}/rows/{folder}")
        found = new.agg(F.count("*").alias("n"), F.max("serial").alias("last")).first()
        total = known + found["n"]
        scores = new.filter(F.col("position") < BLOCK).select(
            "serial", F.lit(0).cast("long").alias("version"), "label", F.lit(None).cast("double").alias("margin"))
        if total >= BLOCK:
            rows = spark.read.schema(f"{ROWS}, batch bigint").parquet(f"{base}/rows").filter(F.col("batch") <= batch_id)
            if known < BLOCK:
                learner.warm_up(rows, len(names))
            learner.learn(rows, blocks(known), blocks(total))
            # The warm start is the first block of the stream.
            scores = scores.unionByName(learner.score(new).select(
                "serial", (F.col("version") + 1).alias("version"), "label", "margin"))
        predicted = F.when(F.col("margin").isNotNull(), (F.col("margin") > 0).cast("int"))
        scores.withColumn("predicted", predicted).write.mode("overwrite").parquet(f"{base}/scores/{folder}")
        last = found["last"] if found["n"] else last_serial
        spark.createDataFrame([(total, last)], PROGRESS).coalesce(1).write.mode("overwrite").parquet(
            f"{base}/progress/{folder}")
    return sink


def labelled_stream_learning(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per labelled case: the version that scored it, its margin and the predicted label.

    The first 100 cases are the warm start and have no margin.  A case whose
    serial is not above those of earlier batches counts as a copy.
    """
    name = f"labelled_stream/src={source_tag(data_dir)}"
    base = table_path(spark, name)
    stream = stream_table(spark, data_dir, "line_list", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(_learning_sink(spark, data_dir, base))
             .option("checkpointLocation", checkpoint_path(spark, name)).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{base}/scores"):
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(f"{base}/scores")
