"""Publishing sinks: Parquet tables that reruns overwrite, and write-once seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def publish_table(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the published table read back.

    ``mode`` is ``overwrite`` (rerun replaces the table) or ``append``.
    Reading the table back cuts the lineage, so later steps start from the
    stored files rather than recomputing the plan.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # The stored schema keeps partition values as text and lets empty tables be read.
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or ``None`` when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def publish_once(df: DataFrame, path: str, keys: Sequence[str],
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``.

    Used to seed append-only tables: writing the same rows again adds
    nothing.  The anti join against the stored keys is a shuffle on ``keys``.
    """
    spark = df.sparkSession
    stored = read_published(spark, path)
    fresh = df if stored is None else df.join(stored.select(*keys).distinct(), list(keys),
                                               "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def published_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """The table at ``path`` when a job has published it, else ``build()`` (which publishes).

    Dashboard views read the outputs that the batch jobs publish, as a
    serving layer does, instead of retraining models on every request.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return build()
