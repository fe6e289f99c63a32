"""Intermediate tables in the shared work folder, which survive the loss of any executor."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from episcope.session import workspace


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other table uses."""
    return f"{workspace(spark)}/intermediate/{name}-{uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once, under a new name, and returns the stored table: later steps read it instead of recomputing."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
