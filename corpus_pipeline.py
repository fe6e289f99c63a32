"""Turns raw documents into packed training sequences: clean, remove repeats, decontaminate, pack.

Each stage takes the documents that the stage before it kept, which are stored in between, so that a lost executor
costs one task and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.decontamination import benchmark_leaks
from episcope.llm.line_dedup import line_dedup
from episcope.llm.near_duplicates import without_near_duplicates
from episcope.llm.packing import pack
from episcope.llm.quality_rules import quality_rules
from episcope.llm.storage import saved
from episcope.llm.text import read_table


def like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `docs`; a column n_chars follows the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the lines and the documents that fail the quality rules."""
    return like(docs, quality_rules(docs).filter("kept").withColumn("text", F.col("clean_text")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the passages that an earlier document holds; no document goes."""
    return like(docs, line_dedup(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark table."""
    found = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of the documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
