"""Readers for the landed tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.functions import strict_iso_date
from episcope.sources.schemas import SCHEMAS
from episcope.sources.sinks import path_exists


def table_location(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


#: Stands for an unquoted empty field while a CSV file is parsed; U+FFFF is in no text.
NO_VALUE = "\uffff"


def read_disease_csvs(spark: SparkSession, files: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Weekly counts from one CSV file (or folder of files) per disease, given as disease -> path.

    Comes with the diseases whose file is missing, which are skipped.  Columns
    are found by their header, in any order; a column that a file lacks is
    null.  Text is kept as it is written: only an unquoted empty field is null,
    a quoted one is empty text, and a quote inside a text is doubled.  ``date``
    is null unless it is a calendar date written yyyy-mm-dd.
    """
    schema = SCHEMAS["weekly_counts"]
    rows, missing = None, []
    for disease, path in files.items():
        if not path_exists(spark, path):
            missing.append(disease)
            continue
        read = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n",
                              nullValue=NO_VALUE, emptyValue="", enforceSchema=False,
                              maxCharsPerColumn=-1)
        text = lambda name: F.col(name) if name in read.columns else F.lit(None).cast("string")
        columns = [(strict_iso_date(text("date")) if f.name == "date" else text(f.name).try_cast(f.dataType))
                   .alias(f.name) for f in schema if f.name != "disease"]
        found = read.select(F.lit(disease).alias("disease"), *columns)
        rows = found if rows is None else rows.unionByName(found)
    if rows is None:
        empty = spark.createDataFrame([], schema)
        rows = empty.withColumn("date", F.col("date").cast("date"))
    return rows, missing


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a landed table as a file stream with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = table_location(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(location)
    # A single landed file: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
