"""Helpers shared by the text operators: table reading, folds, word patterns and Arrow batch plumbing."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: ASCII white space: everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the documents whose CRC-32 of the id's text leaves 2 modulo `folds`; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def words_of(text: Column) -> Column:
    """The white-space separated words of a text; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a tokenizer file in `folder`, or in TOKENIZER_DIR of the process that asks."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about `limit` bytes of `column`, and one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def map_texts(docs: DataFrame, add: Callable[[list[str]], list[pa.Array]], schema: str, keep_text: bool = False) -> DataFrame:
    """Adds the columns of `schema`, which `add` computes for a list of texts (null: empty), and drops `text` unless kept."""
    column = "text"
    kept = [c for c in docs.columns if keep_text or c != column]
    names = StructType.fromDDL(schema).names
    fields = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            added = add([t or "" for t in batch[column].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + added, kept + names)

    return docs.mapInArrow(run, fields)


def labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, folds: int = 4) -> DataFrame:
    """Up to `max_rows` labelled documents to fit a classifier on: doc_id, text and label (0 or 1).

    Held-out documents and null labels are left out. The sample is the rows with the least hash of their id, so it
    is the same in every run; its bound is also what makes the small side of the join fit for a broadcast.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
