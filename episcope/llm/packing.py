"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Matching runs in bulk-synchronous steps over sizes, longest first. Documents and free gaps are kept
range-sorted by size. In one step all documents of one length meet the smallest gaps that hold them (their
successors in that order): the k-th document by rank takes the k-th gap, the gaps shrink, and what found no
place tries the next larger gap, or opens new sequences. Documents of one length are interchangeable, so the
plan needs only how many there are of each length. It is a table bounded by the sequence length, whatever the
size of the corpus. The documents themselves are ranked and placed in parallel.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.llm.storage import saved
from episcope.llm.text import slices, tokenizer_file

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(path: str):
    """Encoder of this process for a byte-level BPE vocabulary file of the tokenizers library."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Vocabulary files write printable bytes as themselves and the others, in order, from U+0100 on.
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces_of(docs: DataFrame, capacity: int, end_id: int, vocabulary: str, tokenizer_dir: str | None, keep_ids: bool) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file(vocabulary, tokenizer_dir)).encode_to_numpy
        for batch in slices(batches, "text"):
            rows, columns = [], [[] for _ in range(5)]
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append(row)
                    for column, value in zip(columns, (k, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b]), strict=True):
                        column.append(value)
            arrays = [batch["doc_id"].take(pa.array(rows, pa.int64()))]
            arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=False)]
            if keep_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[4]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places counts[n] documents of each length n.

    Returns rows (length, first rank, sequence of that rank, offset), by length and rank, and the number of
    sequences. Ranks that follow the first one lie in the sequences that follow, up to the next row.
    """
    rows, sequences = [], 0
    sizes: list[int] = []  # of gaps, in order
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences as (first, number)

    def free(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left // (capacity // length))
                free(capacity, sequences, opened)
                sequences += opened
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            placed = min(left, number)
            rows.append((length, rank, first, capacity - size))
            free(size - length, first, placed)
            free(size, first + placed, number - placed)
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), np.int64).reshape(-1, 4), sequences


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    vocabulary: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Packs documents into sequences of at most `capacity` tokens; one row for each piece of a document.

    A document is its token ids and then `end_id`. One that is longer than a sequence is cut into pieces of
    `capacity` tokens, of which the first may be shorter; no other is cut. The result has doc_id, piece, start,
    length, ids_crc32, sequence_id and offset, and the token ids with `keep_ids`. A null text is an empty one and
    has one token. Repeated rows are packed each. No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = saved(
        pieces_of(docs, capacity, end_id, vocabulary, tokenizer_dir, keep_ids).withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    short = pieces.filter(F.col("length") < capacity)
    # Ranks within a length: many documents can have one length, so each length is dealt over salts.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = short.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    by_salt = saved(short.groupBy("length", "salt").agg(F.count("*").alias("n")), "lengths")
    by_length = {r["length"]: r["n"] for r in by_salt.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # under `capacity` rows
    plan, sequences = best_fit(by_length, capacity)
    offsets = by_salt.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = short.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    columns = [c for c in pieces.columns if c != "row"]
    kept = [c for c in columns if c != "length"]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns) + ", sequence_id long, offset long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 1 << 50
        keys = plan[:, 0] * width + plan[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            found = plan[np.searchsorted(keys, length * width + rank, "right") - 1]
            arrays = [batch[c] for c in columns] + [pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    placed = ranked.select("length", "rank", *kept).mapInArrow(place, schema)
    full = pieces.filter(F.col("length") == capacity).select(
        *columns, (F.col("row") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    result = placed.unionByName(full)
    return result.select(*[c for c in columns if c != "ids"], "sequence_id", "offset", *[c for c in columns if c == "ids"])
