"""Encodes texts into the ids of a word-level BPE vocabulary, and decodes them, through a table of distinct words.

No piece of the vocabulary spans white space, so the ids of a text are those of its words in order. Texts are gathered
in blocks that hold each of their words once, and for every position the number of its word. The words of all blocks
meet in buckets by their hash, where each distinct word of the corpus is encoded once; its ids return to the blocks that
hold it and are joined with the positions. Only different words travel, not every occurrence. Decoding joins each id with
its piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.text import slices, tokenizer_file
from episcope.llm.word_blocks import WordBlock, packed, packed_words, unpacked, unpacked_words

VOCABULARY = "word_bpe_49k.json"


@lru_cache(maxsize=1)
def library(path: str):
    """The tokenizer of this process; Spark runs the tasks in parallel, not the library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        raise ValueError("only vocabularies that decode to their pieces with a space between them are supported")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def pieces(path: str) -> pa.Array:
    """The piece of every id."""
    tokenizer = library(path)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def encode(docs: DataFrame, vocabulary: str = VOCABULARY, tokenizer_dir: str | None = None, block_words: int = 5_000_000) -> DataFrame:
    """The ids of every text: doc_id and ids, an array of integers.

    Equals the tokenizer library without special tokens added; those written in a text count as such. A null text is
    an empty one and has no ids. Repeated rows are encoded each. Other columns are not read. A text of any length is
    one row of one block; a block ends with the text that takes it to `block_words`. A bucket holds the different words
    of all blocks over four times spark.sql.shuffle.partitions.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids = WordBlock(), []

        def row() -> pa.RecordBatch:
            lengths = pa.array([[len(t) for t in block.texts]], pa.list_(pa.int32()))
            doc_ids = pa.ListArray.from_arrays(pa.array([0, len(block.texts)], pa.int32()), pa.concat_arrays(ids))
            words = pa.array([packed_words(block.words)], pa.binary())
            places = pa.array([packed([np.concatenate(block.texts)])], pa.binary())
            return pa.RecordBatch.from_arrays([doc_ids, lengths, places, words], ["doc_ids", "lengths", "places", "words"])

        for batch in slices(batches, "text"):
            for text in batch["text"].to_pylist():
                block.add((text or "").encode().split())  # bytes are split at ASCII white space
            ids.append(batch["doc_id"])
            if block.size >= block_words:
                yield row()
                block, ids = WordBlock(), []
        if ids:
            yield row()

    def dealt_out(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a block's words in the order of their buckets, and where each bucket ends."""
        bucket = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets), "right")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch["block"].to_pylist(), map(unpacked_words, batch["words"].to_pylist()), strict=True):
                order, ends = dealt_out(words)
                sent = [packed_words([words[i] for i in own]) for own in np.split(order, ends[:-1])]
                used = np.flatnonzero(np.diff(ends, prepend=0))
                columns = [pa.array(used), pa.array(np.full(len(used), block)), pa.array([sent[i] for i in used], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "words"])

    def answer(asked: pa.Table) -> pa.Table:
        words = [unpacked_words(w) for w in asked["words"].to_pylist()]
        different = pa.array(chain.from_iterable(words), pa.binary()).cast(pa.string()).dictionary_encode()
        found = library(tokenizer_file(vocabulary, tokenizer_dir)).encode_batch_fast(different.dictionary.to_pylist(), add_special_tokens=False)
        ids = pa.array([e.ids for e in found], pa.list_(pa.int32())).take(different.indices)
        edges = np.cumsum([0, *map(len, words)])
        own = [ids.slice(a, b - a) for a, b in pairwise(edges)]
        sizes, flat = ([packed([x.to_numpy()]) for x in part] for part in (map(pc.list_value_length, own), map(pc.list_flatten, own)))
        return pa.table([asked["block"], asked["bucket"], pa.array(sizes, pa.binary()), pa.array(flat, pa.binary())], names=["block", "bucket", "sizes", "ids"])

    def fill(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        sizes, known = (np.concatenate([unpacked(x)[0] for x in answers[c].to_pylist()]) for c in ("sizes", "ids"))
        order, _ = dealt_out(unpacked_words(block["words"][0].as_py()))
        size, begin = np.empty((2, len(order)), np.int64)
        size[order], begin[order] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
        place = unpacked(block["places"][0].as_py())[0]
        lengths = block["lengths"].combine_chunks().flatten().to_numpy()
        # Where the ids of each position begin in the block's ids, and how far from there they lie in `known`.
        ends = np.concatenate([[0], np.cumsum(size[place])])
        ids = known[np.repeat(begin[place] - ends[:-1], size[place]) + np.arange(ends[-1])]
        edges = ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
        return pa.table([block["doc_ids"].combine_chunks().flatten(), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32)))], names=["doc_id", "ids"])

    blocks = docs.select("doc_id", "text").mapInArrow(split, f"doc_ids array<{id_type}>, lengths array<int>, places binary, words binary")
    # Both readers take whole rows of this one exchange, so every block is built once.
    dealt = blocks.withColumn("block", F.monotonically_increasing_id()).repartition(parts, "block")
    asked = dealt.mapInArrow(ask, "bucket long, block long, words binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, sizes binary, ids binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(fill, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str = VOCABULARY, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds `decoded`, the text that the ids of each row stand for: their pieces with a space between them.

    No ids give an empty text, null ids too. Other columns stay; an input column `decoded` is replaced.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    fields = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(tokenizer_file(vocabulary, tokenizer_dir))
        for batch in batches:
            ids = pc.fill_null(batch["ids"], pa.scalar([], batch["ids"].type))
            for start in range(0, len(ids), 256):  # pieces are several times the size of ids
                part = ids.slice(start, 256)
                edges = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy())])
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), known.take(part.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*[batch[c].slice(start, 256) for c in kept], joined], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(join, f"{fields}, decoded string")
