"""Phrases whose words stand together more often than their parts do alone, from a suffix tree of the corpus by words.

The tree is cut off below the longest phrase and is never in one place. It is partitioned vertically: suffixes are
grouped by their first words, and each group's subtree is built by itself in one task. A group's memory is bounded by the
length of its prefixes: one that ends in a frequent word goes on by another word until it ends in one that is not, or
until it is as long as a phrase. Tasks that read texts merge their equal suffixes before they send them. A node's count
is the total of the leaves below it; nodes above a prefix have leaves in several groups, whose totals are added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.llm.storage import saved
from episcope.llm.text import slices
from episcope.llm.word_blocks import WordBlock, packed, packed_words, unpacked, unpacked_words

#: This byte is in no UTF-8 text, so neither the end of a piece of text nor a language, with its mark, is ever a word.
END = b"\xff"
LANGUAGE = b"\xff:"
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + END * len(BREAKS))


def words_and_ends(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, with an end after each piece that punctuation or a line break closes."""
    return ((text or "").encode().translate(PLAIN) + END).replace(END, b" " + END + b" ").split()


def blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[tuple[WordBlock, np.ndarray, np.ndarray]]:
    """Blocks of texts: the block, the words at all positions, and their languages; the end is word 0."""
    block, langs = WordBlock(), []

    def done() -> tuple[WordBlock, np.ndarray, np.ndarray]:
        return block, np.concatenate(block.texts), np.repeat(np.array(langs, np.uint32), [len(t) for t in block.texts])

    for batch in slices(batches, "text"):
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            block.number[END]
            langs.append(block.number[LANGUAGE + lang.encode()])
            block.add(words_and_ends(text))
            if block.size >= block_words:
                yield done()
                block, langs = WordBlock(), []
    if langs:
        yield done()


def merged(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of `rows` in order, with their counts added up."""
    if not rows.shape[1]:
        return rows, counts
    # As many rows as fit in 64 bits are one key to sort by.
    bits = max(int(rows.max()).bit_length(), 1)
    keys = []
    for first in range(0, len(rows), 64 // bits):
        key = np.zeros(rows.shape[1], np.uint64)
        for row in rows[first : first + 64 // bits]:
            key = (key << np.uint64(bits)) | row
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    starts = np.flatnonzero(new)
    return rows[:, order[starts]], np.add.reduceat(counts[order], starts)


def suffixes(word: np.ndarray, lang: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Language and next words of every position up to the end of its piece (then zeros), merged."""
    rows = np.zeros((longest + 1, len(word)), np.uint32)
    rows[0], rows[1] = lang, word
    for k in range(1, longest):
        rows[k + 1, :-k] = np.where(rows[k, :-k] > 0, word[k:], 0)
    rows = rows[:, word > 0]
    return merged(rows, np.ones(rows.shape[1], np.int64))


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def prefixes(rows: np.ndarray, word_hash: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length in words of the prefix by which each suffix is grouped; `frequent` has hashes of language and word."""
    language = word_hash[rows[0]] * np.uint64(0x9E3779B97F4A7C15)
    digest, length, open_ = language, np.zeros(rows.shape[1], int), np.ones(rows.shape[1], bool)
    for word in rows[1:]:
        own = word_hash[word]
        mixed = (digest ^ own) * np.uint64(0xBF58476D1CE4E5B9)
        digest = np.where(open_, mixed ^ (mixed >> np.uint64(31)), digest)
        length += open_
        open_ = open_ & (word > 0) & np.isin(language ^ own, frequent)
    return digest, length


def phrase_counts(docs: DataFrame, longest: int, least: int, block_words: int, group_words: int) -> DataFrame:
    """How often each phrase of up to `longest` words occurs: lang, size, phrase, n; a phrase of no words counts all words.

    Only phrases with `least` occurrences are returned.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, word, lang in blocks(batches, block_words):
            rows, counts = merged(np.stack([lang, word])[:, word > 0], np.ones(np.count_nonzero(word), np.int64))
            own = hashes(block.words)
            key = (own[rows[0]] * np.uint64(0x9E3779B97F4A7C15)) ^ own[rows[1]]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(counts)], ["word", "n"])

    words = saved(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    groups = (words.agg(F.sum("n")).first()[0] or 0) // group_words + 1
    # At most one word in `group_words` of the corpus, eight bytes each.
    frequent = np.array([r["word"] for r in words.filter(F.col("n") > group_words).select("word").collect()], np.int64).view(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, word, lang in blocks(batches, block_words):
            known = np.array(block.words, object)
            rows, counts = suffixes(word, lang, longest)
            group = (prefixes(rows, hashes(block.words), frequent)[0] % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(at):
                    own = rows[:, at]
                    used = np.zeros(len(known), bool)
                    used[own] = True
                    used[0] = True
                    own = (np.cumsum(used) - 1)[own]
                    columns = [[group[at[0]]], [packed_words(known[used].tolist())], [packed(own)], [packed([counts[at]])]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["group", "words", "suffixes", "counts"])

    def build(sent: pa.Table) -> pa.Table:
        number: dict[bytes, int] = defaultdict(count().__next__)
        rows, counts = [], []
        for row in sent.to_pylist():
            words = unpacked_words(row["words"])
            local = np.fromiter(map(number.__getitem__, words), np.uint32, len(words))
            rows.append(local[unpacked(row["suffixes"], longest + 1)])
            counts.append(unpacked(row["counts"])[0].astype(np.int64))
        known = list(number)
        rows, counts = merged(np.concatenate(rows, axis=1), np.concatenate(counts))
        _, prefix = prefixes(rows, hashes(known), frequent)
        out = []
        new = np.zeros(rows.shape[1], bool)
        new[0] = True
        for size, word in enumerate(rows):
            new[1:] |= word[1:] != word[:-1]
            nodes = np.flatnonzero(new)
            total = np.add.reduceat(counts, nodes)
            # All leaves of a node are here if its words include the prefix.
            chosen = (word[nodes] > 0) & ((total >= least) | (prefix[nodes] > size))
            for node, n in zip(nodes[chosen], total[chosen], strict=True):
                lang, *phrase = (known[w] for w in rows[: size + 1, node])
                out.append((lang[len(LANGUAGE) :].decode(), size, b" ".join(phrase).decode(), n))
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()), strict=True)], names=["lang", "size", "phrase", "n"])

    sent = texts.mapInArrow(send, "group long, words binary, suffixes binary, counts binary")
    nodes = sent.groupBy("group").applyInArrow(build, "lang string, size int, phrase string, n long")
    return nodes.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def part(words: Column, first: Column, size: Column) -> Column:
    """`size` words of a phrase from its `first` one on, which is 1."""
    return F.array_join(F.slice(words, first, size), " ")


def best_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language with their rank; each is found among the best of many shares."""
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    near = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top).drop("share")


def collocations(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    covered: int = 80,
    top: int = 2000,
    block_words: int = 2_000_000,
    group_words: int = 1_000_000,
) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to `longest` words and occurs a times, `least` at least, overlaps included. Cut in two, its parts
    occur l and r times, and 2,000,000 a / (l + r) is its score, that of the lowest-scoring cut. n is the number of words
    of the language. A phrase goes if a longer one that contains it occurs `covered` percent as often. Phrases do not
    cross punctuation or line breaks. A null text is empty and a null language is `und`; repeated rows count each. Very
    long texts and words are counted whole. No documents, or no frequent phrase, give no rows.
    """
    counts = saved(phrase_counts(docs, longest, least, block_words, group_words), "phrases")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    known = lambda name, value: counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(value))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(F.col("words"), F.lit(1), F.col("k")).alias("first"), part(F.col("words"), F.col("k") + 1, F.col("size")).alias("rest")
    )
    scored = (
        cut.join(known("first", "l"), ["lang", "first"])
        .join(known("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(19, 0)) * 2000000) div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    spans = [(first, size) for size in range(2, longest) for first in range(1, longest - size + 2)]
    inside = F.array(*[F.when(F.lit(first + size - 1) <= F.col("size"), F.when(F.col("size") > size, part(F.col("words"), F.lit(first), F.lit(size)))) for first, size in spans])
    longer = phrases.filter("size > 2").select("lang", "a", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    ranked = best_per_language(kept.select("lang", "phrase", "a", "cut.*"), top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
