"""Scores documents with a weighted backoff automaton over word n-grams of the corpus.

States are the histories that the training documents hold. From a state, an arc for each word seen after it carries
the smoothed probability of that word; the failure arc leads to the next shorter history and carries the weight of
leaving. One pass from left to right keeps the state of every position and adds up the log-probabilities.

The automaton grows with the corpus, so no machine holds it. Documents are dealt into blocks. A block sends the
hashes of its distinct n-grams, with their training counts, to the parts of the model that own them; a part adds up
what all blocks sent and answers each block in the order of its question. With that, the block has the states and
arcs that its own documents can reach, and walks them. A frequent n-gram is sent once by each block.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.text import held_out

END = b"\n"  # stands for the end of a text, and for what precedes its first word


class Block:
    """The n-grams of some texts: for each order, the distinct ones by hash and which one ends at each token."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        vocabulary: dict[bytes, int] = defaultdict(count().__next__)
        end = vocabulary[END]
        tokens = []
        for text in texts:
            # Bytes are lower-cased in A-Z alone, and split at ASCII white space.
            words = (text or "").encode().lower().split()
            words.append(END)
            tokens.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
        self.lengths = np.array([len(t) for t in tokens])
        word = np.concatenate(tokens)
        word_hash = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        first = np.zeros(len(word), bool)
        first[np.cumsum(self.lengths) - self.lengths] = True
        self.hashes, self.at, self.context = [word_hash], [word], [None]
        # `whole` tells at which positions an n-gram ends that does not reach behind the end before its text.
        whole = np.ones(len(word), bool)
        self.whole = [whole]
        for k in range(1, order):
            context = np.append(end if k == 1 else 0, self.at[-1][:-1])
            if k > 1:
                whole = np.append(False, whole[:-1]) & ~first
                # Not the text before: the n-grams of a block are the same in any order of its texts.
                context = np.where(whole, context, self.at[-1])
            pairs, at = np.unique(context * len(vocabulary) + word, return_inverse=True)
            mixed = self.hashes[-1][pairs // len(vocabulary)] * np.uint64(0x9E3779B97F4A7C15) + word_hash[pairs % len(vocabulary)]
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            # 56 bits tell n-grams apart; words keep all 64.
            self.hashes.append((mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(255))
            self.at.append(at)
            self.context.append(context)
            self.whole.append(whole)

    def counts(self, training: np.ndarray) -> list[np.ndarray]:
        """How often each distinct n-gram stands in the training texts."""
        chosen = np.repeat(training, self.lengths)
        return [np.bincount(at[chosen & w], minlength=len(h)) for at, w, h in zip(self.at, self.whole, self.hashes, strict=True)]

    def shares(self, parts: int) -> list[list[np.ndarray]]:
        """For each order and part of the model, the n-grams that the part owns, ordered by hash. A part owns a range of hashes."""
        out = []
        for hashes in self.hashes:
            order = np.argsort(hashes)
            owner = (hashes[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            out.append(np.split(order, np.searchsorted(owner, np.arange(1, parts).astype(np.uint64))))
        return out


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: the lowest byte of each, then the next ones, compressed, as most high bytes are zero."""
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The inverse of `packed`."""
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def gaps(ascending: np.ndarray) -> bytes:
    """Ascending hashes as their differences, which are smaller the more there are."""
    return packed(np.diff(ascending, prepend=np.uint64(0)))


def from_gaps(data: bytes) -> np.ndarray:
    """The inverse of `gaps`."""
    return np.cumsum(unpacked(data), dtype=np.uint64)


def walk(block: Block, totals: list[np.ndarray], tokens: int, words: int, discount: float, leave: float) -> np.ndarray:
    """Log10 probability of every token, given the totals of the block's n-grams."""
    seen = totals[0][block.at[0]]
    unseen = discount * words / max(tokens, 1) / (words + 1)
    chance = np.maximum(seen - discount, 0) / max(tokens, 1) + unseen if tokens else np.full(len(seen), 1.0)
    for k in range(1, len(totals)):
        history = np.where(block.whole[k], totals[k - 1][block.context[k]], 0)
        failure = (1.0 + history) ** -leave  # weight of the arc to the shorter history
        arc = np.where(block.whole[k], totals[k][block.at[k]], 0) / np.maximum(history, 1)
        chance = np.where(history > 0, (1 - failure) * arc + failure * chance, chance)
    return np.log10(chance)


def partition_keys(docs: DataFrame, parts: int) -> Column:
    """Array of one integer for each of `parts` partitions that Spark's hash partitioning deals to it alone."""
    numbers = docs.sparkSession.range(40 * parts + 100).select("id", F.pmod(F.hash(F.col("id").cast("int")), F.lit(parts)).alias("part"))
    rows = numbers.groupBy("part").agg(F.min("id").alias("id")).collect()  # one row for each partition
    return F.array(*[F.lit(r["id"]).cast("int") for r in sorted(rows)])


def language_model_scores(docs: DataFrame, order: int = 3, folds: int = 7, discount: float = 0.75, leave: float = 0.1) -> DataFrame:
    """Scores every text with an n-gram model of all texts that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigrams with one added to each count) and
    score (the automaton). A word is known if the training texts hold it; all unknown words share one event. A null
    text is an empty one and has one token, its end. Repeated rows are scored, and counted, each. Memory for a block
    or a part is the corpus over spark.sql.shuffle.partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = partition_keys(docs, parts)
    dealt = docs.select("doc_id", "text", held_out(F.col("doc_id"), folds).alias("held_out")).withColumn(
        "block", F.get(keys, F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    )

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table["text"].to_pylist(), order)
        counts = block.counts(~table["held_out"].to_numpy(zero_copy_only=False).astype(bool))
        rows = [
            (part, table["block"][0].as_py(), k, gaps(block.hashes[k][at]), packed(counts[k][at]))
            for k, shares in enumerate(block.shares(parts))
            for part, at in enumerate(shares)
        ]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["part", "block", "k", "hashes", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [from_gaps(h) for h in table["hashes"].to_pylist()]
        distinct, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]), len(distinct)).astype(np.int64)
        edges = np.cumsum([len(a) for a in asked])[:-1]
        answers = [packed(totals[a]) for a in np.split(at, edges)]
        same = lambda value: pa.array(np.full(len(asked), value, np.int64))
        return pa.table(
            [table["block"], table["k"], table["part"], pa.array(answers, pa.binary()), same(totals.sum()), same((totals > 0).sum())],
            names=["block", "k", "part", "totals", "tokens", "words"],
        )

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts["text"].to_pylist(), order)
        totals = [np.zeros(len(h), np.int64) for h in block.hashes]
        shares = block.shares(parts)
        tokens = words = 0
        for row in answers.to_pylist():
            totals[row["k"]][shares[row["k"]][row["part"]]] = unpacked(row["totals"])
            if row["k"] == 0:
                tokens, words = tokens + row["tokens"], words + row["words"]
        seen = totals[0][block.at[0]]
        starts = np.cumsum(block.lengths) - block.lengths
        base = np.log10((seen + 1) / (tokens + words + 1))
        columns = [
            texts["doc_id"], texts["held_out"], pa.array(block.lengths), pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
            pa.array(np.full(len(starts), tokens)), pa.array(np.add.reduceat(base, starts)),
            pa.array(np.add.reduceat(walk(block, totals, tokens, words, discount, leave), starts)),
        ]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = dealt.groupBy("block").applyInArrow(ask, "part int, block int, k int, hashes binary, counts binary")
    # Each order of a part is a group of its own, in the partition of the part.
    owned = asked.withColumn("owner", F.get(keys, F.col("part"))).repartition(parts, "owner")
    answers = owned.groupBy("owner", "k").applyInArrow(answer, "block int, k int, part int, totals binary, tokens long, words long")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            score, f"doc_id {doc_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
    )
