"""Finds benchmark items that stand in documents, also when their passages were reordered.

Greedy string tiling: runs of a few words that a document shares with an item are the seeds. Rolling (Karp-Rabin)
hashes over all windows of that many words find them, and seeds that follow each other grow into matches. The longest
match becomes a tile, its words are marked, and the next longest match of unmarked words follows, until none is left.
The share of the item's words under tiles tells a leaked item from a chance phrase, whatever order they come in.
"""

from __future__ import annotations

import string
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from episcope.llm.text import map_texts

BASE = np.uint64(0x9E3779B97F4A7C15)
BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_in(text: str) -> list[bytes]:
    """The lower-case words of a text, without ASCII punctuation."""
    return text.lower().encode().translate(BLANKS).split()


def tiles(matches: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (start in the item, start in the text, length), longest match first."""
    heap = [(-length, a, b) for a, b, length in matches]
    heapify(heap)
    taken_a: set[int] = set()
    taken_b: set[int] = set()
    out = []
    while heap:
        length, a, b = heappop(heap)
        free = [i for i in range(-length) if a + i not in taken_a and b + i not in taken_b]
        if len(free) == -length:
            out.append((a, b, -length))
            taken_a.update(range(a, a - length))
            taken_b.update(range(b, b - length))
            continue
        # What earlier tiles left of this match competes again by its own length.
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else []:
            if len(run) >= least:
                heappush(heap, (-len(run), int(a + run[0]), int(b + run[0])))
    return out


class Items:
    """Benchmark items, ready to be looked up in texts."""

    def __init__(self, items: list[Row], seed: int) -> None:
        self.seed = seed
        self.ids = [r["item_id"] for r in items]
        self.vocabulary: dict[bytes, int] = {}
        words = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_in(r["text"])] for r in items]
        self.lengths = [len(w) for w in words]
        windows = [self.windows(np.array(w, np.uint64)) for w in words]
        hashes = np.concatenate([*windows, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(w) for w in windows])[order]
        self.place = np.concatenate([*[np.arange(len(w)) for w in windows], np.zeros(0, int)])[order]

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Rolling hash of every window of `seed` words."""
        out = np.zeros(max(0, len(words) - self.seed + 1), np.uint64)
        for k in range(self.seed):
            out = out * BASE + words[k : k + len(out)]
        return out ^ (out >> np.uint64(31))

    def find(self, text: str, coverage: float) -> list[dict]:
        """The items of which at least `coverage` of the words lie under tiles of the text."""
        words = np.fromiter((self.vocabulary.get(w, 0) for w in words_in(text)), np.uint64)
        if not len(self.hashes) or len(words) < self.seed:
            return []
        hashes = self.windows(words)
        strange = np.append(0, np.cumsum(words == 0))
        at = np.flatnonzero(strange[self.seed :] == strange[: -self.seed])  # windows of benchmark words only
        first = np.searchsorted(self.hashes, hashes[at], "left")
        number = np.searchsorted(self.hashes, hashes[at], "right") - first
        at, first, number = at[number > 0], first[number > 0], number[number > 0]
        if not len(at):
            return []
        seeds = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
        item, a, b = self.item[seeds], self.place[seeds], np.repeat(at, number)
        order = np.lexsort((a, b - a, item))
        item, a, b = item[order], a[order], b[order]
        breaks = np.flatnonzero((np.diff(item) != 0) | (np.diff(b - a) != 0) | (np.diff(a) != 1)) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(a))
        matches: dict[int, list[tuple[int, int, int]]] = {}
        for s, e in zip(starts.tolist(), ends.tolist(), strict=True):
            matches.setdefault(int(item[s]), []).append((int(a[s]), int(b[s]), e - s + self.seed - 1))
        found = []
        for i, own in matches.items():
            # No tiling covers more words than all matches together.
            if sum(m[2] for m in own) >= coverage * self.lengths[i]:
                tiled = tiles(own, self.seed)
                share = sum(t[2] for t in tiled) / self.lengths[i]
                if share >= coverage:
                    found.append({"item_id": self.ids[i], "coverage": share, "tiles": len(tiled)})
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, seed: int = 5, block: int = 20_000) -> DataFrame:
    """Adds `leaks` to the documents: the benchmark items that each one holds, with the share of words and the tiles.

    The benchmark is the query set: its items go over all documents in blocks of about `block`. Null texts on either
    side and items under `seed` words match nothing; repeated items count once. Repeated documents are judged each. An
    input column `leaks` is replaced; the others stay.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    leak = f"array<struct<item_id:{item_type},coverage:double,tiles:int>>"
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    kind = pa.list_(pa.struct([("item_id", arrow), ("coverage", pa.float64()), ("tiles", pa.int32())]))
    blocks = -(-items.count() // block)
    result = docs.withColumn("leaks", F.array().cast(leak))
    new = "found"
    while new in docs.columns:
        new += "_"
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        index = Items(part.collect(), seed)  # about `block` items
        search = lambda texts, index=index: [pa.array([index.find(t, coverage) for t in texts], kind)]
        result = map_texts(result, search, f"{new} {leak}", keep_text=True).withColumn("leaks", F.concat("leaks", new)).drop(new)
    return result
