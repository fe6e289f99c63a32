"""Token counts under a SentencePiece BPE vocabulary, by merging many words at once in NumPy arrays.

A text becomes units that no vocabulary piece can span (a run of spaces with the word after it, or a line
break). The new units of a batch lie in one flat symbol array. In every round each unit merges the
adjacent pair of the lowest rank that it holds; a unit without a mergeable pair is done, and its surviving
symbols are its tokens. Counts of finished units are remembered, so a frequent word is merged once a task. A unit of
thousands of characters, as unbroken data, would take a round for nearly every pair: it merges by a queue of its pairs.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from episcope.llm.text import map_texts, tokenizer_file

SPACE_MARK = "▁"
UNIT = re.compile(f"\n|{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+")
NEVER = np.int32(2**31 - 1)
LONG = 2000


class PieceCounter:
    """Counts the tokens of texts under the BPE model in `path`; remembers up to `remembered` units."""

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {
            model.id_to_piece(i): i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any("\n" in p or re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces):
            raise ValueError("pieces that span words or lines are not supported")
        order = sorted(pieces, key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        rank = {p: r for r, p in enumerate(order)}
        self.size = len(order)
        self.symbol = np.full(0x110000, -1, np.int32)  # symbols are ranks; -1 is a character outside the vocabulary
        pairs = {}
        one_by_one = np.zeros(self.size, bool)
        for piece, r in rank.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = r
            for k in range(1, len(piece)):
                a, b = rank.get(piece[:k]), rank.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = r
                    # A piece that outranks a part of itself can take that part before its other copies are merged.
                    one_by_one[[x for x in (a, b) if x > r]] = True
        self.one_by_one = one_by_one
        keys = np.fromiter(pairs, np.int64, len(pairs))
        at = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[at], np.fromiter(pairs.values(), np.int32, len(pairs))[at]
        self.pairs = pairs
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def _spelled(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each character, and how many tokens more than one it has if it is outside the vocabulary."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.symbol[points]
        # A character outside the vocabulary is spelled in its UTF-8 bytes.
        return symbols, np.where(symbols < 0, (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF), 0)

    def merge_long(self, unit: str) -> int:
        """Number of tokens of one unit, in a time that hardly grows faster than its length."""
        spelled, extra = self._spelled(unit)
        ranks = self._ranks(spelled[:-1], spelled[1:])
        at = np.flatnonzero(ranks != NEVER)
        symbols = spelled.tolist()
        queue = [(r, i, symbols[i], symbols[i + 1]) for r, i in zip(ranks[at].tolist(), at.tolist(), strict=True)]
        heapq.heapify(queue)
        after, before, left = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1)), len(symbols)
        symbols.append(None)  # what follows the last symbol
        while queue:
            rank, i, one, two = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != one or symbols[j] != two:
                continue  # one of them was merged before
            symbols[i], symbols[j] = rank, None
            after[i] = k = after[j]
            if k < len(before):
                before[k] = i
            left -= 1
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and symbols[b] is not None and symbols[a] >= 0 and symbols[b] >= 0:
                    found = self.pairs.get(symbols[a] * self.size + symbols[b])
                    if found is not None:
                        heapq.heappush(queue, (found, a, symbols[a], symbols[b]))
        return left + int(extra.sum())

    def merge(self, units: list[str]) -> np.ndarray:
        """Number of tokens of each unit (none may be empty)."""
        symbols, extra = self._spelled("".join(units))
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        tokens = np.add.reduceat(extra, np.cumsum(lengths) - lengths)
        live = np.arange(len(units))
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(lengths) - 1] = True
        ranks = np.where(last, NEVER, self._ranks(symbols, np.append(symbols[1:], -1)))
        while len(live):
            starts = np.cumsum(lengths) - lengths
            least = np.minimum.reduceat(ranks, starts)
            done = least == NEVER
            if done.any():
                tokens[live[done]] += lengths[done]
                keep = np.repeat(~done, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                live, lengths, least = live[~done], lengths[~done], least[~done]
                if not len(live):
                    break
            unit = np.repeat(np.arange(len(live)), lengths)
            hit = np.flatnonzero(ranks == least[unit])
            # Of overlapping pairs (a a a) every second one from the left merges.
            fresh = np.append(True, np.diff(hit) != 1)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            first = np.append(True, np.diff(unit[hit]) != 0)
            hit = hit[first | ~self.one_by_one[least[unit[hit]]]]
            symbols[hit] = least[unit[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            lengths = lengths - np.bincount(unit[hit], minlength=len(live))
            symbols, ranks, unit = symbols[keep], ranks[keep], unit[keep]
            merged = hit - np.arange(len(hit))  # where the merged symbols are after the removal
            touched = np.concatenate([merged, merged[merged > 0] - 1])
            right = np.minimum(touched + 1, len(symbols) - 1)
            inside = (touched + 1 < len(symbols)) & (unit[touched] == unit[right])
            ranks[touched] = np.where(inside, self._ranks(symbols[touched], symbols[right]), NEVER)
        return tokens

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        split = [UNIT.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        known = self.known
        new = list({u for units in split for u in units if len(u) <= LONG and u not in known})
        if new:
            known.update(zip(new, self.merge(new).tolist(), strict=True))
        return [sum(known[u] if len(u) <= LONG else self.merge_long(u) for u in units) for units in split]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter of this process for one vocabulary file."""
    return PieceCounter(path)


def token_counts(docs: DataFrame, limit: int = 4096, model: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit to the documents' doc_id.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted each. Other columns are not read.
    The vocabulary file must lie in `tokenizer_dir`, or in TOKENIZER_DIR, on every machine.
    """

    def count(texts: list[str]) -> list[pa.Array]:
        tokens = piece_counter(tokenizer_file(model, tokenizer_dir)).count(texts)
        return [
            pa.array([len(t.encode()) for t in texts], pa.int64()),
            pa.array(tokens, pa.int64()),
            pa.array([n > limit for n in tokens], pa.bool_()),
        ]

    return map_texts(docs.select("doc_id", "text"), count, "n_bytes long, n_tokens long, over_limit boolean")
