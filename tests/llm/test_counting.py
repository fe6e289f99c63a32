"""Token counts, packing and language-model scores against the tokenizer libraries and plain Python."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np

from episcope.llm.language_model import Block, from_gaps, gaps, language_model_scores
from episcope.llm.packing import best_fit, pack
from episcope.llm.token_counts import piece_counter, token_counts


def test_token_counts_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "𐍈", "\x00", "\t", "▁", "ing", "12", "aaaa", "http://", "====", "中", "<s>", "</s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + ["a" * 3000, "ab" * 900, " " * 50]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert piece_counter(path).count(texts) == [len(ids) for ids in library.encode(texts)]


def test_long_unbroken_words_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(2)
    texts = ["z" * 300_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFG0123456789+/", k=300_000)), "ab" * 5000 + "中𐍈é" * 2000, "=-" * 4000, "the" * 3000]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    began = time.monotonic()
    assert piece_counter(path).count(texts) == [len(ids) for ids in library.encode(texts)]
    assert time.monotonic() - began < 60


def test_token_count_rows(docs, no_docs, rows):
    found = token_counts(docs, limit=500).collect()
    assert len(found) == len(rows)
    assert {(r.n_bytes, r.n_tokens) for r in found if r.doc_id in (100, 101)} == {(0, 0)}
    assert all(r.over_limit == (r.n_tokens > 500) for r in found)
    assert token_counts(no_docs).collect() == []


def test_best_fit_fills_sequences_without_overlap():
    counts = {n: random.Random(n).randint(1, 40) for n in range(1, 100)}
    plan, sequences = best_fit(counts, 100)
    used = defaultdict(list)
    for i, (length, rank, first, offset) in enumerate(plan):
        same = i + 1 < len(plan) and plan[i + 1][0] == length
        for k in range((plan[i + 1][1] if same else counts[length]) - rank):
            used[first + k].append((offset, offset + length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert len(used) == sequences <= math.ceil(sum(n * c for n, c in counts.items()) / 100) * 1.03


def test_packed_ids_are_the_documents(docs, no_docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack(docs, capacity=256, keep_ids=True).collect()
    pieces = defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        pieces[r.doc_id].append(r)
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id != 105:
            own = sorted(pieces[doc_id], key=lambda r: r.piece)
            ids = [i for r in own for i in r.ids]
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
            assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
            assert len(own) == -(-len(ids) // 256)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert pack(no_docs).collect() == []


def test_ngrams_of_a_block_do_not_depend_on_the_order_of_texts():
    texts = ["one two three", "four five", "", "six", "two three one four"]
    one, two = Block(texts, 4), Block(texts[::-1], 4)
    assert all(sorted(a) == sorted(b) for a, b in zip(one.hashes, two.hashes, strict=True))


def test_language_model_equals_a_walk_in_plain_python(docs, no_docs, rows):
    """Third order, so that states of two words fail to shorter ones."""
    end, discount, leave = b"\n", 0.75, 0.1
    tokens = [(d, (t or "").encode().lower().split() + [end]) for d, t, *_ in rows]
    counts = [Counter(), Counter(), Counter()]
    out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    for d, words in tokens:
        if not out(d):
            counts[0].update((w,) for w in words)
            counts[1].update(zip([end, *words], words, strict=False))
            counts[2].update(zip([end, *words], words, words[1:], strict=False))
    total, known = sum(counts[0].values()), len(counts[0])
    want = Counter()
    for d, words in tokens:
        score, history = 0.0, (end,)
        for word in words:
            chance = max(counts[0][(word,)] - discount, 0) / total + discount * known / total / (known + 1)
            for k in range(1, len(history) + 1):
                state = history[-k:]
                if n := counts[k - 1][state]:
                    failure = (1 + n) ** -leave
                    chance = (1 - failure) * counts[k][(*state, word)] / n + failure * chance
            score += math.log10(chance)
            history = (*history, word)[-2:]
        want[d, len(words), round(score, 6)] += 1
    found = language_model_scores(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.score, 6)) for r in found) == want
    assert all(r.train_tokens == total and r.held_out == out(r.doc_id) for r in found)
    assert language_model_scores(no_docs).collect() == []


def test_hashes_of_a_block_are_sent_in_few_bytes():
    rng = random.Random(3)
    block = Block([" ".join(f"w{rng.randrange(5000)}" for _ in range(200_000))], 3)
    ordered = [block.hashes[2][at] for at in block.shares(4)[2]]
    sent = [gaps(hashes) for hashes in ordered]
    assert all((from_gaps(data) == hashes).all() for data, hashes in zip(sent, ordered, strict=True))
    assert sum(map(len, sent)) < 6 * len(block.hashes[2])
    assert from_gaps(gaps(np.zeros(0, np.uint64))).size == 0
