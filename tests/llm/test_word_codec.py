"""Encoding through the table of distinct words against the tokenizer library itself."""

from __future__ import annotations

import os
import random
from collections import Counter

from episcope.llm.word_codec import decode, encode


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(spark):
    rng = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "é", "é", "́", "İ", "Σ", "ß", "12", "'s", "'LL", "...", "中", "𐍈", "\x00", "가", "ᄀ", "ᅡ", "<|endoftext|>", "<|startoftext|", ">", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)] + [None, "", " \n ", "ab" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    tokenizer = library()
    found = {r.doc_id: r for r in decode(encode(docs, block_words=500)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids, text
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_documents(docs, no_docs, rows):
    tokenizer = library()
    want = Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t, *_ in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encode(docs).collect()) == want
    assert decode(encode(no_docs)).collect() == []
