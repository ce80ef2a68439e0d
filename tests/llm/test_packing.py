"""Packing: exact token round trip, and cuts as good as an exhaustive search finds."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from careerlake.llm import packing
from careerlake.llm.tokens import WordEncoder, vocabulary

TEXTS = ["The cat's 'street' isn't here. He said: \"No!\"", "", None, "ÉCOLE école naïve ß ŞİŞLİ ΟΔΟΣ ὈΔΥΣΣΕΎΣ", "a\x1fb c　d\x85e",
         "日本語の文。次の文！ 한국어 문장.", "x<|endoftext|>y <|endoftext|> 12,345.67%", "word " * 9000, "w" * 30000, "tabs\tand\nlines\r\n 👩‍👩‍👧 🙂!!"]


def test_word_by_word_ids_equal_the_tokenizer():
    words = vocabulary()
    encoder, tokenizer = WordEncoder(words), Tokenizer.from_str(words)
    rng = random.Random(5)
    alphabet = "abcXYZéßİ'.,!?<|> \t\n19ñ한́‍-_"
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    texts = TEXTS + made
    ids, ends = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(150):
        length = rng.randint(4, 12)
        ends = np.cumsum([rng.randint(1, length) for _ in range(rng.randint(1, 9))])
        costs = np.array([rng.choice([0, 1, 5]) for _ in ends])
        price = dict(zip(ends.tolist(), costs.tolist()))

        def cost(cuts):
            spans = [b - a for a, b in zip([0, *cuts], cuts)]
            return sum(length - s for s in spans) + sum(price[c] for c in cuts) if max(spans) <= length else 10**9

        best = min(cost([*some, int(ends[-1])]) for n in range(len(ends)) for some in itertools.combinations(ends[:-1].tolist(), n))
        assert cost(packing.choose_cuts(ends, costs, length)) == best


@pytest.mark.parametrize("block", [3, packing.BLOCK])
def test_every_token_lies_in_one_place(spark, block):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id. At all.", "y"), (3, "same id", None), (3, "same id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").coalesce(1)
    pieces = packing.pack_documents(docs, block=block).collect()
    tokenizer = Tokenizer.from_str(vocabulary())
    want = sorted((i if i is not None else -1, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    got, open_docs = [], {}
    for p in pieces:  # pieces of a document follow each other
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        held = open_docs.setdefault(p.doc_id, [])
        assert len(held) == p.start
        held += ids
        if len(held) == p.doc_tokens:
            got.append((p.doc_id if p.doc_id is not None else -1, open_docs.pop(p.doc_id)))
    assert not open_docs and sorted(got) == want
    fill = {}
    for p in pieces:
        assert fill.get(p.sequence_id, 0) == p.offset
        fill[p.sequence_id] = p.offset + len(p.tokens) // 4
    assert max(fill.values()) <= 4096
    assert sum(fill.values()) > 0.97 * 4096 * (len(fill) - 1)
    digests = packing.piece_digests(packing.pack_documents(docs, block=block)).collect()
    assert [(d.length, d.ids_crc32) for d in digests] == [(len(p.tokens) // 4, zlib.crc32(p.tokens)) for p in pieces]


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
