"""Token alignment against a plain count over all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from careerlake.llm import token_alignment as ta

TEXTS = ["The cat's street isn't here.", "", None, " ", "École naïve ß 日本語の文。한국어", "x<|endoftext|>y </s> <s>", "a▁b is not spelt out", "tabs\tand\n\nlines\r\n  👩‍👩‍👧",
         "The cat's street isn't here.", "w" * 3000, "1234567 " * 50, "\x00 null \x7f"]


def plainly(texts: list[str | None]) -> list[tuple]:
    """The same by comparing every token with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    both = ta.Tokenizers(*ta.vocabularies())
    docs = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spans = []
        for ids, known in ((a, both.first_bytes), (b, both.second_bytes)):
            at, out = 0, []
            for i in ids:
                out.append((i, at, at + len(known[i])))
                at += len(known[i])
            spans.append(out)
        spelt = [b"".join(known[i] for i in ids) for ids, known in ((a, both.first_bytes), (b, both.second_bytes))]
        if not text or spelt != [f" {text}".encode()] * 2:
            spans = [[], []]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *shared], shared))
        docs.append((len(spans[0]), len(spans[1]), len(shared), links, groups))
    counts = Counter(link for *_, links, _ in docs for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups) for a, b, g, links, groups in docs]


@pytest.mark.parametrize("most_pairs", [ta.MOST_PAIRS, 60, 0])
def test_alignment(spark, monkeypatch, most_pairs):
    rng = random.Random(7)
    texts = TEXTS + [" ".join(rng.choices("the Straße of naïve data, isn't 12 größer. été".split(), k=rng.randint(1, 40))) for _ in range(60)]
    rows = [(i // 2, t, "x", i) for i, t in enumerate(texts)]
    found = ta.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, groups string, row long").repartition(5), most_pairs=most_pairs).collect()
    want = [(i // 2, *w) for i, w in enumerate(plainly(texts))]
    assert sorted(map(tuple, found)) == sorted(want)


def test_each_key_has_its_own_place():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 200_000):
        keys = np.unique(rng.integers(0, 1 << 40, n))
        places = ta.PerfectHash(keys)
        assert sorted(places(keys).tolist()) == list(range(len(keys)))
        bits = 64 * sum(len(words) for words, _ in places.levels)
        assert bits < 4 * len(keys) + 2000
        others = places(rng.integers(1 << 41, 1 << 42, 100))
        assert ((others >= -1) & (others < max(1, len(keys)))).all()


def test_vectors_are_added_up_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(ta, "FAN", 3)
    vectors = [(0, part, np.full(4, part).tobytes()) for part in range(20)] + [(1, 5, np.array([7]).tobytes())]
    monkeypatch.setattr(ta, "SEGMENT", 4)
    assert ta._add_up(spark.createDataFrame(vectors, "segment long, part long, counts binary"), 5).tolist() == [190, 190, 190, 190, 7]


def test_no_documents(spark):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
