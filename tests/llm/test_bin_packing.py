"""Bin packing: as few sequences as an exhaustive search finds, and an exact token round trip."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from careerlake.llm import bin_packing as bp
from careerlake.llm.tokens import vocabulary


def by_trying_all(sizes: list[int], length: int) -> int:
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def go(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= sizes[i] and room not in rooms[:j]:
                go(i + 1, [*rooms[:j], room - sizes[i], *rooms[j + 1:]])
        go(i + 1, [*rooms, length - sizes[i]])

    go(0, [])
    return best


def check(plan: list[bp.Group], counts: dict[int, int], length: int) -> int:
    held = Counter()
    for copies, filling in plan:
        assert copies > 0 and sum(size * n for size, n in filling) <= length
        for size, n in filling:
            held[size] += copies * n
    assert held == Counter(counts)
    return sum(copies for copies, _ in plan)


def test_as_few_sequences_as_possible():
    rng, saved = random.Random(8), 0
    for _ in range(2000):
        length = rng.choice([10, 20, 100])
        sizes = [rng.randint(max(1, length // 8), length * 2 // 3) for _ in range(rng.randint(1, 11))]
        counts = dict(Counter(sizes))
        greedy = check(bp.best_fit(counts, length), counts, length)
        best = by_trying_all(sizes, length)
        assert bp.fewest(counts, length) <= best
        assert check(bp.plan_sequences(counts, length), counts, length) == best
        saved += greedy > best
    assert saved > 3  # best fit alone isn't enough


@pytest.mark.parametrize("count", [10**3, 10**12])
def test_plans_for_any_number_of_documents(count):
    rng = random.Random(2)
    counts = {size: 1 + int(count * rng.random() ** 3) for size in rng.sample(range(1, 4097), 1500)}
    assert check(bp.plan_sequences(counts, 4096), counts, 4096) <= bp.fewest(counts, 4096) * 1.002 + 1


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["data", "über", "naïve.", "12"], k=int(rng.paretovariate(0.5)) % 9000))) for i in range(300)]
    rows += [(None, None), (5, ""), (5, ""), (6, "w" * 9000), (7, "word " * 4095), (8, "word " * 4096)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, tokens string, part int").repartition(7)
    pieces = bp.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_str(vocabulary())
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    assert sum(-(-len(ids) // 4096) * n for (_, ids), n in want.items()) == len(pieces)
    cut = Counter((i, start // 4096, start, ids[start:start + 4096]) for (i, ids), n in want.items() for _ in range(n) for start in range(0, len(ids), 4096))
    assert cut == Counter((p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.tokens, "<u4").tolist())) for p in pieces)
    filled = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.tokens) // 4
        filled[p.sequence_id].append((p.offset, p.length))
    for places in filled.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 4096
    assert len(filled) == -(-sum(p.length for p in pieces) // 4096)


def test_no_documents(spark):
    assert bp.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests(spark, sf0001):
    rows = bp.run_fill_sequences(spark, sf0001).collect()
    tokens = {(p.doc_id, p.piece): p.tokens for p in bp.pack_documents(bp.load(spark, sf0001, "documents")).collect()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in rows} == {k: zlib.crc32(t) for k, t in tokens.items()}
