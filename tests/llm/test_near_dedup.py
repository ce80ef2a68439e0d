"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from careerlake.llm import near_dedup


def _shingles(text):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d, len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows))


def _edited(rng, words, share):
    return " ".join(f"{w}{rng.randint(0, 999)}" if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    passage = " ".join(word() for _ in range(120))
    texts = [None, "", "  ", "One two", "one  TWO", "one two three", "É é", "x" * 9000]
    for length in (40, 150, 900):
        base = [word() for _ in range(length)]
        family = [" ".join(base), *(_edited(rng, base, rng.choice([0.005, 0.02, 0.03, 0.05])) for _ in range(40))]
        rng.shuffle(family)
        texts += family
    chain = [word() for _ in range(200)]  # each link moves on by some words, so that the ends have little in common
    texts += [" ".join(chain[i:i + 120]) for i in range(0, 80, 12)]
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(10, 120))) for _ in range(60)]
    texts += texts[10:14]
    return [(i * 3, t) for i, t in enumerate(texts)] + [(30, texts[10])]


def test_groups(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int")
    got = near_dedup.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _expected(rows)
    kept = [r.doc_id for r in got if r.kept]
    assert sorted(kept) == sorted({r.component_id for r in got})
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(kept)


def test_no_documents(spark):
    assert near_dedup.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_dedup.group_near_duplicates(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")).count() == 2


def test_pages_with_one_template_are_not_compared(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    template = " ".join(word() for _ in range(400))
    texts = [template + " " + " ".join(word() for _ in range(100)) for _ in range(3000)] + [f"{word()} {word()} {word()} {template}"] * 2
    texts.append(texts[7] + " more")
    compared = []
    counting = near_dedup._in_common
    monkeypatch.setattr(near_dedup, "_in_common", lambda pairs, sets: compared.append(pairs.count()) or counting(pairs, sets))
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {i: c for i, c in got.items() if i != c} == _linked(texts)
    assert sum(compared) < 20_000


def _linked(texts):
    """Groups, where all but the last three texts are known to be alike or not only through those."""
    sets = [_shingles(t) for t in texts]
    near = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    group = list(range(len(texts)))
    for b in range(len(texts) - 3, len(texts)):
        for a in range(len(texts)):
            if a != b and near(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: g for i, g in enumerate(group) if i != g}
