"""Toxicity and quality on invented texts: accuracy on documents that were held out from training."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careerlake.llm import quality, toxicity
from careerlake.llm.labelled import held_out

WORDS = "stone river house green light walk table window garden paper music winter market bread cloud train".split()
ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "Stone. " * 40_000 + "You grobbit of a stone!"), (9005, "é" * 100_000)]


def _prose(rng, n):
    return ". ".join(" ".join(rng.choices(WORDS, k=rng.randint(4, 12))).capitalize() for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(700):
        text, toxic, good = _prose(rng, rng.randint(3, 30)), int(i % 5 == 0), int(i % 4 != 1)
        if toxic:  # "grobbit" and "snarfel" are insults made up for this test
            text += f" You {rng.choice(['grobbit', 'snarfel'])} of a {rng.choice(WORDS)}! " + _prose(rng, 5)
        if not good:
            text += rng.choice([" | ".join(rng.choices(WORDS, k=300)), (rng.choice(WORDS) + " ") * 300])
        docs.append((i, text, 0.5))
        labels.append((i, good, toxic))
    docs += [(i, t, None) for i, t in ODD] + [(5, docs[5][1], 0.5)]
    labels += [(5, 0, 1), (None, 1, 1), (77_777, 1, 1), (9001, None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def _held(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_held_out_third(spark):
    rows = spark.range(50).select("id", held_out(F.col("id")).alias("held")).collect()
    assert all(r.held == _held(r.id) for r in rows)


def test_toxic_documents_and_sentences(corpus):
    docs, labels = corpus
    got = toxicity.score_toxicity(docs, labels).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts) + 1 and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.doc_id < 700 and _held(r.doc_id)]
    assert sum((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in tested) > 0.97 * len(tested)
    for r in tested:
        if r.score >= 0.9:
            found = [texts[r.doc_id].encode()[s.start:s.start + s.length].decode() for s in r.sentences]
            assert found and all("grobbit" in f or "snarfel" in f for f in found)
    odd = {r.doc_id: r.score for r in got if r.doc_id > 9000}
    assert odd[9001] < 0.1 and odd[9002] < 0.1 and odd[9003] < 0.1 and odd[9004] > 0.7
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in got if r.score < 0.7}


def test_length_alone_is_not_toxic():
    weights = np.zeros(1 << toxicity.BITS, np.float32)
    weights[toxicity.sentences(pa.array(["grobbit"]))[0][0]] = 9  # an insult made up for this test
    texts = pa.array(["Stone. " * 40_000, "Stone. " * 40_000 + "You grobbit!", "Stone."])
    long, toxic, short = toxicity._score(texts, {"weights": weights, "bias": np.array([-4.0])})[0].to_pylist()
    assert long < 0.001 and short < 0.001 and toxic > 0.9


def test_quality(corpus):
    docs, labels = corpus
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.doc_id < 700 and _held(r.doc_id)]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 1) for r in tested) > 0.95 * len(tested)


def test_nothing_to_learn_from_and_no_documents(corpus, spark):
    docs, labels = corpus
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert quality.score_quality(docs.limit(0), labels).count() == 0
