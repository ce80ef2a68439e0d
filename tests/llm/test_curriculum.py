"""Source mixing: targets, repeats, and a word-by-word check of the schedule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from careerlake.llm import curriculum


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, draw int")


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"a": 400, "b": 30, "c": 5, None: 60, "Z": 90}
    rows = [(i * 10 + k, " w\t" * (k + 1), s, "x", 1) for k, s in enumerate(sizes) for i in range(sizes[s])]
    return _docs(spark, [*rows, (7, None, "a", "x", 1), (8, " ", "empty", None, None), (0, " w\t", "a", "x", 1)]).cache()


def test_targets_are_shared_by_weight_below_the_ceiling(docs):
    rows = curriculum.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect()
    by = {r.source: r for r in rows}
    # In code-point order Z, a, b, c, empty and null weigh 1, 2, 3, 1, 2 and 3.
    total = sum(r.size for r in rows)
    assert sum(b.target for b in by.values()) == pytest.approx(total)
    free = [s for s in by if by[s].target < 3 * by[s].source_size]
    rate = {s: by[s].target / {"Z": 1, "a": 2, "b": 3, "c": 1, None: 3}[s] for s in free}
    assert max(rate.values()) == pytest.approx(min(rate.values())) and free
    for s, b in by.items():
        assert b.target <= 3 * b.source_size
        assert sum(r.taken for r in rows if r.source == s) == pytest.approx(b.target, abs=1)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert len(rows) == docs.count()


def test_sources_arrive_by_their_schedules(docs):
    def early_and_late(sources):
        knots = lambda *w: F.array(*[F.struct(F.lit(t / 2).alias("t"), F.lit(float(x)).alias("w")) for t, x in enumerate(w)])
        return sources.select("source", F.when(F.col("source") == "a", knots(2, 1, 0)).otherwise(knots(0, 1, 2)).alias("schedule"))

    mixed = curriculum.mix_sources(docs, early_and_late)
    at = mixed.select("doc.source", F.explode("positions").alias("at"))
    early = {r.source: r.early for r in at.groupBy("source").agg(F.avg((F.col("at") < 0.5).cast("int")).alias("early")).collect()}
    assert early["a"] == pytest.approx(0.75, abs=0.02) and early["Z"] == pytest.approx(0.25, abs=0.05)


def test_training_order_repeats_documents_as_planned(docs):
    mixed = curriculum.mix_sources(docs)
    taken = sorted((r[0], r[1]) for r in mixed.groupBy("doc.source").agg(F.sum("taken")).collect() if r[0])
    ordered = curriculum.in_training_order(curriculum.mix_sources(docs))
    assert ordered.columns == docs.columns
    words = ordered.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\w+")))).collect()
    assert sorted((r[0], r[1]) for r in words if r[0]) == [t for t in taken if t[1]]


def test_texts_stay_whole_in_the_pipeline(spark):
    texts = {i: f"\n w{i}\n\tw" * (5 + i % 7) for i in range(90)}
    docs = _docs(spark, [(i, t, "abc"[i % 3], None, None) for i, t in texts.items()])
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    targets = {r.source: r.target for r in curriculum.mix_sources(docs).select("doc.source", "target").distinct().collect()}
    for s, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == s) - target) <= 11 + 1
    assert all(texts[r.doc_id].startswith(r.text) for r in curriculum.in_training_order(curriculum.mix_sources(docs)).collect())


def test_rows_without_an_id_meet_their_target(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "ALIKE", 50)
    alike = _docs(spark, [(None, "w w w", s, None, None) for s in "ab" for _ in range(300)])
    rows = curriculum.mix_sources(alike).select("doc.source", "target", "taken").collect()
    for s in "ab":
        assert sum(r.taken for r in rows if r.source == s) == pytest.approx(next(r.target for r in rows if r.source == s), abs=1)
    assert curriculum._drawn(alike, 7).select("draw").distinct().count() == 600


def test_no_documents(spark):
    none = _docs(spark, [])
    assert curriculum.mix_sources(none).count() == 0
    assert curriculum.in_training_order(curriculum.mix_sources(_docs(spark, [(1, None, None, None, None)]))).count() == 0
