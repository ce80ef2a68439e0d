"""The whole pipeline over a small table of invented texts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    docs = []
    for i in range(150):  # "grobbit" is an insult made up for this test
        docs.append((i, " ".join(word() for _ in range(80)) + (" you grobbit!" if i % 5 == 0 else "."), "en", f"s{i % 2}", 1))
    docs += [(200, docs[1][1] + " ", "en", "s0", 1), (201, docs[2][1] + " more", "en", "s0", 1), (202, None, None, None, None)]
    base = os.fspath(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").collect()}
    clean = {i for i in range(150) if i % 5}
    assert packed <= clean | {200, 201} and not packed & {2, 201} == {2, 201} and not packed & {1, 200} == {1, 200}
    assert len(packed) > 0.7 * len(clean)


def test_sequences_follow_the_stored_order(spark, tmp_path):
    path = os.fspath(tmp_path / "mixed")
    rows = spark.range(0, 400, 1, 8).withColumnRenamed("id", "doc_id")
    # Later files are larger, so that a plain scan starts with them.
    rows.withColumn("text", F.expr("array_join(transform(sequence(0, 10 + doc_id * 4), i -> hex(xxhash64(doc_id, i))), ' ')")).write.parquet(path)
    packed = corpus_pipeline.pack(spark, spark.read.parquet(path), "").select("sequence_id", "offset", "doc_id", "start").collect()
    order = [r.doc_id for r in sorted(packed) if r.start == 0]
    assert order == list(range(400))
