"""Exact de-duplication against direct comparison of the normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

from careerlake.llm import exact_dedup, tables


def _expected(rows):
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id, i))
    return sorted((rows[i][0], min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g)


def _rows():
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh é\n", k=60_000))  # several chunks
    texts = [None, "", " \t\n", "a b", "ab", "a  b", "a\u00a0b", long, long + " ", " " + long, long + "x", long[:30_000] + "y" + long[30_000:], "z" * 200_000]
    return [(i, t) for i, t in enumerate(texts)] + [(3, "a b"), (99, "z" * 200_000)]


def test_groups(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id long, text string, recipe string, kept int")
    got = exact_dedup.group_equal_texts(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == _expected(rows)
    assert sum(r.kept for r in got) == len({e[3] for e in _expected(rows)})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    left = exact_dedup.drop_equal_texts(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_contents_that_share_an_identifier_stay_apart(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.group_equal_texts(docs, identify=lambda chunk: len(chunk) % 2).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == _expected(rows)


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.group_equal_texts(docs).count() == 0
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((str(r.keep_id), r.kept) for r in exact_dedup.group_equal_texts(docs).collect()) == [("4", False), ("4", True), ("None", True)]


def test_only_what_the_result_reads_stays_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "checkpoint_dir", lambda _: str(tmp_path))
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    left = exact_dedup.drop_equal_texts(docs)
    assert sorted(p.name.split("-")[0] for p in tmp_path.iterdir()) == ["documents", "dropped"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
