"""Training order: each slot once, and an exact round trip through the files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from careerlake.llm import training_order
from careerlake.llm.tokens import vocabulary


def test_every_place_is_taken_once():
    for n in (1, 2, 3, 17, 1000, 4097):
        order = training_order.permuted(np.arange(n), n, key=5)
        assert sorted(order.tolist()) == list(range(n))
    assert (order != training_order.permuted(np.arange(n), n, key=6)).mean() > 0.99
    assert abs(np.corrcoef(np.arange(n), order)[0, 1]) < 0.1


def test_files_hold_all_tokens_in_order_of_slots(spark, tmp_path):
    texts = [None, "", "Ünder the bridge.", "many words " * 90, *(f"text {i} of the collection, number {i * i}" for i in range(60))]
    rows = [(i if i != 7 else None, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3)
    sequences = training_order.order_sequences(docs, length=16).persist()
    folder = os.fspath(tmp_path / "order")
    training_order.write_shards(sequences, folder, length=16, per_shard=10)
    held = {r.slot: r for r in sequences.collect()}
    assert sorted(held) == list(range(len(held)))
    read = training_order.read_shards(spark, folder, length=16, per_shard=10).collect()
    assert {r.slot: r.tokens for r in read} == {s: r.tokens for s, r in held.items()} and len(read) == len(held)
    later = training_order.read_shards(spark, folder, first_slot=25, length=16, per_shard=10).collect()
    assert {(r.slot, bytes(r.tokens)) for r in later} == {(r.slot, bytes(r.tokens)) for r in read if r.slot >= 25}
    for name, _, files in os.walk(folder):
        shards = [f for f in files if f.startswith("part-")]
        assert len(shards) == (1 if "shard=" in name else 0)

    tokenizer = Tokenizer.from_str(vocabulary())
    want = sorted(i for _, t, _ in rows for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
    assert sorted(i for r in held.values() for i in np.frombuffer(r.tokens, "<u4")[:r.n_tokens].tolist()) == want
    assert {d for r in held.values() for d in r.doc_ids} == {r[0] for r in rows}
    assert sum(r.n_tokens < 16 for r in held.values()) <= 3


def test_no_documents(spark, tmp_path):
    none = training_order.order_sequences(spark.createDataFrame([], "doc_id long, text string"))
    assert none.count() == 0
    training_order.write_shards(none, os.fspath(tmp_path / "none"))
    assert training_order.read_shards(spark, os.fspath(tmp_path / "none")).count() == 0


def test_a_token_takes_two_bytes_unless_the_vocabulary_is_large(spark, tmp_path):
    ids = {slot: np.arange(8, dtype="<u4") + 1000 * slot for slot in range(70)}
    rows = spark.createDataFrame([(s, i.tobytes()) for s, i in ids.items()], "slot long, tokens binary")
    small, large = rows.filter("slot < 25"), rows
    for name, kept, width in (("small", small, 2), ("large", large, 4)):
        folder = os.fspath(tmp_path / name)
        training_order.write_shards(kept, folder, length=8, per_shard=10, width=width)
        sizes = [os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files if f.startswith("part-")]
        n = kept.count()
        assert sum(sizes) == n * 9 * width
        read = training_order.read_shards(spark, folder, length=8, per_shard=10, width=width).collect()
        assert {r.slot: bytes(r.tokens) for r in read} == {s: ids[s].tobytes() for s in range(n)}
    with pytest.raises(Exception, match="takes more than 2 bytes"):
        training_order.write_shards(large, os.fspath(tmp_path / "narrow"), length=8, per_shard=10)
