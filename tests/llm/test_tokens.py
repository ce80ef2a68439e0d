"""Pieces of token ids, and the memory behind them."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from careerlake.llm import bin_packing, packing, training_order
from careerlake.llm.tokens import token_pieces, vocabulary


def test_pieces_hold_the_ids_up_to_each_end():
    ids = np.arange(70_000, 70_010, dtype="<u4")
    pieces = token_pieces(ids, np.array([3, 3, 8]))
    pieces.validate(full=True)
    assert [np.frombuffer(p, "<u4").tolist() for p in pieces.to_pylist()] == [ids[:3].tolist(), [], ids[3:8].tolist()]
    assert token_pieces(np.empty(0, np.uint32), np.empty(0, np.int64)).to_pylist() == []


@pytest.mark.parametrize("module, encode", [
    (training_order, lambda batches, words: training_order._stream(batches, words, 64)),
    (packing, lambda batches, words: packing._pack(batches, words, 64, 50)),
    (bin_packing, lambda batches, words: bin_packing._cut(batches, words, 64)),
])
def test_tokens_that_were_handed_on_take_no_memory(module, encode, monkeypatch):
    monkeypatch.setattr(module, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["many words " * 500] * 100})
    words = vocabulary()
    for _ in encode(iter([batch]), words):  # the encoder itself stays
        pass
    tracemalloc.start()
    try:
        handed_on = sum(out.column("tokens").nbytes for out in encode(iter([batch] * 10), words))
        assert handed_on > 4_000_000
        assert tracemalloc.get_traced_memory()[0] < handed_on / 20
    finally:
        tracemalloc.stop()
