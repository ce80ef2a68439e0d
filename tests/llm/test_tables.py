"""Parts of batches that hold a bounded amount of text."""

from __future__ import annotations

import pyarrow as pa

from careerlake.llm.tables import text_slices


def test_slices_hold_all_rows_within_the_size():
    texts = ["", None, "abc", "é" * 4, "x" * 50, None, "ab", "cd", "", "e" * 10, "f"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["row", "text"])
    parts = [p.to_pydict() for p in text_slices(batch, 10)]
    assert [r for p in parts for r in p["row"]] == list(range(len(texts)))
    assert [t for p in parts for t in p["text"]] == texts
    assert all(len(p["row"]) == 1 or sum(len((t or "").encode()) for t in p["text"]) <= 10 for p in parts)
    assert len(parts) < len(texts)
    assert [p.num_rows for p in text_slices(batch.slice(4, 3), 10)] == [1, 2]
    assert not list(text_slices(batch.slice(0, 0), 10))
