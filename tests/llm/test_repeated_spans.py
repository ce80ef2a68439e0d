"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from careerlake.llm import repeated_spans, tables
from careerlake.llm.repeated_spans import WINDOW


def _expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            w = data[i:i + WINDOW]
            if w in seen:
                gone[i:i + WINDOW] = b"\1" * WINDOW
            seen.add(w)
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(300):
        words = [bytes(rng.choices(b"abc", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 4))]
        text = b"".join(w + b"\0" for w in words)
        order = repeated_spans.suffix_order(text)
        cut = [text[i:text.index(0, i)] for i in order]
        assert cut == sorted(cut) and sorted(order) == [i for i, b in enumerate(text) if b]


def test_removal(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [prose(n) for n in (99, 130, 400, 1500)]
    texts = [None, "", "x" * 99, "x" * 1000, "ab " * 200, *shared]
    for _ in range(40):
        part = rng.choice(shared)
        at = rng.randint(0, len(part))
        texts.append(prose(rng.randint(0, 150)) + part[:at] + rng.choice(["", "#"]) + part[at:] + prose(rng.randint(0, 80)))
    texts += texts[8:12]
    order = rng.sample(range(100), len(texts))
    rows = list(zip(order, texts))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, zone int")
    got = repeated_spans.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == _expected(rows)
    assert all(r.n_bytes - len(r.kept) == sum(s.length for s in r.removed) for r in got)


def test_a_passage_in_many_documents_is_compared_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD", 5_000)
    found = []
    monkeypatch.setattr(repeated_spans, "settle_equal", lambda zones, settle=repeated_spans.settle_equal: found.append(settle(zones)) or found[-1])
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefgh \n", k=n))
    passage = prose(300)
    rows = [(i, prose(rng.randint(0, 120)) + passage + prose(rng.randint(0, 120))) for i in range(400)]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == _expected(rows)
    groups = found[0][1].groupBy("key").agg(F.sum(F.length("zone")).alias("bytes")).collect()
    assert groups and max(g.bytes for g in groups) <= 5_000


def test_passages_with_different_neighbours_need_no_suffixes(monkeypatch):
    sorted_bytes = []
    monkeypatch.setattr(repeated_spans, "suffix_order", lambda text, order=repeated_spans.suffix_order: sorted_bytes.append(len(text)) or order(text))
    rng = random.Random(2)
    prose = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    passage = prose(120)
    zones = [prose(rng.randint(0, 20)) + bytes([33 + i]) + passage + bytes([33 + i]) + prose(rng.randint(0, 20)) for i in range(60)]
    batch = pa.RecordBatch.from_pylist([{"key": 1, "doc_id": i, "row": i, "first": 0, "zone": z} for i, z in enumerate(zones)])
    got = {(r["row"], r["first"] + i) for b in repeated_spans._compared(iter([batch])) for r in b.to_pylist() for i in range(r["windows"])}
    seen, expected = set(), set()
    for row, zone in enumerate(zones):
        for at in range(len(zone) - WINDOW + 1):
            if zone[at:at + WINDOW] in seen:
                expected.add((row, at))
            seen.add(zone[at:at + WINDOW])
    assert got == expected
    assert sum(sorted_bytes) < sum(map(len, zones)) / 4


def test_no_documents(spark):
    assert repeated_spans.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_zones_that_occur_once_do_not_stay_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "checkpoint_dir", lambda _: str(tmp_path))
    passage = "".join(random.Random(4).choices("abcdefgh ", k=300))
    docs = spark.createDataFrame([(1, passage), (2, passage + "!"), (3, None)], "doc_id long, text string")
    left = repeated_spans.remove_repeats(docs)
    stored = {p.name[:-33] for p in tmp_path.iterdir()}
    assert "shared-zones" in stored and not stored & {"zones", "shared-anchors"}
    assert {r.doc_id: bytes(r.kept).decode() for r in left.collect()} == {1: passage, 2: "!", 3: ""}
