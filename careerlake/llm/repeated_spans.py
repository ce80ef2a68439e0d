"""Remove passages that repeat, within a document or across documents.

Every string of WINDOW bytes is compared with all others, though few are ever
looked at.  A window is filed under its *anchor*, the 32 bytes in it with the
smallest hash; equal windows have equal anchors, and neighbouring windows
mostly share theirs.  Windows under an anchor that occurs once are unique.  The
others form *zones*, runs of windows with the same anchor.  Equal zones are
settled at once, by their digests: all but the first repeat.  Only zones that
differ are read as text.  They are trimmed to the windows whose hash comes again,
which makes many of them equal, and what still differs goes into a suffix array,
where equal windows are neighbours.

Where many documents share a passage, the zones at its edges differ by what
each document has next to it, and all have the same anchor.  Such a crowd is cut
into narrower zones by the anchor's place in the window, which equal windows
share too, and filed anew under the bytes that all windows of a narrow zone have
in common.  In the end these are whole windows, so that no crowd remains.

The suffix array is built by grouping.  A suffix belongs to the group of its
longest Lyndon prefix, which ends where the next smaller suffix starts.  Groups
are in the order of their prefixes, and within a group suffixes are in the
order of those next smaller ones.  These come earlier, so that one pass over
the groups emits the whole order; nothing is renamed or sorted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlake.llm.tables import materialise, temporary_tables, text_slices
from careerlake.session import load

WINDOW, ANCHOR = 100, 32
#: Bytes of zones from which a suffix array takes no further key.
BLOCK = 1_000_000
#: Bytes of different zones that may share a key, and in how many neighbouring places narrower zones hold their anchor.
CROWD, PLACES = 250_000, (8, 1)
#: UTF-8 has no bytes above 0xF4, so that all can move up by one and leave 0 for the ends of zones.
_UP = bytes(min(b + 1, 255) for b in range(256))
#: Bits for a place in a text, which has less than 2 GB.
_PLACE = np.uint64(31)


class Zones(NamedTuple):
    """Zones (``key, digest, row, doc_id, first, windows``) and the texts (``row, data``) that they lie in."""

    places: DataFrame
    texts: DataFrame


def _hashes(data: bytes) -> np.ndarray:
    """Hash of the ANCHOR bytes that start at each place."""
    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)):
        h = (h[:-(1 << i)] ^ h[:-(1 << i)] >> np.uint64(29)) * np.uint64(factor) + h[1 << i:]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ h >> np.uint64(29)


def _digest(h: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``first`` to the end of the ANCHOR bytes at ``last``, less than two windows, from the ``_hashes``."""
    out = (last - first).astype(np.uint64)
    for at in range(0, 2 * WINDOW - ANCHOR, ANCHOR):
        out = (out ^ out >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + h[np.minimum(first + at, last)]
    return (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def zones(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, digest, first window and number of windows of each zone of the texts that end at ``ends`` in ``data``."""
    if len(data) < WINDOW:
        return (np.empty(0, np.int64),) * 4
    h = _hashes(data)
    # The place below the upper bits of the hash makes the first of equal ones the smallest.
    least, reach, room = h >> _PLACE << _PLACE | np.arange(len(h), dtype=np.uint64), 1, WINDOW - ANCHOR + 1
    while reach < room:
        step = min(reach, room - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & (np.uint64(1) << _PLACE) - np.uint64(1)).view(np.int64)
    whole = np.flatnonzero(np.arange(WINDOW, len(data) + 1) <= np.repeat(ends, np.diff(ends, prepend=0))[:len(anchor)])
    anchor = anchor[whole]
    change = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, windows = whole[change], np.diff(np.append(change, len(anchor)))
    return h[anchor[change]].view(np.int64), _digest(h, first, first + windows - 1 + WINDOW - ANCHOR).view(np.int64), first, windows


def suffix_order(text: bytes) -> list[int]:
    """All suffixes of the strings in ``text``, in ascending order.  Each string ends with a 0 and holds no other."""
    length = [0] * len(text)
    groups: dict[bytes, list[int]] = {}
    group_of: list[list[int] | None] = [None] * len(text)
    waiting: dict[int, list[int]] = {}  # by next smaller suffix: those that follow from it
    for i in range(len(text) - 1, -1, -1):
        if not text[i]:
            continue
        end = i + 1
        while text[end] and text[i:end] < text[end:end + length[end]]:
            end += length[end]
        length[i] = end - i
        group_of[i] = groups.setdefault(text[i:end], [])
        waiting.setdefault(end, []).append(i)
    ends = [i for i, b in enumerate(text) if not b]
    order: list[int] = []
    for group in [ends, *(groups[prefix] for prefix in sorted(groups))]:
        for at in group:  # a group can grow while it is read
            for i in waiting.get(at, ()):
                group_of[i].append(i)
        order += group
    return order[len(ends):]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("key", "digest", "first", "windows")]))
    for batch in batches:
        for part in text_slices(batch, 100_000):
            data = part.column("text").cast(pa.binary()).fill_null(b"")
            ends = np.cumsum(pc.binary_length(data).to_numpy(), dtype=np.int64)
            key, digest, first, windows = zones(b"".join(data.to_pylist()), ends)
            bounds = np.searchsorted(first, np.append(0, ends))
            first = first - np.repeat(np.append(0, ends[:-1]), np.diff(bounds))
            flat = pa.StructArray.from_arrays([pa.array(c) for c in (key, digest, first, windows)], ["key", "digest", "first", "windows"])
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat).cast(kind)],
                                             ["row", "doc_id", "zones"])


def _narrower(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """Cut zones into runs of windows that hold the anchor in one of ``places`` neighbouring places."""
    room = WINDOW - ANCHOR + 1
    for batch in batches:
        for at in range(0, len(batch), 1_000):
            rows, out = batch.slice(at, 1_000).to_pylist(), []
            starts = np.cumsum([0, *(len(r["zone"]) for r in rows[:-1])])
            anchors = (_hashes(b"".join(r["zone"] for r in rows)) >> _PLACE)[starts[:, None] + np.arange(room)].argmin(1)
            for r, anchor in zip(rows, anchors.tolist()):
                zone = r["zone"]
                for low in range(0, room, places):
                    high = min(low + places, room) - 1
                    first, last = max(anchor - high, 0), min(anchor - low, len(zone) - WINDOW)
                    if first <= last:
                        common = hashlib.blake2b(zone[anchor - low:anchor - high + WINDOW], digest_size=8).digest()
                        whole = hashlib.blake2b(zone[first:last + WINDOW], digest_size=8).digest()
                        out.append((*(int.from_bytes(d, "little", signed=True) for d in (common, whole)), r["row"], r["doc_id"], r["first"] + first, last - first + 1))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["key", "digest", "row", "doc_id", "first", "windows"])


def _trimmed(block: dict[bytes, tuple]) -> tuple[dict[bytes, tuple], list[tuple]]:
    """Cut zones (by their bytes: the first place, as ``doc is None, doc, row, start``) down to windows whose hash comes again.

    Returns the different ones that are left, and row, first window and number of windows of those that equal an earlier one.
    """
    names = list(block)
    text = b"".join(names)
    sizes = np.array([len(z) for z in names])
    starts = np.cumsum(sizes) - sizes
    h = _hashes(text)
    at = np.arange(len(text) - WINDOW + 1)
    hashes = _digest(h, at, at + WINDOW - ANCHOR)
    owner = np.repeat(np.arange(len(names)), sizes)[:len(at)]
    at = at[at + WINDOW <= (starts + sizes)[owner]]
    order = at[np.argsort(hashes[at])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(text) + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    # Windows of two zones are never neighbours, as the last WINDOW - 1 places of a zone start none.
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0))
    left, copies = {}, []
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        k = int(owner[low])
        unnamed, doc, row, start = block[names[k]]
        here, zone = (unnamed, doc, row, start + low - int(starts[k])), text[low:high + WINDOW - 1]
        before = left.get(zone)
        left[zone] = here if before is None else min(before, here)
        if before is not None:
            copies.append((*max(before, here)[2:], high - low))
    return left, copies


def _repeats(block: dict[bytes, tuple]) -> pa.RecordBatch:
    """Windows of these zones (by their bytes: the place of the first occurrence) that occur earlier in another one."""
    repeats, size = [], None
    while block and size != (size := sum(map(len, block))):
        block, copies = _trimmed(block)
        repeats += copies
    names = list(block)
    text = b"".join(zone.translate(_UP) + b"\0" for zone in names)
    owner = np.repeat(np.arange(len(names)), [len(z) + 1 for z in names])
    starts = np.cumsum([0, *(len(z) + 1 for z in names)])
    last, best = None, None
    for at in suffix_order(text):
        k = int(owner[at])
        if starts[k + 1] - 1 - at < WINDOW:
            continue
        unnamed, doc, row, start = block[names[k]]
        here = (unnamed, doc, row, start + at - int(starts[k]))
        window = text[at:at + WINDOW]
        if window == last:
            later, best = max(best, here), min(best, here)
            repeats.append((*later[2:], 1))
        else:
            last, best = window, here
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in repeats], pa.int64()) for i in range(3)], ["row", "first", "windows"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, size, last = {}, 0, None
    for batch in batches:
        for r in batch.to_pylist():
            if size >= BLOCK and r["key"] != last:
                yield _repeats(block)
                block, size = {}, 0
            block[r["zone"]] = (r["doc_id"] is None, r["doc_id"] or 0, r["row"], r["first"])
            size, last = size + len(r["zone"]), r["key"]
    if block:
        yield _repeats(block)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            gone = np.zeros(len(r["data"]) + 1, np.int64)
            for s in r["spans"] or ():
                gone[s["first"]] += 1
                gone[s["first"] + s["windows"] + WINDOW - 1] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            kept = np.frombuffer(r["data"], np.uint8)[~gone].tobytes()
            out.append({"row": r["row"], "doc_id": r["doc_id"], "n_bytes": len(r["data"]), "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest(),
                        "removed": [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string()),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]))


def shared_zones(texts: DataFrame) -> Zones:
    """Zones of ``texts`` (``row, doc_id, text``) whose anchor occurs more than once; the many others are deleted."""
    with temporary_tables(texts.sparkSession):
        found = materialise(texts.mapInArrow(_anchored, "row long, doc_id long, zones array<struct<key:long,digest:long,first:long,windows:long>>"), "zones", "zstd")
        places = found.select("row", "doc_id", F.explode("zones").alias("zone")).select("row", "doc_id", "zone.*")
        shared = materialise(places.groupBy("key").count().filter("count > 1").select("key"), "shared-anchors")
        return Zones(materialise(places.join(shared, "key"), "shared-zones", "zstd", keep=True), texts.select("row", F.col("text").cast("binary").alias("data")))


def settle_equal(zones: Zones) -> tuple[DataFrame, DataFrame]:
    """Windows that repeat because their zone does, and the zones left to compare: different ones, at most CROWD bytes under a key."""
    copies, compared, found = [], [], zones.places
    for places in (*PLACES, None):
        place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "first")
        distinct = materialise(found.groupBy("key", "digest").agg(F.min(place).alias("origin"), F.min("windows").alias("windows")), "distinct-zones", "zstd")
        copies.append(found.select("key", "digest", "row", "first", "windows").join(distinct.select("key", "digest", "origin"), ["key", "digest"])
                      .filter((F.col("row") != F.col("origin.row")) | (F.col("first") != F.col("origin.first"))).select("row", "first", "windows"))
        several = materialise(distinct.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.col("windows") + WINDOW - 1).alias("bytes")).filter("n > 1").select(
            "key", (F.col("bytes") > CROWD).alias("crowded")), "compared-keys")
        left = distinct.join(several, "key").select("key", "crowded", "origin.doc_id", "origin.row", "origin.first", "windows")
        left = materialise(left.join(zones.texts, "row").select(
            "key", "crowded", "doc_id", "row", "first", F.expr(f"substring(data, int(first) + 1, int(windows) + {WINDOW - 1})").alias("zone")), "different-zones", "zstd")
        if places is None or several.filter("crowded").isEmpty():
            compared.append(left.drop("crowded"))
            break
        compared.append(left.filter("not crowded").drop("crowded"))
        found = materialise(left.filter("crowded").select("zone", "doc_id", "row", "first").mapInArrow(
            partial(_narrower, places=places), "key long, digest long, row long, doc_id long, first long, windows long"), "narrower-zones", "zstd")
    return reduce(DataFrame.union, copies), reduce(DataFrame.union, compared)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (``doc_id, text``) that a string of WINDOW bytes covers which also starts earlier.

    Earlier is in a document with a smaller ``doc_id``, or further ahead in the
    same one.  Returns one row per input row: ``row, doc_id, n_bytes, kept`` (the
    remaining UTF-8 bytes), ``kept_sha256`` and ``removed`` (start and length of
    each run).  Null texts are empty, a null ``doc_id`` comes last, and repeated
    rows are documents of their own.  Further columns are ignored.
    """
    texts = materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "texts", "zstd")
    copies, different = settle_equal(shared_zones(texts))
    compared = different.repartition("key").sortWithinPartitions("key").mapInArrow(_compared, "row long, first long, windows long")
    spans = copies.union(compared).groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    return texts.select("row", "doc_id", F.col("text").cast("binary").alias("data")).join(spans, "row", "left").mapInArrow(
        _cut, "row long, doc_id long, n_bytes long, kept binary, kept_sha256 string, removed array<struct<start:long,length:long>>")


def run_remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of all documents."""
    return remove_repeats(load(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda s, r: s + r.length), F.lit(0)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
