"""Near-duplicate documents by bottom-k sketches.

A document is its set of five-word shingles, hashed once.  Its *sketch* is the
K smallest hashes.  Similar documents keep mostly the same ones, so inverted
lists (which documents keep a value?) lead from each document to the others.

Lists of common passages and of large families of copies are long, and pairing
up their members would grow with the square of their length.  These
arguments keep the work in proportion to the input:

* Similar documents share so many values of their sketches that they still meet
  if each is listed under its rarer ones only.
* A document's shingles that no other document has count against every
  similarity.  They bound the sizes that a similar document can have, and rule
  out similar documents altogether once they are more than a quarter.
* In each list the members are first compared with one *hub*, the member with
  the fewest shingles of its own, typically the original of the family.  Links
  with the hub join the family.
* Only members that are not joined yet are compared with the rest, and only if
  what each has in common with the hub leaves them a chance.

Estimates from the union of two sketches discard pairs far below the
threshold; what remains is decided on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.labelled import LOWER
from careerlake.llm.tables import batch_rows, materialise, temporary_tables, text_slices
from careerlake.session import load

SHINGLE = 5
#: Hashes in a sketch.
K = 64
#: Similar pairs of full sketches share more values than this, but for one in a billion.
SHARED = 24
#: Documents that Spark hands to Python at a time.
BATCH = 1_000
#: A pair is linked if LINKED[0] * intersection >= LINKED[1] * union.
LINKED = (100, 75)

_SKETCHED = "row long, doc_id long, n_shingles long, set_key binary, sketch array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer than five words is one shingle, a text without words none.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = words.flatten()
    offsets = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1].astype(np.int64) if len(flat) else np.zeros(1, np.int64)
    data = LOWER[np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    length = np.diff(offsets)
    # A word's hash is the sum of its mixed (byte, place) pairs, which needs no loop over words.
    place = np.arange(len(data)) - np.repeat(offsets[:-1], length)
    table = _mix(np.arange(256 * 64, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    values = table[(place & 63) * 256 + data]
    far = place > 63
    values[far] = _mix(values[far] + place[far].astype(np.uint64))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    code = _mix(totals[offsets[1:]] - totals[offsets[:-1]] + length.astype(np.uint64))
    used = length > 0
    kept = np.concatenate(([0], np.cumsum(used)))
    ends = kept[words.offsets.to_numpy() - words.offsets[0].as_py()]
    code = code[used]
    rolled = np.zeros(max(0, len(code) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        rolled = _mix(rolled + code[i:i + len(rolled)] + np.uint64(i + 1))
    out = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= SHINGLE:
            out.append(np.unique(rolled[start:end - SHINGLE + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for c in code[start:end]:
                whole = _mix(whole + c)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            sets = shingle_sets(part.column("text"))
            keys = [np.array([s.sum(), _mix(s).sum()], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(keys, pa.binary()), _lists([s[:K] for s in sets])],
                                             ["row", "doc_id", "n_shingles", "set_key", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.RecordBatch.from_arrays([part.column("id"), _lists(shingle_sets(part.column("text")))], ["id", "shingles"])


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``id`` that each node reaches over ``links`` (``a, b``): ``id, component``.

    Every round, a node takes the smallest component among its neighbours and
    then that component's own, so that chains shorten to about half.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    at = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    at = materialise(at, "components")
    while True:
        around = both.join(at, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = at.join(around, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        own = at.select(F.col("id").alias("_id"), F.col("component").alias("_own"))
        step = materialise(nearer.join(own, F.col("component") == F.col("_id")).select("id", F.least("component", "_own").alias("component"), "was"), "components")
        at = step.select("id", "component")
        if step.filter("component < was").isEmpty():
            break
    return nodes.select("id").join(at.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def _similar(common: Column, a: Column, b: Column) -> Column:
    return LINKED[0] * common >= LINKED[1] * (a + b - common)


def _estimate_allows(a: str, b: str) -> Column:
    """Whether the union of two sketches leaves the pair a chance: enough of its K smallest values are in both."""
    union = F.slice(F.array_sort(F.array_union(f"{a}.sketch", f"{b}.sketch")), 1, K)
    common = F.size(F.array_intersect(union, F.array_intersect(f"{a}.sketch", f"{b}.sketch")))
    return F.when(F.size(union) < K, _similar(common, F.size(union), common)).otherwise(common > SHARED)


def _in_common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) with the number of shingles ``common`` to both and whether they are ``similar``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.size("_a").alias("n_a"), F.size("_b").alias("n_b"),
                                                                 F.size(F.array_intersect("_a", "_b")).alias("common"))
    return both.select("a", "b", "common", _similar(F.col("common"), F.col("n_a"), F.col("n_b")).alias("similar"))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) without those whose sketches are too different."""
    side = lambda name: sketches.select(F.col("id").alias(name), F.struct("sketch").alias(f"_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_estimate_allows("_a", "_b")).select("a", "b")


def link_similar(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that connect all similar documents: pairs ``a, b`` of ids.

    ``texts`` has ``id, text`` and ``sketches`` has ``id, n_shingles, sketch``; no two
    have the same set of shingles.  Not every similar pair is returned, but
    each is connected through those that are.
    """
    kept = sketches.select("id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = kept.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1")
    # Similar documents share more of their sketches than this.
    enough = F.floor(F.when(F.col("kept") < K, F.col("kept") * 0.4).otherwise(F.lit(SHARED)))
    # So they still meet if each leaves out that many of its values, the most common ones.
    of_one = Window.partitionBy("id")
    postings = kept.join(shared, "value").withColumn("common", F.count("*").over(of_one)) \
        .withColumn("place", F.row_number().over(of_one.orderBy("members", "value"))).filter(F.col("place") <= F.col("common") - enough)
    postings = materialise(postings.select("id", "value"), "postings")
    hopeful = materialise(postings.select("id").distinct(), "hopeful")
    with batch_rows(texts.sparkSession, BATCH):
        sets = materialise(texts.join(hopeful, "id").select("id", "text").mapInArrow(_full_sets, "id long, shingles array<long>"), "shingles")

    # How many of its shingles a document has to itself, and what sizes that leaves to similar ones.
    members = sets.select("id", F.explode("shingles").alias("shingle"))
    alone = members.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n")).filter("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    n, own = F.size("shingles"), F.coalesce("alone", F.lit(0))
    bounds = sets.join(alone, "id", "left").select("id", n.alias("n"), own.alias("alone"), F.ceil(n * LINKED[1] / LINKED[0]).alias("least"),
                                                   F.floor((n - own) * LINKED[0] / LINKED[1] - own).alias("most")).filter("least <= most")
    bounds = materialise(bounds, "bounds")
    # In its list, a document meets others with at least so many shingles of their own.  Pages that have no more than
    # a template in common leave here, before they are compared.
    listed = postings.join(bounds, "id")
    others = listed.groupBy("value").agg(F.min("alone").alias("others"), F.count("*").alias("members")).filter("members > 1").select("value", "others")
    lists = materialise(listed.join(others, "value").filter(LINKED[0] * (F.col("n") - F.col("alone")) >= LINKED[1] * (F.col("n") + F.col("others"))).drop("others"), "lists")

    # First everyone meets the hub of each of its lists.
    hubs = lists.groupBy("value").agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("own"), "id", "n", "least", "most")).alias("hub"), F.count("*").alias("size")) \
        .filter("size > 1").select("value", "hub")
    hubs = materialise(hubs, "hubs")
    fits = F.col("hub.n").between(F.col("least"), F.col("most")) & F.col("n").between(F.col("hub.least"), F.col("hub.most"))
    tried = lists.join(hubs, "value").filter(fits & (F.col("id") != F.col("hub.id"))).select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct()
    met = materialise(_in_common(tried, sets), "met-hubs")
    links = met.filter("similar").select("a", "b")
    family = materialise(connected(bounds, links), "families")

    # Then those outside the largest family of a list meet all others that may still matter.  What two members
    # share is either in the hub, or it is neither in the hub nor in one member alone.  That bounds their similarity.
    placed = lists.join(family, "id")
    sizes = placed.groupBy("value", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("value").agg(F.max(F.struct("members", "component")).alias("top"), F.count("*").alias("families")).filter("families > 1") \
        .join(hubs, "value").select("value", F.col("top.component").alias("top"), F.col("hub.id").alias("hub"))
    with_hub = F.coalesce("common", "n")
    elsewhere = F.when(F.col("id") == F.col("hub"), 0).otherwise(F.col("n") - F.col("alone") - F.coalesce("common", F.lit(0)))
    values = lists.groupBy("id").agg(F.collect_list("value").alias("values"))
    member = F.struct("id", "n", "values", (F.col("n") - F.col("alone")).alias("shared"), "component", with_hub.alias("with_hub"), elsewhere.alias("elsewhere"))
    open_lists = materialise(placed.join(largest, "value").join(met.select(F.col("a").alias("id"), F.col("b").alias("hub"), "common"), ["id", "hub"], "left")
                             .join(values, "id").select("value", "top", member.alias("x")), "open-lists")
    outside, inside = open_lists.filter("x.component != top").select("value", "x"), open_lists.select("value", "top", F.col("x").alias("y"))
    most = F.least(F.least("x.with_hub", "y.with_hub") + F.least("x.elsewhere", "y.elsewhere"), "x.shared", "y.shared")
    once = (F.col("y.component") == F.col("top")) | (F.col("x.id") < F.col("y.id"))
    # A pair with several values in common counts in the list of the smallest.
    first = F.array_min(F.array_intersect("x.values", "y.values")) == F.col("value")
    open_pairs = outside.join(inside, "value").filter((F.col("x.component") != F.col("y.component")) & once & _similar(most, F.col("x.n"), F.col("y.n")) & first) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    likely = materialise(_likely(open_pairs, sketches), "likely")
    return links.union(_in_common(likely, sets).filter("similar").select("a", "b"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` (``doc_id, text``) that are similar, directly or through others.

    Returns one row per input row: ``row, doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` of its group) and ``kept``, which is true for one row of
    each group.  Documents are similar if their five-word shingles have a
    Jaccard similarity of 0.75 or more.  Documents without words are alone.
    Repeated rows are in one group.  ``docs`` may bring its own unique ``row``
    number; further columns are ignored.
    """
    rows = docs.select(F.col("row") if "row" in docs.columns else F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    with batch_rows(docs.sparkSession, BATCH):
        sketched = materialise(rows.mapInArrow(_sketch, _SKETCHED), "sketches")
    # Rows with the same set of shingles are one document from here on, named by its first row.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    classes = materialise(sketched.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(first).select(
        "set_key", "n_shingles", F.col("first.row").alias("id"), F.col("first").alias("named")), "classes")
    sketches = materialise(sketched.join(classes.select("id"), F.col("row") == F.col("id")).select("id", "n_shingles", "sketch"), "class-sketches")
    links = link_similar(rows.withColumnRenamed("row", "id"), sketches)
    groups = connected(classes, links)
    named = groups.join(classes.select("id", "named"), "id")
    heads = named.groupBy("component").agg(F.min("named").alias("head"))
    found = materialise(groups.join(heads, "component").join(classes.select("id", "set_key", "n_shingles"), "id").select(
        F.col("set_key").alias("_key"), F.col("n_shingles").alias("_n"), "head"), "near-groups")
    return sketched.join(found, (F.col("set_key") == F.col("_key")) & (F.col("n_shingles") == F.col("_n")), "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; columns stay as they are."""
    numbered = materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents", "zstd")
    with temporary_tables(docs.sparkSession):
        groups = group_near_duplicates(numbered.select("row", "doc.doc_id", "doc.text"))
        dropped = materialise(groups.filter(~F.col("kept")).select("row"), "dropped", keep=True)
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def run_group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    groups = group_near_duplicates(load(spark, base_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
