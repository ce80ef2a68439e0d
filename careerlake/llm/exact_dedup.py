"""Exact de-duplication of documents by recipes of content-defined chunks.

A text is normalised by deleting white space and cut where its own bytes say
so, hence equal texts are cut alike.  Each chunk becomes a 64-bit identifier,
and a document becomes its *recipe*: the ordered list of identifiers.  An
identifier is trusted only after it is verified to stand for one content; if
two contents share it, a variant number tells them apart.  Documents are equal
when their recipes are.  Texts are read once and never leave their task: what
Spark shuffles are identifiers and digests, some 40 bytes for each 4 KB.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import materialise, temporary_tables
from careerlake.session import load

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Chunks are MEAN bytes on average and never longer than LONGEST.
MEAN, LONGEST = 4096, 65536

_CHUNKED = "row long, doc_id long, chars long, text_sha256 string, recipe array<long>, digests array<binary>"


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: after every eight bytes whose hash is divisible by MEAN."""
    ends = []
    if len(data) > 8:
        b = np.frombuffer(data, np.uint8).astype(np.uint32)
        four = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        mixed = four[:-4] * np.uint32(0x9E3779B1) ^ four[4:] * np.uint32(0x85EBCA77)
        mixed = (mixed ^ mixed >> 15) * np.uint32(0xC2B2AE3D)
        ends = (np.flatnonzero(mixed >> 20 == 0) + 8).tolist()
    out, last = [], 0
    for end in [*ends, len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            out.append(last)
        if end > last:
            out.append(last := end)
    return out


def _identifier(chunk: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(chunk), "big", signed=True)


def _recipes(batches: Iterator[pa.RecordBatch], identify: Callable[[bytes], int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shas, recipes, digests = [], [], []
        for text in batch.column("text"):
            data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, WHITE_SPACE)
            shas.append(hashlib.sha256(data).hexdigest())
            start, ids, sums = 0, [], []
            for end in cut_points(data):
                chunk = data[start:end]
                ids.append(identify(chunk))
                sums.append(hashlib.sha256(chunk).digest())
                start = end
            recipes.append(ids)
            digests.append(sums)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), batch.column("chars"), pa.array(shas, pa.string()),
             pa.array(recipes, pa.list_(pa.int64())), pa.array(digests, pa.list_(pa.binary()))],
            ["row", "doc_id", "chars", "text_sha256", "recipe", "digests"])


def document_recipes(docs: DataFrame, identify: Callable[[bytes], int] = _identifier) -> DataFrame:
    """The verified recipe of every row: ``row, doc_id, chars, text_sha256, recipe, variants``.

    ``variants`` is null unless a chunk shares its identifier with other content.
    """
    chunked = materialise(docs.select(
        F.col("row") if "row" in docs.columns else F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"), "text",
    ).mapInArrow(lambda batches: _recipes(batches, identify), _CHUNKED), "recipes")

    chunks = chunked.select("row", F.posexplode(F.arrays_zip("recipe", "digests")).alias("at", "chunk")) \
        .select("row", "at", F.col("chunk.recipe").alias("id"), F.col("chunk.digests").alias("digest"))
    contents = materialise(chunks.select("id", "digest").distinct(), "chunks")
    shared = contents.groupBy("id").count().filter("count > 1").select("id")
    variants = materialise(contents.join(shared, "id").select(
        "id", "digest", F.row_number().over(Window.partitionBy("id").orderBy("digest")).alias("variant")), "variants")
    clashes = chunks.join(variants, ["id", "digest"]).groupBy("row") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "variant"))).alias("variants"))
    return chunked.drop("digests").join(materialise(clashes, "clashes"), "row", "left")


def group_equal_texts(docs: DataFrame, identify: Callable[[bytes], int] = _identifier) -> DataFrame:
    """Group rows of ``docs`` (``doc_id, text``) whose texts are equal but for white space.

    Returns one row per input row: ``row, doc_id, keep_id, group_size, kept,
    text_sha256``.  Of each group the row with the most characters in its
    original text stays, then the one with the smallest ``doc_id``; of repeated
    rows one stays.  Null and white-space-only texts are equal to the empty
    text.  A null ``doc_id`` stays only where nothing else of equal length can.
    ``docs`` may bring its own unique ``row`` number; further columns are ignored.
    """
    recipes = document_recipes(docs, identify)
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = materialise(recipes.groupBy("recipe", "variants").agg(F.min(order).alias("stays"), F.count("*").alias("group_size"))
                         .filter("group_size > 1"), "equal-texts")
    found = groups.select(F.col("recipe").alias("_recipe"), F.col("variants").alias("_variants"), "stays", "group_size")
    return recipes.join(found, (F.col("recipe") == F.col("_recipe")) & F.col("variants").eqNullSafe(F.col("_variants")), "left").select(
        "row", "doc_id", F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``group_equal_texts`` doesn't keep; columns stay as they are."""
    numbered = materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents", "zstd")
    with temporary_tables(docs.sparkSession):
        groups = group_equal_texts(numbered.select("row", "doc.doc_id", "doc.text"))
        dropped = materialise(groups.filter(~F.col("kept")).select("row"), "dropped", keep=True)
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def run_group_equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return group_equal_texts(load(spark, base_dir, "documents").select("doc_id", "text")).drop("row")
