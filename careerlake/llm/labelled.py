"""Labelled documents for fitting classifiers, and texts as arrays of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careerlake.llm.tables import release_memory

#: Bytes of the letters A-Z in lower case, all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third, drawn by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_documents: int) -> DataFrame:
    """``text, label`` of about ``most_documents`` labelled documents that aren't held out.

    Which documents are drawn depends on their ids alone.  Null labels are left
    out, and of repeated labels the larger one counts.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most_documents / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit(texts, labels)`` on the executors over the bounded sample, in order of ids, and fetch the model.  Without rows it is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        model = fit(pa.concat_arrays([b.column("text") for b in rows]).fill_null(""),
                    np.concatenate([b.column("label").to_numpy() for b in rows]).astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(list(model)), pa.array([str(v.dtype) for v in model.values()]),
                                          pa.array([list(v.shape) for v in model.values()], pa.list_(pa.int64())),
                                          pa.array([v.tobytes() for v in model.values()], pa.binary())], ["name", "kind", "shape", "data"])

    parts = sample.repartition(1).sortWithinPartitions("doc_id", "text", "label").select("text", "label") \
        .mapInArrow(run, "name string, kind string, shape array<long>, data binary").collect()
    return {p.name: np.frombuffer(p.data, p.kind).reshape(p.shape) for p in parts}


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, each followed by a line feed, and where each text ends."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets[1:] - offsets[0]
    return np.insert(data, ends, 10), ends + np.arange(1, len(ends) + 1)


def score_texts(docs: DataFrame, score: Callable[[pa.Array], list[pa.Array]], types: str, key: str = "doc_id", rows: int = 500) -> DataFrame:
    """Column ``key`` of ``docs`` with the columns of ``types`` that ``score`` computes from ``text``, ``rows`` documents at a time."""
    schema = StructType([docs.schema[key], *StructType.fromDDL(types)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *score(part.column(1))], names)
            release_memory()

    return docs.select(key, "text").mapInArrow(run, schema)
