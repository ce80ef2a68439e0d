"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerlake.llm import curriculum, exact_dedup, near_dedup, packing, toxicity
from careerlake.llm.tables import in_stored_order, materialise
from careerlake.session import load


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, load(spark, base_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with the same text one stays."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of similar documents one stays."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for, in training order."""
    return curriculum.in_training_order(curriculum.mix_sources(docs, whole=True))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of fixed length, numbered in training order."""
    return packing.pack_documents(in_stored_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
