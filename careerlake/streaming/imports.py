"""Continuous import of landed board payloads.

Each micro-batch is parsed with the board readers, de-duplicated within
extraction runs and imported against the stored jobs plus everything
imported by earlier batches.  Uniqueness never expires, so instead of
watermarked state the job keeps two small Parquet state tables written per
batch id -- the dedup keys seen and the URLs imported -- which makes a
replayed batch reproduce exactly what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intake as I
from . import sinks

PAYLOAD_SCHEMA = "seq long, source string, run_id string, search_term string, fetched_at timestamp, payload string"
KEY_SCHEMA = "run_id string, source string, _key string"
IMPORT_SCHEMA = ("job_url string, seq long, pos int, source string, title string, employer string, "
                 "status string, discovered_at timestamp")
COUNT_SCHEMA = "created long, skipped long"


def import_batch(batch: DataFrame, batch_id: int, jobs: DataFrame, state: str) -> None:
    """Import one micro-batch of payloads (idempotent per ``batch_id``)."""
    spark = batch.sparkSession
    keys_root, imported_root = os.path.join(state, "keys"), os.path.join(state, "imported")
    postings = I.all_board_postings(batch)
    key = F.when(F.col("source").isin(I.ID_KEYED_SOURCES), F.coalesce("source_job_id", "job_url")) \
        .otherwise(F.col("job_url"))
    postings = postings.withColumn("_key", key).persist()
    seen = sinks.read_batches(spark, keys_root, KEY_SCHEMA, before=batch_id).drop("batch_id")
    fresh = postings.join(seen, ["run_id", "source", "_key"], "left_anti")
    kept = I.union_sources(fresh.drop("_key"))
    sinks.write_batch(postings.select("run_id", "source", "_key").distinct(), keys_root, batch_id)
    earlier = sinks.read_batches(spark, imported_root, IMPORT_SCHEMA, before=batch_id).select("job_url")
    stored = jobs.select("job_url").unionByName(earlier)
    arrived = batch.select("seq", F.col("fetched_at").alias("discovered_at"))
    new = I.import_postings(kept, stored).drop("discovered_at").join(arrived, "seq")
    new = new.select(*[c.split()[0] for c in IMPORT_SCHEMA.split(", ")])
    sinks.write_batch(new, imported_root, batch_id)
    created = spark.read.parquet(os.path.join(imported_root, f"batch_id={batch_id}")).count()
    total = postings.count()
    postings.unpersist()
    sinks.write_batch(spark.createDataFrame([(created, total - created)], COUNT_SCHEMA),
                      os.path.join(state, "counts"), batch_id)


def start(spark: SparkSession, source_dir: str, jobs: DataFrame, checkpoint: str, state: str,
          files_per_batch: int = 1):
    """Start importing payload files landing in ``source_dir`` (runs until
    the files present are consumed)."""
    stream = spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(source_dir)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: import_batch(df, batch_id, jobs, state))
            .trigger(availableNow=True).start())


def imported(spark: SparkSession, state: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(state, "imported"), IMPORT_SCHEMA).drop("batch_id")


def batch_counts(spark: SparkSession, state: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(state, "counts"), COUNT_SCHEMA)


def stream_import(spark: SparkSession, source_dir: str, jobs: DataFrame, checkpoint: str, state: str) -> DataFrame:
    """Run to the end of the landed files; return every imported job."""
    start(spark, source_dir, jobs, checkpoint, state).awaitTermination()
    return imported(spark, state)
