"""Mail sync over overlapping polls.

Each micro-batch of fetched mail runs the batch sync against the messages
stored by earlier batches, so a message fetched again is skipped before its
body is decoded and a stage command is emitted only on a message's first
move into ``auto_linked``.  Batch outputs (changed messages, commands,
counters) go to per-batch folders, so a replayed batch rewrites exactly its
own output; the current store is the newest row per message key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import mail_sync as MS
from . import sinks

KEY = ["provider", "account_key", "external_message_id"]


def current_messages(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    root = os.path.join(state, "messages")
    if not sinks.has_batches(spark, root):
        return None
    rows = spark.read.parquet(root)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    latest = rows.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*KEY, "batch_id"]).drop("batch_id")


def sync_batch(batch: DataFrame, batch_id: int, verdicts: DataFrame, jobs: DataFrame, state: str) -> None:
    spark = batch.sparkSession
    stored = current_messages(spark, state, before=batch_id)
    if stored is not None and stored.limit(1).count() == 0:
        stored = None
    out = MS.sync(batch, verdicts, jobs, stored)
    keys = batch.select("provider", "account_key", F.col("id").alias("external_message_id")).distinct()
    changed = out["messages"].join(keys, KEY, "left_semi")
    sinks.write_batch(changed, os.path.join(state, "messages"), batch_id)
    sinks.write_batch(out["commands"], os.path.join(state, "commands"), batch_id)
    sinks.write_batch(out["counters"], os.path.join(state, "counters"), batch_id)


def start(spark: SparkSession, source_dir: str, schema, verdicts: DataFrame, jobs: DataFrame, checkpoint: str,
          state: str, files_per_batch: int = 1):
    mail = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (mail.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: sync_batch(df, batch_id, verdicts, jobs, state))
            .trigger(availableNow=True).start())


def stream_mail_sync(spark: SparkSession, source_dir: str, schema, verdicts: DataFrame, jobs: DataFrame,
                     checkpoint: str, state: str) -> DataFrame:
    """Run to the end of the landed polls; return the stored messages."""
    start(spark, source_dir, schema, verdicts, jobs, checkpoint, state).awaitTermination()
    return current_messages(spark, state)


def emitted_commands(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state, "commands")).drop("batch_id")
