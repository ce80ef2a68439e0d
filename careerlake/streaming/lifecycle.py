"""Application state maintained from the stage-event stream.

The replay rules are order-insensitive once written as maxima over
``struct(seq, ...)`` (the last arrival wins by ``seq``, the latest stage by
``(occurred_at, seq)``), so the keyed state is Spark's own streaming
aggregation: checkpointed per application, never expired, no watermark --
late events are kept and still change status.  Each micro-batch emits the
updated applications (update mode) into an idempotent per-batch sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from . import sinks

STATE_SCHEMA = ("application_id string, status string, outcome string, closed_at timestamp, "
                "latest_stage string, events long")


def state_stream(events: DataFrame) -> DataFrame:
    closes = (F.col("to_stage") == "closed") | F.col("outcome").isNotNull()
    agg = events.groupBy("application_id").agg(
        F.max(F.struct("seq", "to_stage")).alias("_last"),
        F.max(F.when(F.col("outcome").isNotNull(), F.struct("seq", "outcome"))).alias("_outcome"),
        F.max(F.when(closes, F.struct("seq", "occurred_at"))).alias("_closed"),
        F.max(F.struct("occurred_at", "seq", "to_stage")).alias("_latest"),
        F.count(F.lit(1)).alias("events"))
    return agg.select(
        "application_id",
        F.when(F.col("_last.to_stage") == "applied", "applied").otherwise("in_progress").alias("status"),
        F.col("_outcome.outcome").alias("outcome"), F.col("_closed.occurred_at").alias("closed_at"),
        F.col("_latest.to_stage").alias("latest_stage"), F.col("events").cast("long"))


def start(spark: SparkSession, source_dir: str, schema, checkpoint: str, sink: str, files_per_batch: int = 1):
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (state_stream(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: sinks.write_batch(df, sink, batch_id))
            .trigger(availableNow=True).start())


def current_state(spark: SparkSession, sink: str) -> DataFrame:
    """Latest emitted state per application."""
    rows = sinks.read_batches(spark, sink, STATE_SCHEMA)
    latest = rows.groupBy("application_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["application_id", "batch_id"]).drop("batch_id")


def stream_application_state(spark: SparkSession, source_dir: str, schema, checkpoint: str,
                             sink: str) -> DataFrame:
    start(spark, source_dir, schema, checkpoint, sink).awaitTermination()
    return current_state(spark, sink)


