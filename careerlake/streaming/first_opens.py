"""Tell when a person first opens a résumé link of a job, once per job.

Spark keeps one small state per job, forever: its opens so far, the earliest of
them, and the times of the first and the last micro-batch that brought one.
Where these are the same, the job is new, and its row is the alert.  A batch that
runs again after a failure has the same time as before, so alerts neither get lost
nor come twice.  Each batch touches only the jobs that it brings opens for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clicks import _enriched
from . import sinks
from .clicks import VISIT_SCHEMA

OPENS_SCHEMA = "job_id string, first_opened_at timestamp, link_id string, opens long, is_first boolean"


def first_opens(visits: DataFrame, links: DataFrame) -> DataFrame:
    """Jobs with an open, as they change; ``is_first`` marks a job's alert.

    ``first_opened_at`` and ``link_id`` are those of the earliest open so far,
    even if it arrived late; ``opens`` counts repeated visits each time.
    """
    opens = _enriched(visits, links).filter("not is_likely_bot").withColumn("batch", F.current_timestamp())
    return opens.groupBy("job_id").agg(
        F.min(F.struct("clicked_at", "link_id")).alias("first"), F.count("*").alias("opens"),
        (F.min("batch") == F.max("batch")).alias("is_first")).select(
        "job_id", F.col("first.clicked_at").alias("first_opened_at"), F.col("first.link_id").alias("link_id"), "opens", "is_first")


def start(spark: SparkSession, source_dir: str, links: DataFrame, checkpoint: str, sink: str, files_per_batch: int = 1) -> StreamingQuery:
    """Follow the Parquet files of visits in ``source_dir`` until all that are there are read."""
    visits = spark.readStream.schema(VISIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return first_opens(visits, links).writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda rows, batch_id: sinks.write_batch(rows, sink, batch_id)).trigger(availableNow=True).start()


def alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts sent so far, one per job."""
    return sinks.read_batches(spark, sink, OPENS_SCHEMA).filter("is_first").drop("is_first")


def opened_jobs(spark: SparkSession, sink: str) -> DataFrame:
    """Each job's newest row."""
    newest = F.max_by(F.struct("first_opened_at", "link_id", "opens"), "batch_id")
    return sinks.read_batches(spark, sink, OPENS_SCHEMA).groupBy("job_id").agg(newest.alias("newest")).select("job_id", "newest.*")
