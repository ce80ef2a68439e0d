"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
batch with the same id.  Every sink here writes a batch into its own
``batch_id=<n>`` folder with overwrite, so a replay replaces exactly what
the first attempt wrote and readers never see a batch twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import list_names


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written so far (optionally only those before ``before``)."""
    if not has_batches(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    df = spark.read.schema(f"{schema}, batch_id long").parquet(root)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def has_batches(spark: SparkSession, root: str) -> bool:
    """Whether a batch was written; ``root`` may lie on any storage that Spark reaches."""
    return any(name.startswith("batch_id=") for name in list_names(spark, root))
