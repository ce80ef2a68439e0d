"""Intermediate tables and small column helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlake.session import checkpoint_dir

#: Words are runs of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


#: Folders of the tables stored in the innermost ``temporary_tables`` block, if there is one.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def materialise(df: DataFrame, label: str, compression: str = "snappy", keep: bool = False) -> DataFrame:
    """Write ``df`` to a folder of its own in the shared checkpoint folder and read it back.

    This ends the lineage: later jobs, and tasks that run again after an
    executor is lost, read the stored rows instead of repeating the work.  Within
    ``temporary_tables``, only tables to ``keep`` outlast the block.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    if _temporary.get() is not None and not keep:
        _temporary.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialise`` stores meanwhile, and no others, once the block is done with them."""
    before = _temporary.set([])
    try:
        yield
    finally:
        made = _temporary.get()
        _temporary.reset(before)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_stored_order(stored: DataFrame) -> DataFrame:
    """Rows of a Parquet table in the order in which Spark wrote them.

    A plain scan deals files out by size.  Their names hold the number of the
    partition that each came from, which has more than five digits in large tables.
    """
    name = F.col("_metadata.file_name")
    return stored.orderBy(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index"))


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python in the jobs that run meanwhile; long texts take less memory then."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Give memory of finished batches back to the system, which Arrow would keep as long as the worker process runs."""
    pa.default_memory_pool().release_unused()


def text_slices(batch: pa.RecordBatch, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``text`` has at most ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end
    release_memory()


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
