"""Skew-safe row numbering.

``row_number()`` over a window with no partition (or a partition holding a
hot key) runs in one task.  These helpers number rows with a range-partitioned
sort instead: every partition is numbered locally and shifted by the row
counts of the partitions before it, so the work spreads over the cluster even
when one group holds a large share of the rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Append a 1-based dense position in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic and survives task retries.

    The range-partitioned, locally numbered rows are checkpointed into the
    session's checkpoint folder: the partition counts and the numbering must
    come from the same partitioning, and range bounds are sampled afresh
    whenever a plan recomputes them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a separate pass; keep the
    # input cached until the numbered rows are checkpointed so upstream work
    # is not done twice.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id packs the partition id in the upper bits.
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    df.unpersist()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, broadcast-safe table.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    out = out.withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_pid", "_mid", "_local", "_offset")


def group_row_number(df: DataFrame, by: list[str], order: list[Column],
                     name: str = "position") -> DataFrame:
    """1-based position inside each ``by`` group, ordered by ``order``.

    Equivalent to ``row_number().over(partitionBy(by).orderBy(order))`` but a
    hot group is split across range partitions instead of one task.
    """
    full = [F.col(b).asc_nulls_first() for b in by] + list(order)
    ranked = global_row_number(df, full, name="_g")
    starts = ranked.groupBy(*by).agg(F.min("_g").alias("_start"))
    out = ranked.join(starts, [ranked[b].eqNullSafe(starts[b]) for b in by])
    out = out.select(ranked["*"], starts["_start"])
    return out.withColumn(name, F.col("_g") - F.col("_start") + 1).drop("_g", "_start")


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group.

    The window-plus-filter shape lets Spark insert a partial group limit
    before the shuffle, so no more than ``k`` rows per group and map task
    travel, however large a group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def running_max_before(df: DataFrame, by: list[str], order_col: str, value: Column, name: str,
                       chunk_width: int, strict_range: bool = False) -> DataFrame:
    """For every row, the maximum of ``value`` over the earlier rows of its
    ``by`` group (ordered by the numeric ``order_col``); null when none.

    ``strict_range`` excludes rows with an equal ``order_col`` (a range
    frame); otherwise earlier means an earlier row in a unique order.

    A plain window would run a hot group in one task.  Here the order axis is
    cut into chunks of ``chunk_width``: each chunk's maximum is an ordinary
    (partially aggregated) group-by, a short window over chunk maxima gives
    every chunk the maximum of all earlier chunks, and the running maximum
    inside a chunk is a window partitioned by (group, chunk).
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_width)))
    keys = list(by) + ["_chunk"]
    per_chunk = chunked.groupBy(*keys).agg(F.max(value).alias("_cmax"))
    prefix = per_chunk.withColumn("_pmax", F.max("_cmax").over(
        Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    inner = Window.partitionBy(*keys).orderBy(F.col(order_col))
    inner = inner.rangeBetween(Window.unboundedPreceding, -1) if strict_range else \
        inner.rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_wmax", F.max(value).over(inner))
    joined = within.join(prefix.select(*keys, "_pmax"),
                         [within[k].eqNullSafe(prefix[k]) for k in keys]).select(within["*"], prefix["_pmax"])
    best = F.when(F.col("_pmax").isNull(), F.col("_wmax")) \
        .when(F.col("_wmax").isNull(), F.col("_pmax")) \
        .otherwise(F.greatest(F.col("_pmax"), F.col("_wmax")))
    return joined.withColumn(name, best).drop("_chunk", "_wmax", "_pmax")
