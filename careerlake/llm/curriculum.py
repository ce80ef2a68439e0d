"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule: straight lines between (time, weight)
points, with time running from 0 to 1.  The area under a schedule is the
source's overall weight.  From it follow

1. the source's *target*, its share of all words; no source is repeated more
   than ``max_repeats`` times, and what that leaves over goes to the others by
   weight;
2. its *cumulative demand*: the words it must have delivered by each time.

A source's documents form a stream in pseudo-random, repeatable order that
starts over when it is used up.  The word offset of each document in this
stream, put through the inverse of the cumulative demand, is the time at which
training needs it.  Sorting by that time gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import materialise, word_count
from careerlake.session import load

#: Documents of one source whose running total is formed in one task.
DOCS_PER_SLICE = 20_000
#: Rows with the same id and text that stay together in a source's order.
ALIKE = 1_000


def rotating_schedules(sources: DataFrame) -> DataFrame:
    """Schedules for sources in code-point order (null last) with overall weights 1, 2, 3, 1, 2, 3 ...

    Of each three sources one fades out, one fades in and one stays level, so
    the blend shifts during training while the overall weights hold.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = (place % 3 + 1).cast("double")
    tilt = F.element_at(F.array(F.lit(0.5), F.lit(0.0), F.lit(-0.5)), (F.floor(place / 3) % 3 + 1).cast("int"))
    return sources.select("source", F.array(
        F.struct(F.lit(0.0).alias("t"), (weight * (1 + tilt)).alias("w")),
        F.struct(F.lit(1.0).alias("t"), (weight * (1 - tilt)).alias("w"))).alias("schedule"))


def _with_demand(sources: DataFrame) -> DataFrame:
    """Add ``area`` and ``parts``: the straight pieces of the schedule with the area before each."""
    pieces = """transform(sequence(1, size(schedule) - 1), i -> named_struct(
        't', schedule[i - 1].t, 'dt', schedule[i].t - schedule[i - 1].t,
        'w', schedule[i - 1].w, 'dw', schedule[i].w - schedule[i - 1].w,
        'area', (schedule[i].t - schedule[i - 1].t) * (schedule[i].w + schedule[i - 1].w) / 2))"""
    summed = """transform(parts, (p, i) -> named_struct('t', p.t, 'dt', p.dt, 'w', p.w, 'dw', p.dw,
        'before', aggregate(slice(parts, 1, i), 0D, (a, q) -> a + q.area)))"""
    return (sources.withColumn("parts", F.expr(pieces))
            .withColumn("area", F.expr("aggregate(parts, 0D, (a, p) -> a + p.area)"))
            .withColumn("parts", F.expr(summed)))


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Words each source contributes: one row per source with ``target``.

    ``sizes`` has ``source, source_size``; ``schedules`` has ``source,
    schedule``.  Targets add up to the words of all sources together and are
    in proportion to the schedules' areas, except that none exceeds
    ``max_repeats`` times its source.  Sources are taken in the order in which
    they hit that ceiling as the common rate rises; the first rate that its own
    source can bear is the right one for all the rest.
    """
    known = _with_demand(schedules).withColumnRenamed("source", "_of")
    out = sizes.join(known, sizes.source.eqNullSafe(known["_of"])).drop("_of") \
        .withColumn("ceiling", max_repeats * F.col("source_size")) \
        .withColumn("bears", F.when(F.col("area") > 0, F.col("ceiling") / F.col("area")))
    rising = Window.orderBy(F.col("bears").asc_nulls_last(), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(
        F.sum("ceiling").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("area").over(rising.rowsBetween(0, Window.unboundedFollowing))
    out = out.withColumn("rate", F.when(F.col("area") > 0, rate))
    common = F.min(F.when(F.col("rate") <= F.col("bears"), F.struct("bears", "rate"))).over(everything)["rate"]
    return out.withColumn("target", F.least("ceiling", F.coalesce(common * F.col("area"), F.col("ceiling")))) \
        .select("source", "source_size", "target", "area", "parts")


def _time_of(offset: Column) -> Column:
    """The time at which a source has delivered ``offset`` words: inverse of its cumulative demand."""
    return F.when(F.col("take") > 0, F.element_at(F.transform(
        F.filter("parts", lambda p: p.before <= offset / F.col("take") * F.col("area")),
        lambda p: _within(p, offset / F.col("take") * F.col("area") - p.before)), -1))


def _within(part: Column, area: Column) -> Column:
    """Time in a straight piece once ``area`` lies behind it."""
    root = F.sqrt(F.greatest(part.w * part.w + 2 * part.dw / part.dt * area, F.lit(0.0)))
    return part.t + F.when(part.w + root > 0, F.least(2 * area / (part.w + root), part.dt)).otherwise(0.0)


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """Store ``docs`` as ``doc`` with their words and a random ``draw``, which many rows with the same id and text don't share."""
    rows = materialise(docs.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw")), "mix-documents", "zstd")
    alike = materialise(rows.groupBy("draw").count().filter(F.col("count") > ALIKE).select(F.col("draw").alias("_alike")), "mix-alike")
    return rows.join(alike, F.col("draw") == F.col("_alike"), "left").withColumn(
        "draw", F.when(F.col("_alike").isNull(), F.col("draw")).otherwise(F.xxhash64("draw", "row"))).drop("_alike")


def mix_sources(docs: DataFrame, schedules=rotating_schedules, max_repeats: float = 3.0, seed: int = 7, whole: bool = False) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id, text, source``) what the mix takes of it and when.

    Returns ``doc`` (the row as it came, so extra columns of any name are
    safe), ``size`` (its words), ``source_size``, ``target``, ``taken`` (words
    the mix takes, repeats counted), ``positions`` (training time of each
    repeat, 0 to 1) and ``last_words`` (words of the last repeat).  ``schedules``
    maps a frame of distinct sources to their schedules.

    Null and empty texts have size 0 and are never taken.  A null source is a
    source like any other.  Repeated rows are separate documents.  At most one
    document per source is taken in part, so each source meets its target to
    the word.  With ``whole``, that document is taken whole or not at all,
    whichever comes nearer to the target.  The order depends on ``doc_id``, ``text`` and ``seed`` only; rows that
    share both are told apart by their place in the table.
    """
    drawn = _drawn(docs, seed)
    slices = max(1, math.ceil(drawn.count() / DOCS_PER_SLICE))
    rows = drawn.select("doc", F.col("doc.source").alias("_source"), "row", "draw", F.pmod("draw", F.lit(slices)).alias("slice"), "size")

    # One row per source and slice: all that the targets and the slices' offsets need.
    totals = materialise(rows.groupBy(F.col("_source").alias("source"), "slice").agg(F.sum("size").alias("words")), "mix-totals")
    sizes = totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, schedules(sizes.select("source")), max_repeats)
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    slices_at = totals.select(F.col("source").alias("_of"), F.col("slice").alias("_slice"), before.alias("before"))
    plan = materialise(slices_at.join(targets, F.col("_of").eqNullSafe(F.col("source"))).select(
        "_of", "_slice", "before", "source_size", "target", "area", "parts",
        F.round("target").cast("long").alias("take")), "mix-plan")

    within = Window.partitionBy("_source", "slice").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum("size").over(within) - F.col("size") + F.col("before")
    out = rows.join(plan, rows["_source"].eqNullSafe(plan["_of"]) & (rows["slice"] == plan["_slice"])) \
        .withColumn("start", start)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("take") / F.col("source_size"))).otherwise(0)
    rest = F.col("take") - passes * F.col("source_size")
    partly = F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    if whole:
        partly = F.when(2 * partly >= F.col("size"), F.col("size")).otherwise(0)
    out = out.withColumn("passes", F.when(F.col("size") > 0, passes).otherwise(0)).withColumn("partly", partly)
    repeats = F.col("passes") + (F.col("partly") > 0).cast("long")
    times = F.when(repeats > 0, F.transform(
        F.sequence(F.lit(0), (repeats - 1).cast("int")),
        lambda k: _time_of(F.col("start") + k * F.col("source_size")))).otherwise(F.array().cast("array<double>"))
    return out.select("doc", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("partly")).alias("taken"),
                      times.alias("positions"), F.when(F.col("partly") > 0, F.col("partly")).otherwise(F.col("size")).alias("last_words"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of the mix, one row per repeat, sorted by training time.

    Rows have the columns of the documents that went into ``mix_sources``.  A
    repeat that the target cuts short keeps its first words, with the white space
    between them.
    """
    rows = mixed.select("doc", "last_words", F.size("positions").alias("repeats"), "size",
                        F.posexplode("positions").alias("nth", "position"))
    cut = (F.col("nth") == F.col("repeats") - 1) & (F.col("last_words") < F.col("size"))
    words = F.split("doc.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # each with the white space after it
    indent = F.col("doc.text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    text = F.when(cut, F.array_join(F.slice(words, 1, indent + F.greatest(F.col("last_words"), F.lit(1)).cast("int")), "")).otherwise(F.col("doc.text"))
    return rows.withColumn("doc", F.col("doc").withField("text", text)) \
        .orderBy("position", "doc.doc_id", "nth").select("doc.*")


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents with weights 1, 2, 3 repeating, in order of first use."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position")) \
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
