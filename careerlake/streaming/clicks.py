"""Daily click measures maintained from the live redirect log.

The stream enriches each visit against the static link table and keeps one
small state per (day, fingerprint): its clicks and bot clicks.  Once the
watermark (event time minus ``lateness``) passes a day's end, all visitors of
that day leave the state in the same micro-batch, which counts them: this is
the day's row, with an exact distinct count.

Visits later than the bound are dropped by the watermark.  A day that lost some
has fewer clicks in its row than the log holds, so a batch repair recomputes
just these days and those still open when the stream stops.  The final table
equals the batch ``click_daily``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as C
from . import sinks

DAILY_SCHEMA = "day date, clicks long, unique_opens long, bot_clicks long, human_clicks long"
VISIT_SCHEMA = ("token string, clicked_at timestamp, received_at timestamp, request_id string, ip string, "
                "user_agent string, referrer string")


def closed_visitors(visits: DataFrame, links: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Clicks ``n`` and bot clicks ``b`` of each visitor ``fp`` on each day ``w``, from a stream of visits.

    In append mode, a day's visitors all come in the micro-batch that closes it.
    """
    clicks = C._enriched(visits, links).withWatermark("clicked_at", lateness)
    return clicks.groupBy(F.window("clicked_at", "1 day").alias("w"), F.unhex("unique_fingerprint_hash").alias("fp")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_likely_bot").alias("b"))


def day_rows(visitors: DataFrame) -> DataFrame:
    """Daily measures of the days whose ``closed_visitors`` a micro-batch brings."""
    per_day = visitors.groupBy("w").agg(F.sum("n").alias("clicks"), F.count("fp").alias("unique_opens"),
                                        F.sum("b").alias("bot_clicks"))
    return per_day.select(F.to_date(F.col("w.start")).alias("day"), "clicks", "unique_opens", "bot_clicks",
                          (F.col("clicks") - F.col("bot_clicks")).alias("human_clicks"))


def start(spark: SparkSession, source_dir: str, links: DataFrame, checkpoint: str, sink: str,
          lateness: str = "2 days", files_per_batch: int = 1):
    """Start the stream over Parquet files landing in ``source_dir``; runs
    until the files present are consumed (``availableNow``)."""
    visits = spark.readStream.schema(VISIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (closed_visitors(visits, links, lateness).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: sinks.write_batch(day_rows(df), sink, batch_id))
            .trigger(availableNow=True).start())


def repair_days(visits: DataFrame, links: DataFrame, emitted: DataFrame) -> DataFrame:
    """Days whose ``emitted`` row lacks visits of the log, or that have none yet.

    The stream counts each visit at most once, so a row with as many clicks as
    the log holds is complete, however late some of them came.
    """
    logged = visits.join(C.active_links(links), "token").groupBy(F.to_date("clicked_at").alias("day")).agg(F.count("*").alias("_logged"))
    return logged.join(emitted.select("day", "clicks"), "day", "left") \
        .filter(~F.col("clicks").eqNullSafe(F.col("_logged"))).select("day")


def final_daily(visits: DataFrame, links: DataFrame, emitted: DataFrame) -> DataFrame:
    """Stream output with repaired days recomputed in batch."""
    emitted = emitted.select(*[c.split()[0] for c in DAILY_SCHEMA.split(", ")])
    fix = F.broadcast(repair_days(visits, links, emitted))  # a row for each day at most
    again = visits.withColumn("day", F.to_date("clicked_at")).join(fix, "day", "left_semi")
    return emitted.join(fix, "day", "left_anti").unionByName(C.click_daily(C._enriched(again, links)))


def stream_click_daily(spark: SparkSession, source_dir: str, links: DataFrame, checkpoint: str, sink: str,
                       lateness_days: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Run the stream to the end of the landed files, then repair."""
    q = start(spark, source_dir, links, checkpoint, sink, f"{lateness_days} days", files_per_batch)
    q.awaitTermination()
    emitted = sinks.read_batches(spark, sink, DAILY_SCHEMA).drop("batch_id")
    visits = spark.read.schema(VISIT_SCHEMA).parquet(source_dir)
    return final_daily(visits, links, emitted)
