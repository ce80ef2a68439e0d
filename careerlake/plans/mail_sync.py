"""The mail sync: fetched mail to stored messages, stage commands and counters.

Headers are parsed and prefiltered first (cheap, columns only), messages
already stored are skipped with an anti-join before any body is decoded,
and only then do bodies go through the MIME walk.  Model verdicts stand
for the classifier's output; routing, the merge into stored messages and
the stage commands of new auto-links follow, with per-account counters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mail as M
from ..session import load

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def sync(mailbox: DataFrame, verdicts: DataFrame, jobs: DataFrame, stored: DataFrame | None = None,
         as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Run one sync; returns ``messages`` (merged store), ``commands``,
    ``bodies`` and ``counters``."""
    headers = M.ingest_mail_headers(mailbox, as_of)
    wanted = M.prefilter_mail(headers, as_of, limit=None).select("account_key", "message_id")
    mb = M.unique_messages(mailbox).join(wanted.withColumnRenamed("message_id", "id"), ["account_key", "id"],
                                         "left_semi")
    if stored is not None:
        known = stored.select("provider", "account_key", F.col("external_message_id").alias("id"))
        mb = mb.join(known, ["provider", "account_key", "id"], "left_anti")
    bodies = M.extract_mail_bodies(mb)
    batch = M.classified_batch(mb, verdicts, jobs, as_of)
    base = stored if stored is not None else batch.limit(0)
    merged = M.upsert_messages(base, batch)
    routed = merged.filter("auto_linked_now").select(
        F.col("external_message_id").alias("message_id"), "matched_job_id", "processing_status", "stage_target")
    commands = M.mail_to_stage_commands(routed, headers)
    discovered = mb.select("account_key", F.col("id").alias("message_id"))
    classified = batch.select("account_key", F.col("external_message_id").alias("message_id"),
                              "processing_status", "matched_job_id")
    c = discovered.join(classified, ["account_key", "message_id"], "left")
    counters = c.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("discovered"),
        F.count_if(F.col("processing_status").isNotNull()).alias("classified"),
        F.count_if(F.col("processing_status").isNotNull() & (F.col("processing_status") != "ignored"))
        .alias("relevant"),
        F.count_if(F.col("matched_job_id").isNotNull()).alias("matched"),
    ).withColumn("errored", F.col("discovered") - F.col("classified"))
    return {"messages": merged.drop("auto_linked_now"), "commands": commands, "bodies": bodies,
            "counters": counters}


def run_mail_sync(spark: SparkSession, base: str) -> DataFrame:
    out = sync(load(spark, base, "mailbox"), load(spark, base, "mail_verdicts"), load(spark, base, "jobs"))
    return out["counters"]
