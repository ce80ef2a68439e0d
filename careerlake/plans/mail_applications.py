"""From recruiting mail to the applications that it is about.

Messages that were linked to a job, by the router or by a person's approval,
become stage commands.  These extend the application history and update the jobs,
each once, however often the same mail is fetched, routed and approved again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import mail
from ..operators.transitions import apply_commands
from ..sources.snapshots import Snapshots


def linked_mail_commands(routed: DataFrame, decided: DataFrame, headers: DataFrame) -> DataFrame:
    """Stage commands of linked messages: automatic links first, then approvals, each in order of receipt."""
    approved = decided.filter((F.col("decision") == "approve") & (F.col("result") == "succeeded"))
    found = [mail.mail_to_stage_commands(routed, headers).withColumn("turn", F.lit(0)),
             mail.mail_to_stage_commands(approved, headers, "post_application_manual_linked", "manual_linked").withColumn("turn", F.lit(1))]
    return found[0].unionByName(found[1]).select(
        F.concat(F.lit("mail-"), "message_id").alias("command_id"), "application_id", "to_stage", "occurred_at", "outcome", "event_label", "reason_code",
        F.lit(False).alias("note"), F.struct("turn", "occurred_at", "message_id").alias("order"))


def apply_mail(store: Snapshots, mailbox: DataFrame, verdicts: DataFrame, decisions: DataFrame, as_of: dt.datetime = mail.DEFAULT_AS_OF) -> DataFrame:
    """Route ``mailbox`` by its ``verdicts``, take in ``decisions`` on what was left to a person, and carry both through to the jobs in ``store``.

    Returns one row per application that changed.
    """
    jobs = store.read("jobs")
    routed = mail.route_mail(verdicts, mailbox, jobs)
    decided = mail.review_decisions(routed, decisions, jobs)
    return apply_commands(store, linked_mail_commands(routed, decided, mail.ingest_mail_headers(mailbox, as_of)), as_of)
