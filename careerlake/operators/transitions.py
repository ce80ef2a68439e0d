"""Stage commands: append them to the application history and update the jobs.

A command moves an application to a stage, or notes something without a move
(``no_change``).  Commands take effect in the order in which they arrive, though
what they report may have happened in another order.  Where an application
stands is told by its event with the latest time; a command without a move
repeats that stage.

Read one by one, each command would need the outcome of the one before.  It
doesn't: only events that are the latest at their arrival ever tell the stage,
and those without a move hand on the last real one.  So two running maxima give
every command's starting point, one of event times and one of the last real
stage, and a very long history spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_row_number, running_max_before
from ..session import checkpoint_dir
from ..sources.snapshots import Snapshots

NO_CHANGE = "no_change"
#: Commands of one application that one task looks through.
CHUNK = 1 << 16


class Appended(NamedTuple):
    """``events``: new rows for the history; ``applications``: what changed, one row per application with a command."""

    events: DataFrame
    applications: DataFrame


def append_stages(jobs: DataFrame, events: DataFrame, commands: DataFrame, as_of: dt.datetime, chunk: int = CHUNK) -> Appended:
    """Append ``commands`` to the history.

    ``commands`` has ``command_id`` (unique), ``application_id``, ``to_stage``,
    ``occurred_at`` (null: ``as_of``), ``outcome``, ``event_label``,
    ``reason_code``, ``note`` (boolean: leaves the job's status alone) and
    ``arrival``, a number from 1 on that gives their order.  Commands for unknown
    jobs are left out.  New events get ``command_id`` as their ``id`` and follow
    the stored ones in ``seq``.
    """
    known = commands.join(jobs.select(F.col("id").alias("application_id")), "application_id", "left_semi") \
        .withColumn("occurred_at", F.coalesce("occurred_at", F.lit(as_of).cast("timestamp"))) \
        .withColumn("real", F.col("to_stage") != NO_CHANGE)
    latest = events.join(known.select("application_id").distinct(), "application_id", "left_semi").groupBy("application_id") \
        .agg(F.max(F.struct("occurred_at", "seq", "to_stage")).alias("top"))
    stored = latest.select("application_id", F.lit(0).cast("long").alias("arrival"), F.col("top.occurred_at").alias("occurred_at"),
                           F.col("top.to_stage").alias("to_stage"), F.lit(True).alias("real"))
    steps = stored.unionByName(known.select(*stored.columns, "command_id", "outcome", "event_label", "reason_code", "note"), allowMissingColumns=True)
    steps = running_max_before(steps, ["application_id"], "arrival", F.col("occurred_at"), "latest_before", chunk)
    is_latest = F.col("latest_before").isNull() | (F.col("occurred_at") >= F.col("latest_before"))
    steps = running_max_before(steps, ["application_id"], "arrival", F.when(is_latest & F.col("real"), F.struct("arrival", "to_stage")), "last", chunk)
    without_move = F.when(F.col("latest_before").isNotNull(), "applied")  # a history that begins without a move begins with "applied"
    applied = steps.filter("arrival > 0").withColumn("from_stage", F.coalesce("last.to_stage", without_move)) \
        .withColumn("to_stage", F.when(F.col("real"), F.col("to_stage")).otherwise(F.coalesce("from_stage", F.lit("applied"))))
    checkpoint_dir(jobs.sparkSession)
    applied = applied.checkpoint()  # both results read it

    moves = F.col("real") & ~F.coalesce("note", F.lit(False))
    closes = moves & (F.col("to_stage") == "closed") | F.col("outcome").isNotNull()
    changes = applied.groupBy("application_id").agg(
        F.count("*").alias("commands"),
        F.max(F.when(moves, F.struct("arrival", "to_stage"))).alias("moved"),
        F.max(F.when(F.col("outcome").isNotNull(), F.struct("arrival", "outcome"))).alias("ended"),
        F.max(F.when(closes, F.struct("arrival", "occurred_at"))).alias("closed"),
        F.max(F.struct("occurred_at", "arrival", "to_stage")).alias("newest"),
        F.max(moves & (F.col("to_stage") == "applied")).alias("applies"))
    old = jobs.select(F.col("id").alias("application_id"), F.col("status").alias("old_status"), F.col("outcome").alias("old_outcome"),
                      F.col("closed_at").alias("old_closed_at"), "applied_at")
    stands = F.when(F.col("top").isNull() | (F.col("newest.occurred_at") >= F.col("top.occurred_at")), F.col("newest.to_stage")).otherwise(F.col("top.to_stage"))
    applications = changes.join(old, "application_id").join(latest, "application_id", "left").select(
        "application_id", "commands",
        F.when(F.col("moved").isNull(), F.col("old_status")).when(F.col("moved.to_stage") == "applied", "applied").otherwise("in_progress").alias("status"),
        F.coalesce("ended.outcome", "old_outcome").alias("outcome"), F.coalesce("closed.occurred_at", "old_closed_at").alias("closed_at"),
        stands.alias("latest_stage"), F.coalesce("applied_at", F.when(F.col("applies"), F.lit(as_of).cast("timestamp"))).alias("applied_at"))

    last_seq = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last_seq"))  # one row
    detail = {"reason_code": F.col("reason_code"), "event_label": F.col("event_label"), "event_type": F.when(F.col("note"), "note").otherwise("status_update")}
    fields = events.schema["metadata"].dataType.names if "metadata" in events.columns else []
    values = {
        "id": F.col("command_id"), "title": F.coalesce("event_label", "to_stage"), "seq": F.col("last_seq") + F.col("arrival"),
        "metadata": F.struct(*(detail.get(f, F.lit(None)).cast(events.schema["metadata"].dataType[f].dataType).alias(f) for f in fields)) if fields else F.lit(None),
    } | {c: F.col(c) for c in ("application_id", "from_stage", "to_stage", "occurred_at", "outcome")}
    new = applied.join(F.broadcast(last_seq)).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in events.schema))
    return Appended(new, applications)


def updated_jobs(jobs: DataFrame, applications: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``jobs`` with the changed ``applications`` put in; ``updated_at`` is ``as_of`` for those."""
    fields = ["status", "outcome", "closed_at", "applied_at"]
    changed = applications.select(F.col("application_id").alias("id"), F.struct(*fields, F.lit(as_of).cast("timestamp").alias("updated_at")).alias("_new"))
    joined = jobs.join(changed, "id", "left")
    return joined.select(*(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in (*fields, "updated_at") else c
                           for c in jobs.columns))


def apply_commands(store: Snapshots, commands: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply those of ``commands`` that ``store`` has not seen, and publish history, jobs and the list of applied commands as one version.

    ``commands`` is as in ``append_stages``, but ordered by its column ``order``
    (any sortable type).  As the list of applied commands appears together with
    their effects, each takes effect once, however often it is given and wherever
    a run breaks off.  Returns the changed applications; none if all were known.
    """
    version = store.version()
    done = store.read("applied_commands", version)
    fresh = commands.dropDuplicates(["command_id"])
    fresh = fresh if done is None else fresh.join(done, "command_id", "left_anti")
    numbered = global_row_number(fresh, [F.col("order"), F.col("command_id")], "arrival").drop("order")
    jobs, events = store.read("jobs", version), store.read("stage_events", version)
    appended = append_stages(jobs, events, numbered, as_of)
    applications = appended.applications.checkpoint()
    if not numbered.isEmpty():
        store.publish(version, replace={"jobs": updated_jobs(jobs, applications, as_of)},
                      append={"stage_events": appended.events, "applied_commands": numbered.select("command_id")})
    return applications
