"""Upkeep of the stored tables: each job's result becomes the next version.

The jobs in ``operators`` tell what should change.  These functions put it into
the tables of a ``Snapshots`` store, and publish nothing where nothing changes,
so that each can run again at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import chat, lifecycle, sponsors, triage
from ..operators.transitions import apply_commands
from ..sources.snapshots import Snapshots


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with the columns of ``changes`` put in where ``id`` agrees; nulls count as values."""
    fields = [c for c in changes.columns if c != "id"]
    new = changes.select("id", F.struct(*fields).alias("_new"))
    return table.join(new, "id", "left").select(
        *(F.when(F.col("_new").isNotNull(), F.col(f"_new.{f.name}").cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name in fields else f.name
          for f in table.schema))


def _differing(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Those of ``changes`` that aren't in ``table`` yet."""
    fields = [c for c in changes.columns if c != "id"]
    old = table.select("id", F.struct(*(F.col(f).cast(changes.schema[f].dataType).alias(f) for f in fields)).alias("_old"))
    return changes.join(old, "id").filter(~F.col("_old").eqNullSafe(F.struct(*fields))).drop("_old")


def _update(store: Snapshots, version: int, name: str, changes: DataFrame) -> int:
    table = store.read(name, version)
    changes = _differing(table, changes).checkpoint()
    return version if changes.isEmpty() else store.publish(version, replace={name: with_changes(table, changes)})


def reconcile_jobs(store: Snapshots) -> int:
    """Bring the jobs' status, outcome and closing time in line with their history.  Returns the newest version, as all functions here."""
    version = store.version()
    return _update(store, version, "jobs", lifecycle.reconcile_job_status(store.read("jobs", version), store.read("stage_events", version)))


def replay_history(store: Snapshots) -> int:
    """Derive the jobs' status, outcome and closing time, and every event's earlier stage, anew from the history."""
    version = store.version()
    events = store.read("stage_events", version)
    stages = lifecycle.stage_event_from_stages(events).select("id", F.col("derived_from_stage").alias("from_stage"))
    version = _update(store, version, "stage_events", stages)
    jobs = store.read("jobs", version)
    replayed = lifecycle.replay_stage_log(events).select(F.col("application_id").alias("id"), "status", "outcome", "closed_at")
    stored = jobs.select("id", F.col("outcome").alias("_outcome"), F.col("closed_at").alias("_closed_at"))
    kept = replayed.join(stored, "id").select("id", "status", F.coalesce("outcome", "_outcome").alias("outcome"), F.coalesce("closed_at", "_closed_at").alias("closed_at"))
    return _update(store, version, "jobs", kept)


def complete_history(store: Snapshots, as_of: dt.datetime) -> int:
    """Add the events that the jobs table implies and the history lacks."""
    version = store.version()
    events = store.read("stage_events", version)
    added = lifecycle.backfill_stage_events(store.read("jobs", version), events, as_of).checkpoint()
    if added.isEmpty():
        return version
    last = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last"))  # one row
    numbered = added.join(F.broadcast(last)).withColumn("seq", F.col("last") + F.monotonically_increasing_id() + 1)
    return store.publish(version, append={"stage_events": numbered.select(
        *((F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in events.schema))})


def patch_jobs(store: Snapshots, patches: DataFrame, as_of: dt.datetime) -> int:
    """Apply partial updates; jobs that are marked applied also get that stage in their history, once."""
    version = store.version()
    patched = lifecycle.patch_jobs(store.read("jobs", version), patches, as_of).checkpoint()
    _update(store, version, "jobs", patched)
    marked = patches.filter("p_status = 'applied'").select("id").join(patched, "id").select(
        F.concat(F.lit("marked-"), "id", F.lit("-"), F.unix_micros("updated_at").cast("string")).alias("command_id"), F.col("id").alias("application_id"),
        F.lit("applied").alias("to_stage"), F.col("applied_at").alias("occurred_at"), F.lit(None).cast("string").alias("outcome"),
        F.lit("Applied").alias("event_label"), F.lit("marked_applied").alias("reason_code"), F.lit(False).alias("note"), F.col("id").alias("order"))
    apply_commands(store, marked, as_of)
    return store.version()


def score_jobs(store: Snapshots, register: DataFrame) -> int:
    """Score discovered jobs, skip poor ones, and match their employers with the sponsor register."""
    version = store.version()
    jobs = store.read("jobs", version)
    scores = triage.finalize_scores(jobs)
    matches = sponsors.sponsor_enrich(jobs.join(scores, "id", "left_semi"), sponsors.sponsor_snapshot(register))
    return _update(store, version, "jobs", scores.join(matches, "id"))


def match_sponsors(store: Snapshots, register: DataFrame) -> int:
    """Match all jobs' employers with the newest sponsor register."""
    version = store.version()
    return _update(store, version, "jobs", sponsors.sponsor_enrich(store.read("jobs", version), sponsors.sponsor_snapshot(register)))


def link_chats(store: Snapshots) -> int:
    """Repair the pointers between chat messages."""
    version = store.version()
    return _update(store, version, "chat_messages", chat.link_chat_history(store.read("chat_messages", version)).drop("thread_id"))


def publish_register(store: Snapshots, register: DataFrame, keep: int = 2) -> int:
    """Take in new rows of the sponsor register and keep each provider's ``keep`` newest dates.  An empty register is refused."""
    if register.isEmpty():
        raise ValueError("The sponsor register is empty")
    version = store.version()
    stored = store.read("sponsors", version)
    everything = register if stored is None else stored.unionByName(register).distinct()
    retained = sponsors.retained_snapshots(everything, keep)
    if stored is not None and retained.exceptAll(stored).isEmpty():
        return version
    return store.publish(version, replace={"sponsors": retained})
