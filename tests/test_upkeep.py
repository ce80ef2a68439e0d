"""Upkeep writes what the jobs find, and nothing when it runs again."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from careerlake.plans import upkeep
from careerlake.session import load
from careerlake.sources.snapshots import Snapshots

AS_OF = dt.datetime(2026, 1, 1)


@pytest.fixture
def store(spark, tmp_root, sf0001):
    store = Snapshots(spark, f"{tmp_root}/{uuid.uuid4().hex}")
    store.publish(0, adopt={t: f"{sf0001}/{t}.parquet" for t in ("jobs", "stage_events", "chat_messages")})
    return store


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def twice(run, store):
    """Run two times; only the first publishes."""
    before = store.version()
    assert run() > before
    after = store.version()
    assert run() == after == store.version()


def test_marked_jobs_enter_the_history_once(spark, store):
    ready = store.read("jobs").filter("status = 'ready'").select("id").limit(3)
    patches = ready.select("id", F.array(F.lit("status")).alias("fields"), F.lit("applied").alias("p_status"), F.lit(None).cast("string").alias("p_outcome"),
                           F.lit(None).cast("timestamp").alias("p_applied_at"), F.lit(None).cast("timestamp").alias("p_closed_at")).checkpoint()
    twice(lambda: upkeep.patch_jobs(store, patches, AS_OF), store)
    marked = store.read("stage_events").filter("id like 'marked-%'")
    same(marked.select("application_id", "to_stage", "occurred_at"), patches.select("id", F.lit("applied"), F.lit(AS_OF)))
    assert store.read("jobs").join(patches, "id").filter("status = 'applied'").count() == patches.count() > 0


def test_register_keeps_two_dates(spark, store, sf0001):
    register = load(spark, sf0001, "sponsors")
    dates = sorted(r[0] for r in register.select("snapshot_date").distinct().collect())
    assert len(dates) == 3
    for date in dates:
        twice(lambda: upkeep.publish_register(store, register.filter(F.col("snapshot_date") == date)), store)
    assert sorted(r[0] for r in store.read("sponsors").select("snapshot_date").distinct().collect()) == dates[1:]
    with pytest.raises(ValueError):
        upkeep.publish_register(store, register.limit(0))
