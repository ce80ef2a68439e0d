"""Stage commands against a step-by-step fold, and each applied once."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from careerlake.operators import transitions as T
from careerlake.operators.mail import route_mail
from careerlake.plans import mail_applications
from careerlake.session import load
from careerlake.sources.snapshots import ChangedMeanwhile, Snapshots

AS_OF = dt.datetime(2026, 1, 1)
JOBS = "id string, status string, outcome string, closed_at timestamp, applied_at timestamp, updated_at timestamp, title string"
EVENTS = "id string, application_id string, title string, from_stage string, to_stage string, occurred_at timestamp, outcome string, seq long, metadata struct<event_label:string,event_type:string>"
COMMANDS = "command_id string, application_id string, to_stage string, occurred_at timestamp, outcome string, event_label string, reason_code string, note boolean, arrival long"
STAGES = ["applied", "recruiter_screen", "onsite", "offer", "closed"]


def one_by_one(jobs, events, commands):
    """The same as plain steps over lists."""
    jobs = {j[0]: dict(zip(("status", "outcome", "closed_at", "applied_at"), j[1:5])) for j in jobs}
    history = {}
    for e in sorted(events, key=lambda e: e[7]):
        history.setdefault(e[1], []).append((e[5], e[7], e[4]))
    base, new, touched = max([e[7] for e in events], default=0), {}, {}
    for c in sorted(commands, key=lambda c: c[8]):
        ident, app, stage, at, outcome, _, _, note, arrival = c
        if app not in jobs:
            continue
        at = at or AS_OF
        past = history.setdefault(app, [])
        before = max(past)[2] if past else None
        real = stage != T.NO_CHANGE
        stage = stage if real else before or "applied"
        past.append((at, base + arrival, stage))
        new[ident] = (before, stage, at, base + arrival)
        job = jobs[app]
        touched[app] = touched.get(app, 0) + 1
        if real and not note:
            job["status"] = "applied" if stage == "applied" else "in_progress"
            if stage == "applied":
                job["applied_at"] = job["applied_at"] or AS_OF
            if stage == "closed":
                job["closed_at"] = at
        if outcome:
            job["outcome"], job["closed_at"] = outcome, at
    return new, {a: (n, *jobs[a].values(), max(history[a])[2]) for a, n in touched.items()}


@pytest.mark.parametrize("seed,size", [(1, 60), (2, 60), (3, 1500)])
def test_same_as_one_by_one(spark, seed, size):
    rng = random.Random(seed)

    def time():
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 40))

    def app():
        return "long" if size > 100 and rng.random() < 0.9 else f"job {rng.randint(0, 9)}"

    jobs = [(f"job {i}", "ready", None, None, rng.choice([None, time()]), None, "t") for i in range(9)] + [("long", "applied", "rejected", time(), None, None, "t")]
    events = [(f"e{i}", app(), "t", None, rng.choice(STAGES), time(), None, i, None) for i in range(size // 3)]
    commands = [(f"c{i}", app(), rng.choice([*STAGES, T.NO_CHANGE, T.NO_CHANGE]), rng.choice([None, time(), time(), time()]), rng.choice([None] * 5 + ["rejected"]), None, None,
                 rng.random() < 0.2, i + 1) for i in range(size)]
    rng.shuffle(commands)
    found = T.append_stages(spark.createDataFrame(jobs, JOBS), spark.createDataFrame(events, EVENTS), spark.createDataFrame(commands, COMMANDS), AS_OF, chunk=16)
    new, applications = one_by_one(jobs, events, commands)
    assert {e.id: (e.from_stage, e.to_stage, e.occurred_at, e.seq) for e in found.events.collect()} == new
    assert {a.application_id: (a.commands, a.status, a.outcome, a.closed_at, a.applied_at, a.latest_stage) for a in found.applications.collect()} == applications


@pytest.fixture
def store(spark, tmp_root):
    return Snapshots(spark, f"{tmp_root}/{uuid.uuid4().hex}")


def test_readers_see_whole_versions(spark, store):
    assert store.version() == 0 and store.read("a") is None
    numbers = spark.range(3)
    store.publish(0, replace={"a": numbers, "b": numbers})
    before = store.read("a")
    store.publish(1, append={"a": numbers})
    with pytest.raises(ChangedMeanwhile):
        store.publish(1, append={"a": numbers})
    assert (before.count(), store.read("a").count(), store.read("a", 1).count(), store.read("b").count()) == (3, 6, 3, 3)
    store.publish(2, replace={"a": numbers})
    assert store.version() == 3 and len(store.superseded(1)) == 3  # both folders of "a" and that of the refused change


def test_mail_takes_effect_once(spark, store, sf0001):
    store.publish(0, adopt={t: f"{sf0001}/{t}.parquet" for t in ("jobs", "stage_events")})
    mailbox, verdicts, jobs = (load(spark, sf0001, t) for t in ("mailbox", "mail_verdicts", "jobs"))
    decisions = route_mail(verdicts, mailbox, jobs).select(
        "message_id", F.when(F.crc32("message_id") % 2 == 0, "approve").otherwise("deny").alias("decision"), F.lit(None).cast("string").alias("job_id"), F.lit(0).alias("seq"))
    half = mailbox.filter(F.crc32("id") % 3 > 0)
    first = mail_applications.apply_mail(store, half, verdicts, decisions)
    assert first.count() > 0 and store.version() == 2
    mail_applications.apply_mail(store, mailbox, verdicts, decisions)
    version, stored = store.version(), store.read("stage_events")
    mail = stored.filter("id like 'mail-%'")
    assert mail.count() == mail.select("id").distinct().count() == store.read("applied_commands").count() > first.count()
    assert stored.count() == load(spark, sf0001, "stage_events").count() + mail.count()
    assert mail_applications.apply_mail(store, mailbox.union(half), verdicts, decisions).count() == 0
    assert store.version() == version
    changed = store.read("jobs").filter(F.col("updated_at") == F.lit(AS_OF))
    assert changed.count() == mail.select("application_id").distinct().count()
    assert store.read("jobs").count() == jobs.count() and store.read("jobs").schema == jobs.schema
