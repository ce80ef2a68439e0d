"""Streams over files that land one by one, with a restart halfway."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from careerlake.streaming import clicks, first_opens, sinks
from careerlake.streaming.clicks import VISIT_SCHEMA


def test_first_opens_once_per_job(spark, tmp_root):
    root = os.path.join(tmp_root, uuid.uuid4().hex)
    links = spark.createDataFrame([("l1", "t1", "job 1", "https://a.example", True), ("l0", "t0", "job 1", "https://b.example", True), ("l2", "t2", "job 2", "https://a.example", True)],
                                  "id string, token string, job_id string, destination_url string, is_active boolean")
    browser, at = "Mozilla/5.0 (X11; Linux) Firefox/130.0", dt.datetime(2025, 3, 1, 12)

    def visit(token, minute, agent=browser):
        return token, at + dt.timedelta(minutes=minute), at + dt.timedelta(days=1), "r", "192.0.2.1", agent, None

    batches = [[visit("t1", 5), visit("t2", 0, "Googlebot crawler")], [visit("t1", 9), visit("t1", 9)],
               [visit("t0", 1), visit("t1", 1), visit("t2", 7)], [visit("t2", 8), visit("unknown", 0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, VISIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if i in (1, 3):  # the stream stops in between
            first_opens.start(spark, f"{root}/landing", links, f"{root}/checkpoint", f"{root}/sink").awaitTermination()
    first = {r.job_id for r in first_opens.alerts(spark, f"{root}/sink").collect()}
    assert first_opens.alerts(spark, f"{root}/sink").count() == 2 and first == {"job 1", "job 2"}
    assert sorted(map(tuple, first_opens.opened_jobs(spark, f"{root}/sink").collect())) == [
        ("job 1", at + dt.timedelta(minutes=1), "l0", 5), ("job 2", at + dt.timedelta(minutes=7), "l2", 2)]


def test_no_batches_yet(spark, tmp_root):
    assert not sinks.has_batches(spark, f"{tmp_root}/nowhere")
    assert sinks.read_batches(spark, f"{tmp_root}/nowhere", "a int").count() == 0


def test_only_days_that_lack_visits_are_recomputed(spark, tmp_root):
    root = os.path.join(tmp_root, uuid.uuid4().hex)
    links = spark.createDataFrame([("l1", "t1", "job 1", "https://a.example", True)],
                                  "id string, token string, job_id string, destination_url string, is_active boolean")

    def visit(day, arrives, ip="192.0.2.1"):
        return "t1", dt.datetime(2025, 3, day, 12), dt.datetime(2025, 3, arrives, 13), "r", ip, "Mozilla/5.0 Firefox/130.0", None

    # In time order: the visit of day 2 comes late but in time to be counted, the last one of day 1 doesn't.
    for rows in ([visit(1, 1), visit(1, 1), visit(2, 7)], [visit(8, 8)], [visit(9, 9)], [visit(1, 9, "198.51.100.1")]):
        spark.createDataFrame(rows, VISIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = clicks.start(spark, f"{root}/landing", links, f"{root}/checkpoint", f"{root}/sink")
        query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1
    emitted = sinks.read_batches(spark, f"{root}/sink", clicks.DAILY_SCHEMA)
    assert sorted((r.day.day, r.clicks, r.unique_opens) for r in emitted.collect()) == [(1, 2, 1), (2, 1, 1)]
    log = spark.read.schema(VISIT_SCHEMA).parquet(f"{root}/landing")
    assert {r.day.day for r in clicks.repair_days(log, links, emitted).collect()} == {1, 8, 9}
    final = clicks.final_daily(log, links, emitted).collect()
    assert sorted((r.day.day, r.clicks, r.unique_opens) for r in final) == [(1, 3, 2), (2, 1, 1), (8, 1, 1), (9, 1, 1)]
