import datetime as dt

import pytest

from careerlake.operators import chat as C

from .compare import assert_matches_sql
from .conftest import duck

CASES = [
    ("link_chat_history", C.run_link_chat_history, C.LINK_CHAT_HISTORY_SQL),
    ("chat_active_path", C.run_chat_active_path, C.CHAT_ACTIVE_PATH_SQL),
    ("chat_ancestor_path", C.run_chat_ancestor_path, C.CHAT_ANCESTOR_PATH_SQL),
    ("chat_branches", C.run_chat_branches, C.CHAT_BRANCHES_SQL),
    ("chat_context", C.run_chat_context, C.CHAT_CONTEXT_SQL),
    ("recent_chat_records", C.run_recent_chat_records, C.RECENT_CHAT_RECORDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, fn, sql):
    assert_matches_sql(fn(spark, sf001), duck(sf001), sql)


MSG = ("id string, thread_id string, job_id string, role string, content string, status string, "
       "replaces_message_id string, parent_message_id string, active_child_id string, created_at timestamp")


def _t(minute):
    return dt.datetime(2025, 1, 1, 0, minute)


def test_cycle_and_dangling(spark):
    # A made-up thread with a parent cycle (x <-> y) and a dangling pointer.
    rows = [("r", "T", "J", "user", "hi", "complete", None, None, "zz", _t(0)),
            ("a", "T", "J", "assistant", "a", "complete", None, "r", None, _t(1)),
            ("b", "T", "J", "assistant", "b", "complete", "a", "r", None, _t(2)),
            ("x", "T", "J", "user", "x", "complete", None, "y", None, _t(3)),
            ("y", "T", "J", "user", "y", "complete", None, "x", None, _t(4))]
    m = spark.createDataFrame(rows, MSG)
    threads = spark.createDataFrame([("T", None)], "id string, active_root_message_id string")
    path = [(r["depth"], r["message_id"]) for r in C.chat_active_path(m, threads).orderBy("depth").collect()]
    assert path == [(0, "r"), (1, "b")]
    anc = {(r["target_id"], r["depth"], r["message_id"]) for r in C.chat_ancestor_path(m).collect()}
    assert ("a", 0, "r") in anc and ("a", 1, "a") in anc and ("b", 1, "b") in anc
    branches = C.chat_branches(C.chat_active_path(m, threads), m, threads).collect()
    assert [(r["message_id"], r["sibling_ids"], r["active_index"]) for r in branches] == [("b", ["a", "b"], 0)]


def test_long_chain_walk(spark):
    rows = [(f"m{i:03d}", "T", "J", "user", "x" * i, "complete", None, f"m{i - 1:03d}" if i else None, None,
             dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i)) for i in range(150)]
    m = spark.createDataFrame(rows, MSG)
    threads = spark.createDataFrame([("T", "m000")], "id string, active_root_message_id string")
    path = C.chat_active_path(m, threads).orderBy("depth").collect()
    assert [r["message_id"] for r in path] == [f"m{i:03d}" for i in range(150)]
    ctx = C.chat_context(C.chat_active_path(m, threads), m).orderBy("position").collect()
    assert len(ctx) == 40 and ctx[0]["message_id"] == "m110" and ctx[-1]["est_tokens"] == 38


def test_repair_duplicate_runs(spark):
    runs = spark.createDataFrame([
        ("1", "T", "running", dt.datetime(2025, 1, 1), None, None),
        ("2", "T", "running", dt.datetime(2025, 1, 2), None, None),
        ("3", "T", "completed", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 3), None)],
        "id string, thread_id string, status string, started_at timestamp, completed_at timestamp, "
        "error_code string")
    out = {r["id"]: r for r in C.repair_duplicate_runs(runs, dt.datetime(2026, 1, 1)).collect()}
    assert out["2"]["status"] == "running" and out["1"]["status"] == "failed"
    assert out["1"]["error_code"] == "CONFLICT" and out["1"]["completed_at"] == dt.datetime(2026, 1, 1)
    assert out["3"]["status"] == "completed" and not out["3"]["repaired"]
