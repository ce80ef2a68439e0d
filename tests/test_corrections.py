"""Small hand-written rows for rules that the stored tables seldom touch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from careerlake.operators import chat, models, tailoring


def test_link_codes_never_repeat(spark):
    edges = [0, 675, 676, 18251, 18252, 475227, 475228, 475229, 12356603, 12356604, 10**15]
    codes = [r.c for r in spark.createDataFrame([(e,) for e in edges], "k long").select(F.expr(tailoring._code_sql("k")).alias("c")).collect()]
    assert codes[:8] == ["aa", "zz", "aaa", "zzz", "aaaa", "zzzz", "aaaaa", "aaaab"] and len(set(codes)) == len(edges)


def test_one_bad_row_fails_alone(spark):
    def call(pdf):
        if (pdf["id"] == "7").any():
            raise ValueError("bad row")
        return pdf["id"]

    rows = spark.createDataFrame([(str(i),) for i in range(10)], "id string").coalesce(1)
    got = {r.key: r.error for r in models.model_enrich(rows, call, key="id").collect()}
    assert len(got) == 10 and [k for k, e in got.items() if e] == ["7"]


def test_ancestors_may_lie_in_other_threads(spark):
    # Each thread has one message, yet the walk goes on through the whole table.
    rows = [(f"m{i}", f"t{i}", f"m{i - 1}" if i else None) for i in range(6)]
    messages = spark.createDataFrame(rows, "id string, thread_id string, parent_message_id string")
    assert sorted((r.depth, r.message_id) for r in chat.chat_ancestor_path(messages).collect()) == [(i, f"m{i}") for i in range(6)]
