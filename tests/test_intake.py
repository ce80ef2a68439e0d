import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from careerlake.functions.urls import canonical_url
from careerlake.operators import intake as I
from careerlake.session import load

from .compare import assert_matches_sql
from .conftest import duck


def test_union_for_two_boards(spark, sf001):
    pay = load(spark, sf001, "source_payloads").filter(F.col("source").isin("indeed", "linkedin", "glassdoor",
                                                                             "adzuna"))
    got = I.union_sources(I.all_board_postings(pay)).select(*I.UNION_COLUMNS)
    assert_matches_sql(got, duck(sf001), I.UNION_SOURCES_BOARDS_SQL)


PAYLOAD_SCHEMA = "seq long, source string, run_id string, search_term string, fetched_at timestamp, payload string"


def _payloads(spark, rows):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, s, r, q, t, p if isinstance(p, str) else json.dumps(p))
                                  for i, (s, r, q, p) in enumerate(rows)], PAYLOAD_SCHEMA)


def test_import_laws(spark, tmp_root):
    post = spark.createDataFrame([(1, 0, "s", "a", "t", "e"), (2, 0, "s", "a", "t2", "e"), (3, 0, "s", "b", "t", "e")],
                                 "seq long, pos int, source string, job_url string, title string, employer string")
    jobs = spark.createDataFrame([("id1", "b", "discovered")], "id string, job_url string, status string")
    out = I.import_postings(post, jobs).collect()
    assert [(r["job_url"], r["seq"]) for r in out] == [("a", 1)]
    target = os.path.join(tmp_root, "jobs_next")
    counts = I.write_import(post, jobs, target)
    assert counts == {"created": 1, "skipped": 2}
    again = spark.read.parquet(target)
    assert I.import_postings(post, again).count() == 0


def test_canonical_urls(spark):
    urls = ["https://Example.COM:443/a/#frag", "https://example.com/a", "HTTP://x.org", "http://x.org:8080/p/?q=1#z",
            "jobs/123/", "  ", None, "manual://abc/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select("u", canonical_url("u").alias("c"))
    got = {r["u"]: r["c"] for r in df.collect()}
    assert got["https://Example.COM:443/a/#frag"] == "https://example.com/a"
    assert got["https://example.com/a"] == "https://example.com/a"
    assert got["HTTP://x.org"] == "http://x.org"
    assert got["http://x.org:8080/p/?q=1#z"] == "http://x.org:8080/p/?q=1"
    assert got["jobs/123/"] == "jobs/123" and got["  "] is None and got[None] is None
    assert got["manual://abc/"] == "manual://abc"
