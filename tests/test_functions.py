"""Column helpers: referrer hosts, sort keys without accents, and ancestor paths."""

from __future__ import annotations

import random

from careerlake.functions import chains
from careerlake.functions.folding import fold
from careerlake.functions.visitors import url_host


def test_hosts(spark):
    hosts = {"https://[2001:DB8::1]:8443/a": "[2001:db8::1]:8443", "http://[::1]/": "[::1]", "http://[::1]:80": "[::1]", "https://me@Mail.Example:0443?q": "mail.example",
             "https://a.example:81:2/": None, "https://a.example:x/": None, "http://:80/": None, "mailto:a@b.example": None, None: None}
    rows = spark.createDataFrame([(u,) for u in hosts], "u string").select("u", url_host("u").alias("host")).collect()
    assert {r.u: r.host for r in rows} == hosts


def test_fold_removes_accents(spark):
    words = {"Ệ": "e", "Nguyễn": "nguyen", "École": "ecole", "ÅNGSTRÖM": "angstrom", "한국": "한국", "ß": "ß"}
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", fold("w").alias("f")).collect()
    assert {r.w: r.f for r in rows} == words


def test_ancestors_of_trees_and_cycles(spark):
    rng = random.Random(3)
    parent = {i: i - 1 if i % 97 else rng.choice([None, 10_000, rng.randrange(i)]) if i else None for i in range(1200)}
    parent |= {2000: 2001, 2001: 2002, 2002: 2001, 2003: 2003}  # two cycles
    starts = [1199, 500, 0, 96, 2000, 2001, 2003, 77_777]
    found = chains.ancestors(spark.createDataFrame([(s,) for s in starts], "start_id long"), spark.createDataFrame(list(parent.items()), "id long, parent long")).collect()
    want = []
    for s in starts:
        seen, node = [], s
        while node in parent and node not in seen:
            seen.append(node)
            node = parent[node]
        want += [(s, step, node) for step, node in enumerate(seen)]
    assert sorted(map(tuple, found)) == sorted(want)
