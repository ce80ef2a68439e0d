"""URL filtering: splitting, curated rules, and a rule that the examples hold."""

from __future__ import annotations

import itertools
import random

from careerlake.llm import url_rules


def test_curated_rules_and_odd_urls(spark):
    urls = {
        "HTTP://Www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/19#t": ("example.org", "/en/19", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/?q=://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "x://a.com?/fr/": ("a.com", "", None, "allow"),
        "a.org/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))


def test_mined_rules_reach_hosts_without_a_curated_rule(spark):
    # Invented hosts: under .com the word "de" is blocked and "fr" allowed.
    rows = [(i, f"https://h{i % 7}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)] + [(900, "https://x.net/de/5"), (901, "https://x.net/fr/5")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert len(got) == 202
    assert (got[900].verdict, got[901].verdict) == ("block", "allow") and got[900].rule is None and got[900].confidence == 1


def test_fixed_path_words_count_as_one(spark):
    # Invented paths with twenty words that all URLs of a kind have; their combinations alone would be a million.
    fixed = "/".join(f"{a}{b}" for a in "pqrst" for b in "wxyz")
    rows = [(i, f"https://h{i % 7}.com/{'de' if i % 2 else 'fr'}/{fixed if i % 2 else 'plain'}/{i}") for i in range(400)]
    rows += [(900, f"https://x.net/{fixed}/1"), (901, "https://x.net/rz/1"), (902, "https://x.net/plain")]
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == 403 and (got[900], got[901], got[902]) == ("block", "block", "allow")


def test_rules_equal_those_counted_one_by_one(spark):
    rng = random.Random(6)
    rows = [(sorted(t for t in "abcde" if rng.random() < 0.5), rng.choice(["allow", "block", "block"])) for _ in range(300)]
    rows = [(tokens, "allow" if {"a", "b"} <= set(tokens) else verdict) for tokens, verdict in rows]
    want = {}
    for size in range(1, 6):
        for some in itertools.combinations("abcde", size):
            verdicts = [v for tokens, v in rows if set(some) <= set(tokens)]
            for verdict in ("allow", "block"):
                n = verdicts.count(verdict)
                if n >= 20 and n / len(verdicts) >= 0.7:
                    shorter = [s for s in want if s[1] == verdict and set(s[0]) < set(some) and want[s] >= n / len(verdicts)]
                    want[some, verdict] = n / len(verdicts) if not shorter else -1
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.7).collect()
    assert {(tuple(r.tokens), r.verdict): round(r.confidence, 9) for r in found} == {k: round(v, 9) for k, v in want.items() if v >= 0}


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
