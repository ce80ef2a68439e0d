import datetime as dt
import json

from careerlake.operators import models as MD
from careerlake.operators import tailoring as TL

T0 = dt.datetime(2025, 1, 1)


def test_link_tokens_reuse_and_mint(spark):
    links = spark.createDataFrame(
        [("L1", "acme-aa", "J1", "basics.url.href", "Portfolio", "https://me.example",
          __import__("hashlib").sha256(b"https://me.example").hexdigest(), True, T0, T0),
         ("L2", "acme-ab", "J9", "x", "X", "https://x.example", "h", True, T0, T0)],
        "id string, token string, job_id string, source_path string, source_label string, destination_url string, "
        "destination_url_hash string, is_active boolean, created_at timestamp, updated_at timestamp")
    jobs = spark.createDataFrame([("J1", "ACME Ltd."), ("J2", "Ácme"), ("J3", None)], "id string, employer string")
    targets = spark.createDataFrame(
        [("J1", "basics.url.href", "https://me.example", "Portfolio"),
         ("J1", "sections.projects.items[0].url.href", "https://p.example", "Project Link 1"),
         ("J2", "basics.url.href", "https://me.example", "Portfolio"),
         ("J3", "basics.url.href", "https://me.example", "Portfolio")],
        "job_id string, source_path string, destination_url string, source_label string")
    out = {(r["job_id"], r["source_path"]): r for r in TL.assign_link_tokens(links, targets, jobs).collect()}
    assert out[("J1", "basics.url.href")]["token"] == "acme-aa" and not out[("J1", "basics.url.href")]["minted"]
    minted = sorted(r["token"] for r in out.values() if r["minted"] and r["token"].startswith("acme"))
    assert minted == ["acmeltd-aa", "acme-ac"] or minted == ["acme-ac", "acmeltd-aa"]
    assert out[("J3", "basics.url.href")]["token"] == "company-aa"


def test_rewrite_and_tailor_documents():
    # A made-up résumé document.
    doc = json.dumps({"basics": {"headline": "Old", "url": {"href": "https://me.example", "label": "https://me.example"}},
                      "summary": {"content": "old"},
                      "sections": {"skills": {"items": [{"name": "Python", "keywords": ["py"], "level": 3}]},
                                   "projects": {"hidden": True, "items": [{"id": "a", "hidden": False},
                                                                           {"id": "b", "hidden": False}]}}})
    new, n = TL.rewrite_links(doc, [("basics.url.href", "acme-aa")], "https://t.example/")
    d = json.loads(new)
    assert n == 1 and d["basics"]["url"] == {"href": "https://t.example/cv/acme-aa",
                                             "label": "https://t.example/cv/acme-aa"}
    out = json.loads(TL.tailor_document(doc, "New", "Fresh", json.dumps([{"name": "Python", "keywords": ["spark"]},
                                                                         {"name": "SQL"}]), ["b"]))
    assert out["basics"]["headline"] == "New" and out["summary"]["content"] == "Fresh"
    assert out["sections"]["skills"]["items"][0] == {"name": "Python", "keywords": ["spark"], "level": 3}
    assert [p["hidden"] for p in out["sections"]["projects"]["items"]] == [True, False]
    assert out["sections"]["projects"]["hidden"] is False


def test_parse_replies_and_bulk_actions(spark):
    # Made-up model replies.
    replies = spark.createDataFrame([
        ("1", '```json\n{"score": 81, "reason": "good"}\n```'),
        ("2", "{score: 40, reason: 'meh',}"),
        ("3", 'Result: "score": 77 and "reason": "fine" // cut'),
        ("4", "no json here")], "id string, reply string")
    got = {r["id"]: r for r in MD.parse_model_responses(replies, repair=True).collect()}
    assert got["1"]["method"] == "json" and got["1"]["score"] == 81
    assert got["2"]["method"] == "repaired" and got["2"]["reason"] == "meh"
    assert got["3"]["method"] == "regex" and got["3"]["score"] == 77
    assert not got["4"]["ok"] and got["4"]["error"]
    plain = {r["id"]: r["ok"] for r in MD.parse_model_responses(replies).collect()}
    assert plain == {"1": True, "2": False, "3": False, "4": False}
    jobs = spark.createDataFrame([("a", "discovered", "t", None, None, None, None), ("b", "processing", "t", None, None, None, None),
                                  ("c", "applied", "t", None, None, None, None)],
                                 "id string, status string, title string, job_description string, "
                                 "suitability_score double, suitability_reason string, processed_at timestamp")
    actions = spark.createDataFrame([("a", "move_to_ready"), ("b", "rescore"), ("c", "skip"), ("z", "skip")],
                                    "job_id string, action string")
    res = {r["job_id"]: r for r in MD.bulk_job_actions(jobs, actions).collect()}
    assert res["a"]["ok"] and res["a"]["status"] == "ready"
    assert not res["b"]["ok"] and not res["c"]["ok"] and res["z"]["error"] == "not_found"


def test_model_enrich_retries(spark):
    import pandas as pd

    inputs = spark.createDataFrame([("k1", 1), ("k2", 2)], "key string, n long")
    done = spark.createDataFrame([("k2",)], "key string")
    calls = {"n": 0}

    def flaky(batch):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("transient")
        return pd.Series([str(v * 10) for v in batch["n"]])

    out = MD.model_enrich(inputs, flaky, "key", done, retries=3).collect()
    assert [(r["key"], r["value"], r["error"]) for r in out] == [("k1", "10", None)]
    assert out[0]["attempts"] == 2

    def broken(batch):
        raise ValueError("down")

    bad = MD.model_enrich(inputs, broken, "key", retries=2).collect()
    assert all(r["value"] is None and "down" in r["error"] and r["attempts"] == 2 for r in bad)


def _resume(projects):
    # A made-up résumé document.
    items = [{"id": i, "name": name, "summary": text, "visible": shown} for i, name, text, shown in projects]
    return json.dumps({"basics": {}, "sections": {"skills": {"items": [{"name": "Data", "keywords": ["Apache Spark"]}, {"name": None}]},
                                                  "projects": {"items": items}}})


def test_projects_by_shared_skills(spark):
    doc = _resume([("intro", "Home page", "", True), ("shop", "Shop", "Node.js and C++.", False), ("lake", "Lake", "apache  spark, c++; sql", False),
                   ("poem", "Poems", "rhymes about data and work", False), ("blank", "", "", False)])
    resumes = spark.createDataFrame([("r", doc, T0), ("old", _resume([("x", "C++", "", False)]), dt.datetime(2024, 1, 1))],
                                    "resume_id string, data string, updated_at timestamp")
    jobs = spark.createDataFrame([("a", "Engineer", None, "Apache Spark and C++ at work"), ("b", "Web", "node.js|SQL, c++", "Node.js"), ("c", None, None, None)],
                                 "id string, title string, skills string, job_description string")
    rows = TL.rank_projects(jobs, resumes).collect()
    score = {(r["job_id"], r["project_id"]): r["score"] for r in rows}
    first = {r["job_id"]: r["project_id"] for r in rows if r["rank"] == 2}
    assert all(score[j, "intro"] is None for j in "abc")  # locked projects need no score
    assert first == {"a": "lake", "b": "shop", "c": "shop"}
    assert score["a", "lake"] == 2 and score["a", "shop"] == 1 and score["b", "shop"] == score["b", "lake"] == 2 and score["c", "shop"] == 0
    assert {r["resume_id"] for r in rows} == {"r"}

    picks = spark.createDataFrame([("a", [" poem ", "unknown", "intro", "poem"])], "job_id string, picked array<string>")
    picked = {(r["job_id"], r["rank"], r["project_id"]) for r in TL.rank_projects(jobs, resumes, picks).collect()}
    assert {p for p in picked if p[0] == "a"} == {("a", 1, "intro"), ("a", 2, "poem")} and ("b", 2, "shop") in picked


def test_jobs_are_not_shuffled_to_meet_the_base_resume(spark):
    # A made-up résumé document.
    doc = json.dumps({"basics": {}, "sections": {"projects": {"items": [{"id": "p", "name": "Spark API", "visible": False}]}}})
    resumes = spark.createDataFrame([("r", doc, T0)], "resume_id string, data string, updated_at timestamp")
    jobs = spark.createDataFrame([("a", "Engineer", "spark", "api")], "id string, title string, skills string, job_description string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = TL.rank_projects(jobs, resumes)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") + plan.count("BroadcastNestedLoopJoin") >= 3
        assert [(r["job_id"], r["project_id"], r["score"]) for r in ranked.collect()] == [("a", "p", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
