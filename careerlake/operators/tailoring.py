"""Tailoring: project choice, model inputs and model-field application.

The workflow serves one job seeker, whose base résumé is the most recently
updated document; every job is tailored from it.  What is read from this one
résumé is broadcast to the jobs: a shuffle on the résumé id, which all jobs
share, would send them all to one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions import jsonvals as J
from ..functions.text import trim_ws
from ..session import load
from .resumes import parsed_resumes, project_policy, resume_project_catalog
from .triage import normalize_skills

# Words keep the marks of names such as c++, c#, node.js and .net.
TERM_WORD = r"\.?[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+|[+#]+)*"
LONGEST_TERM = 3  # words


def base_resume(resumes: DataFrame) -> DataFrame:
    """The most recently updated résumé (ties by greatest id)."""
    return resumes.groupBy().agg(F.max(F.struct("updated_at", "resume_id")).alias("_b")) \
        .select(F.col("_b.resume_id").alias("resume_id"))


def base_resume_id(resumes: DataFrame) -> str | None:
    """Id of the base résumé: one scalar, read once to key the jobs."""
    row = base_resume(resumes).first()
    return row["resume_id"] if row else None


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_WORD), F.lit(0))


def _phrases(words: str) -> Column:
    """Distinct runs of one to LONGEST_TERM words.  ``words`` is a column, or else each text would be split anew for every word."""
    def runs(length: int) -> Column:
        return F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, length), " "))

    return F.array_distinct(F.concat(*(runs(n) for n in range(1, LONGEST_TERM + 1))))


def skill_terms(jobs: DataFrame, resumes: DataFrame) -> DataFrame:
    """Distinct technology terms: whatever a job or a résumé lists as a skill, in lower case."""
    asked = normalize_skills(jobs).select(F.explode("skills").alias("skill"))
    listed = parsed_resumes(resumes).filter(F.col("reject_reason").isNull()) \
        .select(F.explode(J.array(J.field("v", "$.sections.skills.items"))).alias("item")) \
        .select(F.explode(F.concat(F.array(F.try_variant_get("item", "$.name", "string")),
                                   F.coalesce(F.try_variant_get("item", "$.keywords", "array<string>"),
                                              F.array().cast("array<string>")))).alias("skill"))
    return asked.union(listed).select(F.array_join(_words(F.col("skill")), " ").alias("term")).filter("term != ''").distinct()


def project_terms(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """The technology terms that each project of ``catalog`` mentions."""
    words = _words(F.concat_ws(" ", "name", "summary_text"))
    said = catalog.select("resume_id", "project_id", F.explode(F.array(words)).alias("_words")) \
        .select("resume_id", "project_id", F.explode(_phrases("_words")).alias("term"))
    return said.join(terms, "term").groupBy("resume_id", "project_id").agg(F.collect_set("term").alias("terms"))


def rank_projects(jobs: DataFrame, resumes: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Projects shown for each job: the base résumé's locked projects first,
    then ``max - locked`` eligible ones from valid model picks (in order) or,
    without any, those that share the most technology terms with the job's
    title, skills and description (ties keep catalogue order; projects that
    share none qualify too)."""
    rid = base_resume_id(resumes)
    catalog = resume_project_catalog(resumes).filter(F.col("resume_id") == rid)
    policy = project_policy(resumes, catalog).filter(F.col("resume_id") == rid)
    # A generator keeps the optimizer from copying the split into the phrases.
    j = jobs.select(F.col("id").alias("job_id"), F.explode(F.array(_words(F.concat_ws(" ", "title", "skills", "job_description")))).alias("_words"))
    j = j.select("job_id", _phrases("_words").alias("_said"), F.lit(rid).alias("resume_id"))
    j = j.join(F.broadcast(policy), "resume_id")
    eligible = catalog.select("resume_id", "project_id", "position") \
        .join(project_terms(catalog, skill_terms(jobs, resumes)), ["resume_id", "project_id"], "left")
    pairs = j.join(F.broadcast(eligible), "resume_id").filter(F.array_contains("selectable", F.col("project_id")))
    shared = F.array_intersect("_said", F.coalesce("terms", F.array().cast("array<string>")))
    pairs = pairs.withColumn("_score", F.size(shared)).drop("_said", "terms")
    desired = F.col("max_projects") - F.size("locked")
    if picks is not None:
        valid = picks.select("job_id", F.posexplode("picked").alias("_i", "project_id")) \
            .withColumn("project_id", trim_ws("project_id")) \
            .groupBy("job_id", "project_id").agg(F.min("_i").alias("_pick"))
        pairs = pairs.join(valid, ["job_id", "project_id"], "left")
        has_pick = F.max(F.col("_pick").isNotNull().cast("int")).over(Window.partitionBy("job_id")) > 0
        pairs = pairs.withColumn("_use_picks", has_pick)
        pairs = pairs.filter(~F.col("_use_picks") | F.col("_pick").isNotNull())
        order = [F.col("_pick").asc_nulls_last(), F.col("_score").desc(), F.col("position").asc()]
    else:
        order = [F.col("_score").desc(), F.col("position").asc()]
    ranked = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("job_id").orderBy(*order))) \
        .filter(F.col("_r") <= desired)
    chosen = ranked.select("job_id", "resume_id", "project_id", (F.size("locked") + F.col("_r")).alias("rank"),
                           F.lit(False).alias("locked"), "_score")
    locked = j.select("job_id", "resume_id", F.posexplode("locked").alias("_i", "project_id")).select(
        "job_id", "resume_id", "project_id", (F.col("_i") + 1).alias("rank"), F.lit(True).alias("locked"),
        F.lit(None).cast("int").alias("_score"))
    return locked.unionByName(chosen).select("job_id", "resume_id", F.col("rank").cast("int"), "project_id",
                                             "locked", F.col("_score").alias("score"))


# ------------------------------------------------------------- model inputs

def scoring_inputs(jobs: DataFrame, resumes: DataFrame) -> DataFrame:
    """One scoring context per job: job fields plus a bounded profile
    (headline/summary, skills, first 5 experiences, first 6 projects)."""
    rid = base_resume_id(resumes)
    docs = parsed_resumes(resumes).filter((F.col("resume_id") == rid) & F.col("reject_reason").isNull())
    profile = docs.select("resume_id", F.to_json(F.struct(
        F.try_variant_get("v", "$.basics.headline", "string").alias("headline"),
        F.coalesce(F.try_variant_get("v", "$.summary.content", "string"),
                   F.try_variant_get("v", "$.sections.summary.content", "string")).alias("summary"),
        F.try_variant_get("v", "$.sections.skills", "variant").alias("skills"),
        F.slice(F.coalesce(J.array(J.field("v", "$.sections.experience.items")),
                           F.array().cast("array<variant>")), 1, 5).alias("experience"),
        F.slice(F.coalesce(J.array(J.field("v", "$.sections.projects.items")),
                           F.array().cast("array<variant>")), 1, 6).alias("projects"),
    )).alias("profile"))
    j = jobs.select(F.col("id").alias("job_id"), F.to_json(F.struct(
        "title", "employer", "location", "salary", "job_type",
        F.substring(F.coalesce("job_description", F.lit("")), 1, 4000).alias("description"))).alias("job"),
        F.lit(rid).alias("resume_id"))
    return j.join(F.broadcast(profile), "resume_id").select("job_id", F.lit("scoring").alias("task"), "job", "profile")


def mail_inputs(mail_text: DataFrame, limit: int = 12000) -> DataFrame:
    """One routing context per message: the e-mail text cut to ``limit``."""
    return mail_text.select("message_id", F.lit("mail_routing").alias("task"),
                            F.substring("email_text", 1, limit).alias("email_text"))


def build_model_inputs(jobs: DataFrame, resumes: DataFrame, mail_text: DataFrame) -> DataFrame:
    """Scoring contexts for jobs and routing contexts for messages, as one
    table of (task, key, JSON context)."""
    s = scoring_inputs(jobs, resumes).select("task", F.col("job_id").alias("key"),
                                             F.to_json(F.struct("job", "profile")).alias("context"))
    m = mail_inputs(mail_text).select("task", F.col("message_id").alias("key"),
                                      F.to_json(F.struct("email_text")).alias("context"))
    return s.unionByName(m)


# ---------------------------------------------------------- model fields

POSTING_FIELDS = ["title", "employer", "location", "salary", "deadline", "job_type", "job_level", "job_function",
                  "disciplines", "degree_required", "starting", "job_description", "job_url", "application_link"]


def bold_free(c):
    """Drop markdown bold spans with their content, then trim."""
    return trim_ws(F.regexp_replace(c, "(?s)\\*\\*.*?\\*\\*", ""))


def apply_model_fields(jobs: DataFrame, tailoring: DataFrame, force: bool = False) -> DataFrame:
    """Store tailored headline, summary and skills into jobs.

    ``tailoring`` has ``job_id, headline, summary, skills`` (skills as JSON
    text).  Bold spans are removed; stored text stays unless it is
    incomplete (blank) or ``force`` is set.
    """
    t = tailoring.select(F.col("job_id").alias("id"), bold_free("headline").alias("_h"),
                         bold_free("summary").alias("_s"), F.col("skills").alias("_k"))
    j = jobs.join(t, "id", "left")
    out = []
    for col, new in [("tailored_headline", "_h"), ("tailored_summary", "_s"), ("tailored_skills", "_k")]:
        old = F.col(col) if col in jobs.columns else F.lit(None).cast("string")
        keep = F.lit(False) if force else (old.isNotNull() & (trim_ws(old) != ""))
        out.append(F.when(keep, old).otherwise(F.coalesce(F.col(new), old)).alias(col))
    return j.select("id", *out)


def inferred_draft(responses: DataFrame) -> DataFrame:
    """Manual-job inference: the non-blank trimmed posting fields of each
    model reply (JSON text), or an empty draft with a warning."""
    p = responses.select("request_id", J.parse("reply").alias("v"))
    x = J.extract(p, "v", {f: f"$.{f}" for f in POSTING_FIELDS}, ["request_id", "v"])
    fields = [J.text(f).alias(f) for f in POSTING_FIELDS]
    return x.select("request_id", *fields, F.when(F.col("v").isNull(),
                                                  F.lit("AI inference failed. Fill details manually."))
                    .alias("warning"))


# ---------------------------------------------------------------- table jobs

def run_rank_projects(spark: SparkSession, base: str) -> DataFrame:
    return rank_projects(load(spark, base, "jobs"), load(spark, base, "resumes"))


def run_build_model_inputs(spark: SparkSession, base: str) -> DataFrame:
    from .mail import extract_mail_bodies

    bodies = extract_mail_bodies(load(spark, base, "mailbox"))
    return build_model_inputs(load(spark, base, "jobs"), load(spark, base, "resumes"), bodies)


# ------------------------------------------------------------ link tokens

def link_slug(employer):
    """Employer as a token prefix: accent-folded letters, at most 30,
    ``company`` when nothing is left."""
    from ..functions.folding import fold

    letters = F.substring(F.regexp_replace(fold(employer), "[^a-z]", ""), 1, 30)
    return F.when(F.coalesce(letters, F.lit("")) == "", F.lit("company")).otherwise(letters)


def _code_sql(k: str, widest: int = 12) -> str:
    """SQL for the k-th suffix: aa..zz, then aaa..zzz and so on, as long as a bigint can count them."""
    cases, below = [], 0
    for width in range(2, widest + 1):
        letters = " || ".join(f"char(97 + CAST((({k}) - {below}) div {26 ** (width - 1 - i)} % 26 AS INT))" for i in range(width))
        below += 26 ** width
        cases.append(f"WHEN ({k}) < {below} THEN {letters}")
    return f"CASE {' '.join(cases)} END"


def assign_link_tokens(links: DataFrame, targets: DataFrame, jobs: DataFrame) -> DataFrame:
    """Token for every (job, path, destination): reuse the stored link for
    the same job, path and URL hash, else mint ``<slug>-<code>`` with the
    lowest suffix code still free for that slug."""
    from ..functions.ranking import group_row_number

    t = targets.withColumn("destination_url_hash", F.sha2("destination_url", 256))
    known = links.select("job_id", "source_path", "destination_url_hash", "token")
    t = t.join(known, ["job_id", "source_path", "destination_url_hash"], "left")
    reused = t.filter(F.col("token").isNotNull()).withColumn("minted", F.lit(False))
    fresh = t.filter(F.col("token").isNull()).drop("token") \
        .join(jobs.select(F.col("id").alias("job_id"), "employer"), "job_id", "left") \
        .withColumn("slug", link_slug(F.col("employer")))
    fresh = group_row_number(fresh, ["slug"], [F.col("job_id").asc(), F.col("source_path").asc(),
                                                F.col("destination_url_hash").asc()], "_n")
    used = links.select(F.regexp_extract("token", "^(.*)-([a-z]+)$", 1).alias("slug"),
                        F.regexp_extract("token", "^(.*)-([a-z]+)$", 2).alias("code")).filter(F.col("code") != "")
    need = fresh.groupBy("slug").agg(F.max("_n").alias("_need")) \
        .join(used.groupBy("slug").agg(F.count(F.lit(1)).alias("_used")), "slug", "left") \
        .fillna(0, subset=["_used"])
    candidates = need.select("slug", F.explode(F.sequence(F.lit(0), F.col("_need") + F.col("_used") - 1)).alias("_k")) \
        .withColumn("code", F.expr(_code_sql("_k"))).join(used, ["slug", "code"], "left_anti")
    free = group_row_number(candidates, ["slug"], [F.col("_k").asc()], "_n")
    minted = fresh.join(free.select("slug", "_n", "code"), ["slug", "_n"]) \
        .withColumn("token", F.concat("slug", F.lit("-"), "code")).withColumn("minted", F.lit(True))
    cols = ["job_id", "source_path", "source_label", "destination_url", "destination_url_hash", "token", "minted"]
    return reused.select(*cols).unionByName(minted.select(*cols))


def link_targets(jobs: DataFrame, resumes: DataFrame) -> DataFrame:
    """Links of the base résumé for every job with link tracking on."""
    from .resumes import extract_resume_links

    rid = base_resume_id(resumes)
    links = extract_resume_links(resumes.filter(F.col("resume_id") == rid))
    j = jobs.filter(F.col("tracer_links_enabled")).select(F.col("id").alias("job_id"), F.lit(rid).alias("resume_id"))
    return j.join(F.broadcast(links), "resume_id").select("job_id", F.col("path").alias("source_path"),
                                             F.col("label").alias("source_label"),
                                             F.col("url").alias("destination_url"))


# ------------------------------------------------------- document patches

def _set_path(doc, path, value):
    import re

    parts = re.findall(r"[^.\[\]]+|\[\d+\]", path)
    node = doc
    for p in parts[:-1]:
        node = node[int(p[1:-1])] if p.startswith("[") else node[p]
    last = parts[-1]
    if last.startswith("["):
        node[int(last[1:-1])] = value
    else:
        node[last] = value


def rewrite_links(doc_text: str, mapping: list, base_url: str) -> tuple[str, int]:
    """Replace each mapped link (path -> token) with ``<base>/cv/<token>``;
    its label changes only when empty or equal to the old URL."""
    import json

    doc = json.loads(doc_text)
    count = 0
    for path, token in mapping:
        parent_path = path.rsplit(".", 1)[0]
        try:
            node = doc
            import re

            for p in re.findall(r"[^.\[\]]+|\[\d+\]", parent_path):
                node = node[int(p[1:-1])] if p.startswith("[") else node[p]
        except (KeyError, IndexError, TypeError, ValueError):
            continue
        key = path.rsplit(".", 1)[1]
        old = node.get(key).strip() if isinstance(node.get(key), str) else ""
        new = f"{base_url.rstrip('/')}/cv/{token}"
        node[key] = new
        label = node.get("label").strip() if isinstance(node.get("label"), str) else ""
        if not label or label == old:
            node["label"] = new
        count += 1
    return json.dumps(doc, ensure_ascii=False), count


REWRITE_TYPE = StructType([StructField("data", StringType()), StructField("rewritten", IntegerType())])


@F.pandas_udf(REWRITE_TYPE)
def _rewrite_udf(data: pd.Series, maps: pd.Series, base: pd.Series) -> pd.DataFrame:
    rows = []
    for text, m, url in zip(data, maps, base):
        pairs = [(x["source_path"], x["token"]) for x in m] if m is not None else []
        try:
            rows.append(rewrite_links(text, pairs, url))
        except (TypeError, ValueError):
            rows.append((text, 0))
    return pd.DataFrame(rows, columns=["data", "rewritten"])


def rewrite_resume_links(docs: DataFrame, tokens: DataFrame, base_url: str) -> DataFrame:
    """Per job: the document with tracked links and the number rewritten.

    ``docs``: ``job_id, data``; ``tokens``: ``job_id, source_path, token``.
    """
    per_job = tokens.groupBy("job_id").agg(F.collect_list(F.struct("source_path", "token")).alias("_map"))
    d = docs.join(per_job, "job_id", "left")
    r = d.withColumn("_r", _rewrite_udf("data", "_map", F.lit(base_url)))
    return r.select("job_id", F.col("_r.data").alias("data"), F.col("_r.rewritten").alias("rewritten"))


def tailor_document(doc_text: str, headline, summary, skills_json, selected) -> str:
    """Patch a base résumé: headline, summary, skills and visible projects.

    Skills replace the section's items; a skill missing fields inherits
    them from the same-named base skill (v5: else from the first).  Only
    selected projects stay visible and the projects section is shown.
    Other keys survive untouched."""
    import json

    doc = json.loads(doc_text)
    v5 = isinstance(doc.get("summary"), dict)
    if headline and headline.strip():
        doc.setdefault("basics", {})["headline"] = headline.strip()
    if summary and summary.strip():
        if v5:
            doc["summary"]["content"] = summary.strip()
        else:
            doc.setdefault("sections", {}).setdefault("summary", {})["content"] = summary.strip()
    sections = doc.setdefault("sections", {})
    try:
        new_skills = json.loads(skills_json) if skills_json else None
    except ValueError:
        new_skills = None
    if isinstance(new_skills, list):
        base_items = (sections.get("skills") or {}).get("items") or []
        by_name = {i.get("name"): i for i in base_items if isinstance(i, dict)}
        merged = []
        for s in new_skills:
            if not isinstance(s, dict):
                continue
            template = by_name.get(s.get("name")) or (base_items[0] if v5 and base_items else {})
            item = {**template, **{k: v for k, v in s.items() if v is not None}}
            merged.append(item)
        sections.setdefault("skills", {})["items"] = merged
    projects = sections.get("projects")
    if isinstance(projects, dict) and isinstance(projects.get("items"), list):
        chosen = set(selected or [])
        for item in projects["items"]:
            if isinstance(item, dict):
                if v5:
                    item["hidden"] = item.get("id") not in chosen
                else:
                    item["visible"] = item.get("id") in chosen
        if v5:
            projects["hidden"] = False
        else:
            projects["visible"] = True
    return json.dumps(doc, ensure_ascii=False)


@F.pandas_udf(StringType())
def _tailor_udf(data: pd.Series, h: pd.Series, s: pd.Series, k: pd.Series, sel: pd.Series) -> pd.Series:
    out = []
    for row in zip(data, h, s, k, sel):
        try:
            out.append(tailor_document(row[0], row[1], row[2], row[3], list(row[4]) if row[4] is not None else []))
        except (TypeError, ValueError, AttributeError):
            out.append(None)
    return pd.Series(out)


def tailor_resumes(docs: DataFrame, tailoring: DataFrame, selections: DataFrame) -> DataFrame:
    """One tailored document per job.

    ``docs``: ``job_id, data`` (the base document per job); ``tailoring``:
    ``job_id, headline, summary, skills`` (JSON text); ``selections``:
    ``job_id, project_id`` rows.
    """
    picked = selections.groupBy("job_id").agg(F.collect_list("project_id").alias("_sel"))
    d = docs.join(tailoring, "job_id", "left").join(picked, "job_id", "left")
    return d.select("job_id", _tailor_udf("data", "headline", "summary", "skills", "_sel").alias("data"))


def run_assign_link_tokens(spark: SparkSession, base: str) -> DataFrame:
    jobs, resumes = load(spark, base, "jobs"), load(spark, base, "resumes")
    return assign_link_tokens(load(spark, base, "links"), link_targets(jobs, resumes), jobs)


def run_rewrite_resume_links(spark: SparkSession, base: str, base_url: str = "https://jobs.example") -> DataFrame:
    jobs, resumes = load(spark, base, "jobs"), load(spark, base, "resumes")
    tokens = assign_link_tokens(load(spark, base, "links"), link_targets(jobs, resumes), jobs)
    rid = base_resume_id(resumes)
    docs = jobs.filter(F.col("tracer_links_enabled")).select(F.col("id").alias("job_id"), F.lit(rid).alias("resume_id")) \
        .join(F.broadcast(resumes.filter(F.col("resume_id") == rid).select("resume_id", "data")), "resume_id").drop("resume_id")
    return rewrite_resume_links(docs, tokens.select("job_id", "source_path", "token"), base_url)
