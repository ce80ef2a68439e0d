"""Posting intake: union of board readers, de-duplication and import.

``union_sources`` concatenates every board's canonical postings and removes
repeats within each extraction run (first arrival wins).  ``import_postings``
inserts the first posting per exact URL that the jobs table does not already
hold.  Both first-wins rules are ``min(struct(seq, pos, ...))`` aggregates,
so a URL landed many times is pre-aggregated before the shuffle instead of
being collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import top_k_per_group
from ..functions.urls import canonical_url, stable_id
from ..session import load
from ..sources import postings as P

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
POSTING_FIELDS = ["source_job_id", "title", "employer", "job_url", "application_link", "location", "salary",
                  "salary_min_amount", "salary_max_amount", "salary_currency", "salary_interval", "is_remote",
                  "job_description", "job_type", "job_function", "date_posted", "deadline", "skills"]
ID_KEYED_SOURCES = ["adzuna", "hiringcafe", "ukvisajobs"]
UNION_COLUMNS = ["seq", "pos", "run_id", "source", "search_term", "source_job_id", "title", "employer", "job_url"]


def all_board_postings(payloads: DataFrame) -> DataFrame:
    """Canonical postings of every board reader, tagged with run and term."""
    parts = [
        P.ingest_aggregator_postings(payloads), P.ingest_adzuna_postings(payloads),
        P.ingest_hiringcafe_postings(payloads), P.ingest_ukvisajobs_postings(payloads),
        P.ingest_startupjobs_postings(payloads), P.ingest_korean_api_postings(payloads),
    ]
    out = None
    for part in parts:
        if "pos" not in part.columns:
            part = part.withColumn("pos", F.lit(0))
        part = part.withColumn("pos", F.col("pos").cast("int"))
        cols = ["seq", "pos", "run_id", "search_term", "source"] + [c for c in POSTING_FIELDS if c in part.columns]
        part = part.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def union_sources(postings: DataFrame, cap: int | None = None) -> DataFrame:
    """Keep the first arrival per (run, source, dedup key); optionally cap
    rows per (run, source, search term)."""
    key = F.when(F.col("source").isin(ID_KEYED_SOURCES), F.coalesce("source_job_id", "job_url")) \
        .otherwise(F.col("job_url"))
    others = [c for c in postings.columns if c not in ("seq", "pos", "run_id", "source")]
    first = postings.withColumn("_key", key).groupBy("run_id", "source", "_key").agg(
        F.min(F.struct("seq", "pos", *others)).alias("_r"))
    kept = first.select("run_id", "source", "_r.*")
    if cap is not None:
        kept = top_k_per_group(kept, ["run_id", "source", "search_term"], [F.col("seq"), F.col("pos")], cap,
                               "_n").drop("_n")
    return kept


def import_postings(postings: DataFrame, jobs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New discovered jobs: first posting per exact URL, minus stored URLs."""
    others = [c for c in postings.columns if c not in ("seq", "pos", "job_url")]
    winners = postings.groupBy("job_url").agg(F.min(F.struct("seq", "pos", *others)).alias("_r")) \
        .select("job_url", "_r.*")
    fresh = winners.join(jobs.select("job_url"), "job_url", "left_anti")
    return fresh.withColumn("status", F.lit("discovered")) \
        .withColumn("discovered_at", F.lit(as_of).cast("timestamp"))


IMPORT_COLUMNS = ["job_url", "seq", "pos", "source", "title", "employer", "status", "discovered_at"]


def new_job_rows(imported: DataFrame, jobs: DataFrame) -> DataFrame:
    """Imported postings shaped as jobs rows with ids derived from the URL."""
    cols = [c for c in jobs.columns]
    out = imported.withColumn("id", stable_id("job_url")) \
        .withColumn("created_at", F.col("discovered_at")).withColumn("updated_at", F.col("discovered_at")) \
        .withColumn("tracer_links_enabled", F.lit(False))
    present = [c for c in cols if c in out.columns]
    return out.select(*present).unionByName(jobs.limit(0), allowMissingColumns=True).select(*cols)


def write_import(postings: DataFrame, jobs: DataFrame, out_dir: str,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> dict:
    """Write the next jobs snapshot (stored rows unchanged plus new rows) to
    a new folder and report created and skipped counts."""
    imported = import_postings(postings, jobs, as_of)
    new_rows = new_job_rows(imported, jobs)
    jobs.unionByName(new_rows).write.mode("errorifexists").parquet(out_dir)
    created = new_rows.count()
    total = postings.count()
    return {"created": created, "skipped": total - created}


def skip_known_urls(candidates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Candidates whose canonical URL matches no stored URL's canonical form."""
    known = jobs.select(canonical_url("job_url").alias("canonical_url")).filter(
        F.col("canonical_url").isNotNull()).distinct()
    c = candidates.withColumn("canonical_url", canonical_url("job_url"))
    return c.join(known, "canonical_url", "left_anti").select("seq", "pos", "source", "job_url", "canonical_url")


# ---------------------------------------------------------------- table jobs

def _union(spark, base):
    return union_sources(all_board_postings(load(spark, base, "source_payloads")))


def run_union_sources(spark: SparkSession, base: str) -> DataFrame:
    return _union(spark, base).select(*UNION_COLUMNS)


def run_import_postings(spark: SparkSession, base: str) -> DataFrame:
    return import_postings(_union(spark, base), load(spark, base, "jobs")).select(*IMPORT_COLUMNS)


def run_skip_known_urls(spark: SparkSession, base: str) -> DataFrame:
    return skip_known_urls(_union(spark, base), load(spark, base, "jobs"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

def _union_sql() -> str:
    """Postings of the aggregator and Adzuna readers (their check statements)
    de-duplicated as in ``union_sources``, for the boards they cover."""
    from ..sources.postings import INGEST_ADZUNA_POSTINGS_SQL, INGEST_AGGREGATOR_POSTINGS_SQL

    return f"""
agg AS ({INGEST_AGGREGATOR_POSTINGS_SQL}),
adz AS ({INGEST_ADZUNA_POSTINGS_SQL}),
allp AS (
  SELECT a.seq, 0 AS pos, s.run_id, a.source, s.search_term, a.source_job_id, a.title, a.employer, a.job_url
  FROM agg a JOIN source_payloads s USING (seq)
  UNION ALL
  SELECT a.seq, a.pos, s.run_id, a.source, s.search_term, a.source_job_id, a.title, a.employer, a.job_url
  FROM adz a JOIN source_payloads s USING (seq)
),
keyed AS (
  SELECT *, CASE WHEN source = 'adzuna' THEN coalesce(source_job_id, job_url) ELSE job_url END AS k FROM allp
),
u AS (
  SELECT * EXCLUDE (k, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, source, k ORDER BY seq, pos) AS rn FROM keyed
  ) WHERE rn = 1
)"""


UNION_SOURCES_BOARDS_SQL = "WITH " + _union_sql() + "\nSELECT * FROM u"
