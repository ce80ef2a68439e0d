"""The discovery run: landed payloads to tailored, ready jobs.

One lazy plan chains the jobs: board readers -> per-run de-duplication and
caps -> board/country, city and employer filters -> import of unseen URLs
-> keyword scoring with the salary penalty and auto-skip -> sponsor match
-> selection of the best new jobs -> project choice and résumé tailoring.
Only jobs imported in this run compete for tailoring.  The run record
counts discovered and processed jobs in one aggregate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intake as I
from ..operators import sponsors as SP
from ..operators import tailoring as TL
from ..operators import triage as T
from ..session import checkpoint_dir, load


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy:
    the run's later steps reuse it several times, and a lost executor then
    re-reads it instead of re-parsing every payload."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class RunConfig:
    country: str = "united kingdom"
    cities: tuple = ()
    blocked_employers: tuple = ("recruit", "staffing")
    cap_per_term: int | None = None
    min_score: float = 50
    top_n: int = 10
    skip_below: float | None = 40
    as_of: dt.datetime = field(default_factory=lambda: dt.datetime(2026, 1, 1))
    run_id: str = "run-1"


def discovered_jobs(payloads: DataFrame, jobs: DataFrame, config: RunConfig) -> DataFrame:
    """New jobs of this run, as rows of the jobs table."""
    postings = I.union_sources(I.all_board_postings(payloads), config.cap_per_term)
    postings = materialize(postings.withColumn("id", F.col("job_url")))
    kept = T.filter_source_country(postings, config.country).select("id")
    kept = T.filter_by_city(postings.join(kept, "id", "left_semi"), config.cities, config.country).select("id")
    kept = T.drop_blocked_employers(postings.join(kept, "id", "left_semi"), config.blocked_employers).select("id")
    postings = postings.join(kept, "id", "left_semi").drop("id")
    new = I.import_postings(postings, jobs, config.as_of)
    return I.new_job_rows(new.withColumn("suitability_score", F.lit(None).cast("double")), jobs)


def score_and_match(new_jobs: DataFrame, sponsors: DataFrame, config: RunConfig) -> DataFrame:
    scored = T.finalize_scores(new_jobs, skip_below=config.skip_below).select(
        "id", F.col("suitability_score").alias("_s"), F.col("suitability_reason").alias("_r"),
        F.col("status").alias("_st"))
    register = SP.sponsor_snapshot(SP.load_sponsor_register(sponsors))
    matched = SP.sponsor_enrich(new_jobs, register).select("id", F.col("sponsor_match_score").alias("_m"),
                                                            F.col("sponsor_match_names").alias("_n"))
    out = new_jobs.join(scored, "id", "left").join(matched, "id", "left")
    return out.withColumn("suitability_score", F.col("_s")).withColumn("suitability_reason", F.col("_r")) \
        .withColumn("status", F.coalesce("_st", "status")).withColumn("sponsor_match_score", F.col("_m")) \
        .withColumn("sponsor_match_names", F.col("_n")).drop("_s", "_r", "_st", "_m", "_n")


def run_pipeline(payloads: DataFrame, jobs: DataFrame, sponsors: DataFrame, resumes: DataFrame,
                 config: RunConfig | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns ``(tailored, record)``: the tailored documents of the jobs
    selected in this run and a one-row run record."""
    config = config or RunConfig()
    new_jobs = materialize(score_and_match(discovered_jobs(payloads, jobs, config), sponsors, config))
    top = T.select_top_jobs(new_jobs, config.min_score, config.top_n).select(F.col("id").alias("job_id"))
    chosen = new_jobs.join(top.withColumnRenamed("job_id", "id"), "id", "left_semi")
    projects = TL.rank_projects(chosen, resumes)
    rid = TL.base_resume_id(resumes)
    docs = top.withColumn("resume_id", F.lit(rid)).join(resumes.select("resume_id", "data"), "resume_id") \
        .drop("resume_id")
    empty = top.select("job_id", F.lit(None).cast("string").alias("headline"),
                       F.lit(None).cast("string").alias("summary"), F.lit(None).cast("string").alias("skills"))
    tailored = TL.tailor_resumes(docs, empty, projects.select("job_id", "project_id"))
    tags = new_jobs.select(F.lit("discovered").alias("_t")).unionByName(
        tailored.filter(F.col("data").isNotNull()).select(F.lit("processed").alias("_t")))
    record = tags.agg(F.count_if(F.col("_t") == "discovered").alias("jobs_discovered"),
                      F.count_if(F.col("_t") == "processed").alias("jobs_processed")).select(
        F.lit(config.run_id).alias("id"), F.lit(config.as_of).cast("timestamp").alias("started_at"),
        F.lit("completed").alias("status"), "jobs_discovered", "jobs_processed")
    return tailored, record


def run_discovery_run(spark: SparkSession, base: str) -> DataFrame:
    _, record = run_pipeline(load(spark, base, "source_payloads"), load(spark, base, "jobs"),
                             load(spark, base, "sponsors"), load(spark, base, "resumes"))
    return record
