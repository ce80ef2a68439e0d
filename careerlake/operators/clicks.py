"""Résumé-link click analytics.

Raw redirect hits (``link_visits``) are enriched once into click records and
then aggregated into totals, daily series, per-link and per-job measures and
leaderboards.  ``link_visits`` is the largest table and one token may carry a
large share of it, so:

* the visit -> link join is an equi-join on ``token`` that Catalyst may
  broadcast when the link table is small, and otherwise sort-merges with
  adaptive skew-join splitting of hot tokens;
* every measure is an algebraic aggregate (partial aggregation before the
  shuffle); the exact distinct count is planned by Spark as a two-level
  aggregate on (key, fingerprint);
* rankings over whole tables use a range-partitioned sort, never a
  single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import visitors as V
from ..functions.text import trim_ws
from ..functions.ranking import global_row_number, group_row_number
from ..session import load

DEFAULT_FROM = dt.datetime(2024, 1, 1, 0, 0, 0)
DEFAULT_TO = dt.datetime(2025, 12, 31, 23, 59, 59)


def click_fingerprints(visits: DataFrame) -> DataFrame:
    """IP prefix and daily visitor fingerprint source of every visit.

    The fingerprint is ``prefix|agent|UTC day`` with ``na`` for a missing
    part; it is null when both the prefix and the agent are missing.
    """
    ua = V.user_agent("user_agent")
    prefix = V.ip_prefix("ip")
    day = F.date_format(F.col("clicked_at"), "yyyy-MM-dd")
    lua = F.lower(ua)
    source = F.when(
        prefix.isNotNull() | (ua != ""),
        F.concat_ws("|", F.coalesce(prefix, F.lit("na")),
                    F.when(lua == "", F.lit("na")).otherwise(lua), day))
    return visits.select("token", "clicked_at", prefix.alias("ip_prefix"),
                         source.alias("fingerprint_source"))


def active_links(links: DataFrame) -> DataFrame:
    """The links whose visits count as clicks: active ones with an HTTP(S) destination."""
    return links.filter(
        F.col("is_active")
        & (F.col("destination_url").startswith("http://") | F.col("destination_url").startswith("https://"))
    ).select(F.col("id").alias("link_id"), "token", "job_id")


def _enriched(visits: DataFrame, links: DataFrame) -> DataFrame:
    """Click records with link and job ids (internal, wider form).

    The classification is SQL text over named columns (one expression parse
    per column instead of a client call per operator).
    """
    v = visits.select(
        "token", F.date_trunc("second", F.col("clicked_at")).alias("clicked_at"), "request_id", "referrer",
        F.expr(V.USER_AGENT_SQL.format(c="user_agent")).alias("_ua"), trim_ws(F.col("ip")).alias("_tip"))
    # The lower-cased agent comes out of a generator: a pushed-down bot
    # filter then reads it as a column instead of re-deriving it per word.
    v = v.select("*", F.explode(F.array(F.lower("_ua"))).alias("_lua")) \
        .withColumn("_clean", F.expr(V.CLEAN_IP_SQL.format(c="_tip"))) \
        .withColumn("_prefix", F.expr(V.IP_PREFIX_SQL)).drop("_tip", "_clean") \
        .withColumn("is_likely_bot", F.expr(V.BOT_SQL.format(c="_lua")))
    v = v.withColumn("_fp", F.expr(V.FINGERPRINT_SQL))
    joined = v.join(active_links(links), "token")
    # The bot flag feeds both its own column and the browser family, so the
    # optimizer keeps it as one computed column.
    return joined.select(
        "link_id", "job_id", "token", "clicked_at", "request_id", "is_likely_bot",
        F.expr(V.DEVICE_SQL.format(c="_lua")).alias("device_type"),
        F.expr(V.FAMILY_AFTER_BOT_SQL.format(c="_lua")).alias("ua_family"),
        F.expr(V.OS_SQL.format(c="_lua")).alias("os_family"),
        V.url_host("referrer").alias("referrer_host"),
        F.sha2(F.col("_prefix"), 256).alias("ip_hash"),
        F.sha2(F.col("_fp"), 256).alias("unique_fingerprint_hash"),
    )


def visits_between(visits: DataFrame, start=None, end=None) -> DataFrame:
    """Visits whose click time, floored to the second, lies in [start, end]
    -- written on the raw column so the Parquet scan can skip row groups."""
    start = start or DEFAULT_FROM
    end = end or DEFAULT_TO
    return visits.filter((F.col("clicked_at") >= F.lit(start).cast("timestamp"))
                         & (F.col("clicked_at") < F.lit(end + dt.timedelta(seconds=1)).cast("timestamp")))


CLICK_COLUMNS = ["link_id", "clicked_at", "request_id", "is_likely_bot", "device_type",
                 "ua_family", "os_family", "referrer_host", "ip_hash", "unique_fingerprint_hash"]


def enrich_clicks(visits: DataFrame, links: DataFrame) -> DataFrame:
    """Click records for hits on active links with an HTTP(S) destination.

    Raw IP and user agent are reduced to classifications and hashes.
    """
    return _enriched(visits, links).select(*CLICK_COLUMNS)


def write_clicks(clicks: DataFrame, path: str) -> None:
    """Write click records partitioned by UTC day (no raw IP or agent)."""
    (clicks.select(*CLICK_COLUMNS)
     .withColumn("day", F.to_date("clicked_at"))
     .hint("rebalance", "day")  # a day with very many clicks is split
     .write.mode("overwrite").partitionBy("day").parquet(path))


def filter_clicks(clicks: DataFrame, start=DEFAULT_FROM, end=DEFAULT_TO,
                  include_bots: bool = False, job_id: str | None = None) -> DataFrame:
    """The shared click filter: inclusive time range, optional job, bots off."""
    cond = F.col("clicked_at").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    if not include_bots:
        cond = cond & ~F.col("is_likely_bot")
    if job_id is not None:
        cond = cond & (F.col("job_id") == job_id)
    return clicks.filter(cond)


def measures() -> list[Column]:
    """clicks, unique_opens, bot_clicks (human_clicks is derived after)."""
    return [
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("unique_fingerprint_hash").alias("unique_opens"),
        F.count_if(F.col("is_likely_bot")).alias("bot_clicks"),
    ]


def with_human(df: DataFrame) -> DataFrame:
    return df.withColumn("human_clicks", F.col("clicks") - F.col("bot_clicks"))


MEASURE_COLUMNS = ["clicks", "unique_opens", "bot_clicks", "human_clicks"]


def click_totals(clicks: DataFrame) -> DataFrame:
    """One row of click measures (zeros when nothing passes the filter)."""
    return with_human(clicks.agg(*measures())).select(*MEASURE_COLUMNS)


def click_daily(clicks: DataFrame) -> DataFrame:
    """Click measures per UTC day; days without clicks are absent."""
    out = clicks.groupBy(F.to_date("clicked_at").alias("day")).agg(*measures())
    return with_human(out).select("day", *MEASURE_COLUMNS)


def link_stats(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Measures and last click for every link, unclicked ones included.

    Clicks are filtered and aggregated before the join, so the outer join
    sees one row per clicked link.
    """
    per_link = clicks.groupBy("link_id").agg(*measures(), F.max("clicked_at").alias("last_clicked_at"))
    base = links.select(F.col("id").alias("link_id"), "job_id", F.col("updated_at").alias("_upd"))
    out = base.join(per_link, "link_id", "left").fillna(0, subset=["clicks", "unique_opens", "bot_clicks"])
    out = with_human(out)
    ranked = global_row_number(out, [F.col("clicks").desc(), F.col("last_clicked_at").desc_nulls_last(),
                                     F.col("_upd").desc(), F.col("link_id").asc()], "rank")
    return ranked.select("link_id", "job_id", "rank", "last_clicked_at", *MEASURE_COLUMNS)


def job_link_summary(stats: DataFrame, mode: str = "human") -> DataFrame:
    """Per job: links, summed link measures and last activity of active links."""
    active = (F.col("human_clicks") > 0) if mode == "human" else (F.col("clicks") > 0)
    return stats.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(active).alias("active_links"),
        F.max(F.when(active, F.col("last_clicked_at"))).alias("last_activity_at"),
        *[F.sum(c).cast("long").alias(c) for c in MEASURE_COLUMNS],
    )


def _clamp_k(k: int) -> int:
    return max(1, min(500, int(k)))


def _small_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    # Applied after a top-k limit of at most 500 rows.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_jobs_by_clicks(clicks: DataFrame, jobs: DataFrame, k: int = 20) -> DataFrame:
    """Leaderboard of jobs by clicks, then last click; top ``k`` (1..500)."""
    per_job = clicks.groupBy("job_id").agg(*measures(), F.max("clicked_at").alias("last_clicked_at"))
    per_job = per_job.join(jobs.select(F.col("id").alias("job_id"), "title", "employer"), "job_id")
    order = [F.col("clicks").desc(), F.col("last_clicked_at").desc(), F.col("job_id").asc()]
    top = per_job.orderBy(*order).limit(_clamp_k(k))
    top = _small_rank(with_human(top), order)
    return top.select("rank", "job_id", "title", "employer", "last_clicked_at", *MEASURE_COLUMNS)


def top_links_by_clicks(clicks: DataFrame, links: DataFrame, jobs: DataFrame, k: int = 20) -> DataFrame:
    """Leaderboard of links by clicks with link and job details; top ``k``."""
    per_link = clicks.groupBy("link_id").agg(*measures(), F.max("clicked_at").alias("last_clicked_at"))
    dims = links.select(F.col("id").alias("link_id"), "token", "source_path", "source_label",
                        "destination_url", "job_id") \
        .join(jobs.select(F.col("id").alias("job_id"), "title", "employer"), "job_id")
    per_link = per_link.join(dims, "link_id")
    order = [F.col("clicks").desc(), F.col("last_clicked_at").desc(), F.col("link_id").asc()]
    top = per_link.orderBy(*order).limit(_clamp_k(k))
    top = _small_rank(with_human(top), order)
    return top.select("rank", "link_id", "token", "source_path", "source_label", "destination_url",
                      "title", "employer", "last_clicked_at", *MEASURE_COLUMNS)


def link_drilldown(stats: DataFrame, links: DataFrame, mode: str = "human") -> DataFrame:
    """Order each job's links: active ones by recency and engagement, then
    inactive ones by destination URL."""
    engaged = "human_clicks" if mode == "human" else "clicks"
    active = F.col(engaged) > 0
    df = stats.join(links.select(F.col("id").alias("link_id"), "destination_url"), "link_id") \
        .withColumn("active", active)
    order = [
        F.col("active").desc(),
        F.when(F.col("active"), F.col("last_clicked_at")).desc_nulls_last(),
        F.when(F.col("active"), F.col("unique_opens")).desc_nulls_last(),
        F.when(F.col("active"), F.col(engaged)).desc_nulls_last(),
        F.when(~F.col("active"), F.col("destination_url")).asc_nulls_last(),
        F.col("link_id").asc(),
    ]
    out = group_row_number(df, ["job_id"], order, "position")
    return out.select("job_id", F.col("position").cast("int").alias("position"), "link_id", "active")


def approx_daily_unique_opens(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Human clicks per UTC day with an estimate of distinct visitors.

    Each day gets one HyperLogLog sketch: fixed memory per day, merged from
    partial sketches.  With 2**14 buckets the standard error is 0.8%, so that
    an error of 5% lies six deviations away.
    """
    return clicks.filter(~F.col("is_likely_bot")).groupBy(F.to_date("clicked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("unique_fingerprint_hash", lg_config_k)), F.lit(0)).cast("double").alias("approx_unique_opens"))


# ---------------------------------------------------------------- table jobs

def _clicks(spark: SparkSession, base: str, bounded: bool = False) -> DataFrame:
    visits = load(spark, base, "link_visits")
    if bounded:
        visits = visits_between(visits)
    return _enriched(visits, load(spark, base, "links"))


def run_enrich_clicks(spark: SparkSession, base: str) -> DataFrame:
    return enrich_clicks(load(spark, base, "link_visits"), load(spark, base, "links"))


def run_click_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    return click_fingerprints(load(spark, base, "link_visits"))


def run_click_totals(spark: SparkSession, base: str) -> DataFrame:
    return click_totals(filter_clicks(_clicks(spark, base, True)))


def run_click_daily(spark: SparkSession, base: str) -> DataFrame:
    return click_daily(filter_clicks(_clicks(spark, base, True)))


def run_link_stats(spark: SparkSession, base: str) -> DataFrame:
    return link_stats(load(spark, base, "links"), filter_clicks(_clicks(spark, base, True)))


def run_job_link_summary(spark: SparkSession, base: str) -> DataFrame:
    return job_link_summary(run_link_stats(spark, base))


def run_top_jobs_by_clicks(spark: SparkSession, base: str) -> DataFrame:
    return top_jobs_by_clicks(filter_clicks(_clicks(spark, base, True)), load(spark, base, "jobs"))


def run_top_links_by_clicks(spark: SparkSession, base: str) -> DataFrame:
    return top_links_by_clicks(filter_clicks(_clicks(spark, base, True)), load(spark, base, "links"),
                               load(spark, base, "jobs"))


def run_link_drilldown(spark: SparkSession, base: str) -> DataFrame:
    return link_drilldown(run_link_stats(spark, base), load(spark, base, "links"))


def run_approx_daily_unique_opens(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_unique_opens(_clicks(spark, base))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

_CLICKS_SQL = r"""
lk AS (
  SELECT id AS link_id, token, job_id FROM links
  WHERE is_active AND (starts_with(destination_url, 'http://') OR starts_with(destination_url, 'https://'))
),
v1 AS (
  SELECT token, date_trunc('second', clicked_at) AS clicked_at, request_id, referrer,
    coalesce(regexp_replace(user_agent, '^\s+|\s+$', '', 'g'), '') AS ua,
    regexp_replace(ip, '^\s+|\s+$', '', 'g') AS tip
  FROM link_visits
),
v2 AS (
  SELECT *, CASE WHEN starts_with(tip, '::ffff:') THEN substr(tip, 8) ELSE tip END AS clean,
    lower(ua) AS lua FROM v1
),
v3 AS (
  SELECT *, array_to_string(list_filter(string_split(clean, ':'), lambda x: x <> '')[1:4], ':') AS g6 FROM v2
),
v4 AS (
  SELECT *, CASE
      WHEN tip IS NULL OR tip = '' THEN NULL
      WHEN regexp_matches(clean, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
        THEN regexp_extract(clean, '^([0-9]+\.[0-9]+\.[0-9]+)\.', 1) || '.0/24'
      WHEN contains(clean, ':') AND g6 <> '' THEN g6 || '::/64'
    END AS prefix
  FROM v3
),
v5 AS (
  SELECT *, CASE WHEN prefix IS NOT NULL OR ua <> '' THEN
      coalesce(prefix, 'na') || '|' || CASE WHEN lua = '' THEN 'na' ELSE lua END || '|'
      || strftime(clicked_at AT TIME ZONE 'UTC', '%Y-%m-%d') END AS fp,
    regexp_matches(lua, '\b(bot|crawler|spider|preview|scanner|security|headless|curl|wget|slackbot|discordbot|facebookexternalhit|whatsapp|skypeuripreview|linkedinbot|googleimageproxy)\b') AS bot
  FROM v4
),
clicks AS (
  SELECT lk.link_id, lk.job_id, v5.clicked_at, v5.request_id, v5.bot AS is_likely_bot,
    sha256(v5.prefix) AS ip_hash, sha256(v5.fp) AS unique_fingerprint_hash
  FROM v5 JOIN lk USING (token)
),
fc AS (
  SELECT * FROM clicks
  WHERE clicked_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00'
    AND NOT is_likely_bot
)"""

_MEASURES_SQL = """count(*)::BIGINT AS clicks,
  count(DISTINCT unique_fingerprint_hash)::BIGINT AS unique_opens,
  count(*) FILTER (WHERE is_likely_bot)::BIGINT AS bot_clicks,
  (count(*) - count(*) FILTER (WHERE is_likely_bot))::BIGINT AS human_clicks"""

CLICK_TOTALS_SQL = "WITH " + _CLICKS_SQL + "\nSELECT " + _MEASURES_SQL + " FROM fc"

CLICK_DAILY_SQL = ("WITH " + _CLICKS_SQL + "\nSELECT CAST(clicked_at AT TIME ZONE 'UTC' AS DATE) AS day, "
                   + _MEASURES_SQL + " FROM fc GROUP BY 1")

LINK_STATS_SQL = "WITH " + _CLICKS_SQL + """,
per AS (SELECT link_id, max(clicked_at) AS last_clicked_at, """ + _MEASURES_SQL + """ FROM fc GROUP BY link_id)
SELECT l.id AS link_id, l.job_id,
  row_number() OVER (ORDER BY coalesce(p.clicks, 0) DESC, p.last_clicked_at DESC NULLS LAST,
                     l.updated_at DESC, l.id) AS rank,
  p.last_clicked_at, coalesce(p.clicks, 0)::BIGINT AS clicks, coalesce(p.unique_opens, 0)::BIGINT AS unique_opens,
  coalesce(p.bot_clicks, 0)::BIGINT AS bot_clicks, coalesce(p.human_clicks, 0)::BIGINT AS human_clicks
FROM links l LEFT JOIN per p ON p.link_id = l.id"""

TOP_JOBS_BY_CLICKS_SQL = "WITH " + _CLICKS_SQL + """,
per AS (SELECT job_id, max(clicked_at) AS last_clicked_at, """ + _MEASURES_SQL + """ FROM fc GROUP BY job_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY p.clicks DESC, p.last_clicked_at DESC, p.job_id) AS INTEGER) AS rank,
    p.job_id, j.title, j.employer, p.last_clicked_at, p.clicks, p.unique_opens, p.bot_clicks, p.human_clicks
  FROM per p JOIN jobs j ON j.id = p.job_id
)
SELECT * FROM r WHERE rank <= 20"""

TOP_LINKS_BY_CLICKS_SQL = "WITH " + _CLICKS_SQL + """,
per AS (SELECT link_id, max(clicked_at) AS last_clicked_at, """ + _MEASURES_SQL + """ FROM fc GROUP BY link_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY p.clicks DESC, p.last_clicked_at DESC, p.link_id) AS INTEGER) AS rank,
    p.link_id, l.token, l.source_path, l.source_label, l.destination_url, j.title, j.employer,
    p.last_clicked_at, p.clicks, p.unique_opens, p.bot_clicks, p.human_clicks
  FROM per p JOIN links l ON l.id = p.link_id JOIN jobs j ON j.id = l.job_id
)
SELECT * FROM r WHERE rank <= 20"""

JOB_LINK_SUMMARY_SQL = "WITH " + _CLICKS_SQL + """,
per AS (SELECT link_id, max(clicked_at) AS last_clicked_at, """ + _MEASURES_SQL + """ FROM fc GROUP BY link_id),
ls AS (
  SELECT l.id AS link_id, l.job_id, p.last_clicked_at, coalesce(p.clicks, 0) AS clicks,
    coalesce(p.unique_opens, 0) AS unique_opens, coalesce(p.bot_clicks, 0) AS bot_clicks,
    coalesce(p.human_clicks, 0) AS human_clicks
  FROM links l LEFT JOIN per p ON p.link_id = l.id
)
SELECT job_id, count(*)::BIGINT AS links, count(*) FILTER (WHERE human_clicks > 0)::BIGINT AS active_links,
  max(last_clicked_at) FILTER (WHERE human_clicks > 0) AS last_activity_at,
  sum(clicks)::BIGINT AS clicks, sum(unique_opens)::BIGINT AS unique_opens,
  sum(bot_clicks)::BIGINT AS bot_clicks, sum(human_clicks)::BIGINT AS human_clicks
FROM ls GROUP BY job_id"""

LINK_DRILLDOWN_SQL = "WITH " + _CLICKS_SQL + """,
per AS (SELECT link_id, max(clicked_at) AS last_clicked_at, """ + _MEASURES_SQL + """ FROM fc GROUP BY link_id),
ls AS (
  SELECT l.id AS link_id, l.job_id, l.destination_url, p.last_clicked_at,
    coalesce(p.unique_opens, 0) AS unique_opens, coalesce(p.human_clicks, 0) AS human_clicks
  FROM links l LEFT JOIN per p ON p.link_id = l.id
)
SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY (human_clicks > 0) DESC,
    CASE WHEN human_clicks > 0 THEN last_clicked_at END DESC NULLS LAST,
    CASE WHEN human_clicks > 0 THEN unique_opens END DESC NULLS LAST,
    CASE WHEN human_clicks > 0 THEN human_clicks END DESC NULLS LAST,
    CASE WHEN human_clicks = 0 THEN destination_url END ASC NULLS LAST, link_id) AS INTEGER) AS position,
  link_id, human_clicks > 0 AS active
FROM ls"""

CLICK_FINGERPRINTS_SQL = "WITH " + _CLICKS_SQL.replace(
    "date_trunc('second', clicked_at) AS clicked_at", "clicked_at") + """
SELECT token, clicked_at, prefix AS ip_prefix, fp AS fingerprint_source FROM v5"""


# ------------------------------------------------------------ breakdowns

BREAKDOWN_DIMENSIONS = ["device_type", "ua_family", "os_family", "referrer_host"]


def click_breakdown(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per value of each visitor dimension
    (device, browser family, OS, referrer host; null host as ``(direct)``).

    Every click is exploded into one row per dimension and aggregated once,
    so all four breakdowns share a single shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               (F.coalesce(F.col(d), F.lit("(direct)")) if d == "referrer_host" else F.col(d))
                               .alias("value")) for d in BREAKDOWN_DIMENSIONS])
    e = clicks.select(F.explode(pairs).alias("p"), "unique_fingerprint_hash", "is_likely_bot") \
        .select("p.dimension", "p.value", "unique_fingerprint_hash", "is_likely_bot")
    out = e.groupBy("dimension", "value").agg(*measures())
    return with_human(out).select("dimension", "value", *MEASURE_COLUMNS)


def run_click_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return click_breakdown(filter_clicks(_clicks(spark, base, True)))
