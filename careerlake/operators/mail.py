"""Recruiting mail: header parsing, prefilter, body decoding and routing.

Mailbox rows are re-fetched by overlapping syncs, so every job first
collapses copies to one row per ``(provider, account_key, id)`` with a
partially aggregated ``dropDuplicates``.  Headers are read with array
functions; only the MIME-tree walk of :func:`extract_mail_bodies` runs in
Python, as an Arrow-batched pandas UDF over the payload column.

Routing turns model verdicts into decisions: a verdict's candidate index
points into the numbered list of active jobs, so the list is numbered once
with a distributed row number and joined on the index.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.ranking import global_row_number, top_k_per_group
from ..functions.text import WS, contains_any, js_round, trim_ws
from ..session import load

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
STAGES = ["applied", "recruiter_screen", "assessment", "hiring_manager_screen", "technical_interview",
          "onsite", "offer", "closed"]
STAGE_TARGETS = STAGES + ["no_change", "rejected", "withdrawn"]
KEY = ["provider", "account_key", "id"]


def unique_messages(mailbox: DataFrame) -> DataFrame:
    """One row per message; repeated fetches are identical copies."""
    return mailbox.dropDuplicates(KEY)


def header(name: str) -> Column:
    """Value of the first header named ``name`` (any case), else ''."""
    hit = F.filter(F.col("headers"), lambda h: F.lower(h["name"]) == name.lower())
    return F.coalesce(F.try_element_at(hit, F.lit(1))["value"], F.lit(""))


def rfc2822_timestamp(c: Column) -> Column:
    """Parse an RFC 2822 date-time (optional weekday, GMT/UT or numeric zone)."""
    s = F.regexp_replace(c, f"^{WS}*[A-Za-z]{{3}},{WS}*", "")
    s = F.regexp_replace(s, f"{WS}*\\([^)]*\\){WS}*\\z", "")
    s = F.regexp_replace(trim_ws(F.regexp_replace(s, f"{WS}+", " ")), "(?i) (GMT|UTC|UT|Z)\\z", " +0000")
    return F.coalesce(F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss Z")),
                      F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm Z")))


def ingest_mail_headers(mailbox: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sender address, domain and name, subject and received time per message."""
    m = unique_messages(mailbox).select(*KEY, "thread_id", header("From").alias("raw_from"),
                                        header("Subject").alias("subject"), header("Date").alias("raw_date"))
    pattern = "^(.*?)<([^>]+)>\\z"
    matched = F.col("raw_from").rlike(pattern)
    name = trim_ws(F.regexp_extract("raw_from", pattern, 1))
    addr = F.lower(trim_ws(F.when(matched, F.regexp_extract("raw_from", pattern, 2)).otherwise(F.col("raw_from"))))
    m = m.withColumn("from_address", addr)
    at = F.instr("from_address", "@")
    return m.select(
        "provider", "account_key", F.col("id").alias("message_id"), "thread_id", "from_address",
        F.when(at > 1, F.expr("substr(from_address, instr(from_address, '@') + 1)")).alias("from_domain"),
        F.when(matched & (name != ""), name).alias("sender_name"),
        "subject",
        F.coalesce(rfc2822_timestamp(F.col("raw_date")), F.lit(as_of).cast("timestamp")).alias("received_at"),
        "raw_from",
    )


HEADER_COLUMNS = ["provider", "account_key", "message_id", "thread_id", "from_address", "from_domain",
                  "sender_name", "subject", "received_at"]

# Subject phrases and sender fragments of recruiting mail, and subject
# phrases of noise that looks like it.
SUBJECT_PHRASES = [
    "application", "thank you for applying", "thanks for applying", "interview", "assessment",
    "coding challenge", "take-home", "availability", "offer", "referral", "recruiter", "hiring team",
    "regret to inform", "not moving forward", "not selected", "unable to proceed", "position has been filled",
    "hiring freeze", "position on hold", "withdrawn", "moving forward with other candidates",
]
SENDER_FRAGMENTS = [
    "careers@", "jobs@", "recruiting@", "talent@", "greenhouse.io", "greenhouse-mail.io", "ashbyhq.com",
    "smartrecruiters.com", "workablemail.com", "hire.lever.co", "myworkday.com", "workdaymail.com",
]
EXCLUDED_SUBJECTS = [
    "newsletter", "webinar", "course", "discount", "event invitation", "job search council",
    "matched new opportunities",
]


def prefilter_mail(headers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90,
                   limit: int | None = 100) -> DataFrame:
    """Recent recruiting-looking mail, newest ``limit`` per account (None: all of it)."""
    subject = F.lower(F.col("subject"))
    sender = F.lower(F.col("raw_from"))
    since = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    keep = (F.col("received_at") >= since) \
        & (contains_any(subject, SUBJECT_PHRASES) | contains_any(sender, SENDER_FRAGMENTS)) \
        & ~contains_any(subject, EXCLUDED_SUBJECTS)
    if limit is None:
        return headers.filter(keep).select("account_key", "message_id", "received_at")
    ranked = top_k_per_group(headers.filter(keep), ["account_key"],
                             [F.col("received_at").desc(), F.col("message_id").asc()], limit, "_n")
    return ranked.select("account_key", "message_id", "received_at")


# ------------------------------------------------------------- body decoding

def _decode(data):
    import base64

    if not data:
        return ""
    s = str(data).replace("-", "+").replace("_", "/")
    s += "=" * (-len(s) % 4)
    try:
        return base64.b64decode(s).decode("utf-8", errors="replace")
    except (ValueError, TypeError):
        return ""


def _html_text(html_src):
    import html
    import re

    s = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ", html_src)
    s = re.sub(r"(?is)<img\b[^>]*>", " ", s)
    s = re.sub(r"(?s)<[^>]*>", " ", s)
    s = html.unescape(s)
    return " ".join(s.split())


def _part_text(part):
    mime = str(part.get("mimeType") or "").lower()
    body = part.get("body") or {}
    data = body.get("data") if isinstance(body, dict) else None
    if not data:
        return ""
    if mime == "text/html":
        return _html_text(_decode(data))
    if mime.startswith("text/"):
        return _decode(data)
    return ""


def mime_body(payload: str | None) -> str | None:
    """Plain-text body of a JSON MIME tree (depth-first, alternatives
    resolved to plain text unless it is blank, repeated chunks dropped)."""
    import json

    if payload is None:
        return None
    try:
        root = json.loads(payload)
    except ValueError:
        return ""
    chunks, seen = [], set()

    def add(text):
        t = text.strip()
        if not t:
            return
        key = " ".join(t.lower().split())
        if key in seen:
            return
        seen.add(key)
        chunks.append(t)

    stack = [root]
    while stack:
        part = stack.pop()
        if not isinstance(part, dict):
            continue
        mime = str(part.get("mimeType") or "").lower()
        children = [c for c in (part.get("parts") or []) if isinstance(c, dict)]
        if mime == "multipart/alternative":
            plain = next((c for c in children if str(c.get("mimeType") or "").lower() == "text/plain"), None)
            if plain is not None and _part_text(plain).strip():
                add(_part_text(plain))
                continue
            rich = next((c for c in children if "text/html" in str(c.get("mimeType") or "").lower()), None)
            if rich is not None:
                add(_part_text(rich))
                continue
        add(_part_text(part))
        stack.extend(reversed(children))
    return "\n\n".join(chunks)


@F.pandas_udf(StringType())
def mime_body_udf(payloads: pd.Series) -> pd.Series:
    return payloads.map(mime_body)


def extract_mail_bodies(mailbox: DataFrame) -> DataFrame:
    """One decoded, de-duplicated body per message under a header block."""
    m = unique_messages(mailbox).select(*KEY, header("From").alias("f"), header("Subject").alias("s"),
                                        header("Date").alias("d"), "payload")
    m = m.withColumn("body", mime_body_udf("payload"))
    text = trim_ws(F.concat_ws("\n", F.concat(F.lit("From: "), "f"), F.concat(F.lit("Subject: "), "s"),
                               F.concat(F.lit("Date: "), "d"), F.lit("Body:"), F.col("body")))
    return m.select("provider", "account_key", F.col("id").alias("message_id"), "body", text.alias("email_text"))


# ------------------------------------------------------------------ routing

def message_type(target: Column) -> Column:
    return (F.when(target.isin("assessment", "hiring_manager_screen", "technical_interview", "onsite"), "interview")
            .when(target == "offer", "offer")
            .when(target.isin("rejected", "withdrawn", "closed"), "rejection")
            .when(target.isin("applied", "recruiter_screen"), "update")
            .otherwise("other"))


def candidate_jobs(jobs: DataFrame) -> DataFrame:
    """Active jobs numbered from 1, newest discovered first."""
    c = jobs.filter(F.col("status").isin("applied", "in_progress", "processing")).select("id", "discovered_at")
    return global_row_number(c, [F.col("discovered_at").desc(), F.col("id").asc()], "idx")


def route_mail(verdicts: DataFrame, mailbox: DataFrame, jobs: DataFrame) -> DataFrame:
    """Routing decision for every classified message."""
    known = mailbox.select(F.col("id").alias("message_id")).distinct()
    v = verdicts.join(known, "message_id", "left_semi")
    cands = candidate_jobs(jobs).select(F.col("idx").alias("best_match_index"), F.col("id").alias("_job"))
    v = v.withColumn("best_match_index", F.col("best_match_index").cast("long")).join(
        cands, "best_match_index", "left")
    conf = F.least(F.lit(100), F.greatest(F.lit(0), F.coalesce(js_round(F.col("confidence")), F.lit(0)))).cast("int")
    v = v.withColumn("confidence", conf)
    matched = F.col("_job").isNotNull()
    status = (F.when((F.col("confidence") >= 95) & matched, "auto_linked")
              .when((F.col("confidence") >= 50) | F.coalesce(F.col("is_relevant"), F.lit(False)), "pending_user")
              .otherwise("ignored"))
    target = F.when(F.col("stage_target").isin(STAGE_TARGETS), F.col("stage_target")).otherwise("no_change")
    return v.select("message_id", F.when(F.col("confidence") >= 50, F.col("_job")).alias("matched_job_id"),
                    "confidence", status.alias("processing_status"), target.alias("stage_target"),
                    message_type(target).alias("message_type"))


def review_inbox(routed: DataFrame, headers: DataFrame, jobs: DataFrame, limit: int = 50) -> DataFrame:
    """Per account, the newest messages awaiting review with their job."""
    pending = routed.filter(F.col("processing_status") == "pending_user") \
        .join(headers.select("message_id", "account_key", "subject", "received_at"), "message_id")
    top = top_k_per_group(pending, ["account_key"], [F.col("received_at").desc(), F.col("message_id").asc()],
                          limit, "position")
    j = jobs.select(F.col("id").alias("matched_job_id"), F.col("title").alias("job_title"),
                    F.col("employer").alias("job_employer"))
    return top.join(j, "matched_job_id", "left").select(
        "account_key", F.col("position").cast("int"), "message_id", "subject", "received_at", "matched_job_id",
        "job_title", "job_employer")


def review_decisions(routed: DataFrame, decisions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Apply approve/deny decisions (``message_id, decision, job_id``) to
    routed messages; only ``pending_user`` rows can be decided and the first
    decision per message wins (``decisions`` carries ``seq``)."""
    first = decisions.groupBy("message_id").agg(F.min(F.struct("seq", "decision", "job_id")).alias("_d")) \
        .select("message_id", F.col("_d.decision").alias("decision"), F.col("_d.job_id").alias("_given"))
    d = routed.join(first, "message_id")
    existing = jobs.select(F.col("id").alias("_target"), F.lit(True).alias("_exists"))
    d = d.withColumn("_target", F.coalesce("_given", "matched_job_id")).join(existing, "_target", "left")
    pending = F.col("processing_status") == "pending_user"
    approve = F.col("decision") == "approve"
    result = (F.when(~pending, "failed")
              .when(approve & F.col("_target").isNull(), "skipped")
              .when(approve & F.col("_exists").isNull(), "failed")
              .otherwise("succeeded"))
    ok = result == "succeeded"
    status = (F.when(ok & approve, "manual_linked").when(ok, "ignored").otherwise(F.col("processing_status")))
    match = (F.when(ok & approve, F.col("_target")).when(ok, F.lit(None).cast("string"))
             .otherwise(F.col("matched_job_id")))
    return d.select("message_id", "decision", result.alias("result"), status.alias("processing_status"),
                    match.alias("matched_job_id"), "stage_target")


def decision_totals(decided: DataFrame) -> DataFrame:
    """Succeeded, failed and skipped totals of a decision batch."""
    return decided.agg(*[F.count_if(F.col("result") == r).alias(r) for r in ("succeeded", "failed", "skipped")])


def mail_to_stage_commands(routed: DataFrame, headers: DataFrame, reason_code: str = "post_application_auto_linked",
                           status: str = "auto_linked") -> DataFrame:
    """One stage command per linked message with an actionable target."""
    r = routed.filter((F.col("processing_status") == status) & (F.col("stage_target") != "no_change")) \
        .join(headers.select("message_id", "received_at"), "message_id")
    target = F.col("stage_target")
    closing = target.isin("rejected", "withdrawn")
    return r.select(
        "message_id", F.col("matched_job_id").alias("application_id"),
        F.when(closing, F.lit("closed")).otherwise(target).alias("to_stage"),
        F.date_trunc("second", "received_at").alias("occurred_at"),
        F.when(closing, target).alias("outcome"),
        F.when(closing, target).otherwise(F.lit(reason_code)).alias("reason_code"),
        F.when(target == "applied", F.lit("Email received"))
        .otherwise(F.concat(F.lit("Logged from email: "), target)).alias("event_label"))


def sync_run_summary(mailbox: DataFrame, verdicts: DataFrame, routed: DataFrame) -> DataFrame:
    """Per account: discovered, classified, errored, relevant and matched."""
    m = unique_messages(mailbox).select("account_key", F.col("id").alias("message_id"))
    v = verdicts.select("message_id").distinct().withColumn("_v", F.lit(True))
    r = routed.select("message_id", "processing_status", "matched_job_id")
    j = m.join(v, "message_id", "left").join(r, "message_id", "left")
    agg = j.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("discovered"),
        F.count_if(F.col("_v").isNotNull()).alias("classified"),
        F.count_if(F.col("processing_status").isNotNull() & (F.col("processing_status") != "ignored"))
        .alias("relevant"),
        F.count_if(F.col("matched_job_id").isNotNull()).alias("matched"),
    )
    return agg.select("account_key", "discovered", "classified",
                      (F.col("discovered") - F.col("classified")).alias("errored"), "relevant", "matched")


# ------------------------------------------------------------------ merges

MESSAGE_KEY = ["provider", "account_key", "external_message_id"]


def classified_batch(mailbox: DataFrame, verdicts: DataFrame, jobs: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newly classified messages in the stored-message shape."""
    h = ingest_mail_headers(mailbox, as_of)
    r = route_mail(verdicts, mailbox, jobs)
    return h.join(r, "message_id").select(
        "provider", "account_key", F.col("message_id").alias("external_message_id"),
        F.col("thread_id").alias("external_thread_id"), "from_address", "from_domain", "sender_name", "subject",
        "received_at", F.col("confidence").alias("match_confidence"), "message_type", "stage_target",
        "processing_status", "matched_job_id",
        F.lit(None).cast("timestamp").alias("decided_at"), F.lit(None).cast("string").alias("decided_by"))


def upsert_messages(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a classified batch into stored messages on the three-part key.

    A stored decision other than ``pending_user`` is final and a re-synced
    message keeps its stored classification and decision fields; new and
    still-pending rows take the batch values.  ``auto_linked_now`` flags a
    row's first move into ``auto_linked``.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns])
    cond = [s[f"s_{k}"] == b[f"b_{k}"] for k in MESSAGE_KEY]
    j = s.join(b, cond, "full_outer")
    has_s = F.col("s_external_message_id").isNotNull()
    has_b = F.col("b_external_message_id").isNotNull()
    final = has_s & (F.col("s_processing_status") != "pending_user")
    take_batch = has_b & ~final & ~has_s
    cols = []
    for c in batch.columns:
        if c in MESSAGE_KEY:
            cols.append(F.coalesce(F.col(f"s_{c}"), F.col(f"b_{c}")).alias(c))
        elif c in ("processing_status", "matched_job_id", "match_confidence", "message_type", "stage_target"):
            cols.append(F.when(has_b & ~final, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in ("decided_at", "decided_by"):
            cols.append(F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            cols.append(F.when(has_b, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    new_status = F.when(has_b & ~final, F.col("b_processing_status")).otherwise(F.col("s_processing_status"))
    first_auto = (new_status == "auto_linked") & ~F.coalesce(F.col("s_processing_status") == "auto_linked",
                                                             F.lit(False))
    return j.select(*cols, first_auto.alias("auto_linked_now"))


def upgrade_legacy_messages(messages: DataFrame) -> DataFrame:
    """Fill confidence, message type and review status of messages stored
    under the legacy scheme (relevance score, free-text label, review
    status)."""
    label = F.lower(F.coalesce(F.col("classification_label"), F.lit("")))
    mtype = (F.when(label.contains("interview"), "interview").when(label.contains("offer"), "offer")
             .when(label.contains("reject"), "rejection")
             .when(label.isin("false positive", "not relevant"), "other").otherwise("update"))
    review = F.col("review_status")
    status = (F.when(review == "approved", "manual_linked")
              .when(review.isin("pending", "needs_review"), "pending_user").otherwise("ignored"))
    return messages.select(
        "*",
        F.coalesce(F.col("match_confidence"), js_round(F.col("relevance_llm_score")).cast("int"), F.lit(0))
        .alias("upgraded_confidence"),
        F.coalesce(F.col("message_type"), mtype).alias("upgraded_message_type"),
        F.coalesce(F.col("processing_status"), status).alias("upgraded_processing_status"))


# ---------------------------------------------------------------- table jobs

def _m(spark, base):
    return load(spark, base, "mailbox")


def _routed(spark, base):
    return route_mail(load(spark, base, "mail_verdicts"), _m(spark, base), load(spark, base, "jobs"))


def run_ingest_mail_headers(spark: SparkSession, base: str) -> DataFrame:
    return ingest_mail_headers(_m(spark, base)).select(*HEADER_COLUMNS)


def run_prefilter_mail(spark: SparkSession, base: str) -> DataFrame:
    return prefilter_mail(ingest_mail_headers(_m(spark, base)))


def run_extract_mail_bodies(spark: SparkSession, base: str) -> DataFrame:
    return extract_mail_bodies(_m(spark, base))


def run_route_mail(spark: SparkSession, base: str) -> DataFrame:
    return _routed(spark, base)


def run_review_inbox(spark: SparkSession, base: str) -> DataFrame:
    return review_inbox(_routed(spark, base), ingest_mail_headers(_m(spark, base)), load(spark, base, "jobs"))


def run_mail_to_stage_commands(spark: SparkSession, base: str) -> DataFrame:
    return mail_to_stage_commands(_routed(spark, base), ingest_mail_headers(_m(spark, base)))


def run_sync_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return sync_run_summary(_m(spark, base), load(spark, base, "mail_verdicts"), _routed(spark, base))


def run_upsert_messages(spark: SparkSession, base: str) -> DataFrame:
    """A first sync into an empty store followed by a second, overlapping
    sync of the same mailbox: the result equals the first merge, with no
    first auto-links flagged twice."""
    batch = classified_batch(_m(spark, base), load(spark, base, "mail_verdicts"), load(spark, base, "jobs"))
    first = upsert_messages(batch.limit(0), batch).drop("auto_linked_now")
    return upsert_messages(first, batch)


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

def _hdr(name: str) -> str:
    return f"coalesce(list_filter(headers, lambda h: lower(h.name) = '{name}')[1].value, '')"


_HEADERS_SQL = r"""
mb AS (SELECT DISTINCT ON (provider, account_key, id) * FROM mailbox),
raw AS (
  SELECT provider, account_key, id AS message_id, thread_id, """ + _hdr("from") + """ AS raw_from,
    """ + _hdr("subject") + """ AS subject, """ + _hdr("date") + r""" AS raw_date FROM mb
),
hp AS (
  SELECT *, regexp_matches(raw_from, '^(.*?)<([^>]+)>$') AS m,
    regexp_replace(regexp_replace(regexp_replace(raw_date, '^\s*[A-Za-z]{3},\s*', ''), '\s+', ' ', 'g'),
                   ' (GMT|UTC|UT|Z)$', ' +0000') AS d
  FROM raw
),
hq AS (
  SELECT *, lower(trim(CASE WHEN m THEN regexp_extract(raw_from, '^(.*?)<([^>]+)>$', 2) ELSE raw_from END))
    AS from_address
  FROM hp
),
hdr AS (
  SELECT provider, account_key, message_id, thread_id, from_address,
    CASE WHEN strpos(from_address, '@') > 1 THEN substr(from_address, strpos(from_address, '@') + 1) END
      AS from_domain,
    CASE WHEN m AND trim(regexp_extract(raw_from, '^(.*?)<([^>]+)>$', 1)) <> ''
      THEN trim(regexp_extract(raw_from, '^(.*?)<([^>]+)>$', 1)) END AS sender_name,
    subject,
    coalesce(try_strptime(trim(d), ['%d %b %Y %H:%M:%S %z', '%d %b %Y %H:%M %z']),
             TIMESTAMPTZ '2026-01-01 00:00:00+00') AS received_at,
    raw_from
  FROM hq
)"""

INGEST_MAIL_HEADERS_SQL = "WITH " + _HEADERS_SQL + """
SELECT provider, account_key, message_id, thread_id, from_address, from_domain, sender_name, subject, received_at
FROM hdr"""


def _any_contains(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


PREFILTER_MAIL_SQL = "WITH " + _HEADERS_SQL + """,
k AS (
  SELECT * FROM hdr
  WHERE received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY
    AND (""" + _any_contains("lower(subject)", SUBJECT_PHRASES) + " OR " + \
    _any_contains("lower(raw_from)", SENDER_FRAGMENTS) + """)
    AND NOT """ + _any_contains("lower(subject)", EXCLUDED_SUBJECTS) + """
)
SELECT account_key, message_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_key ORDER BY received_at DESC, message_id) AS n FROM k
) WHERE n <= 100"""

_ROUTE_SQL = """
cand AS (
  SELECT id, row_number() OVER (ORDER BY discovered_at DESC, id) AS idx FROM jobs
  WHERE status IN ('applied', 'in_progress', 'processing')
),
v AS (
  SELECT v.*, c.id AS job,
    CAST(least(100, greatest(0, coalesce(floor(v.confidence + 0.5), 0))) AS INTEGER) AS conf
  FROM mail_verdicts v LEFT JOIN cand c ON c.idx = v.best_match_index
  WHERE v.message_id IN (SELECT id FROM mailbox)
),
routed AS (
  SELECT message_id, CASE WHEN conf >= 50 THEN job END AS matched_job_id, conf AS confidence,
    CASE WHEN conf >= 95 AND job IS NOT NULL THEN 'auto_linked'
         WHEN conf >= 50 OR coalesce(is_relevant, false) THEN 'pending_user' ELSE 'ignored' END AS processing_status,
    CASE WHEN stage_target IN ('applied','recruiter_screen','assessment','hiring_manager_screen',
      'technical_interview','onsite','offer','closed','no_change','rejected','withdrawn') THEN stage_target
      ELSE 'no_change' END AS stage_target
  FROM v
),
route AS (
  SELECT *, CASE WHEN stage_target IN ('assessment','hiring_manager_screen','technical_interview','onsite')
      THEN 'interview' WHEN stage_target = 'offer' THEN 'offer'
      WHEN stage_target IN ('rejected','withdrawn','closed') THEN 'rejection'
      WHEN stage_target IN ('applied','recruiter_screen') THEN 'update' ELSE 'other' END AS message_type
  FROM routed
)"""

ROUTE_MAIL_SQL = "WITH " + _ROUTE_SQL + """
SELECT message_id, matched_job_id, confidence, processing_status, stage_target, message_type FROM route"""

REVIEW_INBOX_SQL = "WITH " + _HEADERS_SQL + "," + _ROUTE_SQL + """,
p AS (
  SELECT h.account_key, r.message_id, h.subject, h.received_at, r.matched_job_id,
    row_number() OVER (PARTITION BY h.account_key ORDER BY h.received_at DESC, r.message_id) AS position
  FROM route r JOIN hdr h USING (message_id) WHERE r.processing_status = 'pending_user'
)
SELECT p.account_key, CAST(p.position AS INTEGER) AS position, p.message_id, p.subject, p.received_at,
  p.matched_job_id, j.title AS job_title, j.employer AS job_employer
FROM p LEFT JOIN jobs j ON j.id = p.matched_job_id WHERE p.position <= 50"""

MAIL_TO_STAGE_COMMANDS_SQL = "WITH " + _HEADERS_SQL + "," + _ROUTE_SQL + """
SELECT r.message_id, r.matched_job_id AS application_id,
  CASE WHEN r.stage_target IN ('rejected', 'withdrawn') THEN 'closed' ELSE r.stage_target END AS to_stage,
  date_trunc('second', h.received_at) AS occurred_at,
  CASE WHEN r.stage_target IN ('rejected', 'withdrawn') THEN r.stage_target END AS outcome,
  CASE WHEN r.stage_target IN ('rejected', 'withdrawn') THEN r.stage_target
       ELSE 'post_application_auto_linked' END AS reason_code,
  CASE WHEN r.stage_target = 'applied' THEN 'Email received' ELSE 'Logged from email: ' || r.stage_target END
    AS event_label
FROM route r JOIN hdr h USING (message_id)
WHERE r.processing_status = 'auto_linked' AND r.stage_target <> 'no_change'"""

SYNC_RUN_SUMMARY_SQL = "WITH " + _ROUTE_SQL + """,
mb AS (SELECT DISTINCT provider, account_key, id FROM mailbox),
x AS (
  SELECT mb.account_key, mb.id, mb.id IN (SELECT message_id FROM mail_verdicts) AS classified,
    r.processing_status, r.matched_job_id
  FROM mb LEFT JOIN route r ON r.message_id = mb.id
)
SELECT account_key, count(*)::BIGINT AS discovered, count(*) FILTER (WHERE classified)::BIGINT AS classified,
  (count(*) - count(*) FILTER (WHERE classified))::BIGINT AS errored,
  count(*) FILTER (WHERE processing_status IS NOT NULL AND processing_status <> 'ignored')::BIGINT AS relevant,
  count(*) FILTER (WHERE matched_job_id IS NOT NULL)::BIGINT AS matched
FROM x GROUP BY account_key"""
