"""Model replies, model calls and bulk job actions.

Model calls are the one place where per-row work leaves the JVM: the
caller's function receives pandas batches inside ``mapInPandas`` on rows
that do not yet have a result (an anti-join skips everything already
answered), with retries and linear back-off per batch.  Replies are parsed
natively: fences stripped, the outermost object cut out, validity tested by
``try_parse_json``, with a regex repair path for malformed replies.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonvals as J

from .triage import FALLBACK_REASON, keyword_score_column

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


#: What a sloppy JSON text consists of.  A quote ends a single-quoted string only where a value may end.
#: A comma before a closing bracket and a bare word before a colon are one token with it.
TOKEN = r"""(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.|'(?!\s*(?:[,:}\]]|\z)))*'|/\*.*?\*/|//[^\n]*|,\s*[}\]]|[{}\[\],:]|[^\s"'{}\[\],:/]+(?:\s*:)?"""
WORDS = {"true": "true", "false": "false", "null": "null", "none": "null", "undefined": "null", "nan": "null"}


def _quoted(content: Column) -> Column:
    """A JSON string of ``content``, which may hold plain quotes and line breaks."""
    content = F.regexp_replace(content, r"(?s)\\'", "'")
    content = F.regexp_replace(content, r'(?s)(\\.)|"', r'$1\\"')  # a quote gets a backslash; what has one gets another quote, taken back next
    content = F.regexp_replace(content, r'(?s)(\\[^"])\\"', "$1")
    return F.concat(F.lit('"'), content, F.lit('"'))


def mend_json(text: Column) -> Column:
    """Valid JSON of an object written with comments, single quotes, bare words, Python's constants or commas too many.

    The text is split into tokens first, so what stands inside strings stays.
    """
    def token(t: Column) -> Column:
        word = F.lower(t)
        constant = F.lit(None).cast("string")
        for name, value in WORDS.items():
            constant = F.when(word == name, value).otherwise(constant)
        return F.when(t.startswith('"') | t.rlike(r"^([{}\[\]:]|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?)\z"), t).when(t.startswith(","), F.right(t, F.lit(1))) \
            .when(t.startswith("'"), _quoted(F.substr(t, F.lit(2), F.length(t) - 2))) \
            .when(t.endswith(":"), F.concat(_quoted(F.regexp_replace(t, r"\s*:\z", "")), F.lit(":"))).otherwise(F.coalesce(constant, _quoted(t)))

    tokens = F.filter(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: ~t.startswith("//") & ~t.startswith("/*"))
    return F.regexp_replace(F.array_join(F.transform(tokens, token), " "), r"[\x00-\x1F]", " ")


def parse_model_responses(replies: DataFrame, repair: bool = False) -> DataFrame:
    """Structured ``score`` and ``reason`` from raw replies (``id, reply``)
    with ``ok``, the parse method and an error for rows that fail."""
    text = F.regexp_replace(F.coalesce("reply", F.lit("")), "```(?:json|JSON)?", "")
    body = F.regexp_extract(text, "(?s)\\{.*\\}", 0)
    r = replies.select("id", body.alias("_body"), text.alias("_text"))
    r = r.withColumn("_v", F.try_parse_json(F.when(F.col("_body") != "", F.col("_body"))))
    if repair:
        r = r.withColumn("_v2", F.try_parse_json(F.when(F.col("_body") != "", mend_json(F.col("_body")))))
    else:
        r = r.withColumn("_v2", F.lit(None).cast("variant"))
    is_obj = F.coalesce(F.schema_of_variant("_v"), F.lit("")).startswith("OBJECT")
    is_obj2 = F.coalesce(F.schema_of_variant("_v2"), F.lit("")).startswith("OBJECT")
    r = r.withColumn("method", F.when(is_obj, "json").when(is_obj2, "repaired"))
    v = F.when(is_obj, F.col("_v")).otherwise(F.col("_v2"))
    r = r.withColumn("_doc", v)
    x = J.extract(r, "_doc", {"score": "$.score", "reason": "$.reason"}, ["id", "method", "_text"])
    score = J.number("score")
    reason = J.text("reason")
    if repair:
        rx_score = F.regexp_extract("_text", "\"?score\"?\\s*[:=]\\s*(-?[0-9]+(?:\\.[0-9]+)?)", 1)
        rx_reason = F.regexp_extract("_text", "\"?reason\"?\\s*[:=]\\s*\"([^\"]*)\"", 1)
        use_rx = F.col("method").isNull() & (rx_score != "")
        score = F.when(use_rx, rx_score.cast("double")).otherwise(score)
        reason = F.when(use_rx, F.nullif(rx_reason, F.lit(""))).otherwise(reason)
        method = F.when(use_rx, F.lit("regex")).otherwise(F.col("method"))
    else:
        method = F.col("method")
    out = x.select("id", method.alias("method"), score.alias("score"), reason.alias("reason"))
    return out.select("id", F.col("method").isNotNull().alias("ok"), "method", "score", "reason",
                      F.when(F.col("method").isNull(), F.lit("unparsable reply")).alias("error"))


RESULT_SCHEMA = "key string, value string, error string, attempts int"


def model_enrich(inputs: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], key: str = "key",
                 existing: DataFrame | None = None, retries: int = 3, backoff_seconds: float = 0.0,
                 parallelism: int | None = None) -> DataFrame:
    """Apply ``fn`` (a pandas batch -> Series of result strings) to rows of
    ``inputs`` that have no result in ``existing``.

    Each batch is retried up to ``retries`` times with linear back-off; a
    batch that still fails is halved until only the failing rows are left,
    which yield an error row each.  The number
    of partitions bounds how many calls run at once.
    """
    todo = inputs if existing is None else inputs.join(existing.select(key), key, "left_anti")
    if parallelism:
        todo = todo.repartition(parallelism, key)

    def answered(pdf):
        """The batch's result, or the last error once all attempts have failed."""
        error = None
        for attempt in range(1, retries + 1):
            try:
                return pd.DataFrame({"key": pdf[key].astype(str), "value": list(fn(pdf)), "error": None, "attempts": attempt})
            except Exception as exc:  # the caller's function may raise anything
                error = f"{type(exc).__name__}: {exc}"
                if backoff_seconds:
                    time.sleep(backoff_seconds * attempt)
        return error

    def run(batches):
        for batch in batches:
            waiting = [batch]
            while waiting:
                pdf = waiting.pop()
                result = answered(pdf)
                if isinstance(result, pd.DataFrame):
                    yield result
                elif len(pdf) > 1:  # halve until only the rows that fail are left
                    waiting += [pdf.iloc[len(pdf) // 2:], pdf.iloc[:len(pdf) // 2]]
                else:
                    yield pd.DataFrame({"key": pdf[key].astype(str), "value": None, "error": result, "attempts": retries})

    return todo.mapInPandas(run, RESULT_SCHEMA)


# ------------------------------------------------------------- bulk actions

ACTIONS = ["skip", "move_to_ready", "rescore"]


def bulk_job_actions(jobs: DataFrame, actions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run skip, move-to-ready or rescore on many jobs with per-job guards.

    ``actions``: ``job_id, action``.  Ids are de-duplicated (first action
    by ``seq`` when given).  Skip needs ``discovered`` or ``ready``;
    move-to-ready needs ``discovered`` and marks the job processed; rescore
    needs anything but ``processing`` and replaces score and reason without
    auto-skipping.  One result row per requested job."""
    first = F.min(F.struct("seq", "action"))["action"] if "seq" in actions.columns else F.min("action")
    a = actions.groupBy("job_id").agg(first.alias("action"))
    j = a.join(jobs.withColumnRenamed("id", "job_id"), "job_id", "left")
    st = F.col("status")
    allowed = (F.when(F.col("action") == "skip", st.isin("discovered", "ready"))
               .when(F.col("action") == "move_to_ready", st == "discovered")
               .when(F.col("action") == "rescore", st != "processing")
               .otherwise(F.lit(False)))
    error = (F.when(st.isNull(), F.lit("not_found"))
             .when(~F.col("action").isin(ACTIONS), F.lit("unknown_action"))
             .when(~allowed, F.concat(F.lit("invalid_status:"), st)))
    ok = error.isNull()
    new_status = (F.when(ok & (F.col("action") == "skip"), F.lit("skipped"))
                  .when(ok & (F.col("action") == "move_to_ready"), F.lit("ready")).otherwise(st))
    score = keyword_score_column(F.col("title"), F.col("job_description")).cast("double")
    new_score = F.when(ok & (F.col("action") == "rescore"), score).otherwise(F.col("suitability_score"))
    reason = F.when(ok & (F.col("action") == "rescore"), F.lit(FALLBACK_REASON)) \
        .otherwise(F.col("suitability_reason"))
    return j.select("job_id", "action", ok.alias("ok"), error.alias("error"), new_status.alias("status"),
                    new_score.alias("suitability_score"), reason.alias("suitability_reason"),
                    F.when(ok & (F.col("action") == "move_to_ready"), F.lit(as_of).cast("timestamp"))
                    .otherwise(F.col("processed_at")).alias("processed_at"))


def bulk_totals(results: DataFrame) -> DataFrame:
    return results.agg(F.count(F.lit(1)).alias("requested"), F.count_if("ok").alias("succeeded"),
                       F.count_if(~F.col("ok")).alias("failed"))


