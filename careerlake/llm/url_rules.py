"""URL filtering by association rules.

URLs that curated rules already judge serve as labelled examples.  FP-growth
finds which combinations of URL tokens (host labels, path words, query keys)
go with *block* or *allow*; combinations with enough support and confidence
become rules.  Tokens that always come together, such as the fixed words of a
site's paths, count as one, as their combinations would double with each token.
Every mined rule is filed under one token, so a URL is compared only with rules
that it shares that token with.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import materialise
from careerlake.session import load

#: Curated rules: host, start of the path, verdict.  A host covers its subdomains.
CURATED = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
LABEL = "verdict="
_A_TO_Z = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), *_A_TO_Z)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits (struct of ``rule, verdict``), else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for at, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL; numbers become ``#`` so that pages of one kind look alike."""
    labels = F.split(host, r"\.")
    words = F.regexp_extract_all(F.regexp_replace(F.lower(path), r"\d+", "#"), F.lit(r"[^/._-]+"), F.lit(0))
    keys = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))
    tagged = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
                      F.transform(words, lambda x: F.concat(F.lit("path:"), x)),
                      F.transform(F.coalesce(keys, F.array().cast("array<string>")), lambda x: F.concat(F.lit("query:"), x)),
                      F.array(F.concat(F.lit("scheme:"), F.lower(F.substring_index(url, "://", 1)))))
    return F.array_sort(F.array_distinct(F.when(host == "", F.array().cast("array<string>")).otherwise(tagged)))


def least_support(examples: DataFrame, min_support: float, min_examples: int = 20) -> float:
    """Share of the examples that a rule needs."""
    return min(1.0, max(min_support, min_examples / max(1, examples.count())))


def merge_tokens(baskets: DataFrame, examples: DataFrame, least: float) -> DataFrame:
    """``baskets`` (``tokens``) with ``items``: their tokens in at least ``least`` of the ``examples``, those that the same examples have as one."""
    numbered = examples.withColumn("example", F.monotonically_increasing_id()).select("example", F.explode("tokens").alias("token"))
    seen_in = numbered.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("example")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "example")).alias("b")) \
        .filter(F.col("n") >= least)
    named = materialise(seen_in.withColumn("item", F.min("token").over(Window.partitionBy("n", "a", "b"))).select("token", "item"), "url-items")
    return baskets.select("tokens", F.explode("tokens").alias("token")).join(named, "token").groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items"))


def mine_rules(examples: DataFrame, min_support: float = 0.02, min_confidence: float = 0.8, min_examples: int = 20) -> DataFrame:
    """Mine ``tokens, verdict, confidence, support`` from ``examples`` (``tokens, verdict``).

    A rule needs ``min_support`` of all examples and at least ``min_examples``
    of them.  One that a shorter rule with at least its confidence implies is
    left out.
    """
    min_support = least_support(examples, min_support, min_examples)
    items = examples.select(F.array_append("tokens", F.concat(F.lit(LABEL), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = materialise(model.associationRules.filter(F.col("consequent")[0].startswith(LABEL) & ~F.exists(
        "antecedent", lambda x: x.startswith(LABEL))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(LABEL) + 1, 99).alias("verdict"),
        "confidence", "support"), "url-rules")
    # A general rule reaches the special ones through any of its tokens.
    general = rules.select(F.col("tokens").alias("_tokens"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_confidence"),
                           F.col("tokens")[0].alias("token"))
    implied = rules.select("*", F.explode("tokens").alias("token")).join(general, "token").filter(
        (F.size("_tokens") < F.size("tokens")) & (F.col("_verdict") == F.col("verdict"))
        & (F.col("_confidence") >= F.col("confidence")) & (F.size(F.array_except("_tokens", "tokens")) == 0)).select("tokens", "verdict").distinct()
    return materialise(rules.join(implied, ["tokens", "verdict"], "left_anti"), "url-rules-pruned")


def match_rules(baskets: DataFrame, rules: DataFrame, examples: DataFrame) -> DataFrame:
    """The best mined rule of each basket: ``tokens, mined`` (struct), rows without a rule left out.

    Each rule is filed under its token that the fewest examples have.
    """
    often = examples.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = rules.select("tokens", "verdict", "confidence", "support", F.explode("tokens").alias("token")).join(often, "token") \
        .withColumn("place", F.row_number().over(Window.partitionBy("tokens", "verdict").orderBy("count", "token"))).filter("place = 1") \
        .select("token", F.col("tokens").alias("rule_tokens"), "verdict", "confidence", "support")
    best = F.max(F.struct("confidence", "support", F.size("rule_tokens").alias("length"), (F.col("verdict") == "block").alias("blocks"),
                          "rule_tokens", "verdict"))
    return baskets.select("tokens", F.explode("tokens").alias("token")).join(materialise(filed, "url-rule-index"), "token") \
        .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0).groupBy("tokens").agg(best.alias("mined"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = CURATED, min_support: float = 0.02,
               min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id, url``).

    Returns ``page_id, host, path, rule, verdict, confidence``.  Curated rules
    win; they need no confidence.  Other URLs get the verdict of the mined rule
    with the highest confidence, then support, and ``default`` where none fits.
    Null URLs and URLs without ``://`` have an empty host and path and get
    ``default``.  Repeated rows are judged alike; further columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    seen = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    seen = materialise(seen.select("page_id", "host", "path", curated_rule(F.col("host"), F.col("path"), rules).alias("curated"),
                                   url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")), "urls")
    labelled = seen.filter("curated is not null").select("tokens", "curated.verdict")
    least = least_support(labelled, min_support) * labelled.count()
    merged = materialise(merge_tokens(seen.select("tokens").distinct(), labelled, least), "url-baskets")
    examples = materialise(labelled.join(merged, "tokens", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict"), "url-examples")
    mined = mine_rules(examples, min_support, min_confidence)
    verdicts = match_rules(merged.select(F.col("items").alias("tokens")).distinct(), mined, examples).withColumnRenamed("tokens", "items")
    verdicts = materialise(merged.join(verdicts, "items").select(F.col("tokens").alias("_tokens"), "mined"), "url-verdicts")
    return seen.join(verdicts, F.col("curated").isNull() & (F.col("tokens") == F.col("_tokens")), "left").select(
        "page_id", "host", "path", "curated.rule", F.coalesce("curated.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        "mined.confidence")


def run_judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for every page's URL."""
    return judge_urls(load(spark, base_dir, "pages").select("page_id", "url"))
