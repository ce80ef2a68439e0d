"""Fetched job pages: description backfill and page-content extraction.

``backfill_descriptions`` is all native regex work inside the JVM.
``extract_page_content`` finds a page's main text by how dense its blocks of
text are, whatever names a site gives its elements.  Each page goes through the
standard library's HTML parser in an Arrow-batched pandas UDF; Spark partitions
the pages across executors.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import WS, col_of, trim_ws
from ..session import load

POOR_DESCRIPTION_PREFIX = "Visa sponsorship info:"
PAGE_TEXT_LIMIT = 8000


def page_text(html) -> Column:
    """Readable text of a page: scripts and styles dropped, inside of the
    first ``<main>`` (else ``<body>``, else all), tags to spaces, five
    entities decoded, white space collapsed, cut at 8,000 characters."""
    h = F.regexp_replace(col_of(html), "(?is)<(script|style)[^>]*>.*?</\\1>", "")
    main = F.regexp_extract(h, "(?is)<main[^>]*>(.*?)</main>", 1)
    body = F.regexp_extract(h, "(?is)<body[^>]*>(.*?)</body>", 1)
    has_main = h.rlike("(?is)<main[^>]*>(.*?)</main>")
    has_body = h.rlike("(?is)<body[^>]*>(.*?)</body>")
    t = F.when(has_main, main).when(has_body, body).otherwise(h)
    t = F.regexp_replace(t, "<[^>]+>", " ")
    for entity, char in [("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')]:
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = trim_ws(F.regexp_replace(t, f"{WS}+", " "))
    return F.when(F.length(t) > PAGE_TEXT_LIMIT, F.concat(F.substring(t, 1, PAGE_TEXT_LIMIT), F.lit("..."))) \
        .otherwise(t)


def backfill_descriptions(jobs: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace poor descriptions with the fetched page's text when it is
    longer than 100 characters."""
    first_page = pages.groupBy(F.col("url").alias("job_url")).agg(F.min(F.struct("page_id", "html")).alias("_p"))
    j = jobs.select("id", "job_url", "job_description").join(first_page, "job_url", "left")
    text = page_text(F.col("_p.html"))
    d = F.col("job_description")
    poor = d.isNull() | (F.length(d) < 100) | d.startswith(POOR_DESCRIPTION_PREFIX)
    replace = poor & F.col("_p").isNotNull() & (F.length(text) > 100)
    return j.select("id", F.when(replace, text).otherwise(d).alias("job_description"),
                    F.coalesce(replace, F.lit(False)).alias("replaced"))


# ------------------------------------------------------------ page content

#: Elements whose text is never shown, and those that stand in a line with the text around them.
HIDDEN = {"script", "style", "noscript", "template", "svg"}
INLINE = {"a", "abbr", "b", "code", "em", "font", "i", "mark", "small", "span", "strong", "sub", "sup", "u", "wbr"}
#: Characters of text that a block needs to count as content; linked ones count against it.
BLOCK_COST = 25
CONTENT_LIMIT = 50_000
#: What pages say about themselves, by the names that they use for it.
ABOUT = {"title": "Title", "og:title": "Title", "og:site_name": "Site", "author": "Author", "description": "Summary", "og:description": "Summary"}


class _Blocks(HTMLParser):
    """A page as blocks of text, each with the number of its characters that are links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.about = [], {}
        self.words, self.linked, self.inside = [], 0, []

    def end_block(self):
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((text, self.linked))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        named = dict(attrs)
        if tag == "meta":
            self.about.setdefault((named.get("property") or named.get("name") or "").lower(), named.get("content") or "")
        if tag in HIDDEN or tag in ("a", "title"):
            self.inside.append(tag)
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag in self.inside:  # ends what was left open in it, too
            del self.inside[len(self.inside) - 1 - self.inside[::-1].index(tag):]
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data):
        if "title" in self.inside:
            self.about["title"] = self.about.get("title", "") + data
        elif not HIDDEN.intersection(self.inside):
            self.words.append(data)
            self.linked += len(data.strip()) if "a" in self.inside else 0


def main_blocks(blocks: list[tuple[str, int]]) -> list[str]:
    """The run of blocks with the most text of its own.

    Menus, notices and footers are short or made of links, so they lower the sum
    of a run that would take them in.  A page without any longer text is kept whole.
    """
    best, span, total, start = 0, (0, len(blocks)), 0, 0
    for i, (text, linked) in enumerate(blocks):
        if total <= 0:
            total, start = 0, i
        total += len(text) - 2 * linked - BLOCK_COST
        if total > best:
            best, span = total, (start, i + 1)
    return [text for text, _ in blocks[slice(*span)]]


def page_content(html: str | None) -> str | None:
    """What a page says about itself, one labelled line each, and its main text, one line per block."""
    if html is None:
        return None
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    about: dict[str, str] = {}
    for name, label in ABOUT.items():
        value = " ".join(page.about.get(name, "").split())
        if value and value not in about:
            about[value] = label
    lines = [f"{label}: {value}" for value, label in about.items()]
    return "\n".join([*lines, *([""] if lines else []), *main_blocks(page.blocks)])[:CONTENT_LIMIT]


@F.pandas_udf(StringType())
def _content_udf(html: pd.Series) -> pd.Series:
    return html.map(page_content)


def extract_page_content(pages: DataFrame) -> DataFrame:
    """Labelled plain text of every page (at most 50,000 characters)."""
    return pages.select("page_id", "url", _content_udf("html").alias("content"))


# ---------------------------------------------------------------- table jobs

def run_backfill_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return backfill_descriptions(load(spark, base, "jobs"), load(spark, base, "pages"))


def run_extract_page_content(spark: SparkSession, base: str) -> DataFrame:
    return extract_page_content(load(spark, base, "pages"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

BACKFILL_DESCRIPTIONS_SQL = r"""
WITH fp AS (SELECT url, arg_min(html, page_id) AS html FROM pages GROUP BY url),
s AS (
  SELECT j.id, j.job_description AS d, fp.html IS NOT NULL AS has_page,
    regexp_replace(fp.html, '(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', '', 'g') AS h
  FROM jobs j LEFT JOIN fp ON fp.url = j.job_url
),
t AS (
  SELECT *, CASE WHEN regexp_matches(h, '(?is)<main[^>]*>(.*?)</main>') THEN regexp_extract(h, '(?is)<main[^>]*>(.*?)</main>', 1)
                 WHEN regexp_matches(h, '(?is)<body[^>]*>(.*?)</body>') THEN regexp_extract(h, '(?is)<body[^>]*>(.*?)</body>', 1)
                 ELSE h END AS inner_html
  FROM s
),
u AS (
  SELECT *, trim(regexp_replace(replace(replace(replace(replace(replace(
      regexp_replace(inner_html, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'),
      '&quot;', '"'), '\s+', ' ', 'g')) AS txt
  FROM t
),
v AS (SELECT *, CASE WHEN length(txt) > 8000 THEN substr(txt, 1, 8000) || '...' ELSE txt END AS pt FROM u)
SELECT id,
  CASE WHEN (d IS NULL OR length(d) < 100 OR starts_with(d, 'Visa sponsorship info:')) AND has_page AND length(pt) > 100
       THEN pt ELSE d END AS job_description,
  coalesce((d IS NULL OR length(d) < 100 OR starts_with(d, 'Visa sponsorship info:')) AND has_page AND length(pt) > 100,
           false) AS replaced
FROM v"""
