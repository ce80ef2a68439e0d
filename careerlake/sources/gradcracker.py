"""Gradcracker postings from landed listing and detail pages.

Listing pages hold one ``article`` card per job (title link, employer logo
alt text, disciplines, a deadline pill and labelled salary / location /
degree / start values); detail pages hold the description.  Cards and
details are extracted per page in an Arrow-batched pandas UDF and joined on
the job URL.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.html_tree import TreeBuilder, node_text
from ..session import load
from .listing_cards import _descendants, select

LABELS = {"Salary": "salary", "Location": "location", "Degree required": "degree_required",
          "Starting": "starting"}
CARD_FIELDS = ["title", "job_url", "employer", "employer_url", "disciplines", "deadline", *LABELS.values()]


def _tree(html):
    b = TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except (AssertionError, ValueError):
        pass
    return b.root


def _absolute(href, base):
    if not href:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return href


def listing_cards(html: str | None, url: str | None) -> list[dict]:
    """Job cards of one listing page."""
    root = _tree(html)
    out = []
    for art in _descendants(root):
        if art.tag != "article" or "wire:key" not in art.attrs:
            continue
        link = next(iter(select(art, "h2 a")), None)
        img = next(iter(select(art, "figure img")), None)
        emp_link = next(iter(select(art, "figure a")), None)
        h3 = next(iter(select(art, "h3")), None)
        deadline = None
        for div in select(art, "div"):
            text = node_text(div)
            if "Deadline:" in text:
                deadline = text.replace("Deadline:", "", 1).split("\n")[0].strip() or None
                break
        card = {"title": (node_text(link).strip() or None) if link else None,
                "job_url": _absolute(link.attrs.get("href"), url) if link else None,
                "employer": (img.attrs.get("alt", "").strip() or None) if img else None,
                "employer_url": _absolute(emp_link.attrs.get("href"), url) if emp_link else None,
                "disciplines": (node_text(h3).strip() or None) if h3 else None,
                "deadline": deadline}
        for key in LABELS.values():
            card[key] = None
        nodes = [n for n in _descendants(art)]
        for i, n in enumerate(nodes):
            if n.tag == "dt" and node_text(n).strip() in LABELS:
                sib = [c for c in n.parent.children if not isinstance(c, str)]
                j = sib.index(n)
                if j + 1 < len(sib) and sib[j + 1].tag == "dd":
                    card[LABELS[node_text(n).strip()]] = " ".join(node_text(sib[j + 1]).split()) or None
        out.append(card)
    return out


CARD_TYPE = ArrayType(StructType([StructField(n, StringType()) for n in CARD_FIELDS]))


@F.pandas_udf(CARD_TYPE)
def _cards_udf(html: pd.Series, url: pd.Series) -> pd.Series:
    return pd.Series([listing_cards(h, u) for h, u in zip(html, url)])


def detail_description(html: str | None) -> str | None:
    node = next(iter(select(_tree(html), ".body-content")), None)
    return (node_text(node).strip() or None) if node else None


@F.pandas_udf(StringType())
def _detail_udf(html: pd.Series) -> pd.Series:
    return html.map(detail_description)


def is_gradcracker(url_col):
    return F.lower(F.regexp_extract(url_col, "^[A-Za-z]+://([^/?#:]+)", 1)).rlike("(^|\\.)gradcracker\\.com$")


def ingest_gradcracker(pages: DataFrame, application_links: DataFrame | None = None) -> DataFrame:
    """Postings from listing cards joined with their detail pages.

    ``application_links`` (``job_url, application_link``) carries the apply
    link recorded when the page was landed."""
    g = pages.filter(is_gradcracker(F.col("url")))
    cards = g.select(F.explode(_cards_udf("html", "url")).alias("c")).select("c.*") \
        .filter(F.col("job_url").isNotNull())
    details = g.select(F.col("url").alias("job_url"), _detail_udf("html").alias("job_description"))
    out = cards.join(details, "job_url")
    if application_links is not None:
        out = out.join(application_links, "job_url", "left")
    else:
        out = out.withColumn("application_link", F.lit(None).cast("string"))
    return out.withColumn("source", F.lit("gradcracker"))


def run_ingest_gradcracker(spark: SparkSession, base: str) -> DataFrame:
    return ingest_gradcracker(load(spark, base, "pages"))


