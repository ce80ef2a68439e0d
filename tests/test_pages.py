import pytest

from careerlake.operators import pages as PG

from .compare import assert_matches_sql
from .conftest import duck


def test_backfill_against_sql(spark, sf001):
    assert_matches_sql(PG.run_backfill_descriptions(spark, sf001), duck(sf001), PG.BACKFILL_DESCRIPTIONS_SQL)


def test_backfill_replaces_poor(spark):
    long_text = "word " * 40
    html = (f"<html><head><style>p{{}}</style></head><body><script>var t='</p>';</script>"
            f"<main><p>{long_text}&amp;lt;ok&amp;gt;</p></main><footer>f</footer></body></html>")
    jobs = spark.createDataFrame([("1", "u1", None), ("2", "u1", "x" * 150), ("3", "u1", "Visa sponsorship info: Yes"),
                                  ("4", "u2", None)], "id string, job_url string, job_description string")
    pages = spark.createDataFrame([(9, "u1", html), (3, "u1", html), (1, "u2", "<body>short</body>")],
                                  "page_id long, url string, html string")
    out = {r["id"]: r for r in PG.backfill_descriptions(jobs, pages).collect()}
    assert out["1"]["replaced"] and out["1"]["job_description"].endswith("<ok>")
    assert not out["2"]["replaced"] and out["3"]["replaced"]
    assert not out["4"]["replaced"] and out["4"]["job_description"] is None


TEXT = ["We build tools that millions of people rely on each day, and we look for someone to join us.",
        "You will design services, review the work of others and keep what runs in good health."]


@pytest.mark.parametrize("body", [
    "<nav><a href=/>Home</a> <a href=/j>Jobs</a></nav><main><h1>Engineer</h1><p>{}</p><ul><li>Python<li>Spark</ul><p>{}</p></main><footer>© 2025 <a>Terms</a></footer>",
    "<div class=x1><a>Home</a><a>All our jobs in engineering and data</a></div><div><div>Engineer</div>{}<br>Python<br>Spark<br>{}</div><div><a>Similar: Data engineer, remote</a></div>",
    "<table><tr><td><a>One</a><br><a>Two</a></td><td><b>Engineer</b><p>{}<p>Python<p>Spark<p>{}</td></tr></table><script>var text = '<p>not shown, though it is quite a long text';</script>",
])
def test_main_text_of_several_layouts(body):
    lines = PG.page_content(f"<html><body>{body.format(*TEXT)}</body></html>").split("\n")
    assert [line for line in lines if line != "Engineer"] == [TEXT[0], "Python", "Spark", TEXT[1]]


def test_page_describes_itself():
    html = """<title> Engineer &amp; more </title><meta property="og:title" content="Engineer &amp; more"><meta name=description content="A job"><meta property="og:site_name" content="Acme">
              <p>Short"""
    assert PG.page_content(html) == "Title: Engineer & more\nSite: Acme\nSummary: A job\n\nShort"
    assert (PG.page_content("plain"), PG.page_content(""), PG.page_content(None), PG.page_content("<a><script>x")) == ("plain", "", None, "")
