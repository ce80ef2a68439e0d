import datetime as dt

from pyspark.sql import functions as F
from careerlake.operators import clicks as C

from .compare import assert_matches_sql
from .conftest import duck


def test_click_totals(spark, sf001):
    assert_matches_sql(C.run_click_totals(spark, sf001), duck(sf001), C.CLICK_TOTALS_SQL)


def test_click_daily(spark, sf001):
    assert_matches_sql(C.run_click_daily(spark, sf001), duck(sf001), C.CLICK_DAILY_SQL)


def test_link_stats(spark, sf001):
    assert_matches_sql(C.run_link_stats(spark, sf001), duck(sf001), C.LINK_STATS_SQL)


def test_top_jobs(spark, sf001):
    assert_matches_sql(C.run_top_jobs_by_clicks(spark, sf001), duck(sf001), C.TOP_JOBS_BY_CLICKS_SQL)


def test_top_links(spark, sf001):
    assert_matches_sql(C.run_top_links_by_clicks(spark, sf001), duck(sf001), C.TOP_LINKS_BY_CLICKS_SQL)


def test_job_link_summary(spark, sf001):
    assert_matches_sql(C.run_job_link_summary(spark, sf001), duck(sf001), C.JOB_LINK_SUMMARY_SQL)


def test_link_drilldown(spark, sf001):
    assert_matches_sql(C.run_link_drilldown(spark, sf001), duck(sf001), C.LINK_DRILLDOWN_SQL)


def test_click_fingerprints(spark, sf001):
    assert_matches_sql(C.run_click_fingerprints(spark, sf001), duck(sf001), C.CLICK_FINGERPRINTS_SQL)


def test_approx_unique_opens_within_bound(spark, sf001):
    approx = {r["day"]: r for r in C.run_approx_daily_unique_opens(spark, sf001).collect()}
    exact = C.click_daily(C.filter_clicks(C._clicks(spark, sf001), dt.datetime(1970, 1, 1),
                                          dt.datetime(2100, 1, 1))).collect()
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["day"]]
        assert a["clicks"] == r["clicks"]
        assert abs(a["approx_unique_opens"] - r["unique_opens"]) <= 0.05 * r["unique_opens"]


def test_visitor_rules(spark):
    rows = [
        ("t", dt.datetime(2025, 3, 1, 10, 0, 0, 500000), "::ffff:203.0.113.42",
         "Mozilla/5.0 (compatible) LinkedInBot/1.0", "https://mail.example.com/thread/123"),
        ("t", dt.datetime(2025, 3, 1, 11), "2001:db8::1", "Mozilla/5.0 (compatible; Googlebot/2.1)",
         "https://MAIL.Example.com:8443/x"),
        ("t", dt.datetime(2025, 3, 1, 12), None, None, "not a url"),
        ("t", dt.datetime(2025, 3, 1, 12), "  ", "  ", "android-app://com.example.app/"),
        ("t", dt.datetime(2025, 3, 1, 12), "10.1.2.3", "iPad Safari/604", "https://x.example:443/"),
    ]
    visits = spark.createDataFrame(rows, "token string, clicked_at timestamp, ip string, "
                                         "user_agent string, referrer string") \
        .withColumn("request_id", F.lit("r"))
    links = spark.createDataFrame([("L1", "t", "J1", "https://cv.example/", True, dt.datetime(2025, 1, 1))],
                                  "id string, token string, job_id string, destination_url string, "
                                  "is_active boolean, updated_at timestamp")
    out = C.enrich_clicks(visits, links).orderBy("clicked_at", "referrer_host").collect()
    assert out[0]["is_likely_bot"] and out[0]["ua_family"] == "bot"
    assert out[0]["referrer_host"] == "mail.example.com"
    assert out[0]["clicked_at"] == dt.datetime(2025, 3, 1, 10, 0, 0)
    assert not out[1]["is_likely_bot"] and out[1]["referrer_host"] == "mail.example.com:8443"
    fps = {r["ip_prefix"] for r in C.click_fingerprints(visits).collect()}
    assert {"203.0.113.0/24", "2001:db8:1::/64", "10.1.2.0/24", None} <= fps
    blank = [r for r in out if r["referrer_host"] in (None, "com.example.app")]
    assert all(r["unique_fingerprint_hash"] is None for r in blank)
    assert out[-1]["device_type"] == "tablet" and out[-1]["referrer_host"] == "x.example"


def test_click_breakdown_sums(spark, sf001):
    from pyspark.sql import functions as F

    out = C.run_click_breakdown(spark, sf001)
    totals = C.run_click_totals(spark, sf001).collect()[0]
    per_dim = out.groupBy("dimension").agg(F.sum("clicks").alias("c")).collect()
    assert len(per_dim) == 4 and all(r["c"] == totals["clicks"] for r in per_dim)
    assert out.filter(F.col("value").isNull()).count() == 0
