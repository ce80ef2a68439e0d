import base64
import json

import pytest

from careerlake.operators import mail as M

from .compare import assert_matches_sql
from .conftest import duck

CASES = [
    ("ingest_mail_headers", M.run_ingest_mail_headers, M.INGEST_MAIL_HEADERS_SQL),
    ("prefilter_mail", M.run_prefilter_mail, M.PREFILTER_MAIL_SQL),
    ("route_mail", M.run_route_mail, M.ROUTE_MAIL_SQL),
    ("review_inbox", M.run_review_inbox, M.REVIEW_INBOX_SQL),
    ("mail_to_stage_commands", M.run_mail_to_stage_commands, M.MAIL_TO_STAGE_COMMANDS_SQL),
    ("sync_run_summary", M.run_sync_run_summary, M.SYNC_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, fn, sql):
    assert_matches_sql(fn(spark, sf001), duck(sf001), sql)


def _b64(text):
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")


def test_mime_walk():
    # Made-up messages for the test.
    alt = {"mimeType": "multipart/alternative", "parts": [
        {"mimeType": "text/plain", "body": {"data": _b64("Short plain")}},
        {"mimeType": "text/html", "body": {"data": _b64("<p>Rich <b>html</b></p>")}}]}
    assert M.mime_body(json.dumps(alt)) == "Short plain"
    blank_plain = {"mimeType": "multipart/alternative", "parts": [
        {"mimeType": "text/plain", "body": {"data": _b64("   ")}},
        {"mimeType": "TEXT/HTML", "body": {"data": _b64("<style>x{}</style><p>Hi &amp; bye</p><img src=a>")}}]}
    assert M.mime_body(json.dumps(blank_plain)) == "Hi & bye"
    mixed = {"mimeType": "multipart/mixed", "parts": [
        {"mimeType": "text/plain", "body": {"data": _b64("Same  text")}},
        {"mimeType": "text/plain", "body": {"data": _b64("same text")}},
        {"mimeType": "application/pdf", "body": {"attachmentId": "x"}},
        {"mimeType": "multipart/related", "parts": [{"mimeType": "text/plain", "body": {"data": _b64("Deep")}}]}]}
    assert M.mime_body(json.dumps(mixed)) == "Same  text\n\nDeep"
    assert M.mime_body("not json") == ""


def test_bodies_and_headers(spark):
    payload = json.dumps({"mimeType": "text/html", "body": {"data": _b64("<html><body><p>Hello</p>"
                                                                        "<script>x()</script></body></html>")}})
    rows = [("m1", "gmail", "a", None, None, "s", [("FROM", "Jo <JO@Ex.com>"), ("subject", "Interview"),
                                                     ("Date", "Mon, 3 Mar 2025 10:00 GMT")], payload),
            ("m1", "gmail", "a", None, None, "s", [("FROM", "Jo <JO@Ex.com>"), ("subject", "Interview"),
                                                     ("Date", "Mon, 3 Mar 2025 10:00 GMT")], payload),
            ("m2", "gmail", "a", None, None, "s", [("From", "@broken")], payload)]
    df = spark.createDataFrame(rows, "id string, provider string, account_key string, thread_id string, "
                                     "internal_date string, snippet string, "
                                     "headers array<struct<name:string,value:string>>, payload string")
    h = {r["message_id"]: r for r in M.ingest_mail_headers(df).collect()}
    assert len(h) == 2
    assert h["m1"]["from_address"] == "jo@ex.com" and h["m1"]["from_domain"] == "ex.com"
    assert h["m1"]["sender_name"] == "Jo" and str(h["m1"]["received_at"]) == "2025-03-03 10:00:00"
    assert h["m2"]["from_domain"] is None and h["m2"]["subject"] == ""
    b = {r["message_id"]: r for r in M.extract_mail_bodies(df).collect()}
    assert b["m1"]["body"] == "Hello"
    assert b["m1"]["email_text"] == ("From: Jo <JO@Ex.com>\nSubject: Interview\nDate: Mon, 3 Mar 2025 10:00 GMT\n"
                                     "Body:\nHello")


def test_upsert_keeps_final_decisions(spark):
    cols = ("provider string, account_key string, external_message_id string, processing_status string, "
            "matched_job_id string, match_confidence int, message_type string, stage_target string, "
            "decided_at timestamp, decided_by string, subject string")
    stored = spark.createDataFrame([("g", "a", "1", "manual_linked", "J1", 70, "update", "applied", None, "me", "old"),
                                    ("g", "a", "2", "pending_user", None, 60, "other", "no_change", None, None, "x")],
                                   cols)
    batch = spark.createDataFrame([("g", "a", "1", "auto_linked", "J9", 99, "offer", "offer", None, None, "new"),
                                   ("g", "a", "2", "auto_linked", "J2", 97, "offer", "offer", None, None, "x"),
                                   ("g", "a", "3", "pending_user", None, 55, "other", "no_change", None, None, "y")],
                                  cols)
    out = {r["external_message_id"]: r for r in M.upsert_messages(stored, batch).collect()}
    assert out["1"]["processing_status"] == "manual_linked" and out["1"]["matched_job_id"] == "J1"
    assert out["1"]["decided_by"] == "me" and not out["1"]["auto_linked_now"]
    assert out["2"]["processing_status"] == "auto_linked" and out["2"]["auto_linked_now"]
    assert (out["2"]["stage_target"], out["2"]["match_confidence"], out["2"]["message_type"]) == ("offer", 97, "offer")
    assert out["1"]["stage_target"] == "applied"
    assert out["3"]["processing_status"] == "pending_user"
    again = M.upsert_messages(M.upsert_messages(stored, batch).drop("auto_linked_now"), batch).collect()
    assert not any(r["auto_linked_now"] for r in again)
