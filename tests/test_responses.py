"""Recorded API responses with odd bodies, looping chains and replaced links. All bodies are made up for the test."""

import datetime as dt
import json

from stagewise.plans import ingest

PAGES = "request_path string, attempt int, fetched_at timestamp, status_code int, body string"


def responses(spark, *rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(path, attempt, at, 200, body) for path, attempt, body in rows], PAGES)


def page(next_path=None, **fields):
    link = {"paging": {"next": f"https://host/spi/v3/{next_path}"}} if next_path else {}
    return json.dumps(fields | link)


def test_page_linked_from_a_replaced_response_is_no_start(spark, tmp_path):
    rows = responses(spark, ("jobs?limit=1", 1, page("jobs?p=2", jobs=[1])), ("jobs?limit=1", 2, page("jobs?p=3", jobs=[1])),
                     ("jobs?p=2", 1, page(jobs=[1])), ("jobs?p=3", 1, "busy"), ("jobs?p=3", 2, page(jobs=[1, 2])))
    rows.write.parquet(f"{tmp_path}/api_pages.parquet")
    found = [tuple(r) for r in ingest.page_chain_audit(spark, str(tmp_path)).collect()]
    assert found == [("jobs?limit=1", 2, 3, 1, True, "jobs?p=3")]


def test_candidate_beside_an_error_is_stored(spark, tmp_path):
    rows = responses(spark, ("candidates/a", 1, page(error="Not found", candidate={"name": "Ana"})), ("candidates/a", 2, "busy"),
                     ("candidates/b", 1, '{"error": "Not found"}'), ("candidates/c", 1, None))
    rows.write.parquet(f"{tmp_path}/api_pages.parquet")
    found = {r.id: (r.outcome, r.name) for r in ingest.candidate_detail_lookup(spark, str(tmp_path)).collect()}
    assert found == {"a": ("stored", "Ana"), "b": ("not_found", None), "c": ("failed", None)}
