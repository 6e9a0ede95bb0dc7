"""The paged feed data source against a scripted transport."""

import json
import uuid

import pytest

from tidewater.sources.http_pages import FetchError, PagedFeed, fetch_page


def read(spark, script, pages):
    spark.dataSource.register(PagedFeed)
    params = json.dumps({"script": json.dumps(script), "run": uuid.uuid4().hex})
    return (
        spark.read.format("paged_feed").option("url", "https://feed.example/discover").option("pages", str(pages))
        .option("params", params).option("backoff_scale", "0").option("transport", "tests.scripted_feed:transport").load()
    )


def test_pages_after_retries(spark):
    rows = read(spark, {"1": [429, 200], "2": ["conn", 200], "3": [200]}, 3).collect()
    assert sorted((r["page"], r["pos"]) for r in rows) == [(p, i) for p in (1, 2, 3) for i in (0, 1)]
    first = json.loads(next(r["record"] for r in rows if r["page"] == 1 and r["pos"] == 0))
    assert list(first) == ["id", "title", "z", "a"]


def test_transient_three_times_fails(spark):
    with pytest.raises(Exception, match="status 503 after 3 attempts"):
        read(spark, {"1": [503, 503, 503]}, 1).collect()


def test_unauthorised_fails_at_once():
    calls = []

    def transport(url, params, headers):
        calls.append(1)
        return 401, {}, ""

    with pytest.raises(FetchError, match="unauthorised"):
        fetch_page(transport, "u", {}, {}, sleep=lambda s: None)
    assert len(calls) == 1


def test_backoff_and_retry_after():
    waits, answers = [], iter([(502, {}, ""), (429, {"Retry-After": "7"}, ""), (200, {}, "{}")])
    body = fetch_page(lambda u, p, h: next(answers), "u", {}, {}, sleep=waits.append)
    assert body == "{}" and waits[1] == 7.0 and 1.0 <= waits[0] <= 4.0
