"""A paged HTTP feed as a Spark data source: one input partition per page, fetched with retries.

    spark.dataSource.register(PagedFeed)
    spark.read.format("paged_feed").option("url", "https://host/discover").option("pages", 3).load()

Each task fetches one page and emits one row per element of the page's ``results`` array:
``page``, ``pos`` (0-based) and ``record`` (the element as JSON text, key order kept).

Retry rules: at most ``attempts`` tries (3).  401 fails at once.  429, 500, 502, 503 and 504
wait ``2 ** (attempt - 1)`` seconds plus up to 3 s of jitter (or the server's Retry-After when
given) and fail after the last try.  A connection error retries without waiting.  Any other
status fails the page, and with it the read, so a run never silently loses a page.

The transport is pluggable: option ``transport`` names a ``module:function`` taking
``(url, params, headers)`` and returning ``(status, headers, body)``; the default uses urllib.
The number of pages bounds the partitions, so the request rate is bounded as well.
"""

from __future__ import annotations

import importlib
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Statuses that are retried after a wait.
RETRY_STATUSES = (429, 500, 502, 503, 504)


class FetchError(RuntimeError):
    """A page could not be fetched under the retry rules."""


def urllib_transport(url: str, params: dict, headers: dict):
    full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
    request = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=30) as response:
            return response.status, dict(response.headers), response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")


def resolve(name: str | None):
    if not name:
        return urllib_transport
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def fetch_page(transport, url: str, params: dict, headers: dict, attempts: int = 3, backoff_scale: float = 1.0,
               sleep=time.sleep) -> str:
    """The body of one page under the retry rules, or :class:`FetchError`."""
    for attempt in range(1, attempts + 1):
        try:
            status, response_headers, body = transport(url, params, headers)
        except (ConnectionError, TimeoutError, urllib.error.URLError):
            if attempt == attempts:
                raise FetchError(f"connection failed {attempts} times: {url} {params}")
            continue
        if status == 200:
            return body
        if status == 401:
            raise FetchError(f"unauthorised: {url}")
        if status in RETRY_STATUSES:
            if attempt == attempts:
                raise FetchError(f"status {status} after {attempts} attempts: {url} {params}")
            retry_after = (response_headers or {}).get("Retry-After")
            wait = float(retry_after) if retry_after else 2 ** (attempt - 1) + random.uniform(0, 3)
            sleep(wait * backoff_scale)
            continue
        raise FetchError(f"unexpected status {status}: {url} {params}")
    raise FetchError(f"no attempt made: {url}")


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.pages = int(options.get("pages", "1"))
        self.attempts = int(options.get("attempts", "3"))
        self.backoff_scale = float(options.get("backoff_scale", "1.0"))
        self.params = json.loads(options.get("params", "{}"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.transport = options.get("transport")

    def partitions(self):
        return [InputPartition(page) for page in range(1, self.pages + 1)]

    def read(self, partition):
        page = partition.value
        params = {**self.params, "page": page}
        body = fetch_page(resolve(self.transport), self.url, params, self.headers, self.attempts, self.backoff_scale)
        for pos, record in enumerate(json.loads(body).get("results", [])):
            yield page, pos, json.dumps(record, ensure_ascii=False, separators=(",", ":"))


class PagedFeed(DataSource):
    """``spark.read.format("paged_feed")``: numbered pages of a JSON feed, one partition per page."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return "page int, pos int, record string"

    def reader(self, schema):
        return PagedFeedReader(self.options)
