"""Fetch report pages from a paged search service, one Spark task per term.

Registered as the data source ``search_pages``. Options: ``url`` (endpoint),
``terms`` (comma-separated product terms), ``page_size`` (default 100), ``cap``
(reports per term, default 500), ``pause`` (seconds between pages of a term,
default 0.5) and ``timeout`` (seconds per request, default 30).

Each term pages by ``skip`` until the service answers 404, a page has no
results, or ``cap`` reports were fetched; a short page does not end a term. Any
other HTTP error fails the task. The rows are the raw page responses
(term, skip, page_limit, status, fetched_at, body), the same shape as a
recorded page table, so the page-replay ingest lands them with the same rules.
Land the pages once (write them) before ingesting, so that a retried action
does not fetch again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "term string, skip int, page_limit int, status int, fetched_at timestamp_ntz, body string"

# fetch(url, term, limit, skip, timeout) -> (HTTP status, body text)
PageFetcher = Callable[[str, str, int, int, float], tuple[int, str]]


def search_expression(term: str) -> str:
    """The service's query for reports whose drug list names ``term``."""
    return f'patient.drug.medicinalproduct:"{term}"'


def http_fetch(url: str, term: str, limit: int, skip: int, timeout: float) -> tuple[int, str]:
    query = urllib.parse.urlencode({"search": search_expression(term), "limit": limit, "skip": skip})
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


def fetch_term_pages(
    fetch: PageFetcher, url: str, term: str, page_size: int, cap: int, pause: float, timeout: float
) -> Iterator[tuple]:
    """Page through one term, yielding each response as a row."""
    kept, skip = 0, 0
    while kept < cap:
        status, body = fetch(url, term, page_size, skip, timeout)
        yield (term, skip, page_size, status, dt.datetime.now(), body)
        if status == 404:
            return
        if status != 200:
            raise RuntimeError(f"search service answered {status} for term {term!r} at skip {skip}")
        results = json.loads(body).get("results") or []
        if not results:
            return
        kept += len(results)
        skip += page_size
        if kept < cap and pause > 0:
            time.sleep(pause)


class TermPartition(InputPartition):
    def __init__(self, term: str):
        self.term = term


class SearchPagesReader(DataSourceReader):
    def __init__(self, options: dict, fetch: PageFetcher):
        self.url = options.get("url", "")
        self.terms = [t.strip() for t in options.get("terms", "").split(",") if t.strip()]
        self.page_size = int(options.get("page_size", 100))
        self.cap = int(options.get("cap", 500))
        self.pause = float(options.get("pause", 0.5))
        self.timeout = float(options.get("timeout", 30))
        self.fetch = fetch

    def partitions(self):
        return [TermPartition(t) for t in self.terms]

    def read(self, partition: TermPartition):
        yield from fetch_term_pages(self.fetch, self.url, partition.term, self.page_size, self.cap, self.pause, self.timeout)


class SearchPagesSource(DataSource):
    """Paged search as a batch source; subclasses may set ``fetcher``."""

    fetcher: PageFetcher = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "search_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchPagesReader(self.options, type(self).fetcher)
