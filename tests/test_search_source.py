"""The paged search source, against a made-up service answered in-process."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from aeflow.sources import pages as P
from aeflow.sources.search_api import SearchPagesSource

MATCHES = {"MANY": 1000, "FEW": 250, "NONE": 0}


def fake_fetch(url, term, limit, skip, timeout):
    # Made-up service: reports numbered per term, 404 past the last match.
    total = MATCHES[term]
    if skip >= total:
        return 404, json.dumps({"error": {"code": "NOT_FOUND"}})
    n = min(limit, total - skip)
    return 200, json.dumps({"results": [{"safetyreportid": f"{term}-{skip + i}"} for i in range(n)]})


class FakeSearch(SearchPagesSource):
    fetcher = staticmethod(fake_fetch)

    @classmethod
    def name(cls):
        return "fake_search_pages"


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_pages_per_term_and_replay(spark):
    spark.dataSource.register(FakeSearch)
    pages = (
        spark.read.format("fake_search_pages")
        .option("terms", "MANY,FEW,NONE")
        .option("cap", "150")
        .option("pause", "0")
        .load()
    )
    fetched = pages.select("term", "skip", "status").collect()
    by_term = {}
    for r in fetched:
        by_term.setdefault(r["term"], []).append((r["skip"], r["status"]))
    assert sorted(by_term["MANY"]) == [(0, 200), (100, 200)]
    assert sorted(by_term["FEW"]) == [(0, 200), (100, 200)]
    assert by_term["NONE"] == [(0, 404)]
    landed = P.landed_reports(P.read_pages(pages, cap=150), dt.datetime(2026, 4, 1)).collect()
    counts = {}
    for r in landed:
        counts[r["term"]] = counts.get(r["term"], 0) + 1
    assert counts == {"MANY": 150, "FEW": 150}
    full = spark.read.format("fake_search_pages").option("terms", "FEW").option("pause", "0").load()
    assert sorted(r["skip"] for r in full.collect()) == [0, 100, 200, 300]
