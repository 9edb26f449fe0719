"""Page replay against a direct reading of the rules, and the fetcher's paging cases."""

import collections
import datetime as dt
import json

import pytest

from aeflow.sources import pages as P
from tests.helpers import duck


def read_by_rules(rows, cap=500, step=100):
    """Plain-Python reading of the page table: returns {term: (reports, pages_read, reason)}."""
    latest = {}
    for term, skip, status, fetched, body in rows:
        key = (term, skip)
        if key not in latest or fetched > latest[key][0]:
            latest[key] = (fetched, status, body)
    out = {}
    for term in {t for t, *_ in rows}:
        kept, pages, idx, reason = [], 0, 0, None
        while True:
            if len(kept) >= cap:
                reason = "cap"
                break
            page = latest.get((term, idx * step))
            if page is None:
                reason = "no_more_pages"
                break
            _, status, body = page
            pages += 1
            if status == 404:
                reason = "not_found"
                break
            results = json.loads(body).get("results")
            if not results:
                reason = "empty"
                break
            kept.extend(json.dumps(r, sort_keys=True) for r in results)
            idx += 1
        out[term] = (kept[:cap], pages, reason)
    return out


def _page_rows(data_dir):
    return duck(data_dir).execute("SELECT term, skip, status, fetched_at, body FROM ae_pages").fetchall()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_replay_matches_direct_reading(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = read_by_rules(_page_rows(data_dir))
    pages = spark.read.parquet(f"{data_dir}/ae_pages.parquet")
    landed = P.landed_reports(P.read_pages(pages), dt.datetime(2026, 4, 1)).collect()
    got = collections.defaultdict(list)
    for r in sorted(landed, key=lambda r: (r["term"], r["position"])):
        got[r["term"]].append(json.dumps(json.loads(r["record_json"]), sort_keys=True))
    assert {t: v[0] for t, v in expected.items() if v[0]} == dict(got)
    summary = {r["term"]: (r["reports_kept"], r["pages_read"], r["end_reason"]) for r in P.term_summary(pages).collect()}
    assert summary == {t: (len(v[0]), v[1], v[2]) for t, v in expected.items()}


def _pages_df(spark, pages):
    rows = [(t, s, 100, st, dt.datetime(2026, 1, 1, 0, 0, i), b) for i, (t, s, st, b) in enumerate(pages)]
    return spark.createDataFrame(rows, "term string, skip int, page_limit int, status int, fetched_at timestamp_ntz, body string")


def _body(first, n):
    # Made-up report bodies for the paging cases.
    return json.dumps({"results": [{"safetyreportid": str(first + i)} for i in range(n)]})


def test_paging_cases(spark):
    pages = [
        ("END404", 0, 200, _body(0, 100)), ("END404", 100, 200, _body(100, 100)), ("END404", 200, 200, _body(200, 50)),
        ("END404", 300, 404, '{"error": {}}'),
        ("EMPTY", 0, 200, _body(0, 99)), ("EMPTY", 100, 200, '{"results": []}'),
        ("NOKEY", 0, 200, '{"meta": {}}'),
        ("CAPPED", 0, 200, _body(0, 100)), ("CAPPED", 100, 200, _body(100, 100)), ("CAPPED", 200, 200, _body(200, 100)),
        ("GAP", 0, 200, _body(0, 100)), ("GAP", 200, 200, _body(200, 100)),
        ("NONE", 0, 404, '{"error": {}}'),
    ]
    df = _pages_df(spark, pages)
    summary = {r["term"]: (r["reports_kept"], r["pages_read"], r["end_reason"]) for r in P.term_summary(df, cap=150).collect()}
    assert summary == {
        "END404": (150, 2, "cap"),
        "EMPTY": (99, 2, "empty"),
        "NOKEY": (0, 1, "empty"),
        "CAPPED": (150, 2, "cap"),
        "GAP": (100, 1, "no_more_pages"),
        "NONE": (0, 1, "not_found"),
    }
    full = {r["term"]: (r["reports_kept"], r["pages_read"], r["end_reason"]) for r in P.term_summary(df, cap=500).collect()}
    assert full["END404"] == (250, 4, "not_found")


def test_server_error_on_a_read_page_fails(spark):
    df = _pages_df(spark, [("BROKEN", 0, 200, _body(0, 100)), ("BROKEN", 100, 500, "oops")])
    with pytest.raises(Exception, match="unexpected HTTP status"):
        P.landed_reports(P.read_pages(df), dt.datetime(2026, 4, 1)).collect()
