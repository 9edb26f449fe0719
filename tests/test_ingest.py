"""Ingest jobs write the archive and the raw table, and leave both alone when
nothing was collected."""

import datetime as dt
import json
import os
import tempfile

from aeflow.plans import ingest as IN
from aeflow.plans.store import TableStore
from aeflow.sources import archive as AR


def _pages(spark, rows):
    return spark.createDataFrame(
        [(t, s, 100, st, dt.datetime(2026, 1, 1, 0, 0, i), b) for i, (t, s, st, b) in enumerate(rows)],
        "term string, skip int, page_limit int, status int, fetched_at timestamp_ntz, body string",
    )


def test_ingest_writes_archive_and_raw(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ingest-"))
    pages = spark.read.parquet(f"{sf001}/ae_pages.parquet")
    result = IN.ingest_pages(pages, store)
    assert result.loaded == result.rows.count() > 0
    assert store.read(IN.RAW_TABLE).count() == result.loaded
    archived = AR.read_archive(spark, store.path(IN.ARCHIVE_FOLDER)).groupBy("term").count().collect()
    landed = result.rows.groupBy("term").count().collect()
    assert sorted(map(tuple, archived)) == sorted(map(tuple, landed))


def test_nothing_collected_changes_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ingest-empty-"))
    # Made-up pages: a first run lands one report, a second run finds nothing.
    first = _pages(spark, [("A", 0, 200, json.dumps({"results": [{"safetyreportid": "1"}]})), ("A", 100, 404, "{}")])
    IN.ingest_pages(first, store)
    before = sorted(map(tuple, store.read(IN.RAW_TABLE).collect()))
    files_before = sorted(os.listdir(store.path(IN.ARCHIVE_FOLDER)))
    second = _pages(spark, [("A", 0, 404, "{}"), ("B", 0, 200, '{"results": []}')])
    result = IN.ingest_pages(second, store)
    assert result.loaded == 0
    assert sorted(map(tuple, store.read(IN.RAW_TABLE).collect())) == before
    assert sorted(os.listdir(store.path(IN.ARCHIVE_FOLDER))) == files_before
