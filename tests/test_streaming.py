"""Streams over raw files that land in two goes, with a restart in between, give
the batch results exactly once."""

import collections
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aeflow.operators.targets import product_list
from aeflow.operators.versions import latest_versions
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans.store import TableStore
from aeflow.sources import pages as P
from aeflow.streaming import pages_stream as PS
from aeflow.streaming import raw_streams as S
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def split_raw(spark, sf001):
    """The raw table written as 6 files, in two landing folders' worth."""
    raw = spark.read.parquet(f"{sf001}/ae_raw.parquet")
    staged = os.path.join(tempfile.mkdtemp(prefix="raw-parts-"), "raw")
    raw.repartition(6).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return raw, staged, files


def _land(src_dir, dst_dir, names):
    os.makedirs(dst_dir, exist_ok=True)
    for n in names:
        os.link(os.path.join(src_dir, n), os.path.join(dst_dir, n))


def test_raw_to_warehouse_restart(spark, sf001, split_raw):
    raw, staged, files = split_raw
    work = tempfile.mkdtemp(prefix="stream-wh-")
    landing = os.path.join(work, "landing")
    products = product_list(spark.read.parquet(f"{sf001}/ae_targets.parquet"))
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    _land(staged, landing, files[3:])
    S.stream_raw_to_warehouse(S.raw_stream(spark, landing, 1), products, sink, ck)
    _land(staged, landing, files[:3])
    S.stream_raw_to_warehouse(S.raw_stream(spark, landing, 2), products, sink, ck)
    S.stream_raw_to_warehouse(S.raw_stream(spark, landing, 2), products, sink, ck)
    expected = warehouse_columns(build_warehouse(raw.select("record_json", "loaded_at"), None, products))
    assert_same_rows(spark.read.parquet(sink).collect(), expected.collect(), "stream warehouse")


def test_counts_and_latest_versions_restart(spark, sf001, split_raw):
    raw, staged, files = split_raw
    work = tempfile.mkdtemp(prefix="stream-state-")
    landing = os.path.join(work, "landing")
    store = TableStore(spark, os.path.join(work, "store"))
    products = product_list(spark.read.parquet(f"{sf001}/ae_targets.parquet"))
    for part in (files[:2], files[2:]):
        _land(staged, landing, part)
        S.stream_reaction_counts(S.raw_stream(spark, landing, 1), products, store, "counts", store.path("ck_counts"))
        S.stream_latest_versions(S.raw_stream(spark, landing, 1), store, "latest", store.path("ck_latest"))
        S.stream_daily_load_counts(S.raw_stream(spark, landing, 1), store, "days", store.path("ck_days"))
    wh = build_warehouse(raw.select("record_json", "loaded_at"), None, products)
    expected_counts = wh.groupBy("drug_name", "reaction_term").count()
    assert_same_rows(S.read_reaction_counts(store, "counts").collect(), expected_counts.collect(), "counts")
    assert_same_rows(S.read_latest_versions(store, "latest").collect(), latest_versions(raw).collect(), "latest")
    days = S.read_daily_load_counts(store, "days").collect()
    assert sum(r["raw_rows"] for r in days) == raw.count()


def test_pages_stream_in_any_order(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/ae_pages.parquet")
    work = tempfile.mkdtemp(prefix="stream-pages-")
    landing = os.path.join(work, "landing")
    # Land the pages one file per row, newest skip first, so later pages arrive before earlier ones.
    rows = pages.orderBy(F.desc("skip")).collect()
    for i, row in enumerate(rows):
        spark.createDataFrame([row], pages.schema).write.parquet(os.path.join(landing, f"batch={i:03d}"))
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    stream = spark.readStream.schema(PS.PAGES_STREAM_SCHEMA).option("maxFilesPerTrigger", 2).option("recursiveFileLookup", "true").parquet(landing)
    PS.land_pages(stream, sink, ck)
    got = collections.Counter(
        (r["term"], r["position"], json.dumps(json.loads(r["record_json"]), sort_keys=True)) for r in spark.read.parquet(sink).collect()
    )
    batch = P.landed_reports(P.read_pages(pages), dt.datetime(2026, 4, 1)).collect()
    expected = collections.Counter((r["term"], r["position"], json.dumps(json.loads(r["record_json"]), sort_keys=True)) for r in batch)
    assert got == expected
