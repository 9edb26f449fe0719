"""Warehouse, star schema and analysis results against a plain reading of the landed tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from aeflow.plans import queries as Q
from tests.helpers import assert_same_rows, warehouse_rows

ID, DATE, YEAR, COUNTRY, SERIOUS, AGE, SEX, DRUG, INDICATION, GENERIC, MAKER, TERM, LOADED = range(13)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    products = pq.read_table(f"{folder}/ae_targets.parquet")["product"].to_pylist()
    raw = pq.read_table(f"{folder}/ae_raw.parquet").to_pydict()
    return folder, warehouse_rows(zip(raw["record_json"], raw["loaded_at"]), products)


@pytest.mark.parametrize("query", [Q.build_warehouse_table, Q.incremental_warehouse_append, Q.stream_raw_to_warehouse])
def test_warehouse_rows(spark, data, query):
    assert_same_rows(query(spark, data[0]).collect(), data[1], query.__name__)


def test_counts(spark, data):
    folder, rows = data
    count = lambda *keys: collections.Counter(tuple(r[k] for k in keys) for r in rows)
    distinct = lambda key: len({r[key] for r in rows} - {None})
    assert tuple(Q.distinct_counts(spark, folder).first()) == (distinct(ID), distinct(DRUG), distinct(TERM))
    assert {(r[0],): r[1] for r in Q.rows_per_drug(spark, folder).collect()} == count(DRUG)
    assert {(r[0], r[1]): r[2] for r in Q.stream_reaction_counts(spark, folder).collect()} == count(DRUG, TERM)
    dates = [r[DATE] for r in rows if r[DATE]]
    assert tuple(Q.receive_date_range(spark, folder).first()) == (min(dates), max(dates))
    terms = collections.Counter(r[TERM] for r in rows if r[TERM] is not None)
    top = sorted(terms.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert [tuple(r) for r in Q.top_reactions_overall(spark, folder).collect()] == [(k + 1, *x) for k, x in enumerate(top)]


def test_trend_and_countries(spark, data):
    folder, rows = data
    years, countries = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        if r[YEAR] is not None:
            years[r[DRUG], r[YEAR]].append(r[SERIOUS] == "Serious")
        countries[r[DRUG], r[COUNTRY] and r[COUNTRY].upper()].append(r[ID])
    trend = [(*key, len(x), sum(x), round(sum(x) / len(x), 3)) for key, x in years.items()]
    assert_same_rows(Q.seriousness_trend(spark, folder).collect(), trend, "trend")
    assert_same_rows(Q.reports_per_country(spark, folder).collect(), [(*key, len(set(x)), len(x)) for key, x in countries.items()], "countries")
