"""Each query against its relational statement in DuckDB, on two datasets."""

import pytest

from aeflow.operators import audit, reports, search, versions, warehouse
from aeflow.plans import queries as Q
from aeflow.plans import ingest
from aeflow.sources import pages
from aeflow.streaming import raw_streams
from tests.helpers import assert_same_rows, duck

CASES = [
    (Q.shred_reports, reports.SHRED_REPORTS_SQL),
    (Q.raw_validation_quarantine, reports.RAW_VALIDATION_SQL),
    (Q.drug_entries_all, warehouse.DRUG_ENTRIES_SQL),
    (Q.rows_per_search_term, audit.ROWS_PER_SEARCH_TERM_SQL),
    (Q.drug_name_cleaning_audit, audit.DRUG_NAME_CLEANING_AUDIT_SQL),
    (Q.missed_target_mentions, audit.MISSED_TARGET_MENTIONS_SQL),
    (Q.target_filter_yield, audit.TARGET_FILTER_YIELD_SQL),
    (Q.latest_report_versions, versions.LATEST_VERSIONS_SQL),
    (Q.cross_term_duplicates, versions.CROSS_TERM_DUPLICATES_SQL),
    (Q.search_reports_by_product, search.SEARCH_BY_PRODUCT_SQL),
    (Q.cap_reports_per_term, search.CAP_PER_TERM_SQL),
    (Q.stream_latest_versions, versions.LATEST_VERSIONS_SQL),
    (Q.ingest_term_summary, pages.TERM_SUMMARY_SQL),
    (Q.archive_sink_by_term, ingest.ARCHIVE_BY_TERM_SQL),
    (Q.stream_daily_load_counts, raw_streams.DAILY_LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, dataset, query, sql):
    data_dir = request.getfixturevalue(dataset)
    expected = duck(data_dir).execute(sql).fetchall()
    actual = query(spark, data_dir).collect()
    assert_same_rows(actual, expected, query.__name__)
