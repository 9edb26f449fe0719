"""Ingest jobs: land search pages or archive files into the raw table."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.plans.store import TableStore
from aeflow.sources import archive as AR
from aeflow.sources import pages as PG
from aeflow.session import checkpointed

log = logging.getLogger(__name__)

RAW_TABLE = "raw_adverse_events"
ARCHIVE_FOLDER = "raw_archive"
INVALID_TERMS_TABLE = "archive_invalid_terms"
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 1, 0, 0, 0)


@dataclass
class IngestResult:
    rows: DataFrame
    loaded: int


def ingest_pages(
    pages: DataFrame,
    store: TableStore,
    cap: int = PG.DEFAULT_CAP,
    page_size: int = PG.DEFAULT_PAGE_SIZE,
    loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
) -> IngestResult:
    """Replay pages into the archive (one folder per term, replacing only those
    terms) and replace the raw table with the kept reports. When no term yields
    a report, neither the archive nor the raw table is touched."""
    landed = PG.landed_reports(PG.read_pages(pages, cap, page_size), loaded_at).transform(checkpointed)
    if landed.isEmpty():
        log.warning("no reports collected; archive and raw table left unchanged")
        return IngestResult(landed, 0)
    AR.write_archive(landed, store.path(ARCHIVE_FOLDER))
    loaded = store.replace(RAW_TABLE, landed.select("record_json", "loaded_at", F.col("term").alias("search_term"))).count()
    log.info("loaded %d reports into %s", loaded, RAW_TABLE)
    return IngestResult(landed, loaded)


@dataclass
class ReplayResult:
    rows: DataFrame
    invalid_terms: DataFrame


def replay_archive(archive: DataFrame, store: TableStore, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> ReplayResult:
    """Replace the raw table with the reports of each term's current archive file."""
    rows, invalid = AR.replay_files(archive, loaded_at)
    invalid = store.replace(INVALID_TERMS_TABLE, invalid)
    log.warning("%d terms skipped, listed in %s: their archive file is not a valid JSON array", invalid.count(), INVALID_TERMS_TABLE)
    raw = store.replace(RAW_TABLE, rows.select("record_json", "loaded_at", F.col("term").alias("search_term"), "position"))
    return ReplayResult(raw.select(F.col("search_term").alias("term"), "position", "record_json", "loaded_at"), invalid)


def archive_by_term(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write landed raw rows into the archive under their search term (replacing
    only the terms present) and return per term the reports and characters written."""
    reports = raw.select(F.col("search_term").alias("term"), F.lit(None).cast("int").alias("position"), "record_json")
    AR.write_archive(reports, store.path(ARCHIVE_FOLDER))
    return raw.groupBy(F.col("search_term").alias("term")).agg(
        F.count(F.lit(1)).alias("reports_written"),
        F.coalesce(F.sum(F.length("record_json")), F.lit(0)).cast("long").alias("bytes_written"),
    )


# Reference SQL (DuckDB, over ae_raw) of what the archive sink writes per term.
ARCHIVE_BY_TERM_SQL = """
SELECT search_term AS term, count(*) AS reports_written, CAST(coalesce(sum(length(record_json)), 0) AS BIGINT) AS bytes_written
FROM ae_raw GROUP BY search_term"""
