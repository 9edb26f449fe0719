"""Report versions and repeats: the latest version per report id, and reports
that were landed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.cleaning import text_digest
from aeflow.operators.reports import PARSED, has_report_id, parse_reports, report_id, report_version


def identified_reports(raw: DataFrame) -> DataFrame:
    """Raw rows that are JSON objects with a report id, with ``safety_report_id``
    and ``report_version`` (an integer, 1 when missing or not an integer)."""
    parsed = parse_reports(raw)
    return parsed.where(has_report_id()).select(
        *raw.columns,
        report_id().alias("safety_report_id"),
        report_version().alias("report_version"),
        F.col(PARSED)["safetyreportversion"].alias("version_text"),
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per report id: the highest version, then the latest load, then the
    greatest text. A struct maximum is a plain aggregate, so it is combined
    map-side and a report id with very many copies costs no more than one."""
    ids = identified_reports(raw.select("record_json", "loaded_at"))
    best = F.max(F.struct("report_version", "loaded_at", "record_json")).alias("best")
    return ids.groupBy("safety_report_id").agg(best).select(
        "safety_report_id",
        F.col("best")["report_version"].alias("report_version"),
        F.col("best")["record_json"].alias("record_json"),
        F.col("best")["loaded_at"].alias("loaded_at"),
    )


def cross_term_duplicates(raw: DataFrame) -> DataFrame:
    """Report ids landed in more than one raw row: rows, distinct terms, distinct
    texts and distinct non-null versions (1 when none is given)."""
    ids = identified_reports(raw.select("record_json", "search_term"))
    grouped = ids.groupBy("safety_report_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("search_term").alias("terms"),
        F.count_distinct(text_digest("record_json")).alias("texts"),
        F.count_distinct("version_text").alias("_versions"),
    )
    versions = F.when(F.col("_versions") == 0, F.lit(1)).otherwise(F.col("_versions")).cast("long")
    return grouped.where(F.col("raw_rows") > 1).select("safety_report_id", "raw_rows", "terms", "texts", versions.alias("versions"))


# Reference SQL (DuckDB, over ae_raw) for the tests.
IDENTIFIED_CTE = """WITH objects AS (
    SELECT * FROM ae_raw WHERE json_valid(record_json) AND json_type(record_json) = 'OBJECT'
),
ids AS (
    SELECT *, json_extract_string(record_json, '$.safetyreportid') AS safety_report_id,
           json_extract_string(record_json, '$.safetyreportversion') AS version_text,
           coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(record_json, '$.safetyreportversion')), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(json_extract_string(record_json, '$.safetyreportversion')) AS INTEGER) END, 1) AS report_version
    FROM objects WHERE json_extract_string(record_json, '$.safetyreportid') IS NOT NULL
)
"""

LATEST_VERSIONS_SQL = IDENTIFIED_CTE + """
SELECT safety_report_id, report_version, record_json, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY safety_report_id
                                 ORDER BY report_version DESC, loaded_at DESC, record_json DESC) AS rn
    FROM ids
) WHERE rn = 1"""

CROSS_TERM_DUPLICATES_SQL = IDENTIFIED_CTE + """
SELECT safety_report_id, count(*) AS raw_rows, count(DISTINCT search_term) AS terms,
       count(DISTINCT record_json) AS texts,
       CASE WHEN count(DISTINCT version_text) = 0 THEN 1 ELSE count(DISTINCT version_text) END AS versions
FROM ids GROUP BY safety_report_id HAVING count(*) > 1"""
