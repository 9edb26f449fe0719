"""Replay fetched search-service pages by the fetcher's reading rules.

Per term, pages are read at skip 0, page_size, 2 * page_size, ... A 404 page, or
a 200 page whose ``results`` is missing or empty, ends the term; a short page
does not; a missing next page ends it too; and reading stops once ``cap``
reports are kept. When the same (term, skip) was fetched more than once, the
latest fetch wins.

A page at index ``cap`` or later can never be read (every page read before it
brings at least one report), so each term's window holds at most ``cap`` pages
however many pages the table has for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.functions.cleaning import load_time_literal
from aeflow.operators.reports import STRICT_JSON
from aeflow.schemas import PAGE_BODY_SCHEMA

DEFAULT_CAP = 500
DEFAULT_PAGE_SIZE = 100

END_CAP = "cap"
END_NOT_FOUND = "not_found"
END_EMPTY = "empty"
END_NO_MORE_PAGES = "no_more_pages"


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (term, skip): the most recently fetched copy."""
    best = F.max_by(F.struct("status", "body"), "fetched_at").alias("page")
    return pages.groupBy("term", "skip").agg(best).select("term", "skip", "page.status", "page.body")


def read_pages(pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The pages each term reads, in order, with how many reports each keeps.

    Columns: term, idx (page number), status, results (report texts or NULL),
    is_end, kept_before (reports kept by earlier pages), keep (reports kept here).
    """
    latest = latest_pages(pages)
    aligned = latest.where((F.col("skip") >= 0) & (F.col("skip") % F.lit(page_size) == 0))
    idx = (F.col("skip") / F.lit(page_size)).cast("long")
    candidates = aligned.withColumn("idx", idx).where(F.col("idx") < F.lit(cap))
    body = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(PAGE_BODY_SCHEMA), STRICT_JSON)
    results = F.transform(F.array(body), lambda bodies: F.when((F.col("status") == 200) & (F.size(bodies) == 1), bodies[0]["results"]))[0]
    parsed = candidates.select("term", "idx", "status", results.alias("results"))
    n = F.coalesce(F.size("results"), F.lit(0))
    is_end = (F.col("status") != 200) | (n == 0)
    by_term = Window.partitionBy("term").orderBy("idx")
    before = by_term.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("term")
    staged = parsed.select(
        "term", "idx", "status", "results", is_end.alias("is_end"), n.alias("n"),
        ((F.row_number().over(by_term) - 1) == F.col("idx")).alias("contiguous"),
        F.coalesce(F.sum(n).over(before), F.lit(0)).alias("kept_before"),
    )
    staged = staged.withColumn(
        "end_idx", F.min(F.when(F.col("is_end") & F.col("contiguous"), F.col("idx"))).over(whole)
    )
    read = staged.where(
        F.col("contiguous")
        & (F.col("end_idx").isNull() | (F.col("idx") <= F.col("end_idx")))
        & (F.col("kept_before") < F.lit(cap))
    )
    keep = F.when(F.col("is_end"), F.lit(0)).otherwise(F.least(F.col("n"), F.lit(cap) - F.col("kept_before")))
    # Any status other than 200 and 404 on a page that is actually read fails the
    # run, as an HTTP error does when fetching; pages never reached do not matter.
    # The check sits in is_end, which every consumer reads, so it cannot be pruned.
    checked_end = F.when(F.col("status").isin(200, 404), F.col("is_end")).otherwise(
        F.raise_error(F.concat(F.lit("unexpected HTTP status on a page of term "), F.col("term")))
    )
    return read.select("term", "idx", "status", "results", checked_end.alias("is_end"), "kept_before", keep.alias("keep"))


def landed_reports(read: DataFrame, loaded_at) -> DataFrame:
    """One row per kept report: term, 0-based position, report JSON text, load time."""
    rows = read.where(~F.col("is_end")).select(
        "term", "kept_before", "keep", F.posexplode("results").alias("pos", "record_json")
    )
    kept = rows.where(F.col("pos") < F.col("keep"))
    return kept.select(
        "term",
        (F.col("kept_before") + F.col("pos")).cast("int").alias("position"),
        "record_json",
        load_time_literal(loaded_at).alias("loaded_at"),
    )


def term_summary(pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per term of the page table: reports kept, pages read and why reading stopped."""
    read = read_pages(pages, cap, page_size)
    last = F.max_by(F.struct("is_end", "status"), "idx")
    per_term = read.groupBy("term").agg(
        F.sum("keep").cast("long").alias("reports_kept"),
        F.count(F.lit(1)).alias("pages_read"),
        last.alias("last"),
    )
    terms = pages.select("term").distinct()
    joined = terms.join(per_term, "term", "left")
    kept = F.coalesce(F.col("reports_kept"), F.lit(0)).cast("long")
    reason = (
        F.when(kept >= F.lit(cap), F.lit(END_CAP))
        .when(F.col("last")["is_end"] & (F.col("last")["status"] == 404), F.lit(END_NOT_FOUND))
        .when(F.col("last")["is_end"], F.lit(END_EMPTY))
        .otherwise(F.lit(END_NO_MORE_PAGES))
    )
    return joined.select(
        "term", kept.alias("reports_kept"), F.coalesce(F.col("pages_read"), F.lit(0)).cast("long").alias("pages_read"), reason.alias("end_reason")
    )


# Reference SQL (DuckDB, over ae_pages) of the per-term reading outcome, cap 500
# and pages of 100, for the tests.
TERM_SUMMARY_SQL = """
WITH latest AS (
    SELECT term, skip, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
    FROM ae_pages GROUP BY term, skip
),
candidates AS (
    SELECT term, skip // 100 AS idx, status,
           CASE WHEN status = 200 AND json_valid(body)
                THEN coalesce(json_array_length(json_extract(body, '$.results')), 0) ELSE 0 END AS n
    FROM latest WHERE skip >= 0 AND skip % 100 = 0 AND skip // 100 < 500
),
ordered AS (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY idx) - 1) = idx AS contiguous,
           coalesce(sum(n) OVER (PARTITION BY term ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS kept_before,
           status <> 200 OR n = 0 AS is_end
    FROM candidates
),
ends AS (SELECT *, min(CASE WHEN is_end AND contiguous THEN idx END) OVER (PARTITION BY term) AS end_idx FROM ordered),
read AS (SELECT * FROM ends WHERE contiguous AND (end_idx IS NULL OR idx <= end_idx) AND kept_before < 500),
per_term AS (
    SELECT term, sum(CASE WHEN is_end THEN 0 ELSE least(n, 500 - kept_before) END) AS kept, count(*) AS pages,
           arg_max(is_end, idx) AS last_is_end, arg_max(status, idx) AS last_status
    FROM read GROUP BY term
)
SELECT t.term, CAST(coalesce(p.kept, 0) AS BIGINT) AS reports_kept, CAST(coalesce(p.pages, 0) AS BIGINT) AS pages_read,
       CASE WHEN coalesce(p.kept, 0) >= 500 THEN 'cap'
            WHEN p.last_is_end AND p.last_status = 404 THEN 'not_found'
            WHEN p.last_is_end THEN 'empty'
            ELSE 'no_more_pages' END AS end_reason
FROM (SELECT DISTINCT term FROM ae_pages) t LEFT JOIN per_term p ON t.term = p.term"""
