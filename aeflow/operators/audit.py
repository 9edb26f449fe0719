"""How the name cleaning and the target filter treat landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.cleaning import mentions_word, text_digest
from aeflow.operators.warehouse import DRUG_ENTRIES_SQL, report_yield


def drug_name_cleaning_audit(entries: DataFrame) -> DataFrame:
    """Per distinct raw product spelling: what it cleans to, whether it is watched,
    and how many drug entries carry it. The clean name and the flag are functions
    of the spelling, so grouping by them too adds no groups."""
    return (
        entries.where(F.col("medicinal_product").isNotNull())
        .groupBy("medicinal_product", "clean_name", "is_target")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def missed_target_mentions(entries: DataFrame, products: list[str]) -> DataFrame:
    """Drug entries that name a watched product as a whole word but do not clean to
    a watched name, per (product, spelling)."""
    missed = entries.where(~F.col("is_target"))
    hits = F.array(*[F.when(mentions_word(F.col("medicinal_product"), p), F.lit(p)) for p in products])
    exploded = missed.select(
        F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("product"), "medicinal_product", "clean_name"
    )
    return exploded.groupBy("product", "medicinal_product", "clean_name").agg(F.count(F.lit(1)).alias("entries"))


def target_filter_yield(raw: DataFrame, products: list[str]) -> DataFrame:
    """Per search term: raw rows, drug entries, watched-drug entries and warehouse
    rows, in one pass. Counted per raw row from list sizes, without unnesting
    anything: a report yields (watched entries) x (reactions) warehouse rows."""
    per_row = report_yield(raw.select("record_json", "loaded_at", "search_term"), products, ["search_term"], usable_only=False)
    return per_row.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum("drug_entries").cast("long").alias("drug_entries"),
        F.sum("target_entries").cast("long").alias("target_entries"),
        F.sum("warehouse_rows").cast("long").alias("warehouse_rows"),
    )


def rows_per_search_term(raw: DataFrame) -> DataFrame:
    """Per search term: raw rows, distinct texts and first and last load time."""
    return raw.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(text_digest("record_json")).alias("distinct_texts"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


# Reference SQL (DuckDB) for the tests, over the drug entries of usable reports.
DRUG_NAME_CLEANING_AUDIT_SQL = "WITH entries AS (" + DRUG_ENTRIES_SQL + """)
SELECT medicinal_product, clean_name, is_target, count(*) AS entries
FROM entries WHERE medicinal_product IS NOT NULL GROUP BY ALL"""

MISSED_TARGET_MENTIONS_SQL = "WITH entries AS (" + DRUG_ENTRIES_SQL + """)
SELECT t.product, e.medicinal_product, e.clean_name, count(*) AS entries
FROM entries e JOIN ae_targets t
  ON regexp_matches(upper(e.medicinal_product), '(^|[^\\p{L}\\p{N}])' || t.product || '([^\\p{L}\\p{N}]|$)')
WHERE NOT e.is_target
GROUP BY ALL"""

TARGET_FILTER_YIELD_SQL = """
WITH checked AS (
    SELECT search_term, record_json, CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' ELSE false END AS is_object FROM ae_raw
),
usable AS (
    SELECT search_term, record_json, json_extract(record_json, '$.patient.drug') AS drugs,
           CASE WHEN json_type(json_extract(record_json, '$.patient.reaction')) = 'ARRAY'
                THEN json_array_length(json_extract(record_json, '$.patient.reaction')) ELSE 0 END AS n_reactions
    FROM checked
    WHERE is_object AND json_extract_string(record_json, '$.safetyreportid') IS NOT NULL
      AND json_type(json_extract(record_json, '$.patient.drug')) = 'ARRAY'
),
entries AS (
    SELECT search_term, record_json, n_reactions,
           upper(trim(split_part(json_extract_string(unnest(json_extract(drugs, '$[*]')), '$.medicinalproduct'), ' ', 1), '. ')) AS clean_name
    FROM usable
),
per_row AS (
    SELECT search_term, record_json, n_reactions, count(*) AS d,
           count(*) FILTER (WHERE clean_name IN (SELECT product FROM ae_targets)) AS t
    FROM entries GROUP BY search_term, record_json, n_reactions
),
sums AS (
    SELECT search_term, sum(d) AS d, sum(t) AS t, sum(t * n_reactions) AS w FROM per_row GROUP BY search_term
),
raw_rows AS (SELECT search_term, count(*) AS raw_rows FROM ae_raw GROUP BY search_term)
SELECT r.search_term, r.raw_rows, CAST(coalesce(s.d, 0) AS BIGINT) AS drug_entries,
       CAST(coalesce(s.t, 0) AS BIGINT) AS target_entries, CAST(coalesce(s.w, 0) AS BIGINT) AS warehouse_rows
FROM raw_rows r LEFT JOIN sums s ON r.search_term = s.search_term"""

ROWS_PER_SEARCH_TERM_SQL = """
SELECT search_term, count(*) AS raw_rows, count(DISTINCT record_json) AS distinct_texts,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM ae_raw GROUP BY search_term"""
