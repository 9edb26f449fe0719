"""Search landed reports for products and cap the matches per term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.operators.names import longest_name, word_runs
from aeflow.operators.reports import PARSED, parse_reports, report_id

#: Parts of a term that are capped on their own before the term is.
SALTS = 32


def search_by_product(raw: DataFrame, products: DataFrame) -> DataFrame:
    """For each of ``products`` (product), the distinct report texts with a drug entry whose
    product name contains it as a whole word, case-insensitively.

    Each raw row is parsed where it lies, and the runs of words in its product names are looked up
    in the product list by a hash join, so the work does not depend on the number of products. Only
    rows that match go on to the de-duplication, which is combined map-side.
    """
    patient = F.col(PARSED)["patient"]
    names = F.array_distinct(F.coalesce(patient["drug"]["medicinalproduct"], F.array().cast("array<string>")))
    runs = F.array_distinct(F.flatten(F.transform(names, lambda n: F.coalesce(word_runs(n, longest_name(products)), F.array().cast("array<string>")))))
    found = parse_reports(raw.select("record_json")).select(F.explode(runs).alias("run"), report_id().alias("safety_report_id"), "record_json")
    wanted = products.where("product IS NOT NULL").select(F.col("product").alias("term")).distinct()
    return found.join(wanted, F.col("run") == F.col("term")).select("term", "safety_report_id", "record_json").distinct()


def cap_per_term(matches: DataFrame, cap: int = 500) -> DataFrame:
    """The first ``cap`` matches of each term by report id (NULLs last), then text.

    The limit is applied to ``SALTS`` parts of each term first, so the task that
    settles a term gets at most ``cap`` rows of each part, however large the term.
    """
    order = [F.asc_nulls_last("safety_report_id"), F.asc("record_json")]
    salted = matches.withColumn("salt", F.pmod(F.xxhash64("record_json"), F.lit(SALTS)))
    first = salted.withColumn("position", F.row_number().over(Window.partitionBy("term", "salt").orderBy(*order))).where(F.col("position") <= cap)
    ranked = first.withColumn("position", F.row_number().over(Window.partitionBy("term").orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") <= cap).select("term", "position", "safety_report_id", "record_json")


# Reference SQL (DuckDB, over ae_raw and ae_targets) for the tests; the watched
# product names are plain words, so they are used in the pattern as they are.
SEARCH_BY_PRODUCT_SQL = """
WITH texts AS (SELECT DISTINCT record_json FROM ae_raw),
objects AS (SELECT record_json FROM texts WHERE json_valid(record_json) AND json_type(record_json) = 'OBJECT'),
lists AS (
    SELECT record_json, json_extract(record_json, '$.patient.drug') AS drugs FROM objects
    WHERE json_type(json_extract(record_json, '$.patient.drug')) = 'ARRAY'
),
entries AS (SELECT record_json, unnest(json_extract(drugs, '$[*]')) AS drug FROM lists),
names AS (SELECT record_json, upper(json_extract_string(drug, '$.medicinalproduct')) AS name FROM entries)
SELECT DISTINCT t.product AS term, json_extract_string(n.record_json, '$.safetyreportid') AS safety_report_id, n.record_json
FROM names n JOIN ae_targets t
  ON regexp_matches(n.name, '(^|[^\\p{L}\\p{N}])' || t.product || '([^\\p{L}\\p{N}]|$)')"""

CAP_PER_TERM_SQL = "WITH matches AS (" + SEARCH_BY_PRODUCT_SQL + """)
SELECT term, position, safety_report_id, record_json FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY safety_report_id ASC NULLS LAST, record_json) AS INTEGER) AS position
    FROM matches
) WHERE position <= 500"""
