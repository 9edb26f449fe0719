"""Approximate counts for very large inputs, in bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), which merges
partial sketches map-side. Frequent terms use the frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketches (1 %).
DISTINCT_RSD = 0.01
# Values that the frequent-items sketch tracks.
TRACKED_VALUES = 10_000


def approx_distinct_counts(wh: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return wh.agg(
        F.approx_count_distinct("safety_report_id", rsd).cast("double").alias("unique_reports"),
        F.approx_count_distinct("drug_name", rsd).cast("double").alias("unique_drugs"),
        F.approx_count_distinct("reaction_term", rsd).cast("double").alias("unique_reactions"),
    )


def approx_reports_per_drug(wh: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return wh.groupBy("drug_name").agg(F.approx_count_distinct("safety_report_id", rsd).cast("double").alias("reports_est"))


def approx_top_values(df: DataFrame, column: str, k: int = 10, tracked: int = TRACKED_VALUES) -> DataFrame:
    """The k non-null values with the largest estimated counts, rank 1..k, ties by value.

    The estimates come from Spark's frequent-items sketch, which holds ``tracked`` values at most."""
    top = df.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(CAST(`{column}` AS STRING), {int(k)}, {int(tracked)})").alias("top"))
    found = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(column), F.col("t.count").cast("double").alias("n_est"))
    rank = F.row_number().over(Window.orderBy(F.desc("n_est"), F.asc(column))).cast("int")
    return found.select(rank.alias("rank"), column, "n_est")
