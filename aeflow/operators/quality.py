"""Integrity checks: each returns the offending rows, or a pass/fail row per check."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.operators.gold import view_counts


def key_violations(df: DataFrame, key: str, rows_name: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if present."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(rows_name))
    return counts.where((F.col(rows_name) > 1) | F.col(key).isNull())


def report_key_violations(reports: DataFrame) -> DataFrame:
    """Report ids that are NULL or carry more than one report row."""
    return key_violations(reports, "safety_report_id", "report_rows")


def drug_name_uniqueness(drugs: DataFrame) -> DataFrame:
    """Drug names held by more than one dimension row, or NULL."""
    return key_violations(drugs, "drug_name", "drug_rows")


def _differs(column: str) -> F.Column:
    """More than one distinct value in the group, NULL counting as a value."""
    c = F.col(column)
    mixed_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return (F.coalesce(F.min(c) != F.max(c), F.lit(False)) | mixed_null)


def report_version_conflicts(reports: DataFrame) -> DataFrame:
    """For each report id with several report rows, which attributes differ."""
    grouped = reports.groupBy("safety_report_id").agg(
        F.count(F.lit(1)).alias("report_rows"),
        _differs("receive_date").alias("date_differs"),
        _differs("source_country").alias("country_differs"),
        _differs("seriousness").alias("seriousness_differs"),
        _differs("patient_age").alias("age_differs"),
        _differs("patient_sex").alias("sex_differs"),
    )
    return grouped.where(F.col("report_rows") > 1)


FACT_KEY_COLUMNS = ["reaction_id", "safety_report_id", "drug_id"]


def not_null_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL row count and whether it is zero, from one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    return counts.select(F.inline(entries)).withColumn("ok", F.col("null_rows") == 0)


def fact_orphans(fact: DataFrame, reports: DataFrame, drugs: DataFrame) -> DataFrame:
    """Fact rows whose report id or drug id has no dimension row (NULL keys count)."""
    report_ids = reports.select("safety_report_id").distinct()
    drug_ids = drugs.select("drug_id").distinct()
    no_report = fact.join(report_ids, "safety_report_id", "left_anti").select("reaction_id", F.lit("report").alias("missing"))
    no_drug = fact.join(drug_ids, "drug_id", "left_anti").select("reaction_id", F.lit("drug").alias("missing"))
    return no_report.unionByName(no_drug)


def counts_table(tables: list[tuple[str, DataFrame]], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per named table with its exact row count."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col) for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def metrics_row(parts: list[DataFrame]) -> DataFrame:
    """Gather one-row DataFrames of named long metrics into a single row.

    The metrics are unioned as (name, value) rows and folded with conditional
    aggregates, so no join is needed to put them side by side.
    """
    tagged = []
    names: list[str] = []
    for df in parts:
        entries = F.array(*[F.struct(F.lit(c).alias("__metric"), F.col(c).cast("long").alias("__value")) for c in df.columns])
        tagged.append(df.select(F.inline(entries)))
        names.extend(df.columns)
    stacked = reduce(DataFrame.unionByName, tagged)
    return stacked.agg(*[F.max(F.when(F.col("__metric") == name, F.col("__value"))).alias(name) for name in names])


def layer_reconciliation(wh: DataFrame, drugs: DataFrame, reports: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts that must agree between layers: expected, actual and ok."""
    one = metrics_row(
        [
            wh.agg(
                F.count(F.lit(1)).alias("wh_rows"),
                F.count_distinct("safety_report_id").alias("wh_ids"),
                F.count_distinct("drug_name").alias("wh_names"),
            ),
            fact.agg(F.count(F.lit(1)).alias("fact_rows")),
            view_counts(fact, reports, drugs).select(F.col("total_rows").alias("view_rows")),
            reports.agg(F.count(F.lit(1)).alias("report_rows")),
            drugs.agg(F.count(F.lit(1)).alias("drug_rows")),
        ]
    )
    checks = F.array(
        F.struct(F.lit("fact_vs_warehouse").alias("check"), F.col("wh_rows").alias("expected"), F.col("fact_rows").alias("actual")),
        F.struct(F.lit("view_vs_fact").alias("check"), F.col("fact_rows").alias("expected"), F.col("view_rows").alias("actual")),
        F.struct(F.lit("reports_vs_ids").alias("check"), F.col("wh_ids").alias("expected"), F.col("report_rows").alias("actual")),
        F.struct(F.lit("drugs_vs_names").alias("check"), F.col("wh_names").alias("expected"), F.col("drug_rows").alias("actual")),
    )
    return one.select(F.inline(checks)).withColumn("ok", F.col("expected") == F.col("actual"))


EARLIEST_DATE = dt.date(2000, 1, 1)
LATEST_DATE = dt.date(2025, 12, 31)


def warehouse_sanity_checks(
    wh: DataFrame, products: list[str], earliest: dt.date = EARLIEST_DATE, latest: dt.date = LATEST_DATE
) -> DataFrame:
    """Expectations on the warehouse: non-empty, every product present, dates in range."""
    present = F.count_distinct(F.when(F.col("drug_name").isin(products), F.col("drug_name"))) if products else F.lit(0)
    stats = wh.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drug_name").alias("names"),
        present.alias("present"),
        F.min("receive_date").alias("lo"),
        F.max("receive_date").alias("hi"),
    )
    checks = F.array(
        F.struct(F.lit("rows").alias("check"), F.col("rows").cast("string").alias("actual"), (F.col("rows") > 0).alias("ok")),
        F.struct(
            F.lit("products_present").alias("check"),
            F.col("names").cast("string").alias("actual"),
            (F.col("present") == F.lit(len(set(products)))).alias("ok"),
        ),
        F.struct(
            F.lit("earliest_date").alias("check"),
            F.date_format("lo", "yyyy-MM-dd").alias("actual"),
            F.coalesce(F.col("lo") >= F.lit(earliest), F.lit(False)).alias("ok"),
        ),
        F.struct(
            F.lit("latest_date").alias("check"),
            F.date_format("hi", "yyyy-MM-dd").alias("actual"),
            F.coalesce(F.col("hi") <= F.lit(latest), F.lit(False)).alias("ok"),
        ),
    )
    return stats.select(F.inline(checks))


def _repeated(df: DataFrame, key: str, check: str) -> DataFrame:
    """Repeated and NULL values of ``key`` as (check, value, rows)."""
    return key_violations(df, key, "rows").select(F.lit(check).alias("check"), F.col(key).cast("string").alias("value"), "rows")


def drug_violations(drugs: DataFrame) -> DataFrame:
    """Why the drug dimension can't be written, as (check, value, rows); none when its id and name are keys."""
    return _repeated(drugs, "drug_id", "drug_id_unique").unionByName(_repeated(drugs, "drug_name", "drug_name_unique"))


def report_violations(reports: DataFrame) -> DataFrame:
    """Why the report dimension can't be written; none when the report id is its key."""
    return _repeated(reports, "safety_report_id", "report_key")


def fact_violations(fact: DataFrame, reports: DataFrame, drugs: DataFrame) -> DataFrame:
    """Why the fact can't be written: repeated ids, NULL keys, and keys without a dimension row."""
    repeated = _repeated(fact.where(F.col("reaction_id").isNotNull()), "reaction_id", "reaction_id_unique")
    nulls = not_null_check(fact, FACT_KEY_COLUMNS).where(~F.col("ok")).select(
        F.lit("not_null").alias("check"), F.col("column_name").alias("value"), F.col("null_rows").alias("rows")
    )
    orphans = (
        fact_orphans(fact, reports, drugs)
        .groupBy("missing")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("orphan").alias("check"),
            F.when(F.col("missing") == "drug", F.lit("drug_id")).otherwise(F.lit("safety_report_id")).alias("value"),
            "rows",
        )
    )
    return repeated.unionByName(nulls).unionByName(orphans)


def gold_violations(drugs: DataFrame, reports: DataFrame, fact: DataFrame) -> DataFrame:
    """All key violations of a gold build as (check, value, rows); empty means valid."""
    return report_violations(reports).unionByName(drug_violations(drugs)).unionByName(fact_violations(fact, reports, drugs))
