"""Plan shape: the warehouse parses each report once without a shuffle, filters
stay above the unnest, and the fact numbering never runs on one partition."""

from pyspark.sql import functions as F

from aeflow.plans import queries as Q


#: A whole report is parsed as the only element of an array; the drug and reaction entries of a report that
#: is read once more are still text.
REPORT_PARSE = "from_json(ArrayType"
ENTRIES_AS_TEXT = "StructField(drug,ArrayType(StringType"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_warehouse_parses_once_and_does_not_shuffle(spark, sf001):
    from aeflow.operators.warehouse import build_warehouse

    raw = spark.read.parquet(f"{sf001}/ae_raw.parquet")
    targets = spark.read.parquet(f"{sf001}/ae_targets.parquet")
    wh = build_warehouse(raw, targets)
    for df in [wh, wh.where(F.col("receive_year") > 2010), wh.where(F.col("safety_report_id") == "x").select("drug_name")]:
        plan = _plan(df)
        assert plan.count(REPORT_PARSE) - plan.count(ENTRIES_AS_TEXT) == 1
        assert "Exchange hashpartitioning" not in plan and "RoundRobin" not in plan


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(Q.warehouse(spark, sf001))
    assert "ReadSchema: struct<record_json:string,loaded_at:timestamp_ntz>" in plan


def test_top_per_term_limits_before_the_shuffle(spark, sf001):
    text = _plan(Q.cap_reports_per_term(spark, sf001))
    assert "WindowGroupLimit" in text


def test_every_report_query_parses_once(spark, sf001):
    for query in [Q.shred_reports, Q.latest_report_versions, Q.cross_term_duplicates, Q.search_reports_by_product, Q.drug_entries_all]:
        plan = _plan(query(spark, sf001))
        assert plan.count(REPORT_PARSE) - plan.count(ENTRIES_AS_TEXT) == 1, query.__name__
