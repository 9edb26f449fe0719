"""Counts of the analysis view, and writes that depend on key checks."""

import pytest

from aeflow.operators import analysis as A
from aeflow.operators import quality as Q
from aeflow.plans import layers as L
from aeflow.plans.store import TableStore


@pytest.fixture
def star(spark):
    """Made-up star schema in which many reports share the empty id."""
    reports = spark.createDataFrame(
        [("", None, None, "DE", "Serious", age, "Male") for age in range(40)] + [("A", None, 2020, None, "Serious", 3, "Male")],
        "safety_report_id string, receive_date date, receive_year int, source_country string, seriousness string, patient_age int, patient_sex string",
    )
    drugs = spark.createDataFrame([(1, "TESTOL", "testine", None)], "drug_id int, drug_name string, generic_name string, manufacturer_name string")
    fact = spark.createDataFrame(
        [(k, "", 1, "Rash" if k % 2 else None, None) for k in range(1, 31)] + [(31, "A", 1, "Rash", "Cough"), (32, "gone", 1, "Rash", None)],
        "reaction_id long, safety_report_id string, drug_id int, reaction_term string, drug_indication string",
    )
    return fact, reports, drugs


def test_tables_are_written_only_when_keys_hold(spark, star, tmp_path):
    fact, reports, drugs = star
    store = TableStore(spark, str(tmp_path))
    assert L.replace_checked(store, "drugs", drugs, Q.drug_violations(drugs))
    assert not L.replace_checked(store, "drugs", drugs.union(drugs), Q.drug_violations(drugs.union(drugs)))
    assert store.read("drugs").count() == 1
    assert [tuple(r) for r in Q.report_violations(reports).collect()] == [("report_key", "", 40)]
    assert [tuple(r) for r in Q.fact_violations(fact, reports, drugs).collect()] == [("orphan", "safety_report_id", 1)]
    twice = fact.where("reaction_id = 31").union(fact.where("reaction_id = 31"))
    assert [tuple(r) for r in Q.fact_violations(twice, reports, drugs).collect()] == [("reaction_id_unique", "31", 2)]
