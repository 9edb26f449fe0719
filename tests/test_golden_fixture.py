"""Nine hand-made reports checked at every layer.

The reports, product names and values below are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from aeflow.operators import analysis as A
from aeflow.operators.targets import product_list
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans import layers as L

PRODUCTS = ["QUORVIN", "QUORZEL", "NALTEGO", "MEVORIX"]

REPORTS = [
    {"safetyreportid": "R1", "receivedate": "20240115", "primarysourcecountry": "US", "serious": "1",
     "patient": {"patientonsetage": "34", "patientsex": "2",
                 "drug": [{"medicinalproduct": "QUORVIN", "drugindication": "Narcolepsy",
                           "openfda": {"generic_name": ["VELTANIC SALT", "ZZZ"], "manufacturer_name": ["Maker A"]}},
                          {"medicinalproduct": "ASPIRIN"}],
                 "reaction": [{"reactionmeddrapt": "Nausea"}, {"reactionmeddrapt": "Headache"}]}},
    {"safetyreportid": "R2", "receivedate": "20230630", "primarysourcecountry": "CA", "serious": "2",
     "patient": {"patientonsetage": "42.5", "patientsex": "1",
                 "drug": [{"medicinalproduct": "quorvin. 500 mg"},
                          {"medicinalproduct": "QUORVIN", "openfda": {"generic_name": ["TELVANATE"], "manufacturer_name": ["Maker B"]}}],
                 "reaction": [{"reactionmeddrapt": "Nausea"}]}},
    {"safetyreportid": "R3", "receivedate": "20230229",
     "patient": {"patientonsetage": "n/a", "patientsex": "0",
                 "drug": [{"medicinalproduct": "NALTEGO"}, {"medicinalproduct": "MEVORIX"}],
                 "reaction": [{"reactionmeddrapt": "Insomnia"}, {}]}},
    None,  # R3 again, landed under a second term
    {"safetyreportid": "R4", "receivedate": "20240301", "primarysourcecountry": "US", "serious": 2,
     "patient": {"patientsex": "2", "drug": [{"medicinalproduct": ".Quorzel", "openfda": {"generic_name": []}}],
                 "reaction": [{"reactionmeddrapt": "Anxiety"}]}},
    {"safetyreportid": "R5",
     "patient": {"drug": [{"medicinalproduct": " QUORVIN"}, {"medicinalproduct": "QUORVIN,"},
                          {"medicinalproduct": "VELTANIC SALT (QUORVIN)"}, {}],
                 "reaction": [{"reactionmeddrapt": "Nausea"}]}},
    {"safetyreportid": "R6", "patient": {"drug": [{"medicinalproduct": "QUORVIN"}], "reaction": []}},
    {"patient": {"drug": [{"medicinalproduct": "QUORVIN"}], "reaction": [{"reactionmeddrapt": "Nausea"}]}},
    {"safetyreportid": "R7", "patient": {"drug": {"medicinalproduct": "QUORVIN"}, "reaction": [{"reactionmeddrapt": "Nausea"}]}},
]
REPORTS[3] = REPORTS[2]


@pytest.fixture(scope="module")
def fixture(spark):
    rows = [(json.dumps(r), "2024-01-01 00:00:00") for r in REPORTS]
    raw = spark.createDataFrame(rows, "record_json string, ts string").select(
        "record_json", F.to_timestamp_ntz("ts").alias("loaded_at")
    )
    targets = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PRODUCTS)], "target_rank int, product string")
    wh = warehouse_columns(build_warehouse(raw, targets, product_list(targets))).cache()
    return wh


def test_warehouse_rows(fixture):
    assert fixture.count() == 13
    per_report = {r[0]: r[1] for r in fixture.groupBy("safety_report_id").count().collect()}
    assert per_report == {"R1": 2, "R2": 2, "R3": 8, "R4": 1}
    r2 = fixture.where("safety_report_id = 'R2'").select("patient_age", "drug_name", "seriousness").distinct().collect()
    assert [tuple(r) for r in r2] == [(43, "QUORVIN", "Non-serious")]
    r3 = fixture.where("safety_report_id = 'R3'").select("receive_date", "patient_age", "patient_sex").distinct().collect()
    assert [tuple(r) for r in r3] == [(None, None, "Unknown")]


def test_fact_and_view(fixture):
    gold = L.build_gold(fixture)
    fact = gold.fact.collect()
    assert sorted(r["reaction_id"] for r in fact) == list(range(1, 14))
    assert gold.view.count() == 13


def test_distributions(fixture):
    shares = {r[0]: r[1] for r in A.seriousness_distribution(fixture).collect()}
    assert shares == {"Unknown": 0.615, "Non-serious": 0.231, "Serious": 0.154}
    assert [tuple(r) for r in A.rows_per_year(fixture).collect()] == [(2023, 2), (2024, 3)]
    pivot = {r["receive_year"]: r.asDict() for r in A.year_drug_pivot(fixture, PRODUCTS).collect()}
    assert pivot[2023]["QUORVIN"] == 2 and pivot[2023]["QUORZEL"] == 0
    assert pivot[2024]["QUORVIN"] == 2 and pivot[2024]["QUORZEL"] == 1 and pivot[2024]["NALTEGO"] == 0


def test_share_matrix(fixture):
    rows = [tuple(r) for r in A.reaction_share_matrix(fixture, PRODUCTS).orderBy("rank").collect()]
    assert rows == [
        (1, "Insomnia", 0.0, 0.0, 50.0, 50.0),
        (2, "Nausea", 75.0, 0.0, 0.0, 0.0),
        (3, "Anxiety", 0.0, 100.0, 0.0, 0.0),
        (4, "Headache", 25.0, 0.0, 0.0, 0.0),
    ]
    top2 = [tuple(r) for r in A.reaction_share_matrix(fixture, PRODUCTS, k=2).orderBy("rank").collect()]
    assert top2 == [(1, "Insomnia", 0.0, None, 50.0, 50.0), (2, "Nausea", 75.0, None, 0.0, 0.0)]


def test_long_watch_list_path_gives_the_same_rows(spark, fixture):
    rows = [(json.dumps(r), "2024-01-01 00:00:00") for r in REPORTS]
    raw = spark.createDataFrame(rows, "record_json string, ts string").select(
        "record_json", F.to_timestamp_ntz("ts").alias("loaded_at")
    )
    targets = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PRODUCTS)], "target_rank int, product string")
    joined = warehouse_columns(build_warehouse(raw, targets, None))
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, fixture.collect()), key=str)


def test_view_equals_warehouse_on_shared_columns(fixture):
    # Generic and maker names come from the drug dimension (one per drug), so
    # they are compared apart from the row-level columns.
    view = L.build_gold(fixture).view
    drug_level = {"generic_name", "manufacturer_name"}
    shared = [c for c in view.columns if c in fixture.columns and c not in drug_level]
    assert sorted(map(tuple, view.select(shared).collect()), key=str) == sorted(
        map(tuple, fixture.select(shared).collect()), key=str
    )
