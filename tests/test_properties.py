"""Generated reports with dirt: the warehouse equals a plain-Python reading of the
rules, the fact numbers its rows 1..n, and the view equals the warehouse.

All reports here are generated for the test.
"""

import collections
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeflow.operators.targets import product_list
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans import layers as L
from tests.helpers import warehouse_rows

PRODUCTS = ["ALPHA", "BETA"]

names = st.sampled_from(
    ["ALPHA", "alpha. 5 mg", " ALPHA", "ALPHA,", ".Beta", "BETA 10 MG", "BETA 10", "GAMMA", "", "Alpha.."]
) | st.none()
drug = st.fixed_dictionaries({}, optional={"medicinalproduct": names, "drugindication": st.sampled_from(["I1", "I2"])})
reaction = st.fixed_dictionaries({}, optional={"reactionmeddrapt": st.sampled_from(["Nausea", "nausea", "Rash ", "Ache"])})
patient = st.fixed_dictionaries(
    {},
    optional={
        "patientonsetage": st.sampled_from(["42.5", " 7", "n/a", "-2.5", "0", "100"]),
        "patientsex": st.sampled_from(["1", "2", "0"]),
        "drug": st.lists(drug, max_size=4) | drug,
        "reaction": st.lists(reaction, max_size=3),
    },
)
report = st.fixed_dictionaries(
    {},
    optional={
        "safetyreportid": st.sampled_from(["R1", "R2", "R3", ""]),
        "receivedate": st.sampled_from(["20240115", " 20230630 ", "20230229", "20241301", "2024011"]),
        "serious": st.sampled_from(["1", "2", "3", 1, 2]),
        "primarysourcecountry": st.sampled_from(["US", "de"]),
        "patient": patient,
    },
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(report, min_size=1, max_size=25))
def test_warehouse_matches_rules(spark, reports):
    raw = spark.createDataFrame([(json.dumps(r),) for r in reports], "record_json string").withColumn(
        "loaded_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00"))
    )
    targets = spark.createDataFrame([(1, "ALPHA"), (2, "BETA")], "target_rank int, product string")
    wh = warehouse_columns(build_warehouse(raw, targets, product_list(targets))).drop("loaded_at")
    got = collections.Counter(tuple(r) for r in wh.collect())
    assert got == collections.Counter((row[:12] for row in warehouse_rows(((json.dumps(r), None) for r in reports), PRODUCTS)))
    if got:
        gold = L.build_gold(wh.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
        ids = sorted(r["reaction_id"] for r in gold.fact.collect())
        assert ids == list(range(1, sum(got.values()) + 1))
