"""Key checks fire on bad input, and a failed check leaves the gold tables as they were."""

import json
import tempfile

from pyspark.sql import functions as F
from aeflow.operators import quality as Q
from aeflow.operators.targets import product_list
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans import layers as L
from aeflow.plans.store import TableStore

# Made-up reports for the test.
GOOD = [
    {"safetyreportid": "A1", "receivedate": "20240101", "serious": "1",
     "patient": {"drug": [{"medicinalproduct": "ALPHA"}], "reaction": [{"reactionmeddrapt": "Nausea"}]}},
    {"safetyreportid": "A2", "receivedate": "20240102", "serious": "2",
     "patient": {"drug": [{"medicinalproduct": "BETA 5 MG"}], "reaction": [{"reactionmeddrapt": "Rash"}, {"reactionmeddrapt": "Rash"}]}},
]
CONFLICT = {"safetyreportid": "A1", "receivedate": "20240101", "serious": "2",
            "patient": {"drug": [{"medicinalproduct": "ALPHA"}], "reaction": [{"reactionmeddrapt": "Nausea"}]}}


def _warehouse(spark, reports):
    raw = spark.createDataFrame([(json.dumps(r),) for r in reports], "record_json string").withColumn(
        "loaded_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00"))
    )
    targets = spark.createDataFrame([(1, "ALPHA"), (2, "BETA")], "target_rank int, product string")
    return warehouse_columns(build_warehouse(raw, targets, product_list(targets)))


def test_refresh_writes_all_tables_when_keys_hold(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gold-ok-"))
    result = L.refresh_gold_layer(_warehouse(spark, GOOD), store)
    assert result.written and result.violations.count() == 0
    assert store.read(L.REACTIONS_TABLE).count() == 3
    assert spark.table(L.VIEW_NAME).count() == 3


def test_conflicting_versions_block_the_refresh(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gold-bad-"))
    L.refresh_gold_layer(_warehouse(spark, GOOD), store)
    before = sorted(tuple(r) for r in store.read(L.REPORTS_TABLE).collect())
    result = L.refresh_gold_layer(_warehouse(spark, GOOD + [CONFLICT]), store)
    assert not result.written
    assert [tuple(r) for r in result.violations.collect()] == [("report_key", "A1", 2)]
    assert sorted(tuple(r) for r in store.read(L.REPORTS_TABLE).collect()) == before


def test_each_check_reports_its_violation(spark):
    drugs = spark.createDataFrame([(1, "NALTEGO"), (2, "NALTEGO"), (3, None)], "drug_id int, drug_name string")
    found = sorted((tuple(r) for r in Q.drug_name_uniqueness(drugs).collect()), key=str)
    assert found == sorted([("NALTEGO", 2), (None, 1)], key=str)
    fact = spark.createDataFrame(
        [(1, "A1", 1), (2, "A1", None), (3, "ZZ", 99)], "reaction_id long, safety_report_id string, drug_id int"
    )
    nulls = {r["column_name"]: (r["null_rows"], r["ok"]) for r in Q.not_null_check(fact, Q.FACT_KEY_COLUMNS).collect()}
    assert nulls == {"reaction_id": (0, True), "safety_report_id": (0, True), "drug_id": (1, False)}
    reports = spark.createDataFrame([("A1",)], "safety_report_id string")
    dims = spark.createDataFrame([(1, "ALPHA")], "drug_id int, drug_name string")
    orphans = sorted(tuple(r) for r in Q.fact_orphans(fact, reports, dims).collect())
    assert orphans == [(2, "drug"), (3, "drug"), (3, "report")]


def test_rerun_gives_the_same_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gold-rerun-"))
    wh = _warehouse(spark, GOOD)
    L.refresh_gold_layer(wh, store)
    first = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in [L.DRUGS_TABLE, L.REPORTS_TABLE, L.REACTIONS_TABLE]}
    L.refresh_gold_layer(wh, store)
    second = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in [L.DRUGS_TABLE, L.REPORTS_TABLE, L.REACTIONS_TABLE]}
    assert first == second


def test_full_refresh_command_fails_on_key_violations(spark, sf001):
    from aeflow.cli import main

    spark.conf.set("aeflow.store.dir", tempfile.mkdtemp(prefix="cli-"))
    assert main(["full-refresh", "--data", sf001]) == 1


def test_a_stop_between_two_writes_leaves_the_old_star(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    L.refresh_gold_layer(_warehouse(spark, GOOD), store)
    rows = lambda: sorted(map(tuple, L.stored_gold(store).view.drop("reaction_id").collect()))
    before = rows()
    first = {**GOOD[0], "safetyreportid": "A0", "patient": {"drug": [{"medicinalproduct": "AAA"}], "reaction": [{"reactionmeddrapt": "Rash"}]}}
    shifted = _warehouse(spark, [*GOOD, first]).withColumn("drug_name", F.when(F.col("drug_name") == "ALPHA", "ZETA").otherwise(F.col("drug_name")))
    write = type(spark.range(1).write).parquet
    for stop_at in range(3):
        written = []

        def stopping(writer, path, *args, **kwargs):
            if "version-" in path and len(written) == stop_at:
                raise RuntimeError("stopped")
            written.append(path)
            return write(writer, path, *args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(type(spark.range(1).write), "parquet", stopping)
            try:
                L.refresh_gold_layer(shifted, store)
            except RuntimeError:
                pass
        assert len(written) == stop_at and rows() == before
    assert L.refresh_gold_layer(shifted, store).written and rows() != before
