"""Only rows that are one valid JSON object are reports; an odd list element costs only itself."""

import json

import pytest
from pyspark.sql import functions as F

from aeflow.operators.reports import classify_raw, shred_reports
from aeflow.operators.warehouse import build_warehouse

# Made-up reports, some of them deliberately broken.
GOOD = {"safetyreportid": "R1", "patient": {"drug": [{"medicinalproduct": "ALPHA"}], "reaction": [{"reactionmeddrapt": "Rash"}]}}
TEXT = json.dumps(GOOD)
BROKEN = [TEXT.replace('"', "'"), '{"safetyreportid": NaN}', TEXT + " more", TEXT + TEXT, f"{TEXT},{TEXT}", f"[{TEXT}]", TEXT[:-5], "", "5", "null"]


def _raw(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "record_json string").withColumn("loaded_at", F.lit("2026-01-05").cast("timestamp_ntz"))


@pytest.mark.parametrize("text", BROKEN)
def test_invalid_text_is_no_report(spark, text):
    raw = _raw(spark, [text])
    assert [r["reason"] for r in classify_raw(raw).collect()] == ["invalid_json"]
    assert shred_reports(raw).count() == 0


def test_text_elements_cost_only_themselves(spark):
    report = json.loads(TEXT)
    report["patient"]["drug"].insert(0, "a note")
    report["patient"]["reaction"].append(7)
    raw = _raw(spark, [json.dumps(report)])
    targets = spark.createDataFrame([(1, "ALPHA")], "target_rank int, product string")
    rows = build_warehouse(raw, targets).collect()
    assert [(r["drug_name"], r["reaction_term"]) for r in rows] == [("ALPHA", "Rash"), ("ALPHA", None)]
    shredded = shred_reports(raw).first()
    assert (shredded["n_drugs"], shredded["n_reactions"]) == (2, 2)


def test_many_watched_products(spark):
    targets = spark.range(12_000).select(F.col("id").cast("int").alias("target_rank"), F.concat(F.lit("P"), "id").alias("product"))
    targets = targets.union(spark.createDataFrame([(12_000, "ALPHA")], "target_rank int, product string"))
    assert build_warehouse(_raw(spark, [TEXT]), targets).count() == 1
