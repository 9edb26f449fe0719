"""Products found by looking up runs of words, against a plain reading with one pattern per product."""

import json
import random
import re

from pyspark.sql import functions as F

from aeflow.operators import names as N
from aeflow.operators.search import search_by_product

rng = random.Random(8)


def mentions(text, product):
    """Every place where ``product`` stands free in the upper-cased text."""
    alone = lambda c: not c.isalnum()
    found, text = [], text.upper()
    at = text.find(product)
    while at >= 0:
        end = at + len(product)
        if (at == 0 or alone(text[at - 1])) and (end == len(text) or alone(text[end])):
            found.append((at, end))
        at = text.find(product, at + 1)
    return found


def made_up_name():
    return "".join(rng.choice(["ab", "AB", "b1", "C", " ", " ", "-", "(", ")", ".", "®", "é", ","]) for _ in range(rng.randint(0, 9)))


def report(key, entries):
    return json.dumps({"safetyreportid": key, "patient": {"drug": entries, "reaction": [{"reactionmeddrapt": "Rash"}, {"reactionmeddrapt": "Rash"}]}})


def test_search_equals_a_pattern_per_product(spark):
    products = sorted({made_up_name().upper().strip() for _ in range(400)} - {""}) + [f"PRODUCT {k}" for k in range(10_000)]
    texts = {report(f"R{k}", [{"medicinalproduct": rng.choice([made_up_name(), f"x product {k}"])} for _ in range(rng.randint(0, 3))]) for k in range(150)}
    raw = spark.createDataFrame([(t,) for t in [*texts, *texts, "5", '{"patient": {"drug": {}}}']], "record_json string")
    found = search_by_product(raw, spark.createDataFrame([(p,) for p in [*products, None]], "product string"))
    expected = set()
    for text in texts:
        names = [d["medicinalproduct"] for d in json.loads(text)["patient"]["drug"]]
        expected |= {(p, json.loads(text)["safetyreportid"], text) for p in products if any(mentions(n, p) for n in names)}
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 100


def test_lookup_and_resolved_warehouse(spark):
    entries = [
        {"medicinalproduct": "alpha forte, 5 mg"}, {"medicinalproduct": "ALPHA"}, {"medicinalproduct": "ALPHA FORTE and alpha"},
        {"medicinalproduct": "alphas"}, {"medicinalproduct": ""}, {"openfda": {"brand_name": ["Alpha Forte", " ", "beta"]}}, {"medicinalproduct": "ALPHA"}, 7,
    ]
    raw = spark.createDataFrame([(report("A", entries),)], "record_json string").withColumn("loaded_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    targets = spark.createDataFrame([("ALPHA",), ("BETA",)], "product string")
    assert {tuple(r) for r in N.drug_name_lookup(raw, targets).collect()} == {
        ("alpha forte, 5 mg", "ALPHA FORTE", 1), ("ALPHA", "ALPHA", 2), ("ALPHA FORTE and alpha", "ALPHA FORTE", 1), ("ALPHA FORTE and alpha", "ALPHA", 1),
        ("alphas", None, 1), ("", None, 1),
    }
    drugs = [r["drug_name"] for r in N.build_resolved_warehouse(raw, targets).collect()]
    assert sorted(drugs) == ["ALPHA"] * 10 + ["BETA"] * 2  # two reactions each


def test_runs_keep_the_text(spark):
    text = "a-b (c)\x01"
    runs = spark.range(1).select(N.word_runs(F.lit(text), 9)).first()[0]
    assert "A-B (C)" in runs and "(C)" in runs and "C" in runs and "-B" not in runs and not [r for r in runs if re.search("\x01", r)]


def test_lookup_tables_are_not_broadcast(spark):
    names = spark.createDataFrame([("alpha forte 5 mg",), ("beta",)], "medicinal_product string")
    found = N.resolve_names(names, spark.createDataFrame([("ALPHA FORTE",), ("BETA",)], "product string"))
    assert {tuple(r) for r in found.collect()} == {("alpha forte 5 mg", "ALPHA FORTE"), ("beta", "BETA")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
