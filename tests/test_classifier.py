"""The seriousness model learns a rule that the labels follow, on held-out reports."""

import random

from aeflow.operators.classifier import report_examples, train_seriousness

COLUMNS = (
    "safety_report_id string, seriousness string, patient_age int, patient_sex string, "
    "source_country string, drug_name string, reaction_term string"
)


def test_held_out_accuracy_on_a_learnable_rule(spark):
    rng = random.Random(3)
    terms = ["Nausea", "Headache", "Fatigue", "Dizziness", "Rash", "Seizure", "Insomnia"]
    rows = []
    # Made-up reports: serious exactly when a seizure is reported.
    for i in range(3000):
        picked = rng.sample(terms, rng.randint(1, 3))
        label = "Serious" if "Seizure" in picked else "Non-serious"
        drug = rng.choice(["ALPHA", "BETA", "GAMMA"])
        age, sex, country = rng.randint(1, 90), rng.choice(["Male", "Female"]), rng.choice(["US", "DE"])
        for t in picked:
            rows.append((f"R{i}", label, age, sex, country, drug, t))
    rows.append(("U1", "Unknown", None, None, None, "ALPHA", "Nausea"))
    df = spark.createDataFrame(rows, COLUMNS)
    assert report_examples(df).count() == 3000
    result = train_seriousness(df)
    metrics = {r["metric"]: r["value"] for r in result.metrics.collect()}
    assert metrics["test_examples"] > 300
    assert metrics["test_accuracy"] >= 0.95
    assert metrics["test_auc"] >= 0.95
