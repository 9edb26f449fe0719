"""Approximate counts stay within their stated error of the exact counts."""

import random

from pyspark.sql import functions as F

from aeflow.operators import analysis as A
from aeflow.operators import sketches as K
from aeflow.plans import queries as Q


def test_distinct_estimates_within_five_percent(spark, sf001):
    wh = Q.warehouse(spark, sf001)
    exact = A.distinct_counts(wh).first()
    approx = K.approx_distinct_counts(wh).first()
    for name in ["unique_reports", "unique_drugs", "unique_reactions"]:
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
    per_drug = {r[0]: r[1] for r in wh.groupBy("drug_name").agg(F.count_distinct("safety_report_id")).collect()}
    for r in K.approx_reports_per_drug(wh).collect():
        assert abs(r["reports_est"] - per_drug[r["drug_name"]]) <= 0.05 * per_drug[r["drug_name"]]


def test_heavy_hitters_bound_on_a_skewed_stream(spark):
    rng = random.Random(7)
    # Made-up terms: a few heavy ones and a long tail, spread over partitions.
    values = [f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(v,) for v in values], "term string").repartition(6)
    exact = {r[0]: r[1] for r in df.groupBy("term").count().collect()}
    top = K.approx_top_values(df, "term", 10, 512).collect()
    c10 = sorted(exact.values(), reverse=True)[9]
    bound = 3.5 * len(values) / 512
    assert len(top) == 10
    assert all(abs(exact[r["term"]] - r["n_est"]) <= bound and exact[r["term"]] >= c10 - 2 * bound for r in top)
