"""Gapless ids: 1..n in order, under any partitioning, with blocks of identical rows."""

import pytest
from pyspark.sql import functions as F

from aeflow.operators.keys import gapless_ids


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ids_follow_the_order_without_gaps(spark, partitions):
    rows = [(f"k{i % 37:03d}", None if i % 11 == 0 else i % 5) for i in range(2000)] + [("hot", 1)] * 700
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    out = gapless_ids(df, [F.asc_nulls_last("k"), F.asc_nulls_last("v")], "id", partitions).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["id"])]
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] if r[1] is not None else 0))
    assert ordered == expected


def test_a_block_of_copies_spreads_over_partitions(spark):
    df = spark.createDataFrame([("same",)] * 3000, "k string")
    out = gapless_ids(df, [F.asc("k")], "id", 8)
    per_part = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_part) > 1
    assert sorted(r["id"] for r in out.collect()) == list(range(1, 3001))
