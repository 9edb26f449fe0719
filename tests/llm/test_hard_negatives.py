"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label string, vector array<double>, rank string"


def expected(ids, labels, vectors, anchors, positives=5, negatives=3):
    out = []
    for a in anchors:
        scores = vectors @ vectors[ids.index(a)]
        ranked = sorted((k for k in range(len(ids)) if ids[k] != a), key=lambda k: (-scores[k], ids[k]))
        own = labels[ids.index(a)]
        for p in [k for k in ranked if labels[k] == own][:positives]:
            inside = [k for k in ranked if labels[k] != own and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out += [(a, ids[p], rank, ids[n], int(scores[p]), int(scores[n])) for rank, n in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 60])
def test_equals_brute_force(spark, monkeypatch, spread):
    for name, size in (("BLOCK_CANDIDATES", 150), ("BLOCK_ANCHORS", 7), ("LEAF_VECTORS", 5), ("CHILDREN", 4)):
        monkeypatch.setattr(H, name, size)
    random = np.random.default_rng(4)
    centres = random.integers(-60, 60, (8, 6))
    vectors = centres[random.integers(0, 8, 500)] + random.integers(-spread, spread, (500, 6))
    vectors[100:220] = vectors[100]  # a common vector: many ties
    vectors[300] = 0
    labels = [["a", "b", "c"][k] for k in random.integers(0, 3, 500)]
    ids = random.permutation(2000)[:500].tolist()
    rows = [(i, label, v, "x") for i, label, v in zip(ids, labels, vectors.astype(float).tolist())]
    odd = [(3000, None, [1.0] * 6, "x"), (3050, "a", None, "x"), (3100, "a", [1.0, None], "x"), (3150, "a", [float("nan")], "x"), (3200, "a", [float("inf")], "x"), (None, "a", [9.0] * 6, "x")]
    found = H.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(ids, labels, vectors, [i for i in ids if i % 10 == 0])


def test_few_and_empty_rows(spark):
    few = [(0, "a", [2.0, 0.0], "x"), (1, "a", [5.0], "x"), (2, "b", [4.0, 9.0], "x"), (3, "b", [], "x")]
    found = H.mine_hard_negatives(spark.createDataFrame(few, SCHEMA), F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 10, 8)]
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_tree_covers_its_members():
    points = np.random.default_rng(2).normal(size=(3000, 5))
    order, nodes, radii = H.cover_tree(points)
    assert sorted(order) == list(range(3000))
    for (start, end, centre, parent, _), radius in zip(nodes, radii):
        assert start <= centre < end and nodes[parent][0] <= start and end <= nodes[parent][1]
        assert np.linalg.norm(points[order[start:end]] - points[order[centre]], axis=1).max() <= radius + 1e-9
