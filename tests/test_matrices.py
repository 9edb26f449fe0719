"""Product-column matrices against a direct computation from the warehouse rows."""

import collections

from aeflow.operators import analysis as A
from aeflow.plans import queries as Q


def _inputs(spark, data_dir):
    wh = Q.warehouse(spark, data_dir)
    rows = [(r["drug_name"], r["reaction_term"], r["receive_year"]) for r in wh.collect()]
    return wh, Q.products_of(spark, data_dir), rows


def _top(rows, k=10):
    counts = collections.Counter(t for _, t, _ in rows if t is not None)
    return [t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]]


def test_count_and_share_matrices(spark, sf001):
    wh, products, rows = _inputs(spark, sf001)
    top = _top(rows)
    pairs = collections.Counter((d, t) for d, t, _ in rows)
    totals = collections.Counter(d for d, _, _ in rows)
    counts = {r["rank"]: r.asDict() for r in A.reaction_drug_count_matrix(wh, products).collect()}
    shares = {r["rank"]: r.asDict() for r in A.reaction_share_matrix(wh, products).collect()}
    assert [counts[i + 1]["reaction_term"] for i in range(len(top))] == top
    for i, term in enumerate(top, start=1):
        for p in products:
            assert counts[i][p] == pairs[(p, term)]
            assert shares[i][p] == round(pairs[(p, term)] / totals[p] * 100, 1)


def test_year_pivot(spark, sf001):
    wh, products, rows = _inputs(spark, sf001)
    cells = collections.Counter((y, d) for d, _, y in rows if y is not None and d is not None)
    got = {r["receive_year"]: r.asDict() for r in A.year_drug_pivot(wh, products).collect()}
    assert set(got) == {y for y, _ in cells}
    for year, row in got.items():
        for p in products:
            assert row[p] == cells[(year, p)]
