"""Profile similarity against a direct computation with numpy."""

import numpy as np

from aeflow.operators import analysis as A
from aeflow.plans import queries as Q


def test_cosine_similarity_matches_numpy(spark, sf001):
    wh = Q.warehouse(spark, sf001)
    products = Q.products_of(spark, sf001)
    rows = wh.where("reaction_term IS NOT NULL").groupBy("drug_name", "reaction_term").count().collect()
    terms = sorted({r["reaction_term"] for r in rows})
    index = {t: i for i, t in enumerate(terms)}
    vectors = {p: np.zeros(len(terms)) for p in products}
    for r in rows:
        vectors[r["drug_name"]][index[r["reaction_term"]]] = r["count"]
    expected = {}
    for i, a in enumerate(products):
        for b in products[i + 1:]:
            va, vb = vectors[a] / vectors[a].sum(), vectors[b] / vectors[b].sum()
            expected[(a, b)] = float(va @ vb / (np.linalg.norm(va) * np.linalg.norm(vb)))
    got = {(r["product_a"], r["product_b"]): r["cosine_similarity"] for r in A.drug_profile_similarity(wh, products).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert abs(got[key] - value) < 1e-9
