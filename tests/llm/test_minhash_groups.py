"""MinHash groups against brute force on small made-up rows."""

import itertools
import random
import re

import numpy as np
import pytest

from aeflow.llm import minhash_groups as M

rng = random.Random(11)
WORDS = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(300)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(text, every):
    return " ".join("changed" if k % every == 0 else w for k, w in enumerate(text.split(), 1))


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def expected(texts, size=3, percent=85):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(k, len(s), group[k], group[k] == k) for k, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (8, 40, 90, 300, 2000)]
    near = [changed(t, every) for t in base for every in (20, 33, 41, 67, 300)]
    chain = prose(200).split()  # each text differs from the one before in a few more words
    steps = [" ".join(["other"] * k + chain[k:]) for k in range(0, 60, 6)]
    return [None, "", " \n\t", "one", "One", "one two", "x" * 9000, "Ünï çødé é"] + base + base + near + steps + [prose(50) for _ in range(40)]


@pytest.mark.parametrize("largest_family", [10**9, 0])
def test_groups_equal_brute_force(spark, texts, largest_family):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, set_id string, bands string")
    found = M.minhash_groups(docs, largest_family=largest_family)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == expected(texts)


def test_families_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("aeflow.llm.blocks.BLOCK_WEIGHT", 2000)
    base = prose(120)
    texts = [changed(base, 30 + k) for k in range(60)] + [prose(120) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, M.minhash_groups(docs).collect())) == expected(texts)


def test_repeated_null_and_missing_rows(spark):
    a, b = prose(30), prose(30)
    docs = spark.createDataFrame([(7, a), (7, a), (5, b), (5, a), (None, a), (9, b)], "doc_id long, text string")
    found = sorted(map(tuple, M.minhash_groups(docs).collect()))
    assert found == [(5, 28, 5, True), (5, 28, 5, True), (7, 28, 5, False), (7, 28, 5, False), (9, 28, 5, False)]
    assert M.minhash_groups(docs.limit(0)).collect() == []


def test_least_equal_keeps_similar_pairs():
    least = M.least_equal(85, 1e-6)
    draws = np.random.default_rng(1).random((200_000, M.BANDS * M.BAND_VALUES)) < 0.85
    counts = draws.cumsum(axis=1)
    batches = np.arange(M.BATCH_VALUES, draws.shape[1] + 1, M.BATCH_VALUES)
    given_up = (counts[:, batches - 1] < least[batches]).any(axis=1)
    assert given_up.mean() < 1e-4
    assert least[50] > 25  # a pair with half of its values equal is given up early
