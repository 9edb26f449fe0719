"""Periodic runs against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from aeflow.llm import periodic_runs as P

rng = random.Random(3)


def brute_force(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    n = len(words)
    for p in range(1, n // 3 + 1):
        start = None
        for i in range(n - p + 1):
            if i < n - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i + p - start >= max(24, 3 * p):
                    found.setdefault((start, i + p), p)  # smaller periods come first
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looped(period, repeats, alphabet=None):
    block = [rng.choice(alphabet or "abcdefghijklmnop") for _ in range(period)]
    return (block * (repeats + 1))[: int(period * repeats) + rng.randrange(period)]


def some_text():
    words = []
    for _ in range(rng.randint(0, 5)):
        kind = rng.random()
        if kind < 0.3:
            words += [rng.choice("abcdefghijklmnopqrstuvw") for _ in range(rng.randint(0, 60))]
        elif kind < 0.5:
            words += [rng.choice("ab") for _ in range(rng.randint(0, 80))]
        elif kind < 0.6:  # nearly periodic block, repeated: small periods inside a large one
            words += (["a", "b"] * rng.randint(3, 20) + ["a"]) * rng.randint(2, 5)
        elif kind < 0.7:  # Fibonacci words hold many overlapping runs
            x, y = ["a"], ["a", "b"]
            for _ in range(rng.randint(3, 9)):
                x, y = y, y + x
            words += y
        else:
            words += looped(rng.randint(1, 90), rng.randint(2, 6), rng.choice(["ab", "abc", None]))
    return words


def found_in(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    hashes = np.array([hash(w) for t in texts for w in t], np.int64).view(np.uint64)
    runs = P.periodic_runs(hashes, offsets)
    return [sorted((int(s - a), int(e - s), int(p)) for s, e, p in runs if a <= s < b) for a, b in zip(offsets, offsets[1:])]


def test_runs_equal_brute_force():
    for _ in range(150):
        texts = [some_text() for _ in range(rng.randint(1, 6))]
        assert found_in(texts) == [brute_force(t) for t in texts]


def test_long_periods():
    texts = [looped(p, 3) for p in (96, 127, 128, 129, 500, 767, 768, 769)]
    assert found_in(texts) == [brute_force(t) for t in texts]


def test_digests(spark):
    loop = "to be or not " * 9
    texts = [None, "", " \n", "one", f"A start {loop}\n and an end", "a b\x1fc  d", "x " * 30 + "y " * 60, "Ünï çødé " * 20]
    docs = spark.createDataFrame([(k % 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = P.find_periodic_runs(docs).collect()
    assert [tuple(map(tuple, r["runs"])) for r in rows] == [(), (), (), (), ((2, 36, 4),), (), ((0, 30, 1), (30, 60, 1)), ((0, 40, 2),)]
    assert [r["collapsed"] for r in rows] == ["", "", "", "one", "A start to be or not and an end", "a b\x1fc d", "x y", "Ünï çødé"]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = P.run_digests(docs).collect()
    assert tuple(digests[0]) == (0, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(digests[6]) == (6, 2, 30, 60, 1, 60_000, sha("0,30,1\n30,60,1\n"), sha("x y"))
    assert P.run_digests(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 40])
def test_texts_do_not_meet(spark, monkeypatch, size):
    monkeypatch.setattr(P, "SEARCHED_BYTES", size)
    docs = spark.createDataFrame([(k, "a b " * 8) for k in range(6)], "doc_id long, text string")
    assert [r["runs"] for r in P.find_periodic_runs(docs).collect()] == [[]] * 6
