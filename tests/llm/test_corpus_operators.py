"""Corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeflow.llm import bpe, host_quality, inner_product_search, language, license_scan, line_dedup, mixing, ngram_join, secret_scan, warc
from aeflow.llm.license_texts import LICENSES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_id string"  # the last clashes with an inner name
rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]
ODD = [None, "", " \n\t ", "one", "one two three four", "x" * 5000, "#$% && 123", "Ünï çødé \U0001f600 é"]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (8, 30, 60, 200, 900)]
    near = [" ".join(w if k % 60 else "changed" for k, w in enumerate(t.split(), 1)) for t in base for _ in range(2)]
    passage = prose(12)
    return ODD + base + base + near + [f"{passage} {prose(40)} {passage}\n{passage}\n{passage}" for _ in range(5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["en", "fr", None][k % 3], [None, "a", "b", "c"][k % 4], len(t or ""), "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicate_groups(docs, texts, empty):
    sets = []
    for text in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert sorted(map(tuple, ngram_join.jaccard_groups(docs).collect())) == [(k, len(s), group[k]) for k, s in enumerate(sets)]
    kept = ngram_join.keep_one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert ngram_join.jaccard_groups(empty).count() == 0


def test_encoding_matches_the_tokenizers_library(docs, texts, empty, spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    more = ["a<|endoftext|>b", "don't aaaa aaaaa baaab </w>", "a\x1cb \x85c"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    for r in bpe.decode_tokens(bpe.encode_texts(rows)).join(rows, "doc_id").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["tokens"] == ids and r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(empty).count() == 0


def test_remembered_words_take_little_memory(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 1000)
    encoder = bpe.TextEncoder(bpe._definition(None))
    texts = [f"{prose(50)} {' '.join(f'{w}{k}' for w in WORDS[:300])}" for k in range(8)]
    first = encoder.encode(texts[:1])
    for text in texts:
        ids = encoder.encode([text])
        assert len(encoder.known) <= 1000 and all(type(kept) is bytes and len(kept) % 4 == 0 for kept in encoder.known.values())
        assert text != texts[0] or ids == first


def test_host_quality(docs, texts, empty, spark):
    for r in host_quality.judge_documents(docs.withColumnRenamed("source", "host")).collect():
        text = texts[r["doc_id"]] or ""
        w, lines = split(text), [line for line in text.split("\n") if split(line)]
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        counts = len(w), sum(map(len, w)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)
        assert tuple(r)[1:6] == counts
        assert r["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    bad = [(k, "#### " * 30 + prose(30), "bad") for k in range(40)] + [(100 + k, prose(50), f"good{k % 4}") for k in range(40)]
    kept = host_quality.judge_documents(spark.createDataFrame(bad, "doc_id long, text string, host string")).where("kept").collect()
    assert {r["doc_id"] for r in kept} == set(range(100, 140))
    assert host_quality.judge_documents(empty.withColumnRenamed("source", "host")).count() == 0


def test_one_bad_document_does_not_condemn_its_host(spark):
    rows = [(k, prose(5 if k % 12 == 0 else 40), f"host{k}") for k in range(300)]  # hosts of one document
    rows += [(k, prose(5 if k < 320 else 40), f"large{k % 2}") for k in range(300, 380)]
    found = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string")).collect()
    assert all(r["kept"] != r["base_failed"] for r in found)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.schedule_documents(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sum(len(split(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.schedule_documents(empty).count() == 0


def test_training_order_outlasts_part_files(docs, spark, tmp_path):
    expected = [r["doc_id"] for r in mixing.mix_sources(docs).collect()]
    corpus_pipeline.mix(spark, docs, "").repartition(7).write.parquet(str(tmp_path / "mix"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert [r["doc_id"] for r in encoded.orderBy("position", "doc_id").collect()] == expected


def test_language_of_held_out_texts(spark, empty):
    stems = {"en": ["the", "ing", "th", "wh"], "de": ["sch", "und", "ei", "cht"], "fr": ["eau", "que", "ai", "oux"], "es": ["ción", "ar", "los", "ado"]}
    rows = [(k, " ".join(rng.choice(s) + rng.choice(s) for _ in range(30)), code) for k, (code, s) in enumerate(list(stems.items()) * 40)]
    docs = spark.createDataFrame(rows + [(1000, None, "en"), (1001, "12 !!", "en")], "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.fit_language_model(docs.where(~language.held_out()))).join(docs, "doc_id").collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 1000 else "und") and 0 <= r["score"] <= 1 for r in found)
    assert sorted(r["doc_id"] for r in language.keep_identified(docs).collect()) == list(range(160))
    assert language.keep_identified(empty).count() == 0
    # Made-up noise: single letters among digits, and letters in random order.
    noise = [(2000, "12 34 ## a 99 !! " * 9, None), (2001, " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(60)), None)]
    assert sorted(r["doc_id"] for r in language.keep_identified(docs.union(spark.createDataFrame(noise, docs.schema))).collect()) == list(range(160))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in language.keep_identified(unlabelled).collect()) == list(range(160))


def test_language_does_not_depend_on_neighbours(spark):
    rows = [(k, " ".join(rng.choice(stems) for _ in range(20)), code) for k, (code, stems) in enumerate([("en", ["the", "with"]), ("de", ["der", "mit"]), ("fr", ["les", "avec"])] * 20)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["th", "the", "", "a", "mi", "é", "avec", "x" * 50]
    for order in itertools.islice(itertools.permutations(texts), 0, 40_000, 997):
        together = dict(zip(order, zip(*model.predict(pa.array(order)))))
        assert all(together[t] == next(zip(*model.predict(pa.array([t])))) for t in texts)


def test_fitting_a_language_model_takes_little_memory():
    own = random.Random(2)
    texts = [" ".join(own.choices(WORDS[k % 4 :: 4], k=100)) for k in range(800)]
    tracemalloc.start()
    try:
        model = language.LanguageModel(texts, ["en", "de", "fr", "es"] * 200)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.predict(pa.array(texts))[0] == ["en", "de", "fr", "es"] * 200
    assert most < 800 * 8192 * 8 / 2  # half of what all profiles take when written out


def test_repeated_lines(spark, empty):
    long = prose(60)
    near = " ".join(long.split()[:-1] + ["ab"])
    texts = [f"{long}\nshort line", f"{prose(30)}\n{long.upper()}!", f"short line\n{near}", None, "", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["first_doc"], r["first_line"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 1, 0, 0), (2, 0, 0, 1), (2, 1, 0, 0), (5, 0, 0, 0)}
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == {0: texts[0], 1: texts[1].split("\n")[0], 3: None, 4: ""}
    assert line_dedup.repeated_lines(empty).count() == 0


def test_blocks_of_all_lines_are_read_once(spark, tmp_path):
    spark.createDataFrame([(1, [5, 6]), (2, [6, 7]), (3, [8])], "line_id long, blocks array<long>").write.parquet(str(tmp_path / "lines"))
    meetings = line_dedup._meetings(spark.read.parquet(str(tmp_path / "lines")))
    assert {r["line_id"] for r in meetings.collect()} == {1, 2}
    assert not [f for f in meetings.inputFiles() if str(tmp_path) in f]


def test_lines_with_other_numbers_stay(spark):
    texts = ["2021-03-14, 12.50, 300, 41", "1998-11-02, 87.25, 911, 76", "今天天气很好", "今天天气很好", "--\n--"]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(3, 0, 2, 0)]


def test_similar_lines_are_found(spark):
    lines, similar = [], {}
    for k in range(600):
        words = prose(rng.randint(5, 50)).split()
        at = rng.randrange(len(words))
        changed = words[:at] + [rng.choice(WORDS) if k % 2 else words[at][:-1] + "z"] + words[at + 1 :]
        lines += [" ".join(words), " ".join(changed)]
        if line_dedup.edit_similarity(*lines[-2:]) >= 0.9:
            similar[2 * k + 1] = 2 * k
    found = {r["doc_id"]: r["first_doc"] for r in line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert found.items() <= similar.items() and len(found) >= 0.97 * len(similar)


def test_similar_lines_of_common_phrases_are_found(spark):
    phrases = [prose(3) for _ in range(40)]
    lines = []
    for _ in range(300):
        text = " ".join(rng.choice(phrases) for _ in range(rng.randint(2, 12)))
        at = rng.choice([k for k, c in enumerate(text) if c != " "])
        lines += [text, text[:at] + "z" + text[at + 1 :]]
    groups = {r["doc_id"]: r["first_doc"] for r in line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert sum(groups.get(k, k) == groups.get(k + 1, k + 1) for k in range(0, 600, 2)) >= 0.97 * 300
    linked = list(range(600))
    for a, b in itertools.combinations(range(600), 2):
        if linked[a] != linked[b] and line_dedup.edit_similarity(lines[a], lines[b], 0.9) >= 0.9:
            low, high = sorted((linked[a], linked[b]))
            linked = [low if g == high else g for g in linked]
    assert all(linked[k] == linked[first] for k, first in groups.items())


def test_edit_similarity():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return 1 - row[-1] / max(len(a), len(b), 1)

    for _ in range(500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(0, 12))) for _ in range(2))
        assert line_dedup.edit_similarity(a, b) == plain(a, b)


def test_large_groups_of_similar_lines_are_split(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_LINES", 40)
    base = prose(20)
    texts = [f"{base} {k}\n{base}" for k in range(300)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, removed_lines string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == {0: f"{base} 0"}


def test_pairs_of_lines_are_compared_together(monkeypatch):
    own, single, calls = random.Random(9), line_dedup.edit_similarity, []
    lines = []
    for size in (12, 40, 150):
        base = [own.choice(WORDS + ["é\U0001f600", "ñandú"]) for _ in range(size)]
        lines += [" ".join(own.choice(WORDS) if own.random() < 0.07 else w for w in base if own.random() > 0.02) for _ in range(40)]
    links = {(a, b) for a, b in itertools.combinations(range(120), 2) if single(lines[a], lines[b]) >= 0.9}
    monkeypatch.setattr(line_dedup, "edit_similarity", lambda *pair: calls.append(pair) or single(*pair))
    found = {tuple(sorted(r.values())) for r in line_dedup._linked_lines(pa.table({"line_id": range(120), "text": lines, "block": [7] * 120})).to_pylist()}

    def groups(pairs):
        group = list(range(120))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    assert found <= links and groups(found) == groups(links) and 1 < len(set(groups(links))) < 120
    assert len(calls) < 50


def test_licenses(spark, empty):
    own = "Copyright (c) 2020 Somebody\n" + LICENSES[0][1].upper().replace("SUBLICENSE", "sublicence").replace(",", " ,")
    docs = spark.createDataFrame([(1, own), (2, "text\nReleased under the MIT licence"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(map(tuple, license_scan.find_licenses(docs).collect())) == [(1, "MIT", []), (2, None, ["MIT"]), (3, None, []), (4, None, [])]
    assert license_scan.find_licenses(empty).count() == 0


def test_standard_licenses_and_their_notices(spark):
    texts = {name: text for name, text in reversed(LICENSES) if len(text) > 500}  # the first text of each licence
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "MIT", "ISC"} <= set(texts)
    names = sorted(texts)
    rows = [(k, texts[name]) for k, name in enumerate(names)]
    notices = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
        "GPL-3.0-or-later": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */",
        "BSD-3-Clause": "\n".join(re.findall(r".{1,70}(?:\s|$)", texts["BSD-3-Clause"])),
    }
    rows += [(100 + k, f"Some program\n{text}\nimport os") for k, text in enumerate(notices.values())]
    rows.append((200, "Copyright 2020 Somebody\n" + "\n".join(re.findall(r".{1,50}(?:\s|$)", texts["BSD-2-Clause"]))))
    found = {r["doc_id"]: (r["text_license"], r["notices"]) for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k][0] for k in range(len(names))] == names
    assert [found[100 + k] for k in range(len(notices))] == [(None, [name]) for name in notices]
    assert found[200][0] == "BSD-2-Clause"


def test_secrets(spark, empty):
    # Made-up credentials and harmless look-alikes.
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    key_without_digit = "AKIA" + "ABCDEFGHIJKLMNOP"
    short = ["password: hunter2", "password=Swordfish", "api_key = abcd", "see https://user:password@host.example/a", "see https://host.example/a?x=1&api_key=abcdef", '{"password":"opensesame"}', f"words {key_without_digit} more"]
    harmless = ["Author: Somebody", "see https://host.example/page?id=1234567", "password: ********", "the password was wrong", "at 2021-03-14T10:00:00"]
    rows = [(k, f"words then {key() if k % 2 else f'some.name{k}@mail.example.com'} and more", "p") for k in range(60)] + [(100, None, None), (101, "", "p")]
    candidates = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id long, text string, path string")).cache()
    found = secret_scan.remove_false_positives(candidates, secret_scan.label_by_shape(candidates))
    assert {r["doc_id"] for r in found.collect()} == {k for k in range(60) if k % 2}
    more = [(200 + k, t, "p") for k, t in enumerate(short)] + [(300 + k, t, "p") for k, t in enumerate(harmless)]
    candidates = secret_scan.find_candidates(spark.createDataFrame(rows + more, "doc_id long, text string, path string")).cache()
    found = secret_scan.remove_false_positives(candidates, secret_scan.label_by_shape(candidates))
    assert {r["doc_id"] for r in found.collect()} == {k for k in range(60) if k % 2} | {200 + k for k in range(len(short))}
    assert secret_scan.find_candidates(empty.withColumnRenamed("source", "path")).count() == 0


def test_training_findings_are_ranked_in_parts(spark):
    labelled = spark.range(3000).selectExpr("id AS doc_id", "0 AS word_at", "CAST(id % 2 AS double) AS is_secret")
    chosen = secret_scan._first_per_label(labelled, 40)
    ranked = sorted(labelled.withColumn("h", F.xxhash64("doc_id", "word_at")).collect(), key=lambda r: r["h"])
    assert {r["doc_id"] for r in chosen.collect()} == {r["doc_id"] for label in (0, 1) for r in [r for r in ranked if r["is_secret"] == label][:40]}
    assert "part" in re.findall(r"Window \[row_number.*", chosen._jdf.queryExecution().optimizedPlan().toString())[-1]


def test_archives_round_trip(spark, tmp_path):
    pages = {1: None, 2: "x" * 99, 3: "x" * 99, 4: "é" * 500, 5: "é" * 500, 6: "y" * 3_000_000, 7: "WARC/1.1\r\n\r\n" * 20}
    table = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/{k} b", h) for k, h in pages.items()], "page_id long, url string, html string")
    index = warc.write_archives(table, str(tmp_path))
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(index).drop("payload").collect()}
    data = {k: (h or "").encode() for k, h in pages.items()}
    assert found == {k: (len(d), hashlib.sha256(d).hexdigest(), "revisit" if k == 5 else "response", 4 if k == 5 else None) for k, d in data.items()}
    place = index.where("page_id = 7").first()
    headers, block = warc.read_record(place["archive"], place["frame_at"], place["record_at"])
    assert headers["WARC-Record-ID"] == warc.record_id(7) and block.endswith(data[7])
    assert warc.read_archives(warc.write_archives(table.where("page_id < 0"), str(tmp_path))).count() == 0


def test_inner_products(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "BLOCK_VECTORS", 50)
    values = np.random.default_rng(3).integers(-40, 40, (300, 12)).astype(float)
    values[100:200] = values[100]
    values[299] = 0
    rows = [(k, v.tolist()) for k, v in enumerate(values[:299])] + [(299, []), (400, None), (440, [1.0, None]), (460, [float("nan")])]
    found = inner_product_search.largest_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, 7)
    expected = []
    for q in range(0, 300, 20):
        scores = values @ values[q]
        best = sorted((k for k in range(300) if k != q), key=lambda k: (-scores[k], k))[:7]
        expected += [(q, rank, k, int(scores[k])) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    nothing = inner_product_search.largest_inner_products(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True))
    assert nothing.count() == 0
