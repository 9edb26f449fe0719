"""The per-term archive: exact round trip, and only present terms replaced."""

import collections
import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from aeflow.plans.ingest import ARCHIVE_FOLDER, archive_by_term
from aeflow.plans.store import TableStore
from aeflow.sources import archive as AR


def _raw(spark, rows):
    return spark.createDataFrame(rows, "search_term string, record_json string").withColumn(
        "loaded_at", F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00"))
    )


def test_round_trip_and_partial_replace(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="archive-"))
    raw = spark.read.parquet(f"{sf001}/ae_raw.parquet")
    written = {r["term"]: (r["reports_written"], r["bytes_written"]) for r in archive_by_term(raw, store).collect()}
    expected = collections.defaultdict(list)
    for r in raw.select("search_term", "record_json").collect():
        expected[r[0]].append(r[1])
    assert written == {t: (len(v), sum(len(x) for x in v)) for t, v in expected.items()}
    back = collections.defaultdict(list)
    for r in AR.read_archive(spark, store.path(ARCHIVE_FOLDER)).collect():
        back[r["term"]].append(r["record_json"])
    assert {t: collections.Counter(v) for t, v in back.items()} == {t: collections.Counter(v) for t, v in expected.items()}
    # Made-up reports: a second run that only names one term leaves the others alone.
    some_term = sorted(expected)[0]
    archive_by_term(_raw(spark, [(some_term, '{"safetyreportid": "NEW"}')]), store)
    again = collections.defaultdict(list)
    for r in AR.read_archive(spark, store.path(ARCHIVE_FOLDER)).collect():
        again[r["term"]].append(r["record_json"])
    assert again[some_term] == ['{"safetyreportid": "NEW"}']
    other = sorted(expected)[1]
    assert collections.Counter(again[other]) == collections.Counter(expected[other])


def test_replay_uses_latest_valid_file(spark):
    # Made-up archive files: an older and a newer version, and a truncated newest file.
    files = [
        ("A.json", "A", dt.datetime(2026, 1, 1), json.dumps([{"safetyreportid": "1"}])),
        ("A.json", "A", dt.datetime(2026, 2, 1), json.dumps([{"safetyreportid": "2"}, {"safetyreportid": "2"}], indent=2)),
        ("B.json", "B", dt.datetime(2026, 1, 1), json.dumps([{"safetyreportid": "3"}])),
        ("B.json", "B", dt.datetime(2026, 3, 1), '[{"safetyreportid": "4"'),
    ]
    archive = spark.createDataFrame(files, "file_name string, term string, written_at timestamp_ntz, content string")
    rows, invalid = AR.replay_files(archive, dt.datetime(2026, 4, 1))
    got = sorted((r["term"], r["position"], json.loads(r["record_json"])["safetyreportid"]) for r in rows.collect())
    assert got == [("A", 0, "2"), ("A", 1, "2")]
    assert [r["term"] for r in invalid.collect()] == ["B"]


def test_replay_from_a_folder_of_array_files(spark):
    folder = tempfile.mkdtemp(prefix="array-files-")
    # Made-up archive files, one indented JSON array per term.
    with open(os.path.join(folder, "ALPHA.json"), "w") as f:
        json.dump([{"safetyreportid": "1"}, {"safetyreportid": "2"}], f, indent=2)
    with open(os.path.join(folder, "BETA.json"), "w") as f:
        f.write('[{"safetyreportid": "3"')
    files = AR.read_array_files(spark, folder)
    rows, invalid = AR.replay_files(files, dt.datetime(2026, 4, 1))
    got = sorted((r["term"], r["position"], json.loads(r["record_json"])["safetyreportid"]) for r in rows.collect())
    assert got == [("ALPHA", 0, "1"), ("ALPHA", 1, "2")]
    assert [r["term"] for r in invalid.collect()] == ["BETA"]


def test_texts_that_are_no_json_array_are_listed(spark):
    # Made-up file texts that a lenient parser would accept.
    bad = ["[{'a': 1}]", '[{"a": 1}] x', '[{"a": NaN}]', '[{"a": 1}][{"a": 2}]', '[{"a": 1}], [{"a": 2}]', '{"a": 1}', "", "null"]
    texts = [*bad, "[]", ' [{"a": 1}, 5, null]\n']
    files = [(f"{k}.json", str(k), dt.datetime(2026, 1, 1), text) for k, text in enumerate(texts)]
    archive = spark.createDataFrame(files, "file_name string, term string, written_at timestamp_ntz, content string")
    rows, invalid = AR.replay_files(archive, dt.datetime(2026, 4, 1))
    assert sorted(int(r["term"]) for r in invalid.collect()) == list(range(len(bad)))
    assert [(r["term"], r["position"]) for r in rows.collect()] == [("9", 0), ("9", 1), ("9", 2)]
