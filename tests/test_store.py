"""Stored tables: replacing, keyed merges, and load batches in other time zones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aeflow.plans import incremental as I
from aeflow.plans.merge import KeyedTable
from aeflow.plans.store import TableStore


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_earlier_result_stays_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    first = store.replace("t", spark.range(3))
    store.replace("t", spark.range(5, 7))
    assert _ids(first) == [0, 1, 2]
    assert _ids(store.read("t")) == [5, 6]


def test_stopped_write_leaves_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id")))
    assert _ids(store.read("t")) == [0, 1, 2]


def test_keyed_table_keeps_the_greatest_row(spark, tmp_path):
    table = KeyedTable(TableStore(spark, str(tmp_path)), "k", ["key"], ["version"])
    rows = lambda *r: spark.createDataFrame(list(r), "key string, value string, version int")
    table.merge(rows(("a", "old", 1), ("b", "only", 1), (None, "null key", 1)))
    table.merge(rows(("a", "new", 2), ("a", "older", 0)))
    table.merge(rows(("a", "late", 1)))
    expected = {("a", "new", 2), ("b", "only", 1), (None, "null key", 1)}
    assert set(map(tuple, table.read().collect())) == expected
    table.fold()
    assert table.store.read("k").count() == 3
    table.merge(rows(("b", "next", 2)))
    assert set(map(tuple, table.read().collect())) == expected - {("b", "only", 1)} | {("b", "next", 2)}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_hourly_batches_in_any_time_zone(spark, tmp_path, zone):
    # Made-up reports, one an hour on a day on which New York's clocks skip 02:00 to 03:00.
    batches = [dt.datetime(2026, 3, 8, hour, 30) for hour in range(6)]
    report = lambda k: json.dumps({"safetyreportid": f"R{k}", "patient": {"drug": [{"medicinalproduct": "TESTOL"}], "reaction": [{"reactionmeddrapt": "Rash"}]}})
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([(report(k), str(at)) for k, at in enumerate(batches)], "record_json string, at string")
        raw = texts.select("record_json", F.col("at").cast("timestamp_ntz").alias("loaded_at"))
        targets = spark.createDataFrame([(1, "TESTOL")], "target_rank int, product string")
        store = TableStore(spark, str(tmp_path))
        assert [I.append_new_batches(raw, targets, None, store, n).batches_applied for n in (3, None, None)] == [3, 3, 0]
        assert [I.upsert_reports(raw, ["TESTOL"], store, n).batches_merged for n in (3, None, None)] == [3, 3, 0]
        expected = [f"R{k}" for k in range(6)]
        assert sorted(r[0] for r in I.read_incremental_warehouse(store).select("safety_report_id").collect()) == expected
        assert sorted(r[0] for r in I.read_report_table(store).select("safety_report_id").collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tables_replaced_together_change_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_all({"a": spark.range(2), "b": spark.range(3)})
    stops = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_all({"a": spark.range(7), "b": stops})
    assert {name: _ids(df) for name, df in store.read_all(["a", "b"]).items()} == {"a": [0, 1], "b": [0, 1, 2]}


def test_superseded_versions_are_removed_and_current_ones_stay(spark, tmp_path):
    earlier = TableStore(spark, str(tmp_path)).replace("t", spark.range(1))
    store = TableStore(spark, str(tmp_path))
    results = [store.replace("t", spark.range(k, k + 2)) for k in range(5)]
    assert len(store.remove_superseded()) == 3
    assert _ids(store.read("t")) == [4, 5] and _ids(results[3]) == [3, 4]
    assert _ids(earlier) == [0]  # another run's version
    assert store.remove_superseded() == [] and len(list((tmp_path / "t").iterdir())) == 3


def test_repeated_merges_keep_the_table_small(spark, tmp_path):
    table = KeyedTable(TableStore(spark, str(tmp_path)), "k", ["key"], ["version"])
    for version in range(9):
        table.merge(spark.createDataFrame([(key, version) for key in range(20)], "key int, version int"))
        table.fold_if_due()
    assert table.store.read("k").count() <= 60
    assert {tuple(r) for r in table.read().collect()} == {(key, 8) for key in range(20)}
