"""Incremental jobs converge to the full rebuild, add nothing on a rerun, and
survive a run stopped between the data write and the mark."""

import tempfile
from aeflow.operators.targets import product_list
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans import incremental as I
from aeflow.plans.store import TableStore
from tests.helpers import assert_same_rows


def _inputs(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/ae_raw.parquet")
    targets = spark.read.parquet(f"{data_dir}/ae_targets.parquet")
    return raw, targets, product_list(targets)


def test_append_in_steps_equals_full_build(spark, sf001):
    raw, targets, products = _inputs(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="incr-"))
    first = I.append_new_batches(raw, targets, products, store, max_batches=30)
    assert first.batches_applied == 30
    rest = I.append_new_batches(raw, targets, products, store)
    assert rest.batches_applied == raw.select("loaded_at").distinct().count() - 30
    full = warehouse_columns(build_warehouse(raw.select("record_json", "loaded_at"), targets, products))
    assert_same_rows(rest.warehouse.collect(), full.collect(), "incremental")
    again = I.append_new_batches(raw, targets, products, store)
    assert again.batches_applied == 0
    assert again.warehouse.count() == full.count()


def test_restart_after_write_without_mark_repeats_nothing(spark, sf001):
    raw, targets, products = _inputs(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="incr-stop-"))
    I.append_new_batches(raw, targets, products, store, max_batches=10)
    # A stopped run: the next batches' rows were written but the mark was not recorded.
    todo = I.pending(raw.select("record_json", "loaded_at"), I.high_water_mark(store, I.WAREHOUSE_MARKS), 5).rows
    rows = warehouse_columns(build_warehouse(todo, targets, products)).withColumn(I.BATCH_COLUMN, I.batch_key())
    store.replace_partitions(I.INCREMENTAL_WAREHOUSE, rows, [I.BATCH_COLUMN])
    done = I.append_new_batches(raw, targets, products, store)
    full = warehouse_columns(build_warehouse(raw.select("record_json", "loaded_at"), targets, products))
    assert_same_rows(done.warehouse.collect(), full.collect(), "restart")
