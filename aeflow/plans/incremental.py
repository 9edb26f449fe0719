"""Incremental jobs over load batches (the distinct ``loaded_at`` values of raw).

Both jobs keep a high-water mark: the latest batch they have fully applied.
Writes are idempotent per batch, and the mark is recorded only after the data
is written, so a run stopped at any point and started again neither loses nor
repeats a batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.cleaning import load_time_literal
from aeflow.operators.warehouse import build_warehouse, report_yield, warehouse_columns
from aeflow.plans.merge import KeyedTable, greatest_per_key
from aeflow.plans.store import TableStore
from aeflow.schemas import REPORT_COLUMNS, WAREHOUSE_SCHEMA

BATCH_COLUMN = "load_batch"
INCREMENTAL_WAREHOUSE = "warehouse_incremental"
WAREHOUSE_MARKS = "warehouse_incremental_marks"
REPORT_TABLE = "report_table"
REPORT_MARKS = "report_table_marks"


def batch_key(ts_col: str = "loaded_at") -> F.Column:
    """A text key of a load batch: its wall-clock time, exact to the microsecond in every time zone."""
    return F.regexp_replace(F.col(ts_col).cast("timestamp_ntz").cast("string"), "[ :]", "-")


def high_water_mark(store: TableStore, marks_table: str):
    """The latest fully applied batch time, or None before the first run."""
    if not store.exists(marks_table):
        return None
    return store.read(marks_table).agg(F.max("high_water")).first()[0]


def record_mark(store: TableStore, marks_table: str, done: Pending) -> None:
    mark = store.spark.range(1).select(load_time_literal(done.last).alias("high_water"), F.lit(done.raw_rows).cast("long").alias("raw_rows"))
    store.append(marks_table, mark.withColumn("recorded_at", F.localtimestamp()))


@dataclass
class Pending:
    rows: DataFrame
    batches: int
    raw_rows: int
    last: dt.datetime | None


def pending(raw: DataFrame, mark: dt.datetime | None, max_batches: int | None = None) -> Pending:
    """Raw rows of the batches above ``mark`` (the first ``max_batches`` of them).

    The batches are found from their load times alone; rows that land later stay for the next run."""
    todo = raw.where(F.col("loaded_at").isNotNull() if mark is None else F.col("loaded_at") > load_time_literal(mark))
    batches = todo.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n"))
    if max_batches is not None:
        batches = batches.orderBy("loaded_at").limit(max_batches)
    found = batches.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.max("loaded_at")).first()
    rows = todo.where(F.col("loaded_at") <= load_time_literal(found[2])) if found[0] else todo.where(F.lit(False))
    return Pending(rows, *found)


@dataclass
class AppendResult:
    warehouse: DataFrame
    batches_applied: int


def append_new_batches(
    raw: DataFrame, targets: DataFrame, products: list[str] | None, store: TableStore, max_batches: int | None = None
) -> AppendResult:
    """Append the warehouse rows of every batch above the mark, then advance it.

    Each batch's rows go to their own partition, written with dynamic partition
    overwrite, so rewriting a batch after an interrupted run replaces it instead
    of adding it twice.
    """
    todo = pending(raw.select("record_json", "loaded_at"), high_water_mark(store, WAREHOUSE_MARKS), max_batches)
    if todo.batches:
        rows = warehouse_columns(build_warehouse(todo.rows, targets, products)).withColumn(BATCH_COLUMN, batch_key())
        store.replace_partitions(INCREMENTAL_WAREHOUSE, rows, [BATCH_COLUMN])
        record_mark(store, WAREHOUSE_MARKS, todo)
    return AppendResult(read_incremental_warehouse(store), todo.batches)


def read_incremental_warehouse(store: TableStore) -> DataFrame:
    if not store.exists(INCREMENTAL_WAREHOUSE):
        return store.spark.createDataFrame([], WAREHOUSE_SCHEMA)
    return warehouse_columns(store.read(INCREMENTAL_WAREHOUSE))


def _batch_winners(raw: DataFrame, products: list[str]) -> DataFrame:
    """Per report id, the report columns of the winning record among the given
    batches: latest batch, then highest version, then greatest text. Only records
    that yield warehouse rows take part. Report columns are the same for every
    warehouse row of a record, so this works on records, before any unnest."""
    records = report_yield(raw.select("record_json", "loaded_at"), products, ["loaded_at", "record_json"])
    records = records.where(F.col("warehouse_rows") > 0).select(*REPORT_COLUMNS, "loaded_at", "report_version", "record_json")
    return greatest_per_key(records, ["safety_report_id"], ["loaded_at", "report_version", "record_json"])


@dataclass
class UpsertResult:
    table: DataFrame
    batches_merged: int


def report_table(store: TableStore) -> KeyedTable:
    """The report table. A batch is merged whole, so its load time alone ranks the winners of different batches."""
    return KeyedTable(store, REPORT_TABLE, ["safety_report_id"], ["loaded_at"])


def upsert_reports(raw: DataFrame, products: list[str], store: TableStore, max_batches: int | None = None) -> UpsertResult:
    """Merge the batches above the mark into the report table keyed by report id.

    A stored row is replaced only by a record of a later batch; within a batch the highest version
    wins, then the greatest text. Merging a batch again changes nothing.
    """
    todo = pending(raw.select("record_json", "loaded_at"), high_water_mark(store, REPORT_MARKS), max_batches)
    if todo.batches:
        report_table(store).merge(_batch_winners(todo.rows, products).select(*REPORT_COLUMNS, "loaded_at"))
        record_mark(store, REPORT_MARKS, todo)
        report_table(store).fold_if_due()
    return UpsertResult(read_report_table(store), todo.batches)


def read_report_table(store: TableStore) -> DataFrame:
    table = report_table(store)
    if not table.exists():
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMA.fields if f.name in REPORT_COLUMNS)
        return store.spark.createDataFrame([], schema)
    return table.read().select(*REPORT_COLUMNS)

