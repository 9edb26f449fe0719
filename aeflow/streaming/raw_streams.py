"""Structured Streaming jobs over the landed raw table.

The raw table is read as a file stream, so new Parquet files landed in its
folder are picked up by later triggers. Every job keeps its progress in a
checkpoint folder: a stopped run started again with the same checkpoint goes on
from the last committed micro-batch, so no raw row is lost or counted twice.
Sinks are either the exactly-once Parquet file sink or ``foreachBatch`` writes
that are idempotent per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aeflow.operators.reports import IS_OBJECT, has_report_id, parse_reports, report_id, report_version
from aeflow.operators.warehouse import build_warehouse, warehouse_columns
from aeflow.plans.merge import KeyedTable
from aeflow.plans.store import TableStore

RAW_STREAM_SCHEMA = "record_json string, loaded_at timestamp_ntz, search_term string"
# New files taken per micro-batch, so a large backlog is worked off in bounded steps.
FILES_PER_TRIGGER = 1000


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``. The file stream source watches a
    folder; given as a glob, a table stored as one Parquet file (or as a folder)
    is watched the same way."""
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[]{}"):
        return path
    return f"{head}/{name[:-1]}[{name[-1]}]"


def raw_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The raw table at ``path`` (a Parquet file or a folder of them) as a stream."""
    reader = spark.readStream.schema(RAW_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now (in as many micro-batches as the source
    limits allow), then stop; failures are raised."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_raw_to_warehouse(stream: DataFrame, products: list[str], sink: str, checkpoint: str) -> None:
    """Flatten each arriving raw row once and append its warehouse rows."""
    rows = warehouse_columns(build_warehouse(stream.select("record_json", "loaded_at"), None, products))
    run_available(
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )


def stream_reaction_counts(stream: DataFrame, products: list[str], store: TableStore, table: str, checkpoint: str) -> None:
    """Running rows per (drug, reaction term), kept in the stream's state store.

    Each micro-batch emits the groups it changed (update mode) with their new
    totals; they are merged into the table keeping the larger count, which is
    the newer one, so replaying a micro-batch is harmless.
    """
    rows = build_warehouse(stream.select("record_json", "loaded_at"), None, products)
    counts = rows.groupBy("drug_name", "reaction_term").agg(F.count(F.lit(1)).alias("n"))
    merge = _reaction_counts(store, table).merge_batch
    run_available(counts.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update"))


def _reaction_counts(store: TableStore, table: str) -> KeyedTable:
    return KeyedTable(store, table, ["drug_name", "reaction_term"], ["n"])


def read_reaction_counts(store: TableStore, table: str) -> DataFrame:
    return _reaction_counts(store, table).read()


def stream_latest_versions(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Keep the latest version of every report id in a keyed table.

    Each micro-batch picks its own winner per id and merges it into the table,
    where a record replaces the stored one only if it wins (higher version, then
    later load, then greater text); the outcome does not depend on arrival order.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reports(batch.select("record_json", "loaded_at")).where(has_report_id())
        ids = parsed.select(
            report_id().alias("safety_report_id"), report_version().alias("report_version"), "loaded_at", "record_json"
        )
        _latest_versions(store, table).merge_batch(ids, batch_id)

    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def _latest_versions(store: TableStore, table: str) -> KeyedTable:
    return KeyedTable(store, table, ["safety_report_id"], ["report_version", "loaded_at", "record_json"])


def read_latest_versions(store: TableStore, table: str) -> DataFrame:
    return _latest_versions(store, table).read().select("safety_report_id", "report_version", "record_json", "loaded_at")


def stream_daily_load_counts(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Per calendar day of ``loaded_at``: raw rows and distinct valid report ids.

    The stream keeps one state entry per (day, report id) -- the id is NULL for
    rows without a usable id -- with no watermark, so a row is never dropped as
    late. Changed entries are merged into a table (larger count wins); the
    per-day figures are an aggregate over that table.
    """
    parsed = parse_reports(stream.select("record_json", "loaded_at"))
    valid_id = F.when(F.col(IS_OBJECT), report_id())
    days = parsed.select(F.window("loaded_at", "1 day")["start"].cast("date").alias("day"), valid_id.alias("safety_report_id"))
    pairs = days.groupBy("day", "safety_report_id").agg(F.count(F.lit(1)).alias("rows"))
    merge = _daily_reports(store, table).merge_batch
    run_available(pairs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update"))


def _daily_reports(store: TableStore, table: str) -> KeyedTable:
    return KeyedTable(store, table, ["day", "safety_report_id"], ["rows"])


def read_daily_load_counts(store: TableStore, table: str) -> DataFrame:
    pairs = _daily_reports(store, table).read()
    return pairs.groupBy("day").agg(
        F.sum("rows").cast("long").alias("raw_rows"), F.count("safety_report_id").alias("report_ids")
    )


DAILY_LOAD_COUNTS_SQL = """
WITH checked AS (
    SELECT loaded_at, record_json,
           CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' ELSE false END AS is_object
    FROM ae_raw
)
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS raw_rows,
       count(DISTINCT CASE WHEN is_object THEN json_extract_string(record_json, '$.safetyreportid') END) AS report_ids
FROM checked GROUP BY CAST(loaded_at AS DATE)"""
