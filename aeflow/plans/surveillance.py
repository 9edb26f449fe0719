"""Named jobs that watch landed reports: signals, histories, name resolution and the source's format.

Like all named jobs, each takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.functions.cleaning import load_time_literal
from aeflow.operators import analysis as A
from aeflow.operators import history as H
from aeflow.operators import inventory as I
from aeflow.operators import names as N
from aeflow.operators import signals as S
from aeflow.operators.versions import latest_versions
from aeflow.operators.warehouse import warehouse_columns
from aeflow.plans import incremental as P
from aeflow.plans import layers as L
from aeflow.plans.queries import gold_from_latest_versions, products_of, store_for
from aeflow.plans.store import TableStore
from aeflow.sources.tables import read_table

ALERTS, ALERT_MARKS = "signal_alerts", "signal_alert_marks"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ae_raw")


def _contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.report_contents(latest_versions(_raw(spark, data_dir)), products_of(spark, data_dir))


def reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions reported more often with a watched product than in all other reports."""
    return S.reaction_signals(_contents(spark, data_dir))


def profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions whose share really differs between two watched products."""
    return S.profile_differences(_contents(spark, data_dir), products_of(spark, data_dir))


def drug_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions reported more often with a watched product and another drug together than the two explain apart."""
    raw, targets = _raw(spark, data_dir), read_table(spark, data_dir, "ae_targets")
    return S.drug_interactions(S.resolved_contents(raw, latest_versions(raw), targets), targets)


def drug_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup table of all product spellings and the products that they name; returns it."""
    rows = N.drug_name_lookup(_raw(spark, data_dir), read_table(spark, data_dir, "ae_targets"))
    return store_for(spark, data_dir).replace("drug_name_lookup", rows)


def resolved_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse with drug names resolved by whole words; returns it."""
    rows = N.build_resolved_warehouse(_raw(spark, data_dir), read_table(spark, data_dir, "ae_targets"))
    return store_for(spark, data_dir).replace("warehouse_resolved_names", warehouse_columns(rows))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every report's attributes from load to load; returns it."""
    return store_for(spark, data_dir).replace("report_history", H.report_history(_raw(spark, data_dir)))


def new_signal_alerts(raw: DataFrame, products: list[str], store: TableStore, max_batches: int | None = None) -> DataFrame:
    """Add the alerts of every load above the mark to the alert table, one partition per load; returns the table.

    The mark moves only after the alerts are written, and writing a load again replaces its partition, so a
    run that stopped neither loses nor repeats an alert."""
    mark = P.high_water_mark(store, ALERT_MARKS)
    todo = P.pending(raw, mark, max_batches)
    if todo.batches:
        alerts = H.signal_alerts(raw.where(F.col("loaded_at") <= load_time_literal(todo.last)), products)
        alerts = alerts if mark is None else alerts.where(F.col("loaded_at") > load_time_literal(mark))
        store.replace_partitions(ALERTS, alerts.withColumn(P.BATCH_COLUMN, P.batch_key()), [P.BATCH_COLUMN])
        P.record_mark(store, ALERT_MARKS, todo)
    schema = "loaded_at timestamp_ntz, drug_name string, reaction_term string, with_both long, prr double, prr_low double"
    return store.read(ALERTS).drop(P.BATCH_COLUMN) if store.exists(ALERTS) else raw.sparkSession.createDataFrame([], schema)


def signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of all loads so far: products and reactions that newly became a signal."""
    return new_signal_alerts(_raw(spark, data_dir), products_of(spark, data_dir), store_for(spark, data_dir))


def raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the landed reports with its types, counts and load span."""
    return I.field_inventory(_raw(spark, data_dir))


def probable_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases that were probably reported under several report ids."""
    return I.probable_duplicates(latest_versions(_raw(spark, data_dir)))


def stored_view_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star schema of the latest versions once, then take all figures of the analysis from the stored view."""
    return A.view_figures(gold_from_latest_versions(spark, data_dir), products_of(spark, data_dir))
