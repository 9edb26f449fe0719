"""Named jobs over a dataset folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables (``ae_raw``, ``ae_pages``, ``ae_archive``,
``ae_targets``) as Parquet. Jobs that must write tables write them under the
session's shared checkpoint folder, in a sub-folder specific to ``data_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.operators import analysis as A
from aeflow.operators import quality as Q
from aeflow.operators import reports as R
from aeflow.operators.targets import product_list
from aeflow.operators.warehouse import build_warehouse, drug_entries_all as _drug_entries_all, warehouse_columns
from aeflow.plans import layers as L
from aeflow.plans.store import TableStore
from aeflow.session import checkpointed, work_root
from aeflow.sources.tables import read_table

log = logging.getLogger(__name__)

WATCHED_DRUG = "ZORBANIL"
#: View over a fresh build, whether or not its keys hold; a checked refresh registers its own.
BUILT_VIEW = "built_analysis_view"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ae_raw")


def _targets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    targets = read_table(spark, data_dir, "ae_targets")
    return targets, product_list(targets)


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store of jobs that run over ``data_dir``."""
    return TableStore(spark, work_root(spark, data_dir))


def warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows of the raw table, computed lazily (nothing is written)."""
    targets = read_table(spark, data_dir, "ae_targets")
    return warehouse_columns(build_warehouse(_raw(spark, data_dir).select("record_json", "loaded_at"), targets))


def materialized_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows written once to the checkpoint folder. Jobs that read the
    rows several times (the star schema, its checks) start from here, as the
    layered pipeline starts from the written warehouse table."""
    return warehouse(spark, data_dir).transform(checkpointed)


def products_of(spark: SparkSession, data_dir: str) -> list[str]:
    return _targets(spark, data_dir)[1]


# Warehouse build and analysis -------------------------------------------------


def build_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse table from the raw table alone; returns the written rows."""
    raw = _raw(spark, data_dir).select("record_json", "loaded_at")
    return L.replace_warehouse(raw, read_table(spark, data_dir, "ae_targets"), None, store_for(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_counts(warehouse(spark, data_dir))


def rows_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rows_per_drug(warehouse(spark, data_dir))


def receive_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.receive_date_range(warehouse(spark, data_dir))


def reaction_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reaction_value_counts(warehouse(spark, data_dir))


def seriousness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seriousness_distribution(warehouse(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rows_per_year(warehouse(spark, data_dir))


def year_drug_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.year_drug_pivot(warehouse(spark, data_dir), products_of(spark, data_dir))


def reaction_drug_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reaction_drug_count_matrix(warehouse(spark, data_dir), products_of(spark, data_dir))


def reaction_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reaction_share_matrix(warehouse(spark, data_dir), products_of(spark, data_dir))


def top_reactions_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_reactions_overall(warehouse(spark, data_dir))


def top_reactions_for_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_reactions_for_drug(warehouse(spark, data_dir), WATCHED_DRUG)


def drug_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.drug_summary(warehouse(spark, data_dir))


def seriousness_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seriousness_by_drug(warehouse(spark, data_dir))


def reaction_share_by_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reaction_share_by_reports(warehouse(spark, data_dir))


def yearly_reaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.yearly_reaction_share(warehouse(spark, data_dir))


def seriousness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seriousness_trend(warehouse(spark, data_dir))


def reports_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reports_per_country(warehouse(spark, data_dir))


def rows_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rows_per_report(warehouse(spark, data_dir))


def warehouse_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.warehouse_sanity_checks(warehouse(spark, data_dir), products_of(spark, data_dir))


# Gold layer ----------------------------------------------------------------------


def build_reaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reaction fact; its table is replaced when its keys hold and are found in the dimensions."""
    gold = _gold(spark, data_dir)
    L.replace_checked(store_for(spark, data_dir), L.REACTIONS_TABLE, gold.fact, Q.fact_violations(gold.fact, gold.reports, gold.drugs))
    return gold.fact


def _gold(spark: SparkSession, data_dir: str) -> L.Gold:
    return L.build_gold(materialized_warehouse(spark, data_dir))


def fact_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.not_null_check(_gold(spark, data_dir).fact, Q.FACT_KEY_COLUMNS)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold(spark, data_dir)
    return Q.fact_orphans(g.fact, g.reports, g.drugs)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = materialized_warehouse(spark, data_dir)
    g = L.build_gold(wh)
    return Q.layer_reconciliation(wh, g.drugs, g.reports, g.fact)


def refresh_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check keys and replace the gold tables and view only when all pass; returns
    the violations (none on success)."""
    store = store_for(spark, data_dir)
    targets, products = _targets(spark, data_dir)
    wh = L.replace_warehouse(_raw(spark, data_dir).select("record_json", "loaded_at"), targets, products, store)
    return L.refresh_gold_layer(wh, store).violations


def full_refresh_run(spark: SparkSession, data_dir: str) -> L.FullRefresh:
    """Rebuild warehouse and gold from raw; the result says whether gold was written."""
    targets, products = _targets(spark, data_dir)
    raw = _raw(spark, data_dir).select("record_json", "loaded_at")
    return L.full_refresh(raw, targets, products, store_for(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild warehouse and gold from raw and return the layer reconciliation."""
    return full_refresh_run(spark, data_dir).reconciliation


# Raw-level checks -------------------------------------------------------------


def shred_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shred_reports(_raw(spark, data_dir))


def raw_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that cannot feed the warehouse and count rows per reason."""
    from aeflow.plans.landing import quarantine_raw

    return quarantine_raw(_raw(spark, data_dir), store_for(spark, data_dir))


def drug_entries_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drug_entries_all(_raw(spark, data_dir), products_of(spark, data_dir))


def rows_per_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.audit import rows_per_search_term as per_term

    return per_term(_raw(spark, data_dir))


# Versions, search and audits ----------------------------------------------------


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.versions import latest_versions

    return latest_versions(_raw(spark, data_dir))


def cross_term_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.versions import cross_term_duplicates as dups

    return dups(_raw(spark, data_dir))


def search_reports_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.search import search_by_product

    return search_by_product(_raw(spark, data_dir), read_table(spark, data_dir, "ae_targets"))


def cap_reports_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.search import cap_per_term, search_by_product

    return cap_per_term(search_by_product(_raw(spark, data_dir), read_table(spark, data_dir, "ae_targets")), 500)


def drug_name_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.audit import drug_name_cleaning_audit as audit

    return audit(drug_entries_all(spark, data_dir))


def missed_target_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.audit import missed_target_mentions as missed

    return missed(drug_entries_all(spark, data_dir), products_of(spark, data_dir))


def target_filter_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.audit import target_filter_yield as yield_

    return yield_(_raw(spark, data_dir), products_of(spark, data_dir))


# Approximate counts ------------------------------------------------------------


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.sketches import approx_distinct_counts as approx

    return approx(warehouse(spark, data_dir))


def approx_reports_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.sketches import approx_reports_per_drug as approx

    return approx(warehouse(spark, data_dir))


def approx_top_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.operators.sketches import approx_top_values

    return approx_top_values(warehouse(spark, data_dir), "reaction_term", 10)


# Ingest and archive -------------------------------------------------------------


def ingest_pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page table into the archive and the raw table; returns the kept reports."""
    from aeflow.plans.ingest import ingest_pages

    return ingest_pages(read_table(spark, data_dir, "ae_pages"), store_for(spark, data_dir)).rows


def ingest_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.sources.pages import term_summary

    return term_summary(read_table(spark, data_dir, "ae_pages"))


def pages_to_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land pages (archive and raw), rebuild the warehouse from them, and return the
    per-product reaction share matrix."""
    from aeflow.plans.ingest import RAW_TABLE, ingest_pages

    store = store_for(spark, data_dir)
    targets, products = _targets(spark, data_dir)
    result = ingest_pages(read_table(spark, data_dir, "ae_pages"), store)
    raw = result.rows.select("record_json", "loaded_at") if result.loaded == 0 else store.read(RAW_TABLE).select("record_json", "loaded_at")
    wh = L.replace_warehouse(raw, targets, products, store)
    return A.reaction_share_matrix(wh, products)


def archive_replay_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.plans.ingest import replay_archive

    return replay_archive(read_table(spark, data_dir, "ae_archive"), store_for(spark, data_dir)).rows


def archive_replay_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild raw from the archive files, then the warehouse from that raw table."""
    from aeflow.plans.ingest import replay_archive

    store = store_for(spark, data_dir)
    targets, products = _targets(spark, data_dir)
    replayed = replay_archive(read_table(spark, data_dir, "ae_archive"), store).rows
    return L.replace_warehouse(replayed.select("record_json", "loaded_at"), targets, products, store)


def archive_sink_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.plans.ingest import archive_by_term

    return archive_by_term(_raw(spark, data_dir), store_for(spark, data_dir))


# Incremental and streaming jobs ---------------------------------------------------


def incremental_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the warehouse rows of load batches not yet processed; returns the warehouse."""
    from aeflow.plans.incremental import append_new_batches

    targets, products = _targets(spark, data_dir)
    return append_new_batches(_raw(spark, data_dir), targets, products, store_for(spark, data_dir)).warehouse


def upsert_report_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge load batches into the report table keyed by report id; returns the table."""
    from aeflow.plans.incremental import upsert_reports

    return upsert_reports(_raw(spark, data_dir), products_of(spark, data_dir), store_for(spark, data_dir)).table


def _raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/ae_raw.parquet"


def stream_raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.streaming import raw_streams as S

    store = store_for(spark, data_dir)
    sink, ck = store.path("stream_warehouse"), store.path("_checkpoints/stream_warehouse")
    S.stream_raw_to_warehouse(S.raw_stream(spark, _raw_path(data_dir)), products_of(spark, data_dir), sink, ck)
    return spark.read.parquet(sink)


def stream_reaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.streaming import raw_streams as S

    store = store_for(spark, data_dir)
    S.stream_reaction_counts(
        S.raw_stream(spark, _raw_path(data_dir)), products_of(spark, data_dir), store, "stream_reaction_counts",
        store.path("_checkpoints/stream_reaction_counts"),
    )
    return S.read_reaction_counts(store, "stream_reaction_counts")


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.streaming import raw_streams as S

    store = store_for(spark, data_dir)
    S.stream_latest_versions(S.raw_stream(spark, _raw_path(data_dir)), store, "stream_latest_versions", store.path("_checkpoints/stream_latest_versions"))
    return S.read_latest_versions(store, "stream_latest_versions")


def stream_daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from aeflow.streaming import raw_streams as S

    store = store_for(spark, data_dir)
    S.stream_daily_load_counts(S.raw_stream(spark, _raw_path(data_dir)), store, "stream_daily_pairs", store.path("_checkpoints/stream_daily_pairs"))
    return S.read_daily_load_counts(store, "stream_daily_pairs")


def gold_from_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema from the latest version of each report, so
    report keys hold; returns the analysis view."""
    from aeflow.operators.versions import latest_versions

    targets, products = _targets(spark, data_dir)
    latest = latest_versions(_raw(spark, data_dir)).select("record_json", "loaded_at")
    wh = warehouse_columns(build_warehouse(latest, targets, products)).transform(checkpointed)
    store = TableStore(spark, store_for(spark, data_dir).path("latest_versions_gold"))
    refresh = L.refresh_gold_layer(wh, store, view_name="gold_latest_analysis_view")
    return refresh.gold.view


def stream_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the page table as a stream into a raw table; returns the landed rows."""
    from aeflow.streaming.pages_stream import land_pages, pages_stream

    store = store_for(spark, data_dir)
    sink, ck = store.path("stream_raw_from_pages"), store.path("_checkpoints/stream_raw_from_pages")
    land_pages(pages_stream(spark, f"{data_dir.rstrip('/')}/ae_pages.parquet"), sink, ck)
    return spark.read.parquet(sink)


def seriousness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the seriousness model on the analysis view; returns held-out metrics."""
    from aeflow.operators.classifier import train_seriousness

    return train_seriousness(gold_from_latest_versions(spark, data_dir)).metrics


def reaction_profile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole profile analysis over the view of each report's latest version; returns the outputs written."""
    from aeflow.plans.profile_run import run_profile_analysis

    return run_profile_analysis(gold_from_latest_versions(spark, data_dir), products_of(spark, data_dir), store_for(spark, data_dir))


def drug_profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the watched products' reaction profiles are, per product pair."""
    return A.drug_profile_similarity(warehouse(spark, data_dir), products_of(spark, data_dir))
