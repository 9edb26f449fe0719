"""Layer jobs: build and replace the warehouse, refresh the gold star as a unit,
and the full rebuild that runs both and reconciles the layers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aeflow.operators import gold as G
from aeflow.operators import quality as Q
from aeflow.operators.warehouse import build_warehouse
from aeflow.plans.store import TableStore
from aeflow.schemas import DRUG_DIM_SCHEMA, REACTION_FACT_SCHEMA, REPORT_DIM_SCHEMA, WAREHOUSE_SCHEMA
from aeflow.session import checkpointed

log = logging.getLogger(__name__)

WAREHOUSE_TABLE = "warehouse_adverse_events"
DRUGS_TABLE = "gold_drugs"
REPORTS_TABLE = "gold_reports"
REACTIONS_TABLE = "gold_reactions"
VIEW_NAME = "gold_analysis_view"


@dataclass
class Gold:
    drugs: DataFrame
    reports: DataFrame
    fact: DataFrame
    view: DataFrame


def build_gold(wh: DataFrame, drugs_bounded: bool = True, materialize: bool = False) -> Gold:
    """The star schema of a warehouse. With ``materialize`` the two dimensions are
    checkpointed, so checks, writes and the view reuse one computation."""
    drugs = G.drug_dim(wh)
    reports = G.report_dim(wh)
    if materialize:
        drugs = drugs.transform(checkpointed)
        reports = reports.transform(checkpointed)
    fact = G.reaction_fact(wh, drugs, drugs_bounded)
    view = G.analysis_view(fact, reports, drugs, drugs_bounded)
    return Gold(drugs, reports, fact, view)


def replace_warehouse(raw: DataFrame, targets: DataFrame, products: list[str] | None, store: TableStore) -> DataFrame:
    """Rebuild the warehouse from the raw table alone and replace it; returns the written table."""
    return store.replace(WAREHOUSE_TABLE, build_warehouse(raw, targets, products).to(WAREHOUSE_SCHEMA))


def replace_checked(store: TableStore, name: str, rows: DataFrame, violations: DataFrame) -> bool:
    """Replace table ``name`` with ``rows`` unless there are ``violations``; returns whether it was written."""
    if violations.isEmpty():
        store.replace(name, rows)
        return True
    log.error("%s not written: key checks failed", name)
    return False


@dataclass
class GoldRefresh:
    violations: DataFrame
    written: bool
    gold: Gold


def refresh_gold_layer(wh: DataFrame, store: TableStore, drugs_bounded: bool = True, view_name: str = VIEW_NAME) -> GoldRefresh:
    """Check every key first; only when nothing is violated replace the three gold
    tables and re-register the view on them. On a violation nothing changes."""
    gold = build_gold(wh, drugs_bounded, materialize=True)
    violations = Q.gold_violations(gold.drugs, gold.reports, gold.fact)
    if not violations.isEmpty():
        log.error("gold layer not refreshed: key checks failed")
        return GoldRefresh(violations, False, gold)
    # Each table in its declared schema (column order, names and types).
    store.replace_all(
        {DRUGS_TABLE: gold.drugs.to(DRUG_DIM_SCHEMA), REPORTS_TABLE: gold.reports.to(REPORT_DIM_SCHEMA), REACTIONS_TABLE: gold.fact.to(REACTION_FACT_SCHEMA)}
    )
    stored = stored_gold(store, drugs_bounded)
    stored.view.createOrReplaceTempView(view_name)
    return GoldRefresh(violations, True, stored)


def stored_gold(store: TableStore, drugs_bounded: bool = True) -> Gold:
    """The stored star schema and the view over it, all from the same refresh."""
    tables = store.read_all([DRUGS_TABLE, REPORTS_TABLE, REACTIONS_TABLE])
    drugs, reports, fact = tables[DRUGS_TABLE], tables[REPORTS_TABLE], tables[REACTIONS_TABLE]
    return Gold(drugs, reports, fact, G.analysis_view(fact, reports, drugs, drugs_bounded))


@dataclass
class FullRefresh:
    reconciliation: DataFrame
    sanity: list
    gold_written: bool


def full_refresh(raw: DataFrame, targets: DataFrame, products: list[str], store: TableStore) -> FullRefresh:
    """Rebuild warehouse and gold from the raw table, log the warehouse expectation
    checks, and reconcile the layers. ``gold_written`` is False when a key check failed."""
    wh = replace_warehouse(raw, targets, products, store)
    sanity = Q.warehouse_sanity_checks(wh, products).collect()
    for row in sanity:
        if not row["ok"]:
            log.warning("warehouse check %s failed (actual %s)", row["check"], row["actual"])
    refresh = refresh_gold_layer(wh, store)
    g = refresh.gold
    recon = Q.layer_reconciliation(wh, g.drugs, g.reports, g.fact)
    return FullRefresh(recon, sanity, refresh.written)
