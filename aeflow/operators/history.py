"""What was known of each report from load to load, and the signals that each load brought up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.operators.reports import has_report_id, parse_reports, report_id, report_version
from aeflow.operators.signals import disproportion, reaction_terms, watched_products
from aeflow.operators.warehouse import report_fields
from aeflow.schemas import REPORT_COLUMNS


def record_history(raw: DataFrame, attributes: list[Column]) -> DataFrame:
    """For each report id, the unbroken stretches of load times over which ``attributes`` of its current record stay the same.

    The current record is the highest version landed so far, then the latest load, then the greatest text.
    Returns safety_report_id, valid_from, valid_to (NULL for the last stretch) and the attributes. Repeated
    rows and late older versions add nothing. Texts are settled per id and load before loads are compared."""
    parsed = parse_reports(raw.select("record_json", "loaded_at")).where(has_report_id())
    records = parsed.select(report_id().alias("safety_report_id"), "loaded_at", F.struct(report_version().alias("version"), "record_json", F.struct(*attributes).alias("attributes")).alias("record"))
    per_load = records.groupBy("safety_report_id", "loaded_at").agg(F.max("record").alias("record"))
    by_load = Window.partitionBy("safety_report_id").orderBy("loaded_at")
    current = F.max(F.struct("record.version", "loaded_at", "record.attributes")).over(by_load.rowsBetween(Window.unboundedPreceding, 0))
    states = per_load.select("safety_report_id", "loaded_at", current["attributes"].alias("attributes"))
    changes = states.withColumn("before", F.lag("attributes").over(by_load)).where(~F.col("attributes").eqNullSafe(F.col("before")))
    return changes.select("safety_report_id", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"), "attributes.*")


def report_history(raw: DataFrame) -> DataFrame:
    """The history of each report's date, country, seriousness, age and sex."""
    return record_history(raw, [field for name, field in zip(REPORT_COLUMNS, report_fields()) if name not in ("safety_report_id", "receive_year")])


def signal_alerts(raw: DataFrame, products: list[str], least_reports: int = 3) -> DataFrame:
    """Each product and term that becomes a signal at a load: at least ``least_reports`` reports with both, and the lower
    end of the reporting ratio's interval above 1. A signal that lapses can come up again.

    Counts per load are running sums over the reports' histories. Only pairs that ever have enough reports are
    followed through all loads, so the rows grow with terms times loads, not with reports."""
    history = record_history(raw, [watched_products(products).alias("products"), reaction_terms().alias("terms")])
    turns = F.array(F.struct(F.col("valid_from").alias("loaded_at"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("loaded_at"), F.lit(-1).alias("change")))
    events = history.select(F.explode(turns).alias("turn"), "products", "terms").select("turn.*", "products", "terms").where("loaded_at IS NOT NULL")
    loads = raw.select("loaded_at").distinct()
    drugs = events.select("loaded_at", "change", F.explode("products").alias("drug_name"), "terms")

    def running(rows: DataFrame, name: str, keys: DataFrame | None, *key: str) -> DataFrame:
        """The sum of changes up to each load, for each of ``keys``."""
        changes = rows.groupBy("loaded_at", *key).agg(F.sum("change").alias("change"))
        grid = loads if keys is None else keys.crossJoin(loads)
        total = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy(*key).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0))
        return grid.join(changes, ["loaded_at", *key], "left").select("loaded_at", *key, total.alias(name))

    pairs = drugs.select("loaded_at", "change", "drug_name", F.explode("terms").alias("reaction_term"))
    often = pairs.where("change > 0").groupBy("drug_name", "reaction_term").count().where(F.col("count") >= least_reports).drop("count")
    terms = events.select("loaded_at", "change", F.explode("terms").alias("reaction_term"))
    counts = running(pairs, "with_both", often, "drug_name", "reaction_term")
    counts = counts.join(running(drugs, "drug", often.select("drug_name").distinct(), "drug_name"), ["loaded_at", "drug_name"])
    counts = counts.join(running(terms, "term", often.select("reaction_term").distinct(), "reaction_term"), ["loaded_at", "reaction_term"])
    counts = counts.join(running(events, "reports", None), "loaded_at")
    table = counts.select("*", F.expr("drug - with_both AS drug_only"), F.expr("term - with_both AS term_only"), F.expr("reports - drug - term + with_both AS neither"))
    rated = table.where("with_both > 0").select("loaded_at", "drug_name", "reaction_term", "with_both", *disproportion())
    signals = counts.select("loaded_at", "drug_name", "reaction_term").join(rated, ["loaded_at", "drug_name", "reaction_term"], "left")
    is_signal = F.coalesce((F.col("with_both") >= least_reports) & (F.col("prr_low") > 1), F.lit(False))
    by_load = Window.partitionBy("drug_name", "reaction_term").orderBy("loaded_at")
    signals = signals.withColumn("on", is_signal).withColumn("before", F.coalesce(F.lag("on").over(by_load), F.lit(False)))
    return signals.where(F.col("on") & ~F.col("before")).select("loaded_at", "drug_name", "reaction_term", "with_both", "prr", "prr_low")
