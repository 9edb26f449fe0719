"""Flatten raw reports into the warehouse: one row per report, watched-drug entry
and reaction entry.

The plan is a single scan that parses each raw row once, with no shuffle. The
parsed report comes out of a generator, so a later filter on a warehouse column
(a year, say) goes down to the cleaned report fields and never parses the JSON a
second time. Report fields are cleaned once per report. Co-medications are dropped
by a semi-join on the entry's name before the reactions are unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.functions.cleaning import (
    SERIOUSNESS_LABELS,
    SEX_LABELS,
    clean_drug_name,
    decode,
    first_element,
    parse_age,
    parse_compact_date,
)
from aeflow.operators.reports import PARSED, has_report_id, parse_reports, report_id
from aeflow.operators.targets import is_product, keep_products
from aeflow.schemas import REPORT_COLUMNS, WAREHOUSE_SCHEMA


def report_fields() -> list[Column]:
    """The seven cleaned report columns of a parsed row."""
    r = F.col(PARSED)
    receive_date = parse_compact_date(r["receivedate"])
    return [
        report_id().alias("safety_report_id"),
        receive_date.alias("receive_date"),
        F.year(receive_date).alias("receive_year"),
        r["primarysourcecountry"].alias("source_country"),
        decode(r["serious"], SERIOUSNESS_LABELS).alias("seriousness"),
        parse_age(r["patient"]["patientonsetage"]).alias("patient_age"),
        decode(r["patient"]["patientsex"], SEX_LABELS).alias("patient_sex"),
    ]


def report_entries(raw: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """One row per drug entry of every usable report (a JSON object with an id whose
    patient.drug is a list), repeats kept: the seven report columns, ``position``, the entry's
    names and indication, the report's reaction ``terms``, ``loaded_at`` and ``extra_cols``."""
    patient = F.col(PARSED)["patient"]
    carried = ["terms", "loaded_at", *(extra_cols or [])]
    reports = parse_reports(raw).where(has_report_id()).select(
        *report_fields(), patient["drug"].alias("drugs"), patient["reaction"]["reactionmeddrapt"].alias("terms"), *carried[1:]
    )
    entries = reports.select(*REPORT_COLUMNS, F.posexplode("drugs").alias("position", "drug"), *carried)
    drug, names = F.col("drug"), F.col("drug")["openfda"]
    return entries.select(
        *REPORT_COLUMNS,
        F.col("position").cast("int").alias("position"),
        drug["medicinalproduct"].alias("medicinal_product"),
        names["brand_name"].alias("brand_names"),
        drug["drugindication"].alias("drug_indication"),
        first_element(names["generic_name"]).alias("generic_name"),
        first_element(names["manufacturer_name"]).alias("manufacturer_name"),
        *carried,
    )


def drug_entries(raw: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """``report_entries`` with the entry's cleaned name as ``drug_name``."""
    return report_entries(raw, extra_cols).withColumn("drug_name", clean_drug_name("medicinal_product"))


def warehouse_rows(entries: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """Entries with a ``drug_name`` times the reactions of their report, in the warehouse's columns."""
    named = [*REPORT_COLUMNS, "drug_name", "drug_indication", "generic_name", "manufacturer_name"]
    return entries.select(*named, F.explode("terms").alias("reaction_term"), "loaded_at", *(extra_cols or []))


def build_warehouse(
    raw: DataFrame,
    targets: DataFrame,
    products: list[str] | None = None,
    extra_cols: list[str] | None = None,
) -> DataFrame:
    """The warehouse rows of ``raw`` (record_json, loaded_at), watched drugs only.

    ``extra_cols`` are raw columns carried through unchanged (a search term, say).
    Watched entries are found by a semi-join with ``targets``. A caller that already holds
    the names, such as a stream, gives them as ``products``, and ``targets`` is not read.
    """
    entries = drug_entries(raw, extra_cols)
    watched = keep_products(entries, "drug_name", targets) if products is None else entries.where(is_product(F.col("drug_name"), products))
    return warehouse_rows(watched, extra_cols)


def warehouse_columns(df: DataFrame) -> DataFrame:
    """Select the declared warehouse columns in order, with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMA.fields])


def drug_entries_all(raw: DataFrame, products: list[str]) -> DataFrame:
    """Every drug entry of every usable report, co-medications included, with its
    raw and cleaned product name and whether it is a watched product."""
    return drug_entries(raw).select(
        "safety_report_id",
        "position",
        "medicinal_product",
        F.col("drug_name").alias("clean_name"),
        is_product(F.col("drug_name"), products).alias("is_target"),
    )


def report_yield(raw: DataFrame, products: list[str], extra_cols: list[str] | None = None, usable_only: bool = True) -> DataFrame:
    """Per raw report: its seven report columns, ``report_version``, whether it is
    usable (a JSON object with an id whose drug entry is a list) and how many drug
    entries, watched entries and warehouse rows (watched entries x reactions) it
    yields, from list sizes without unnesting. ``extra_cols`` are raw columns
    carried along. With ``usable_only`` False every raw row is kept, with zero
    counts when it is not usable."""
    from aeflow.operators.reports import report_version

    extra = list(extra_cols or [])
    parsed = parse_reports(raw)
    p = F.col(PARSED)["patient"]
    drugs = F.when(has_report_id(), p["drug"])
    watched = F.filter(drugs, lambda d: clean_drug_name(d["medicinalproduct"]).isin(products))
    n_reactions = F.coalesce(F.when(p["reaction"].isNotNull(), F.size(p["reaction"])), F.lit(0))
    usable = drugs.isNotNull()
    out = parsed.select(
        *report_fields(),
        report_version().alias("report_version"),
        usable.alias("usable"),
        F.when(usable, F.size(drugs)).otherwise(0).alias("drug_entries"),
        F.when(usable, F.size(watched)).otherwise(0).alias("target_entries"),
        F.when(usable, F.size(watched) * n_reactions).otherwise(0).alias("warehouse_rows"),
        *[F.col(c) for c in extra],
    )
    return out.where(F.col("usable")) if usable_only else out


# Drug entries of usable reports (objects with an id and a drug list), with the
# raw and cleaned product names.
DRUG_ENTRIES_SQL = """
WITH objects AS (
    SELECT record_json FROM ae_raw
    WHERE json_valid(record_json) AND json_type(record_json) = 'OBJECT'
),
usable AS (
    SELECT json_extract_string(record_json, '$.safetyreportid') AS safety_report_id,
           json_extract(record_json, '$.patient.drug') AS drugs
    FROM objects
    WHERE json_extract_string(record_json, '$.safetyreportid') IS NOT NULL
      AND json_type(json_extract(record_json, '$.patient.drug')) = 'ARRAY'
),
positions AS (
    SELECT safety_report_id, drugs, unnest(range(CAST(json_array_length(drugs) AS BIGINT))) AS position FROM usable
),
entries AS (
    SELECT safety_report_id, CAST(position AS INTEGER) AS position,
           json_extract_string(drugs, '$[' || position || '].medicinalproduct') AS medicinal_product
    FROM positions
)
SELECT safety_report_id, position, medicinal_product,
       upper(trim(split_part(medicinal_product, ' ', 1), '. ')) AS clean_name,
       coalesce(upper(trim(split_part(medicinal_product, ' ', 1), '. ')) IN (SELECT product FROM ae_targets), false) AS is_target
FROM entries
"""
