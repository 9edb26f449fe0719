"""Declared schemas for every layer. Nothing is inferred from JSON."""

from __future__ import annotations

from pyspark.sql import types as T

# The fields of a report that the pipeline reads. Every leaf is text: a JSON
# number or object in a text field arrives as its JSON text. Other fields stay in
# the raw text and are ignored.
_S = T.StringType()
OPENFDA_SCHEMA = T.StructType(
    [
        T.StructField("brand_name", T.ArrayType(_S)),
        T.StructField("generic_name", T.ArrayType(_S)),
        T.StructField("manufacturer_name", T.ArrayType(_S)),
    ]
)
DRUG_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("medicinalproduct", _S),
        T.StructField("drugindication", _S),
        T.StructField("openfda", OPENFDA_SCHEMA),
    ]
)
REACTION_ENTRY_SCHEMA = T.StructType([T.StructField("reactionmeddrapt", _S)])

def _report_schema(drug: T.DataType, reaction: T.DataType) -> T.StructType:
    patient = T.StructType([T.StructField("patientonsetage", _S), T.StructField("patientsex", _S), T.StructField("drug", T.ArrayType(drug)), T.StructField("reaction", T.ArrayType(reaction))])
    scalars = ["safetyreportid", "safetyreportversion", "receivedate", "primarysourcecountry", "serious"]
    return T.StructType([*(T.StructField(name, _S) for name in scalars), T.StructField("patient", patient)])


REPORT_SCHEMA = _report_schema(DRUG_ENTRY_SCHEMA, REACTION_ENTRY_SCHEMA)
# A report whose drug and reaction entries are still JSON text.
LANDED_REPORT_SCHEMA = _report_schema(_S, _S)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("record_json", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REPORT_COLUMNS = [
    "safety_report_id",
    "receive_date",
    "receive_year",
    "source_country",
    "seriousness",
    "patient_age",
    "patient_sex",
]

WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("safety_report_id", T.StringType()),
        T.StructField("receive_date", T.DateType()),
        T.StructField("receive_year", T.IntegerType()),
        T.StructField("source_country", T.StringType()),
        T.StructField("seriousness", T.StringType()),
        T.StructField("patient_age", T.IntegerType()),
        T.StructField("patient_sex", T.StringType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("drug_indication", T.StringType()),
        T.StructField("generic_name", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("reaction_term", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DRUG_DIM_SCHEMA = T.StructType(
    [
        T.StructField("drug_id", T.IntegerType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("generic_name", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
    ]
)

REPORT_DIM_SCHEMA = T.StructType([f for f in WAREHOUSE_SCHEMA.fields if f.name in REPORT_COLUMNS])

REACTION_FACT_SCHEMA = T.StructType(
    [
        T.StructField("reaction_id", T.LongType()),
        T.StructField("safety_report_id", T.StringType()),
        T.StructField("drug_id", T.IntegerType()),
        T.StructField("reaction_term", T.StringType()),
        T.StructField("drug_indication", T.StringType()),
    ]
)

VIEW_COLUMNS = [
    "reaction_id",
    *REPORT_COLUMNS,
    "drug_id",
    "drug_name",
    "generic_name",
    "manufacturer_name",
    "drug_indication",
    "reaction_term",
]

# A search-service page body: the results are kept as the JSON text of each report.
PAGE_BODY_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
