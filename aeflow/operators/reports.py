"""Parse landed raw reports once with the declared report schema.

Everything downstream of the raw table starts here: shredding, validation,
flattening, version handling and search all read the one parsed struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.schemas import DRUG_ENTRY_SCHEMA, LANDED_REPORT_SCHEMA, REACTION_ENTRY_SCHEMA, REPORT_SCHEMA

PARSED = "report"
IS_OBJECT = "is_object"

#: Only standard JSON: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Validation outcomes, in the order they are tested; the first that applies wins.
INVALID_JSON = "invalid_json"
MISSING_ID = "missing_id"
DRUG_NOT_LIST = "drug_not_list"
REACTION_NOT_LIST = "reaction_not_list"
VALID = "ok"


def _typed(landed: Column) -> Column:
    """A landed report with its drug and reaction lists typed element by element, so that an
    element that is not an object costs only itself."""
    patient = landed["patient"]
    entries = lambda name, schema: F.transform(patient[name], lambda text: F.from_json(text, schema, STRICT_JSON)).alias(name)
    typed = F.struct(
        patient["patientonsetage"].alias("patientonsetage"),
        patient["patientsex"].alias("patientsex"),
        entries("drug", DRUG_ENTRY_SCHEMA),
        entries("reaction", REACTION_ENTRY_SCHEMA),
    )
    scalars = [landed[f.name].alias(f.name) for f in LANDED_REPORT_SCHEMA.fields if f.name != "patient"]
    return F.when(landed.isNotNull(), F.struct(*scalars, F.when(patient.isNotNull(), typed).alias("patient")))


def parse_reports(raw: DataFrame, text_col: str = "record_json") -> DataFrame:
    """Add ``report`` (the parsed struct) and ``is_object`` to every raw row.

    The text is read as the only element of a JSON array, which rejects trailing text, joined
    objects and other text that the parser would accept up to the end of a first value. A field of
    an unexpected type is NULL; text that is not one JSON object gives a NULL report. A list with an
    element that is not an object comes back as NULL, so reports without a drug or reaction list are
    read once more with the elements as text. The report comes out of a generator, so that later
    filters on its fields do not parse the text again.
    """
    read = lambda schema: F.from_json(F.concat(F.lit("["), F.col(text_col), F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    whole = lambda r: r["patient"]["drug"].isNotNull() & r["patient"]["reaction"].isNotNull()
    again = F.transform(read(LANDED_REPORT_SCHEMA), _typed)[0]
    report = lambda found: F.when(F.size(found) == 1, F.when(whole(found[0]), found[0]).otherwise(again))
    return raw.select("*", F.explode(F.transform(F.array(read(REPORT_SCHEMA)), report)).alias(PARSED)).withColumn(IS_OBJECT, F.col(PARSED).isNotNull())


def report_id() -> Column:
    """The report id of a parsed row, as text (a JSON number arrives as its text)."""
    return F.col(PARSED)["safetyreportid"]


def report_version() -> Column:
    """safetyreportversion as an integer; 1 when missing or not an integer."""
    v = F.trim(F.col(PARSED)["safetyreportversion"])
    as_int = F.when(v.rlike("^[+-]?[0-9]+$"), v.try_cast("int"))
    return F.coalesce(as_int, F.lit(1))


def has_report_id() -> Column:
    """A usable report: a JSON object with a non-null id (empty text is an id)."""
    return F.col(IS_OBJECT) & report_id().isNotNull()


def validation_reason() -> Column:
    """The first failing validation rule of a parsed row, or 'ok'."""
    p = F.col(PARSED)["patient"]
    return (
        F.when(~F.col(IS_OBJECT), F.lit(INVALID_JSON))
        .when(report_id().isNull(), F.lit(MISSING_ID))
        .when(p["drug"].isNull(), F.lit(DRUG_NOT_LIST))
        .when(p["reaction"].isNull(), F.lit(REACTION_NOT_LIST))
        .otherwise(F.lit(VALID))
    )


def _list_size(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def shred_reports(raw: DataFrame) -> DataFrame:
    """One row per raw row that is a JSON object: the scalar report fields as text
    and the sizes of the drug and reaction lists (NULL when not a list)."""
    p = parse_reports(raw)
    r = F.col(PARSED)
    return p.where(F.col(IS_OBJECT)).select(
        r["safetyreportid"].alias("safety_report_id"),
        r["receivedate"].alias("receive_date_raw"),
        r["primarysourcecountry"].alias("source_country"),
        r["serious"].alias("serious_code"),
        r["patient"]["patientonsetage"].alias("patient_age_raw"),
        r["patient"]["patientsex"].alias("patient_sex_code"),
        _list_size(r["patient"]["drug"]).alias("n_drugs"),
        _list_size(r["patient"]["reaction"]).alias("n_reactions"),
        F.col("loaded_at"),
    )


def classify_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with their validation ``reason`` ('ok' or the first failing rule)."""
    p = parse_reports(raw)
    cols = [c for c in raw.columns]
    return p.select(*cols, validation_reason().alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per validation reason that occurs."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, over ae_raw) for the tests.
RAW_OBJECTS_CTE = """WITH checked AS (
    SELECT *, CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' ELSE false END AS is_object FROM ae_raw
),
objects AS (SELECT * FROM checked WHERE is_object)
"""

SHRED_REPORTS_SQL = RAW_OBJECTS_CTE + """
SELECT json_extract_string(record_json, '$.safetyreportid') AS safety_report_id,
       json_extract_string(record_json, '$.receivedate') AS receive_date_raw,
       json_extract_string(record_json, '$.primarysourcecountry') AS source_country,
       json_extract_string(record_json, '$.serious') AS serious_code,
       json_extract_string(record_json, '$.patient.patientonsetage') AS patient_age_raw,
       json_extract_string(record_json, '$.patient.patientsex') AS patient_sex_code,
       CASE WHEN json_type(json_extract(record_json, '$.patient.drug')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(record_json, '$.patient.drug')) AS INTEGER) END AS n_drugs,
       CASE WHEN json_type(json_extract(record_json, '$.patient.reaction')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(record_json, '$.patient.reaction')) AS INTEGER) END AS n_reactions,
       loaded_at
FROM objects"""

RAW_VALIDATION_SQL = RAW_OBJECTS_CTE + """,
reasons AS (
    SELECT CASE
        WHEN json_extract_string(record_json, '$.safetyreportid') IS NULL THEN 'missing_id'
        WHEN coalesce(json_type(json_extract(record_json, '$.patient.drug')), '') <> 'ARRAY' THEN 'drug_not_list'
        WHEN coalesce(json_type(json_extract(record_json, '$.patient.reaction')), '') <> 'ARRAY' THEN 'reaction_not_list'
        ELSE 'ok' END AS reason
    FROM objects
    UNION ALL
    SELECT 'invalid_json' FROM checked WHERE NOT coalesce(is_object, false)
)
SELECT reason, count(*) AS "rows" FROM reasons GROUP BY reason"""
