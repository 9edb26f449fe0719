"""What landed reports hold: every field with its types, and cases that were probably reported twice."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.cleaning import clean_drug_name
from aeflow.operators.reports import PARSED, has_report_id, parse_reports
from aeflow.operators.warehouse import report_fields
from aeflow.schemas import REPORT_COLUMNS

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _fields(report: dict) -> dict[tuple[str, str], int]:
    """How often each (path, type) occurs in one report."""
    found: dict[tuple[str, str], int] = {}
    inside = [(name, value) for name, value in report.items()]
    while inside:
        path, value = inside.pop()
        key = path, _TYPES.get(type(value), "number")
        found[key] = found.get(key, 0) + 1
        if isinstance(value, dict):
            inside += [(f"{path}.{name}", x) for name, x in value.items()]
        elif isinstance(value, list):
            inside += [(f"{path}[]", x) for x in value]
    return found


def _count_fields(batches):
    for batch in batches:
        counts: dict[tuple, list[int]] = {}
        for text, loaded_at in zip(batch["record_json"].to_pylist(), batch["loaded_at"].to_pylist()):
            try:
                report = json.loads(text or "", parse_constant=_refuse)
            except (ValueError, RecursionError):
                continue
            for key, times in _fields(report).items() if isinstance(report, dict) else ():
                total = counts.setdefault((*key, loaded_at), [0, 0])
                total[0] += times
                total[1] += 1
        columns = [[k[0] for k in counts], [k[1] for k in counts], [k[2] for k in counts], [n for n, _ in counts.values()], [n for _, n in counts.values()]]
        kinds = [pa.string(), pa.string(), pa.timestamp("us"), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["path", "json_type", "loaded_at", "occurrences", "reports"])


def field_inventory(raw: DataFrame) -> DataFrame:
    """Every path and JSON type in the valid reports of ``raw``: occurrences, reports that have it, and the span of their loads.

    A path joins field names by dots, with [] for the elements of an array. The tree of a report has no fixed
    depth, so tasks walk it in Python; they hand on one row per path, type and load. Of a name that is repeated
    within one object, the last value counts."""
    counted = raw.select("record_json", "loaded_at").mapInArrow(_count_fields, "path string, json_type string, loaded_at timestamp_ntz, occurrences long, reports long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("reports").alias("reports"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )


def probable_duplicates(latest: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Reports that probably tell of a case already reported under another id.

    ``latest`` has one record (record_json) for each report id. A report's marks are its drug and reaction pairs,
    each with the patient's age, sex and country; names are compared without case, dose and outer spaces. Every mark
    leads to the smallest report id that has it. A report is listed beside such an id when they share at least two
    marks and ``least_share`` of the marks of the report with fewer. No two reports with a common mark are paired
    otherwise, so a frequent mark costs no more than its reports. Reports without an age have no marks.

    Returns case_id (the smaller id), safety_report_id, shared_marks, share and days_apart (between the receive dates)."""
    patient = F.col(PARSED)["patient"]
    known = lambda values: F.array_distinct(F.filter(values, lambda x: x.isNotNull() & (x != "")))
    drugs = known(F.transform(patient["drug"], lambda d: clean_drug_name(F.trim(d["medicinalproduct"]))))
    terms = known(F.transform(patient["reaction"], lambda r: F.lower(F.trim(r["reactionmeddrapt"]))))
    reports = parse_reports(latest.select("record_json")).where(has_report_id()).select(*report_fields(), drugs.alias("drugs"), terms.alias("terms"))
    marks = reports.where("patient_age IS NOT NULL").select("*", F.explode("drugs").alias("drug")).select("*", F.explode("terms").alias("term"))
    mark = F.xxhash64("patient_age", "patient_sex", F.upper("source_country"), "drug", "term").alias("mark")
    marks = marks.select("safety_report_id", "receive_date", (F.size("drugs") * F.size("terms")).alias("marks"), mark)
    first = marks.groupBy("mark").agg(F.min(F.struct("safety_report_id", "receive_date", "marks")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = marks.join(first, "mark").where("safety_report_id != first.safety_report_id")
    shared = shared.groupBy(F.col("first.safety_report_id").alias("case_id"), "safety_report_id").agg(
        F.count(F.lit(1)).alias("shared_marks"),
        (F.count(F.lit(1)) / F.min(F.least("marks", "first.marks"))).alias("share"),
        F.abs(F.datediff(F.first("receive_date"), F.first("first.receive_date"))).alias("days_apart"),
    )
    return shared.where((F.col("shared_marks") > 1) & (F.col("share") >= least_share))
