"""Shared test helpers: multiset comparison and DuckDB over a dataset folder."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import os

import duckdb

LANDED_TABLES = ["ae_raw", "ae_pages", "ae_archive", "ae_targets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"{context}: {sum(a.values())} vs {sum(e.values())} rows; only in actual {only_a}; only in expected {only_e}")


def warehouse_rows(landed, products) -> list[tuple]:
    """The warehouse by a plain reading of its rules: ``landed`` holds (report text, load time) pairs."""
    first = lambda values: values[0] if isinstance(values, list) and values else None
    rows = []
    for text, loaded_at in landed:
        try:
            report = json.loads(text)
        except ValueError:
            continue
        patient = report.get("patient") or {}
        drugs, reactions = patient.get("drug"), patient.get("reaction")
        if report.get("safetyreportid") is None or not isinstance(drugs, list) or not isinstance(reactions, list):
            continue
        day = (report.get("receivedate") or "").strip(" ")
        try:
            date = dt.datetime.strptime(day, "%Y%m%d").date() if len(day) == 8 and day.isdigit() else None
        except ValueError:
            date = None
        try:
            age = int(decimal.Decimal(patient["patientonsetage"].strip(" ")).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
        except (KeyError, AttributeError, decimal.InvalidOperation):
            age = None
        serious = {"1": "Serious", "2": "Non-serious"}.get(str(report.get("serious")), "Unknown")
        sex = {"1": "Male", "2": "Female"}.get(patient.get("patientsex"), "Unknown")
        head = report["safetyreportid"], date, date and date.year, report.get("primarysourcecountry"), serious, age, sex
        for drug in drugs:
            spelled = drug.get("medicinalproduct")
            name = None if spelled is None else spelled.split(" ")[0].strip(". ").upper()
            if name in products:
                maker = drug.get("openfda") or {}
                own = name, drug.get("drugindication"), first(maker.get("generic_name")), first(maker.get("manufacturer_name"))
                rows += [(*head, *own, reaction.get("reactionmeddrapt"), loaded_at) for reaction in reactions]
    return rows
