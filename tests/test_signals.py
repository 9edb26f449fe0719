"""Signals, interactions, histories and field counts against plain readings of made-up reports."""

import datetime as dt
import itertools
import json
import math
import random

import pytest

from aeflow.operators import history as H
from aeflow.operators import inventory as I
from aeflow.operators import signals as S
from aeflow.operators.versions import latest_versions
from aeflow.plans import surveillance as V
from aeflow.plans.store import TableStore

rng = random.Random(21)
PRODUCTS = ["ALPHA", "BETA", "GAMMA"]
DRUGS = ["ALPHA", "alpha 5 mg", "BETA", "beta.", "OTHER", "SOME OTHER", "GAMMA", None]
TERMS = ["Rash", "Nausea", "Fever", "Pain", None]
LOADS = [dt.datetime(2026, 1, day) for day in range(1, 7)]


def landed_report():
    drugs = [{"medicinalproduct": d, "openfda": {"brand_name": ["Other", "some other"]}} for d in rng.choices(DRUGS, k=rng.randint(0, 3))]
    weights = [60 if any((d["medicinalproduct"] or "").upper().startswith("ALPHA") for d in drugs) else 1, 2, 1, 1, 1]
    reactions = [{"reactionmeddrapt": t} for t in rng.choices(TERMS, weights, k=rng.randint(0, 3))]
    report = {"safetyreportid": f"R{rng.randint(1, 220)}", "safetyreportversion": str(rng.randint(1, 3)), "serious": rng.choice("12"), "patient": {"drug": drugs, "reaction": reactions}}
    if rng.random() < 0.05:
        report["patient"]["reaction"] = rng.choice([{}, "x", None])
    return json.dumps(report)


@pytest.fixture(scope="module")
def rows():
    some = [(landed_report(), rng.choice(LOADS)) for _ in range(420)]
    return some + some[:20] + [("{", LOADS[0]), ("[]", LOADS[1]), ('{"a": NaN}', LOADS[1]), ('{"serious": "1"}', LOADS[2])]


@pytest.fixture(scope="module")
def raw(spark, rows):
    return spark.createDataFrame(rows, "record_json string, loaded_at timestamp_ntz").cache()


def current(rows, upto):
    """The record of each report id after the load ``upto``."""
    best = {}
    for text, at in rows:
        if at <= upto and text.startswith('{"safetyreportid"'):
            report = json.loads(text)
            key = (int(report["safetyreportversion"]), at, text)
            best[report["safetyreportid"]] = max(best.get(report["safetyreportid"], key), key)
    return {k: json.loads(v[2]) for k, v in best.items()}


def contents(report, names):
    reactions = report["patient"]["reaction"]
    terms = {r["reactionmeddrapt"] for r in reactions} - {None} if isinstance(reactions, list) else set()
    return {names(d["medicinalproduct"]) for d in report["patient"]["drug"] if d["medicinalproduct"]} - {None}, terms


def cleaned(name):
    name = name.split(" ")[0].strip(". ").upper()
    return name if name in PRODUCTS else None


def resolved(name):
    return next((p for p in ["SOME OTHER", "OTHER", *PRODUCTS] if p in name.upper()), None)


def table(reports, a, b):
    both = [(a <= p, b <= t) for p, t in reports]
    return [sum(x == y for x in both) for y in ((True, True), (True, False), (False, True), (False, False))]


def ratio(a, b, c, d):
    if not c:
        return None, None, None
    prr, s = (a / (a + b)) / (c / (c + d)), math.sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))
    return prr, prr * math.exp(-1.96 * s), prr * math.exp(1.96 * s)


def same(found, expected):
    """Rows are told apart by their first three values; fractions may differ in the last digits."""
    found, expected = ({tuple(map(str, r[:3])): tuple(r[3:]) for r in rows} for rows in (map(tuple, found), expected))
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert all(x == (pytest.approx(y, rel=1e-9) if isinstance(y, float) else y) for x, y in zip(found[key], values, strict=True)), key


def signals(rows, upto):
    reports = [contents(r, cleaned) for r in current(rows, upto).values()]
    counts = {(p, t): table(reports, {p}, {t}) for p in PRODUCTS for t in TERMS if t}
    return {k: (*n, *ratio(*n)) for k, n in counts.items() if n[0]}


def test_reaction_signals(raw, rows):
    found = S.reaction_signals(S.report_contents(latest_versions(raw), PRODUCTS)).collect()
    same(found, [(*k, *v) for k, v in signals(rows, LOADS[-1]).items()])


@pytest.mark.parametrize("loads", [None, 2])
def test_alerts_do_not_depend_on_runs(spark, raw, rows, tmp_path, loads):
    store, before, expected = TableStore(spark, str(tmp_path)), set(), []
    for at in sorted({at for _, at in rows}):
        now = {k: v for k, v in signals(rows, at).items() if v[0] >= 3 and v[5] is not None and v[5] > 1}
        expected += [(at, *k, v[0], v[4], v[5]) for k, v in now.items() if k not in before]
        before = set(now)
    for _ in range(4):
        found = V.new_signal_alerts(raw, PRODUCTS, store, loads)
    assert expected
    assert found.count() == len(expected)
    same(found.collect(), expected)


def test_profile_differences(raw, rows):
    reports = [contents(r, cleaned) for r in current(rows, LOADS[-1]).values()]
    expected = []
    for a, b in itertools.combinations(PRODUCTS, 2):
        of = {x: [t for p, t in reports if x in p and y not in p] for x, y in ((a, b), (b, a))}
        for term in sorted(set().union(*of[a], *of[b])):
            k, n = [sum(term in t for t in of[x]) for x in (a, b)], [len(of[x]) for x in (a, b)]
            p = sum(k) / sum(n)
            z = (k[0] / n[0] - k[1] / n[1]) / math.sqrt(p * (1 - p) * (1 / n[0] + 1 / n[1]))
            expected.append([a, b, term, k[0] / n[0], k[1] / n[1], z])
    chances = sorted(math.erfc(abs(r[5]) / math.sqrt(2)) for r in expected)
    limit = max((c for k, c in enumerate(chances, 1) if c <= 0.05 * k / len(chances)), default=-1)
    found = S.profile_differences(S.report_contents(latest_versions(raw), PRODUCTS), PRODUCTS).collect()
    same(found, [(*r, math.erfc(abs(r[5]) / math.sqrt(2)) <= limit) for r in expected])
    assert any(r["differs"] for r in found)


def test_drug_interactions(spark, raw, rows):
    reports = [contents(r, resolved) for r in current(rows, LOADS[-1]).values()]
    expected = []
    for a, b, t in itertools.product(PRODUCTS, [*PRODUCTS, "OTHER", "SOME OTHER"], filter(None, TERMS)):
        groups = {key: [t in terms for p, terms in reports if (a in p, b in p) == key] for key in itertools.product([True, False], repeat=2)}
        both = groups[True, True]
        if a == b or not any(both):
            continue
        p10, p01, p00 = (sum(groups[k]) / len(groups[k]) for k in ((True, False), (False, True), (False, False)))
        if 1 in (p10, p01, p00):
            fair = len(both)
        else:
            o10, o01, o00 = (p / (1 - p) for p in (p10, p01, p00))
            fair = len(both) * (1 - 1 / (max(o00, o10) + max(o00, o01) - o00 + 1))
        expected.append((a, b, t, len(both), sum(both), fair, (sum(both) + 0.5) / (fair + 0.5)))
    targets = spark.createDataFrame([(p,) for p in PRODUCTS], "product string")
    same(S.drug_interactions(S.resolved_contents(raw, latest_versions(raw), targets), targets).collect(), expected)


def test_report_history(raw, rows):
    label = {"1": "Serious", "2": "Non-serious"}
    found = {}
    for r in H.report_history(raw).collect():
        found.setdefault(r["safety_report_id"], []).append((r["valid_from"], r["valid_to"], r["seriousness"]))
    expected, last = {}, {}
    for at in LOADS:
        for key, report in current(rows, at).items():
            if last.get(key) != report["serious"]:
                last[key] = report["serious"]
                expected.setdefault(key, []).append((at, label[report["serious"]]))
    for key, stretches in expected.items():
        ends = [at for at, _ in stretches[1:]] + [None]
        assert sorted(found.pop(key)) == [(at, end, serious) for (at, serious), end in zip(stretches, ends)]
    assert not found


def test_field_inventory(spark):
    texts = ['{"a": [1, {"b": null}], "c": {"b": true}}', '{"a": {"b": "x"}}', '{"a": []}', "[1]", "{'a': 1}", '{"a": Infinity}', '{"a": 1} x', ""]
    raw = spark.createDataFrame([(t, LOADS[k % 3]) for k, t in enumerate(texts)] + [(None, LOADS[0])], "record_json string, loaded_at timestamp_ntz")
    found = {(r["path"], r["json_type"]): (r["occurrences"], r["reports"], r["first_loaded"], r["last_loaded"]) for r in I.field_inventory(raw).collect()}
    assert found.pop(("a", "array")) == (2, 2, LOADS[0], LOADS[2]) and found.pop(("a", "object")) == (1, 1, LOADS[1], LOADS[1])
    ones = [("a[]", "number"), ("a[]", "object"), ("a[].b", "null"), ("c", "object"), ("c.b", "boolean")]
    assert found == {key: (1, 1, LOADS[0], LOADS[0]) for key in ones} | {("a.b", "string"): (1, 1, LOADS[1], LOADS[1])}


def test_probable_duplicates(spark):
    def case(key, age, drugs, terms, date="20260101"):
        patient = {"patientonsetage": age, "patientsex": "1", "drug": [{"medicinalproduct": d} for d in drugs], "reaction": [{"reactionmeddrapt": t} for t in terms]}
        return (json.dumps({"safetyreportid": key, "receivedate": date, "primarysourcecountry": "US", "patient": patient}),)

    reports = [
        case("A", "40", ["ALPHA 5 MG"], ["Rash", "Fever"]), case("B", "40", ["alpha"], ["rash ", "fever", "Pain"], "20260111"),
        case("C", "41", ["ALPHA"], ["Rash", "Fever"]), case("D", None, ["ALPHA"], ["Rash", "Fever"]), case("E", "40", ["ALPHA"], ["Rash", "Cough", "Pain"]),
    ]
    found = I.probable_duplicates(spark.createDataFrame(reports, "record_json string")).collect()
    assert [tuple(r) for r in found] == [("A", "B", 2, 1.0, 10)]
