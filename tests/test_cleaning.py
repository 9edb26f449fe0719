"""The scalar cleaning rules, one value at a time."""

import datetime as dt

from pyspark.sql import functions as F

from aeflow.functions import cleaning as C


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_drug_name(spark):
    values = ["quorvin. 500 mg", "QUORVIN,", " QUORVIN", ".Quorzel", "ZORBANIL 500", "", None, "a.b. c"]
    assert _eval(spark, values, C.clean_drug_name) == ["QUORVIN", "QUORVIN,", "", "QUORZEL", "ZORBANIL 500", "", None, "A.B"]


def test_compact_date(spark):
    values = ["20240115", " 20240115 ", "20230229", "20241301", "2024011", "", None, "2024-01-15"]
    expected = [dt.date(2024, 1, 15), dt.date(2024, 1, 15), None, None, None, None, None, None]
    assert _eval(spark, values, C.parse_compact_date) == expected


def test_age(spark):
    values = ["42.5", " 7", "n/a", "UNK", "-2.5", "0x1F", None, "41.49"]
    assert _eval(spark, values, C.parse_age) == [43, 7, None, None, -3, None, None, 41]


def test_decode_and_rounding(spark):
    assert _eval(spark, ["1", "2", "0", "", None, "1.0"], lambda c: C.decode(c, C.SERIOUSNESS_LABELS)) == [
        "Serious", "Non-serious", "Unknown", "Unknown", "Unknown", "Unknown"
    ]
    assert _eval(spark, [6.25, 6.35, 0.125, 2.5], lambda c: C.round_half_even(c, 1), "double")[:1] == [6.2]
    assert _eval(spark, [2.5, 3.5], lambda c: C.round_half_even(c, 0), "double") == [2.0, 4.0]


def test_whole_word_mentions(spark):
    values = ["ZORBANIL 9 G", ".Zorbanil", " ZORBANIL", "X SODIUM (ZORBANIL)", "ZORBANIL®", "ZORBANILX", "XZORBANIL", None]
    got = _eval(spark, values, lambda c: C.mentions_word(c, "ZORBANIL"))
    assert got == [True, True, True, True, True, False, False, False]
