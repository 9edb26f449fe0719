"""Safety signals: reactions that go with a product, or with two products together, more often than expected.

All measures count reports, one record for each report id. A report's products and reaction terms are
sets, so repeats within a report change nothing.
"""

from __future__ import annotations

import math
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.functions.cleaning import clean_drug_name
from aeflow.operators.names import product_catalogue, resolve_names
from aeflow.operators.reports import PARSED, parse_reports, report_id
from aeflow.operators.warehouse import report_entries
from aeflow.session import checkpointed



def _known(values: Column) -> Column:
    """The distinct non-null values of an array, sorted; empty for NULL."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda x: x.isNotNull())))


def watched_products(products: list[str]) -> Column:
    """The watched products of a parsed report, by the cleaned names of its drug entries."""
    names = F.transform(F.col(PARSED)["patient"]["drug"], lambda d: clean_drug_name(d["medicinalproduct"]))
    return F.filter(_known(names), lambda name: name.isin(products))


def reaction_terms() -> Column:
    """The distinct reaction terms of a parsed report."""
    return _known(F.col(PARSED)["patient"]["reaction"]["reactionmeddrapt"])


def report_contents(reports: DataFrame, products: list[str]) -> DataFrame:
    """(safety_report_id, products, terms) of ``reports`` (record_json), which has one record for each report."""
    return parse_reports(reports.select("record_json")).select(report_id().alias("safety_report_id"), watched_products(products).alias("products"), reaction_terms().alias("terms"))


def disproportion(a: str = "with_both", b: str = "drug_only", c: str = "term_only", d: str = "neither") -> list[Column]:
    """The proportional reporting ratio of a two-by-two table of report counts, with its 95 % interval; NULL where ``c`` is 0."""
    a, b, c, d = (F.col(x).cast("double") for x in (a, b, c, d))
    ratio = (a / (a + b)) / (c / (c + d))
    spread = F.sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))
    known = lambda x, name: F.when(c > 0, x).alias(name)
    return [known(ratio, "prr"), known(ratio * F.exp(-1.96 * spread), "prr_low"), known(ratio * F.exp(1.96 * spread), "prr_high")]


def reaction_signals(contents: DataFrame) -> DataFrame:
    """For each product and term found together: a two-by-two table of reports and the proportional reporting ratio."""
    contents = contents.transform(checkpointed)
    pairs = contents.select(F.explode("products").alias("drug_name"), "terms").select("drug_name", F.explode("terms").alias("reaction_term"))
    pairs = pairs.groupBy("drug_name", "reaction_term").agg(F.count(F.lit(1)).alias("with_both"))
    drugs = contents.select(F.explode("products").alias("drug_name")).groupBy("drug_name").agg(F.count(F.lit(1)).alias("drug"))
    terms = contents.select(F.explode("terms").alias("reaction_term")).groupBy("reaction_term").agg(F.count(F.lit(1)).alias("term"))
    counted = pairs.join(drugs, "drug_name").join(terms, "reaction_term").crossJoin(contents.agg(F.count(F.lit(1)).alias("reports")))
    table = counted.select(
        "drug_name", "reaction_term", "with_both", (F.col("drug") - F.col("with_both")).alias("drug_only"), (F.col("term") - F.col("with_both")).alias("term_only"),
        (F.col("reports") - F.col("drug") - F.col("term") + F.col("with_both")).alias("neither"),
    )
    return table.select("*", *disproportion())


@F.pandas_udf(T.DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """The chance of a standard normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def profile_differences(contents: DataFrame, products: list[str], false_discoveries: float = 0.05) -> DataFrame:
    """Which terms differ between every two products, among the reports that have one of the two.

    Shares are compared by a two-proportion z test. ``differs`` holds for the rows found at the given rate of
    false discoveries (Benjamini-Hochberg over all rows with a z). Ranks are windowed over one row for each
    distinct p-value, so over the vocabulary of terms, not over reports."""
    contents = contents.transform(checkpointed)
    spark = contents.sparkSession
    pairs = [(k, a, b) for k, (a, b) in enumerate(combinations(products, 2))]
    listed = spark.createDataFrame(pairs, "pair int, drug_a string, drug_b string")
    has = lambda product: F.array_contains("products", product)
    sides = [F.when(has(a) & ~has(b), F.struct(F.lit(k).alias("pair"), F.lit(1).alias("a"))).when(has(b) & ~has(a), F.struct(F.lit(k).alias("pair"), F.lit(0).alias("a"))) for k, a, b in pairs]
    sides = F.filter(F.array(*sides), lambda side: side.isNotNull()) if sides else F.array().cast("array<struct<pair: int, a: int>>")
    reports = contents.where(F.size("products") > 0).select(F.explode(sides).alias("side"), "terms").select("side.*", "terms")
    count = lambda name: [F.sum("a").alias(f"{name}_a"), F.sum(1 - F.col("a")).alias(f"{name}_b")]
    totals = listed.join(reports.groupBy("pair").agg(*count("n")), "pair")
    found = reports.select("pair", "a", F.explode("terms").alias("reaction_term")).groupBy("pair", "reaction_term").agg(*count("k"))
    share = lambda side: F.when(F.col(f"n_{side}") > 0, F.col(f"k_{side}") / F.col(f"n_{side}")).alias(f"share_{side}")
    rows = found.join(totals, "pair").select("*", share("a"), share("b"), ((F.col("k_a") + F.col("k_b")) / (F.col("n_a") + F.col("n_b"))).alias("p"))
    spread = F.sqrt(F.col("p") * (1 - F.col("p")) * (F.try_divide(F.lit(1), "n_a") + F.try_divide(F.lit(1), "n_b")))
    rows = rows.withColumn("z", F.try_divide(F.col("share_a") - F.col("share_b"), spread)).withColumn("chance", _two_sided("z")).transform(checkpointed)
    values = rows.where("chance IS NOT NULL").groupBy("chance").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("chance").rowsBetween(Window.unboundedPreceding, 0))
    limits = values.select("chance", upto.alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all"))
    limit = limits.where(F.col("chance") <= false_discoveries * F.col("rank") / F.col("all")).agg(F.max("chance").alias("limit"))
    differs = F.coalesce(F.col("chance") <= F.col("limit"), F.lit(False)).alias("differs")
    return rows.crossJoin(limit).select("drug_a", "drug_b", "reaction_term", "share_a", "share_b", "z", differs)


def resolved_contents(raw: DataFrame, latest: DataFrame, products: DataFrame) -> DataFrame:
    """``report_contents`` of ``latest`` with every product that a drug entry names, by the catalogue of all of ``raw``."""
    catalogue = product_catalogue(report_entries(raw), products).transform(checkpointed)
    contents = parse_reports(latest.select("record_json")).select(
        report_id().alias("safety_report_id"), _known(F.col(PARSED)["patient"]["drug"]["medicinalproduct"]).alias("names"), reaction_terms().alias("terms")
    )
    contents = contents.transform(checkpointed)
    named = contents.select("safety_report_id", F.explode("names").alias("medicinal_product"))
    lookup = resolve_names(named.select("medicinal_product").distinct(), catalogue)
    found = named.join(lookup.hint("merge"), "medicinal_product").groupBy("safety_report_id").agg(F.collect_set("product").alias("products"))
    return contents.join(found, "safety_report_id", "left").select("safety_report_id", F.coalesce("products", F.array().cast("array<string>")).alias("products"), "terms")


def drug_interactions(contents: DataFrame, products: DataFrame) -> DataFrame:
    """For each watched product, other product and term found together: how many reports have all three, and how many
    the two products explain apart (from the odds of the term with either one and with none).

    Counts by product and term grow with the reports' vocabulary, so they are merged and not broadcast."""
    contents = contents.transform(checkpointed)
    watched = products.select(F.col("product").alias("drug_name")).where("drug_name IS NOT NULL").distinct()
    single = contents.select(F.explode("products").alias("product"), "products", "terms")
    both = single.join(watched, F.col("product") == F.col("drug_name")).select("drug_name", F.explode("products").alias("other_drug"), "terms").where("drug_name != other_drug")
    number = lambda rows, name, *key: rows.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    with_terms = lambda rows, *keep: rows.select(*keep, F.explode("terms").alias("reaction_term"))

    one = number(with_terms(single, "product"), "t", "product", "reaction_term").join(number(single, "n", "product").hint("merge"), "product")
    rows = number(with_terms(both, "drug_name", "other_drug"), "with_term", "drug_name", "other_drug", "reaction_term")
    rows = rows.join(number(both, "reports_both", "drug_name", "other_drug").hint("merge"), ["drug_name", "other_drug"])
    for side, name in (("a", "drug_name"), ("b", "other_drug")):
        counts = one.select(F.col("product").alias(name), "reaction_term", F.col("n").alias(f"n_{side}"), F.col("t").alias(f"t_{side}"))
        rows = rows.join(counts.hint("merge"), [name, "reaction_term"])
    rows = rows.join(number(with_terms(contents), "t_all", "reaction_term").hint("merge"), "reaction_term").crossJoin(contents.agg(F.count(F.lit(1)).alias("n_all")))

    share = lambda term, of: F.try_divide(F.expr(term), F.expr(of))
    shares = [
        share("t_a - with_term", "n_a - reports_both").alias("p10"),
        share("t_b - with_term", "n_b - reports_both").alias("p01"),
        share("t_all - t_a - t_b + with_term", "n_all - n_a - n_b + reports_both").alias("p00"),
    ]
    odds = {p: F.try_divide(F.col(p), 1 - F.col(p)) for p in ("p10", "p01", "p00")}
    apart = F.greatest(odds["p00"], odds["p10"]) + F.greatest(odds["p00"], odds["p01"]) - odds["p00"] + 1
    certain = F.greatest("p10", "p01", "p00") == 1
    known = F.col("p10").isNotNull() & F.col("p01").isNotNull() & F.col("p00").isNotNull()
    expected = F.when(known, F.when(certain, F.col("reports_both").cast("double")).otherwise(F.col("reports_both") * (1 - 1 / apart)))
    return rows.select("*", *shares).withColumn("expected", expected).select(
        "drug_name", "other_drug", "reaction_term", "reports_both", "with_term", "expected", ((F.col("with_term") + 0.5) / (F.col("expected") + 0.5)).alias("ratio")
    )
