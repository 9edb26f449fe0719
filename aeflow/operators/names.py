"""Which products a free-text drug name mentions, as whole words.

A name is cut into pieces: words (letters and digits) and single other characters. A product is
named where a run of pieces equals it and no letter or digit stands right before or after the run.
So products are found by looking runs up, in a join, however many products there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.operators.warehouse import report_entries, warehouse_rows

#: Marks the cuts; a text that holds this control character is read with the next one in its place.
_CUT = "\x01"


def _pieces(text: Column) -> Column:
    marked = F.regexp_replace(F.translate(text, _CUT, "\x02"), r"([^\p{L}\p{N}])", f"{_CUT}$1{_CUT}")
    return F.filter(F.split(marked, f"{_CUT}+"), lambda piece: piece != "")


def longest_name(products: DataFrame) -> int:
    """The pieces of the longest ``product``: no longer run has to be looked up."""
    return products.agg(F.max(F.size(_pieces(F.col("product"))))).first()[0] or 1


def word_spans(text: Column, longest: int) -> Column:
    """The runs of at most ``longest`` pieces of upper(text) that stand free, as (run, first, last)."""

    def spans(pieces: Column) -> Column:
        is_word = lambda k: F.coalesce(F.get(pieces, k).rlike(r"^[\p{L}\p{N}]"), F.lit(False))
        places = F.sequence(F.lit(0), F.size(pieces) - 1)
        starts = F.filter(places, lambda k: ~is_word(k - 1))
        ends = F.filter(places, lambda k: ~is_word(k + 1))
        run = lambda a, b: F.struct(F.array_join(F.slice(pieces, a + 1, b - a + 1), "").alias("run"), a.alias("first"), b.alias("last"))
        return F.flatten(F.transform(starts, lambda a: F.transform(F.filter(ends, lambda b: (b >= a) & (b < a + longest)), lambda b: run(a, b))))

    found = F.transform(F.array(_pieces(F.upper(text))), lambda pieces: F.when(F.size(pieces) > 0, spans(pieces)))
    return found[0]


def word_runs(text: Column, longest: int) -> Column:
    """The distinct runs of ``word_spans``; NULL for a NULL or empty text."""
    return F.array_distinct(word_spans(text, longest)["run"])


def resolved_entries(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Drug entries of ``raw``, once for each of ``products`` that they name (``drug_name``).

    An entry without a product name of its own is searched by its brand names."""
    entries = report_entries(raw)
    texts = F.when(F.col("medicinal_product").isNotNull(), F.array("medicinal_product")).otherwise(F.coalesce("brand_names", F.array().cast("array<string>")))
    none = F.array().cast("array<string>")
    longest = longest_name(products)
    runs = F.array_distinct(F.flatten(F.transform(texts, lambda text: F.coalesce(word_runs(text, longest), none))))
    named = entries.withColumn("drug_name", F.explode(runs))
    return named.join(products.select(F.col("product").alias("__product")), F.col("drug_name") == F.col("__product"), "left_semi")


def build_resolved_warehouse(raw: DataFrame, products: DataFrame) -> DataFrame:
    """The warehouse rows of ``raw`` with drug names resolved by whole words instead of the first word."""
    return warehouse_rows(resolved_entries(raw, products))


def product_catalogue(entries: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct names (``product``) of ``products`` and of all brands in ``entries``: upper case, no outer spaces, not empty."""
    brands = entries.select(F.explode("brand_names").alias("product"))
    names = products.select("product").union(brands).select(F.trim(F.upper("product")).alias("product"))
    return names.where("product != ''").distinct()


def resolve_names(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(medicinal_product, product) for each of ``names`` (a distinct medicinal_product) and each catalogue product that it names.

    An occurrence inside that of a longer product does not count. A name without a product is left out.
    Neither side is broadcast: both grow with the reports, and Spark takes the runs of a name to be no larger than the name."""
    spans = names.select("medicinal_product", F.explode(word_spans(F.col("medicinal_product"), longest_name(catalogue))).alias("span"))
    found = spans.join(catalogue.hint("merge"), F.col("span.run") == F.col("product")).groupBy("medicinal_product").agg(F.collect_list("span").alias("spans"))
    covers = lambda a, b: (a["first"] <= b["first"]) & (a["last"] >= b["last"]) & (a["last"] - a["first"] > b["last"] - b["first"])
    free = F.filter("spans", lambda span: ~F.exists("spans", lambda other: covers(other, span)))
    return found.select("medicinal_product", F.explode(F.array_distinct(free["run"])).alias("product"))


def drug_name_lookup(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Every spelling in ``raw`` with each product that it names (NULL if none) and the number of its drug entries."""
    entries = report_entries(raw).select("medicinal_product", "brand_names")
    names = entries.where("medicinal_product IS NOT NULL").groupBy("medicinal_product").agg(F.count(F.lit(1)).alias("entries"))
    resolved = resolve_names(names, product_catalogue(entries, products))
    return names.join(resolved, "medicinal_product", "left").select("medicinal_product", "product", "entries")
