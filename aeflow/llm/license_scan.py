"""Licences in documents, found by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm.columns import with_value
from aeflow.llm.license_texts import LICENSES, PASSAGES, SPELLINGS
from aeflow.sources.tables import read_table


#: A line that names an owner or the address of one. Lines of a licence that merely start with "copyright" go on with one of these words.
_OWNER = (
    r"(?i)^\W*(copyright\b(?!\W+(notice|holder|owner|law|licen[cs]e|line|interest|statement|disclaimer|on|and|or|also|in|is)s?\b)"
    r"|\(c\)\s(?=.*[0-9]{4}|.{0,40}$)|©|all rights reserved\W*$|51 Franklin St|59 Temple Place|675 Mass Ave)"
)


def canonical_line(line: Column) -> Column:
    """A line without case, punctuation and spelling variants; a copyright line becomes empty."""
    text = F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    for spelling, common in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return F.when(line.rlike(_OWNER), "").otherwise(text)


def _canonical_lines(text: Column | str) -> Column:
    return F.filter(F.transform(F.split(text, r"\r?\n"), canonical_line), lambda line: line != "")


def _stated_passages(text: Column, passages: list[tuple[str, str]]) -> Column:
    """The licences of ``passages`` (license, canonical passage) that a canonical text holds."""
    return F.filter(F.array(*(F.when(F.contains(text, F.lit(f" {passage} ")), name) for name, passage in passages)), lambda x: x.isNotNull())


def known_digests(licenses: DataFrame) -> DataFrame:
    """(digest, license) from ``licenses`` (license, text); of equal texts the smallest identifier counts."""
    digest = F.sha2(F.array_join(_canonical_lines("text"), " "), 256).alias("digest")
    return licenses.where("text IS NOT NULL").groupBy(digest).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """The licences of each document of ``docs`` (doc_id, text), one row for each doc_id.

    ``text_license`` is the licence whose text the whole document is, or null. ``notices`` lists, in
    order, the licences that single lines state in full, and those of the usual notices of several
    lines within a longer text. All compare canonical texts, so case, punctuation, white space,
    copyright lines and spelling variants do not matter. A null or empty text has none. ``licenses``
    (license, text) replaces the built-in lists."""
    spark, passages = docs.sparkSession, []
    if licenses is None:
        licenses = spark.createDataFrame(LICENSES, "license string, text string")
        known = spark.createDataFrame(PASSAGES, "license string, text string")
        passages = known.select("license", F.array_join(_canonical_lines("text"), " ")).distinct().collect()  # a fixed short list
    digest = lambda x: F.sha2(x, 256)
    describe = lambda lines: F.concat(
        F.array(digest(F.array_join(lines, " "))),
        F.transform(lines, digest),
        *([with_value(F.concat(F.lit(" "), F.array_join(lines, " "), F.lit(" ")), lambda whole: _stated_passages(whole, passages))] if passages else []),
    )
    names = sorted({name for name, _ in passages})
    known = known_digests(licenses)
    if names:  # a passage is found by its text and stands for itself
        known = known.union(spark.createDataFrame([(name, name) for name in names], "digest string, license string"))
    found = docs.where("text IS NOT NULL").select("doc_id", F.posexplode(with_value(_canonical_lines("text"), describe)).alias("at", "digest")).join(known, "digest")
    passage = F.col("digest") == F.col("license")
    per_document = found.groupBy("doc_id").agg(
        F.max(F.when(F.col("at") == 0, F.col("license"))).alias("text_license"),
        F.collect_set(F.when((F.col("at") > 0) & ~passage, F.col("license"))).alias("lines"),
        F.collect_set(F.when(passage, F.col("license"))).alias("passages"),
    )
    none = F.array().cast("array<string>")
    # The text of a licence holds its own notice as an example.
    notices = F.array_sort(F.when(F.col("text_license").isNull(), F.array_union("lines", "passages")).otherwise(F.col("lines")))
    return docs.select("doc_id").distinct().join(per_document, "doc_id", "left").select("doc_id", "text_license", F.coalesce(notices, none).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document is or states."""
    return find_licenses(read_table(spark, data_dir, "documents"))
