"""Quality rules decided for whole hosts: rates of rule failures, shrunk towards what hosts are like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm.columns import with_value, words
from aeflow.llm.storage import stored
from aeflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A host is rejected when, after shrinking, more than this share of its documents fails a rule.
MOST_FAILURES = 0.5


def _repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a window of eight words found twice or more in the text."""
    size = F.size(tokens)
    windows = F.when(size >= WINDOW, F.transform(F.sequence(F.lit(1), size - WINDOW + 1), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def places(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        repeated = with_value(with_value(ordered, places), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated).otherwise(0)

    return F.coalesce(with_value(windows, count), F.lit(0))


def measure_text(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, host and the measures of the whole text that the rules read."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol))
    counted = with_value(
        words("text"),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = with_value(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    columns = docs.select("doc_id", "host", counted.alias("w"), lines.alias("l"), (F.octet_length(text) - F.octet_length(plain)).cast("long").alias("n_symbols"))
    return columns.select("doc_id", "host", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines")


#: The rules, as SQL over the measures. The first two are the base rules that also reject single documents.
RULES = {
    "too_short": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_words": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}


def judge_hosts(measured: DataFrame) -> DataFrame:
    """(host, host_rate, host_kept): the highest shrunk failure rate over the rules, and whether the host is kept.

    For each rule, a beta prior is fitted to the rates of all hosts by their mean and by the part of their variance
    that the drawing of few documents does not explain. A host's rate counts as observed on top of the prior, so a
    host with few documents stays near the mean."""
    named = measured.where("host IS NOT NULL")
    hosts = named.groupBy("host").agg(F.count("*").alias("n"), *(F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()))
    hosts = stored(hosts, "host-failures")
    rates = hosts.agg(*(f(F.col(name) / F.col("n")).alias(f"{name}_{f.__name__}") for name in RULES for f in (F.avg, F.var_samp)), F.avg(1 / F.col("n")).alias("drawn")).first()
    shrunk = []
    for name in RULES:
        mean, variance = rates[f"{name}_avg"] or 0.0, rates[f"{name}_var_samp"] or 0.0
        spread = mean * (1 - mean)
        drawn = rates["drawn"] or 1.0  # the variance of hosts with one rate is this share of the spread
        between = variance - drawn * spread
        weight = min(max((1 - drawn) * spread / between - 1, 1.0), 1000.0) if between > 1e-12 else 1000.0
        shrunk.append((F.col(name) + mean * weight) / (F.col("n") + weight))
    return hosts.select("host", F.greatest(*shrunk).alias("host_rate")).withColumn("host_kept", F.col("host_rate") <= MOST_FAILURES)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdicts of ``docs`` (doc_id, text, host), one row for each of its rows.

    A document is kept unless it fails a base rule (too few words, or too many in repeated passages)
    or its host is rejected. A null host has no verdict and rejects nothing. A null or empty text has
    no words and fails. Other columns are ignored; repeated rows are judged each."""
    measured = stored(measure_text(docs), "text-measures")
    base = F.expr(f"({RULES['too_short']}) OR ({RULES['repeats_itself']})")
    judged = measured.join(judge_hosts(measured), "host", "left").withColumn("base_failed", base)
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host", "host_rate")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document; a document's source is its host."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs.select("doc_id", "text", F.col("source").alias("host")))
