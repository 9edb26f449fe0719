"""Credentials in texts: candidates by shape, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.columns import with_value, words
from aeflow.llm.storage import stored
from aeflow.sources.tables import read_table

#: Common parts of names, hosts and prose; a random secret holds few of them.
DICTIONARY = (
    "account admin api author blog book code com config data default demo doc example file for from host http image index info item key "
    "link local mail main name net news number org page password path post project public report sample secret server service site source "
    "static store system test text the token type url user value version web www"
).split()
_NAMES = r"(?i)(passw|pwd|secret|token|api.?key|access.?key|credential|private.?key|auth(?!or))"
#: A credential's name right before its value; such a name and value in one word; a password or key within a URL.
_CREDENTIAL = r"(passwords?|passwd|passphrase|pwd|secret|token|credentials?|(api|access|private|secret|auth)[_.-]?key)"
_NAME_BEFORE = rf"(?i)(^|[^\p{{L}}]){_CREDENTIAL}[\"'`]?\W?(:|=|:=|=>)$"
_NAMED_VALUE = rf"(?i)(^|[^\p{{L}}]){_CREDENTIAL}[\"'`]?[\])]?(=>?|:=?)[\"'`]?[^\s\"'`,;=:]"
_URL_LOGIN = r"(?i)[a-z][a-z0-9+.-]*://[^/\s@:?#]*:[^/\s@]+@"
_URL_USER = r"(?i)[a-z][a-z0-9+.-]*://[^/\s@?#]+@"
_URL_KEY = r"(?i)://\S*[?&;#]([a-z0-9_.-]*[_.-])?(api)?(key|token|secret|sig|signature|auth|password|passwd|pwd)=[^&\s]"
_IN_WORD = f"({_NAMED_VALUE})|({_URL_USER})|({_URL_KEY})"
_KEY_SHAPES = r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35}"
#: In place of a value: a mask or a variable.
_PLACEHOLDER = r"(^|[=:@>])[\"'`]?([*•.]+|<[^>]*>|\$\{?\w+\}?|\{\{.*)[\"'`,;]*$"
_TRIAL_PATH = r"(?i)(test|example|sample|demo|fixture|doc)"
FEATURES = ["length", "digit_share", "upper_share", "mark_share", "transitions", "dictionary", "named_inside", "named_before", "assigned", "trial_path", "sentence_after"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text, path) that may hold a credential, with their features.

    These are words of 12 or more characters with a digit or in the format of a known key, and of any
    length the values after a credential's name and the URLs with a user or a key.

    Returns doc_id, word_at (from 0), candidate and the columns of FEATURES. A null or empty text has
    no candidate; a null path counts as empty."""
    near = lambda w, k: F.coalesce(F.get(w, k), F.lit(""))
    marks = ("=", ":", ":=", "=>")
    named = lambda b, a: a.rlike(_NAME_BEFORE) | (a.isin(*marks) & F.concat(b, F.lit("=")).rlike(_NAME_BEFORE))
    value = lambda w, x, k: ~x.isin(*marks) & ~x.rlike(r"^[\p{L}_-]+:$") & named(near(w, k - 2), near(w, k - 1))
    may_be = lambda w, x, k: ((F.char_length(x) >= 12) & x.rlike(f"[0-9]|{_KEY_SHAPES}")) | (x.rlike("[=:]") & x.rlike(_IN_WORD)) | value(w, x, k)
    pick = lambda w: F.filter(
        F.transform(w, lambda x, k: F.when(may_be(w, x, k), F.struct(k.alias("at"), x.alias("word"), near(w, k - 2).alias("b"), near(w, k - 1).alias("a"), near(w, k + 1).alias("next")))),
        lambda x: x.isNotNull(),
    )
    path = F.coalesce(F.col("path"), F.lit(""))
    found = docs.select("doc_id", path.alias("path"), F.explode(with_value(words("text"), pick)).alias("f")).select("doc_id", "path", "f.*")
    length = F.char_length("word")
    share = lambda pattern: (F.char_length(F.regexp_replace("word", pattern, "")) / length)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("word", r"\p{Ll}+", "a"), r"\p{Lu}+", "b"), "[0-9]+", "c")
    return found.select(
        "doc_id",
        F.col("at").alias("word_at"),
        F.col("word").alias("candidate"),
        length.cast("double").alias("length"),
        share("[^0-9]").alias("digit_share"),
        share(r"\P{Lu}").alias("upper_share"),
        share(r"[\p{L}0-9]").alias("mark_share"),
        (F.char_length(kinds) / length).alias("transitions"),
        (1 - F.char_length(F.regexp_replace(F.lower("word"), "|".join(DICTIONARY), "")) / length).alias("dictionary"),
        F.col("word").rlike(_NAMES).cast("double").alias("named_inside"),
        F.concat_ws(" ", "b", "a").rlike(_NAMES).cast("double").alias("named_before"),
        (F.col("a").isin(*marks) | named(F.col("b"), F.col("a")) | F.col("word").rlike("^[A-Za-z_.-]+[=:].") & ~F.col("word").rlike("^[a-z]+://") | F.col("word").rlike(f"({_NAMED_VALUE})|({_URL_LOGIN})|({_URL_KEY})")).cast("double").alias("assigned"),
        F.col("path").rlike(_TRIAL_PATH).cast("double").alias("trial_path"),
        F.col("next").rlike(r"^\p{L}+[.,]?$").cast("double").alias("sentence_after"),
    )


#: Parts of a label that are ranked apart.
PARTS = 64

#: Shapes that settle what a finding is. They label findings for training where no reviewed ones exist.
SECRET_SHAPES = rf"^\W*({_KEY_SHAPES})\W*$|({_NAMED_VALUE})|({_URL_LOGIN})|({_URL_KEY})"
HARMLESS_SHAPES = r"^\W*([^@\s]+@[^@\s]+\.[a-zA-Z]+|[0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9][0-9 .,:/-]*|https?://.+|[0-9]{4}-[0-9]{2}-[0-9]{2}.*)\W*$"


def _is_settled() -> Column:
    """True for a candidate that is a secret by its format, or as the value after a credential's name."""
    quoted = (F.col("named_before") == 1) & (F.col("assigned") == 1)
    return (F.col("candidate").rlike(SECRET_SHAPES) | quoted) & ~F.col("candidate").rlike(_PLACEHOLDER)


def label_by_shape(candidates: DataFrame) -> DataFrame:
    """The candidates whose shape settles the matter, with ``is_secret`` (0 or 1)."""
    word = F.col("candidate")
    harmless = (word.rlike(HARMLESS_SHAPES) & ~word.rlike(_URL_USER)) | word.rlike(_PLACEHOLDER)
    return candidates.withColumn("is_secret", F.when(_is_settled(), 1.0).when(harmless, 0.0)).where("is_secret IS NOT NULL")


def _first_per_label(labelled: DataFrame, most: int) -> DataFrame:
    """The ``most`` findings of either label with the smallest hash, ranked first within parts of a label, so that no task sorts a whole label."""
    order = F.xxhash64("doc_id", "word_at"), F.col("doc_id"), F.col("word_at")
    parts = labelled.withColumn("part", F.pmod(F.hash("doc_id", "word_at"), F.lit(PARTS)))
    for keys in (["is_secret", "part"], ["is_secret"]):
        parts = parts.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= most)
    return parts.drop("part", "place")


def remove_false_positives(candidates: DataFrame, labelled: DataFrame, per_class: int = 5000) -> DataFrame:
    """``candidates`` that a random forest takes for secrets, with ``score`` (the forest's probability).
    Those that are secrets by their format stay whatever their score.

    The forest learns from ``labelled`` (candidates with is_secret), a bounded sample: the
    ``per_class`` findings of either label with the smallest hash. Without findings of both labels
    there is nothing to learn, and every candidate stays with a null score."""
    sample = stored(_first_per_label(labelled, per_class), "labelled-findings")
    if sample.select("is_secret").distinct().count() < 2:
        return candidates.select("doc_id", "word_at", "candidate", F.lit(None).cast("double").alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=30, maxDepth=6, seed=7).fit(vectors.transform(sample))
    scored = forest.transform(vectors.transform(candidates)).withColumn("score", vector_to_array("probability")[1])
    return scored.where((F.col("score") >= 0.5) | _is_settled()).select("doc_id", "word_at", "candidate", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: place, text and score; a document's source is its path."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("path"))
    candidates = stored(find_candidates(docs), "secret-candidates")
    return remove_false_positives(candidates, label_by_shape(candidates))
