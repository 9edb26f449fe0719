"""Prepare the documents of a data folder for training: from raw texts to token ids with their reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeflow.llm.bpe import encode_texts
from aeflow.llm.language import keep_identified
from aeflow.llm.line_dedup import remove_repeated_lines
from aeflow.llm.mixing import mix_sources
from aeflow.llm.ngram_join import keep_one_per_group
from aeflow.llm.storage import stored
from aeflow.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, exactly or nearly."""
    return remove_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents by the mix of sources, each with its position in training."""
    return mix_sources(docs, "position")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text; sorted by position and doc_id, the rows are in reading order."""
    return encode_texts(docs, keep=("position",))


STAGES = [
    ("language", identify),
    ("lines", dedup_lines),
    ("near duplicates", dedup_documents),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
