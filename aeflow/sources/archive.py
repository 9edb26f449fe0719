"""The per-term report archive: write landed reports per term, and rebuild raw
rows from archive files without fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.functions.cleaning import load_time_literal
from aeflow.operators.reports import STRICT_JSON

ARCHIVE_SCHEMA = "term string, position int, record_json string"


def write_archive(reports: DataFrame, path: str) -> None:
    """Write ``reports`` (term, position, record_json) as JSON lines, one folder per
    term. Only the folders of terms present in ``reports`` are replaced; the
    other terms keep their earlier files. A term has one file, or as many as its size asks for.

    A folder is named "t" and the term, or "none" for NULL, so that an empty term is told from NULL."""
    folder = F.coalesce(F.concat(F.lit("t"), F.col("term")), F.lit("none")).alias("folder")
    (
        reports.select(folder, "term", "position", "record_json")
        .hint("rebalance", "folder")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("folder")
        .json(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as (term, position, record_json); the term keeps its exact text."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path).drop("folder")


def current_files(archive: DataFrame) -> DataFrame:
    """Per term, the archive file with the latest ``written_at``."""
    best = F.max_by(F.struct("file_name", "content"), "written_at").alias("f")
    return archive.groupBy("term").agg(best).select("term", "f.file_name", "f.content")


def replay_files(archive: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    """Rebuild raw rows from each term's current file.

    Returns (rows, invalid_terms): one row per element of each valid JSON array
    (term, 0-based position, element as JSON text, ``loaded_at``), and the terms
    whose current file is not a valid JSON array (they give no rows). The file is read as
    the only element of an array, which rejects trailing text and joined arrays.
    """
    found = F.from_json(F.concat(F.lit("["), "content", F.lit("]")), "array<array<string>>", STRICT_JSON)
    files = current_files(archive).withColumn("_elements", F.transform(F.array(found), lambda arrays: F.when(F.size(arrays) == 1, arrays[0]))[0])
    invalid = files.where(F.col("_elements").isNull()).select("term", "file_name")
    rows = files.select("term", F.posexplode("_elements").alias("position", "record_json")).select(
        "term",
        F.col("position").cast("int").alias("position"),
        "record_json",
        load_time_literal(loaded_at).alias("loaded_at"),
    )
    return rows, invalid


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of per-term archive files (``<TERM>.json``, each one JSON array of
    reports) as (file_name, term, written_at, content) rows, one per file, in the
    shape that ``replay_files`` takes. Each file is read whole, by one task."""
    files = spark.read.text(folder, wholetext=True)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return files.select(
        name.alias("file_name"),
        F.regexp_replace(name, r"\.json$", "").alias("term"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
        F.col("value").alias("content"),
    )
