"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from aeflow.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread, not a recomputation,
    and several consumers share one computation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
