"""The watched-product list and the filter that keeps only watched drugs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_list(targets: DataFrame) -> list[str]:
    """The distinct products in ``target_rank`` order, for outputs with a column or count per product."""
    rows = targets.where("product IS NOT NULL").groupBy("product").agg(F.min("target_rank").alias("rank")).collect()
    return [r["product"] for r in sorted(rows, key=lambda r: (r["rank"], r["product"]))]


def keep_products(df: DataFrame, name_col: str, targets: DataFrame) -> DataFrame:
    """Rows whose ``name_col`` is a watched product (NULL never is)."""
    names = targets.select(F.col("product").alias("__product"))
    return df.join(names, F.col(name_col) == F.col("__product"), "left_semi")


def is_product(name: Column, products: list[str]) -> Column:
    """Boolean column: name is one of the products; false for NULL."""
    return F.coalesce(name.isin(products), F.lit(False)) if products else F.lit(False)
