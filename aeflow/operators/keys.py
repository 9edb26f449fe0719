"""Gapless surrogate keys over a large table, without one-partition windows.

A global ``row_number()`` with no partition key would pull every row into one
task. Instead the rows are range-partitioned and sorted on the numbering order
(with an input-row tag as the last key, so a block of identical rows can still
be split across partitions), tagged with their partition and place in it, and
materialised with a reliable checkpoint so the partitioning cannot change
between actions. The per-partition counts (one row per partition) become
offsets that are broadcast back. Ids are 1..n with no gaps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index in the bits above 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


# Rows per range partition when the partition count is derived from the data.
ROWS_PER_PARTITION = 2_000_000


def gapless_ids(
    df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """``df`` plus ``id_col`` (bigint): 1..n in ``order``.

    Rows tied on every ``order`` key get consecutive ids in an unspecified order.
    Without ``partitions`` the range partition count grows with the row count
    (about ``rows_per_partition`` rows each, at least the shuffle default).
    """
    spark = df.sparkSession
    from aeflow.session import checkpoint_dir, checkpointed

    checkpoint_dir(spark)
    cols = df.columns
    # Kept for the count, the range sampling pass and the checkpoint pass, so the
    # input is computed once; lost blocks are recomputed from lineage.
    keyed = df.withColumn("__tie", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    if partitions:
        n = partitions
    else:
        default = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n = max(default, -(-keyed.count() // rows_per_partition))
    full_order = [*order, F.asc("__tie")]
    tagged = (
        keyed.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .drop("__tie")
        .transform(checkpointed)
    )
    keyed.unpersist()
    part = F.shiftright(F.col("__mid"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__cnt"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__part", (F.sum("__cnt").over(running) - F.col("__cnt")).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part"))
    ident = F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    return numbered.select(*[F.col(c) for c in cols], ident.cast("long").alias(id_col))
