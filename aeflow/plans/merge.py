"""Keyed tables that keep the greatest row per key.

A merge appends its rows; reading picks the greatest row of each key. The work of a merge thus
depends on its own rows, not on the table. Because the rule is a maximum, merging rows twice
changes nothing and the order of merges does not matter, which makes retries and restarts safe.
``fold`` rewrites the table with the winners alone, once enough rows are superseded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.plans.store import TableStore

#: Micro-batches between two folds of a table that a stream merges into.
BATCHES_PER_FOLD = 100
#: Stored rows per key from which a merge folds the table.
FOLD_FACTOR = 2


def greatest_per_key(df: DataFrame, key: list[str], rank: list[str]) -> DataFrame:
    """The row with the greatest ``rank`` columns for each ``key`` (NULL is a key), combined map-side."""
    others = [c for c in df.columns if c not in key and c not in rank]
    best = df.groupBy(*key).agg(F.max(F.struct(*rank, *others)).alias("__best"))
    return best.select(*[F.col(c) if c in key else F.col("__best")[c].alias(c) for c in df.columns])


@dataclass(frozen=True)
class KeyedTable:
    """Table ``name`` of ``store`` with one row per ``key``: the one with the greatest ``rank``."""

    store: TableStore
    name: str
    key: list[str]
    rank: list[str]

    def merge(self, rows: DataFrame) -> None:
        self.store.append(self.name, greatest_per_key(rows, self.key, self.rank))

    def fold_if_due(self) -> None:
        """Fold the table when at least half of its rows are superseded, so that its size follows its keys."""
        stored = self.store.read(self.name)
        rows, keys = stored.agg(F.count(F.lit(1)), F.approx_count_distinct(F.struct(*self.key))).first()
        if rows > FOLD_FACTOR * keys:
            self.fold()

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a stream's micro-batch, and fold the table now and then."""
        self.merge(rows)
        if batch_id % BATCHES_PER_FOLD == BATCHES_PER_FOLD - 1:
            self.fold()

    def fold(self) -> None:
        self.store.replace(self.name, self.read())
        self.store.remove_superseded()

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def read(self) -> DataFrame:
        return greatest_per_key(self.store.read(self.name), self.key, self.rank)
