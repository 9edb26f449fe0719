"""Exact pairwise checks inside candidate families, in blocks of bounded size.

A family is a set of items among which all links must lie. A small family shares a block with
others; a large one is cut into parts, and every two parts meet in one block, so no task holds a
whole family and no pair of items becomes a row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of a block's items (an item weighs at least 1/2000 of it, so a block has up to 4000 items).
BLOCK_WEIGHT = 500_000


def assign_blocks(items: DataFrame) -> DataFrame:
    """(id, blocks): the names of the blocks that each of ``items`` (id, family, weight) belongs to.

    Items are placed before their contents are read, so that only contents that are needed move, once."""
    items = items.select("id", "family", "weight").withColumn("weight", F.greatest(F.col("weight"), F.lit(BLOCK_WEIGHT // 2000)).cast("long"))
    families = items.groupBy("family").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("parts"), F.sum("weight").alias("family_weight"))
    small = families.where("parts = 1").agg(F.sum("family_weight")).first()[0] or 0
    shared = max(1, -(-small * 2 // BLOCK_WEIGHT))
    placed = items.join(families.drop("family_weight"), "family").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    others = F.expr("filter(sequence(0L, parts - 1), x -> x != part)")
    cut = F.transform(others, lambda other: F.concat_ws(":", "family", F.least("part", other), F.greatest("part", other)))
    alone = F.array(F.concat_ws(":", F.lit("shared"), F.pmod(F.xxhash64("family"), F.lit(shared))))
    return placed.select("id", F.when(F.col("parts") == 1, alone).otherwise(cut).alias("blocks"))


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each item of a symmetric link matrix, the first item of its connected group."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def overlaps(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many distinct values each two of ``n`` owners share (owner-value pairs are distinct).

    Values of few owners are counted pair by pair, common ones through a matrix product."""
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, int)
    counts = np.diff(np.r_[starts, len(values)])
    shared = np.zeros((n, n), np.float32)
    for size in range(2, 25):
        lists = owners[starts[counts == size][:, None] + np.arange(size)]
        if len(lists):
            lists.sort(axis=1)
            a, b = np.triu_indices(size, 1)
            shared += np.bincount((lists[:, a] * n + lists[:, b]).ravel(), minlength=n * n).reshape(n, n).astype(np.float32)
    shared += shared.T
    common = np.flatnonzero(counts >= 25)
    for at in range(0, len(common), 2048):
        some = common[at : at + 2048]
        marks = np.zeros((n, len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), counts[some])
        within = np.arange(len(column)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])
        marks[owners[np.repeat(starts[some], counts[some]) + within], column] = 1
        shared += marks @ marks.T
    return shared
