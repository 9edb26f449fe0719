"""Hard negatives for contrastive training: rows of other labels that score a little below an anchor's positives.

Candidates lie in blocks, each with a cover tree: every node has a centre, which is one of its
vectors, and the radius that covers the others. Children are at least as far from each other as they
reach. A further component gives all candidates the same length, so that the largest inner products
belong to the nearest vectors. For an anchor ``a``, all products below a node lie within ``|a|`` times
its radius of the centre's product. A search for the best scores inside a window descends level by
level and leaves out nodes that cannot reach the window or the best scores so far. The vectors of the
leaves that are left are scored exactly, the most promising leaf first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.storage import stored
from aeflow.llm.vectors import as_matrix, is_usable, whole_products, whole_steps
from aeflow.sources.tables import read_table

#: Candidates in a block, anchors that meet a block together, vectors in a leaf, and children of a node.
BLOCK_CANDIDATES, BLOCK_ANCHORS, LEAF_VECTORS, CHILDREN = 8192, 1024, 128, 16
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

_TREE = {"ids": np.int64, "labels": np.int64, "vectors": np.float64, "nodes": np.int64, "radii": np.float64}
_ASKED = {"anchor_ids": np.int64, "anchor_labels": np.int64, "anchors": np.float64, "of": np.int64, "numbers": np.int64, "low": np.int64, "high": np.int64}
_binary = lambda names: ", ".join(f"{n} binary" for n in names)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, nodes, radii) of a cover tree. A node's members are neighbours in ``order``; ``nodes`` has a row (first
    member, end, centre's place, parent, level) for each node, parents before children."""
    order = np.arange(len(points))
    nodes, radii, at = [[0, len(points), 0, 0, 0]], [], 0
    while at < len(nodes):
        start, end, centre, _, level = nodes[at]
        members = points[order[start:end]]
        distance = np.sqrt(((members - points[centre]) ** 2).sum(axis=1))
        radii.append(distance.max())
        if end - start > LEAF_VECTORS and radii[-1] > 0:
            nearest, centres = np.zeros(end - start, int), [centre]
            while len(centres) < CHILDREN and distance.max() > 0:
                centres.append(int(order[start + distance.argmax()]))  # the vector farthest from all centres
                other = np.sqrt(((members - points[centres[-1]]) ** 2).sum(axis=1))
                nearest[other < distance] = len(centres) - 1
                distance = np.minimum(distance, other)
            order[start:end] = order[start:end][np.argsort(nearest, kind="stable")]
            cuts = start + np.r_[0, np.cumsum(np.bincount(nearest, minlength=len(centres)))]
            nodes += [[int(a), int(b), c, at, level + 1] for a, b, c in zip(cuts, cuts[1:], centres)]
        at += 1
    nodes = np.array(nodes)
    nodes[:, 2] = np.argsort(order)[nodes[:, 2]]
    return order, nodes, np.array(radii)


def _trees(width: int, longest: float):
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_CANDIDATES):
                part = batch.slice(at, BLOCK_CANDIDATES)
                held.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["vector"], width)))
                size += len(part)
                if size >= BLOCK_CANDIDATES:
                    yield tree(held)
                    held, size = [], 0
        if held:
            yield tree(held)

    def tree(held):
        ids, labels, vectors = (np.concatenate(x) for x in zip(*held))
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        order, nodes, radii = cover_tree(np.c_[vectors, rest])
        columns = (ids[order], labels[order], vectors[order], nodes, radii)
        return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns], list(_TREE))

    return run


def _anchor_blocks(width: int):
    """Anchors (vec_id, label, vector, windows) packed together, each window with the row of its anchor."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ANCHORS):
                part = batch.slice(at, BLOCK_ANCHORS)
                windows = part["windows"].flatten()
                of = np.repeat(np.arange(len(part)), np.diff(part["windows"].offsets.to_numpy()))
                columns = [part["vec_id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["vector"], width), of, *(c.to_numpy() for c in windows.flatten())]
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns], list(_ASKED))

    return run


class _Search:
    """The best scores so far in the windows of one block of anchors, over the trees that a task has met."""

    def __init__(self, asked: dict[str, np.ndarray], width: int, same_label: bool, k: int):
        self.__dict__.update(asked)
        self.anchors = self.anchors.reshape(-1, width)
        self.lengths = np.sqrt((self.anchors**2).sum(axis=1))
        self.same_label, self.k = same_label, k
        self.scores = np.full((len(self.of), k), LOWEST)
        self.found = np.full((len(self.of), k), HIGHEST)

    def meet(self, tree: dict[str, np.ndarray]) -> None:
        vectors, nodes = tree["vectors"].reshape(len(tree["ids"]), -1), tree["nodes"].reshape(-1, 5)
        middle = self.anchors @ vectors[nodes[:, 2]].T
        reach = self.lengths[:, None] * tree["radii"][None, :]
        slack = 1 + 1e-9 * np.abs(middle).max(initial=0)  # for rounding in the bounds
        upper, lower = middle + reach + slack, middle - reach - slack
        open_ = np.zeros((len(self.of), len(nodes)), bool)
        for level in range(nodes[-1, 4] + 1):
            own = np.flatnonzero(nodes[:, 4] == level)
            may = (upper[self.of][:, own] >= self._least()[:, None]) & (lower[self.of][:, own] <= self.high[:, None])
            open_[:, own] = may & open_[:, nodes[own, 3]] if level else may
        leaves = np.setdiff1d(np.arange(len(nodes)), nodes[1:, 3])
        promise = np.where(open_[:, leaves], upper[self.of][:, leaves], -np.inf).max(axis=0, initial=-np.inf)
        for leaf in leaves[np.argsort(-promise)]:
            rows = np.flatnonzero(open_[:, leaf] & (upper[self.of, leaf] >= self._least()))
            if len(rows):
                members = slice(nodes[leaf, 0], nodes[leaf, 1])
                self._score(rows, tree["ids"][members], tree["labels"][members], vectors[members])

    def _least(self) -> np.ndarray:
        return np.maximum(self.low, self.scores[:, -1])

    def _score(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score all ``vectors`` for the windows ``rows`` and keep the best."""
        needed, of = np.unique(self.of[rows], return_inverse=True)
        fits = (self.anchor_labels[needed, None] == labels[None, :]) == self.same_label
        fits &= self.anchor_ids[needed, None] != ids[None, :]
        scores = whole_products(self.anchors[needed], vectors)[of]
        window, vector = np.nonzero(fits[of] & (scores >= self._least()[rows, None]) & (scores <= self.high[rows, None]))
        if not len(window):
            return
        touched = np.unique(window)
        window = np.r_[rows[window], np.repeat(rows[touched], self.k)]
        score = np.r_[scores[np.searchsorted(rows, window[: len(vector)]), vector], self.scores[rows[touched]].ravel()]
        found = np.r_[ids[vector], self.found[rows[touched]].ravel()]
        order = np.lexsort((found, -score.astype(np.float64) if np.abs(score).max() < 2**53 else ~score, window))
        window, score, found = window[order], score[order], found[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = place < self.k
        self.scores[window[best], place[best]], self.found[window[best], place[best]] = score[best], found[best]

    def results(self) -> pa.RecordBatch:
        window, place = np.nonzero(self.found != HIGHEST)
        columns = self.anchor_ids[self.of[window]], self.numbers[window], self.found[window, place], self.scores[window, place]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "number", "vec_id", "score"])


def _best_in_windows(anchors: DataFrame, trees: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, number, vec_id, score, rank): the ``k`` best scores of each anchor in each of its windows (number, low, high).

    The blocks of the stated anchors meet all blocks of candidates; a task hands on what is best in all that it has met."""

    def run(batches):
        met: dict[bytes, _Search] = {}
        for batch in batches:
            for row in range(len(batch)):
                read = lambda kinds: {name: np.frombuffer(batch[name][row].as_buffer(), kind) for name, kind in kinds.items()}
                key = batch["anchor_ids"][row].as_py()
                if key not in met:
                    met[key] = _Search({name: x.copy() for name, x in read(_ASKED).items()}, width, same_label, k)
                met[key].meet(read(_TREE))
        for search in met.values():
            yield search.results()

    blocks = stored(anchors.select("vec_id", "label", "vector", "windows").mapInArrow(_anchor_blocks(width), _binary(_ASKED)), "anchor-blocks")
    found = blocks.crossJoin(trees).mapInArrow(run, "anchor_id long, number long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "number").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of other labels that score between
    ``low_percent`` and ``high_percent`` of the positive.

    Takes vec_id (a unique long), label (of any type that can be hashed) and vector (array<double> of whole
    numbers; a shorter vector is filled with zeros) of ``rows``; ``is_anchor`` may use these. A score is an inner
    product; ties go to the smaller vec_id. Rows take no part if vec_id, label or vector is null, or if a component
    is null or not finite. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. A positive with a negative score, or without a negative in its window, has no row."""
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("vector"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = stored(rows, "labelled-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest, count = rows.agg(F.max(F.size("vector")), F.max(length), F.count("*")).first()
    width = width or 1
    placed = rows.repartitionByRange(max(1, -(-count // BLOCK_CANDIDATES)), "label", "vec_id").sortWithinPartitions("label", "vec_id")
    trees = stored(placed.select("vec_id", "label", "vector").mapInArrow(_trees(width, longest or 0.0), _binary(_TREE)), "cover-trees")

    anchors = rows.where("is_anchor")
    window = lambda number, low, high: F.struct(*(x.cast("long").alias(n) for n, x in (("number", number), ("low", low), ("high", high))))
    everything = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    found = stored(_best_in_windows(anchors.withColumn("windows", everything), trees, width, True, positives), "positives")
    found = found.where("score >= 0").select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.expr(f"({low_percent} * positive_score + 99) div 100"), F.expr(f"{high_percent} * positive_score div 100")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(F.col("number"), low, high)).alias("windows"))
    below = _best_in_windows(anchors.join(windows, "vec_id"), trees, width, False, negatives)
    below = below.select("anchor_id", "number", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(below, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
