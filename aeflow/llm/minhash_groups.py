"""Near-duplicate documents from banded MinHash signatures, checked batch by batch.

1. Documents with equal shingle sets count as one set. Each set has a signature of the smallest
   values of its shingles under many hash functions, cut into bands. Sets with an equal band are
   candidates.
2. Sets that meet in bands, directly or through others, form families. A family is compared in
   blocks of bounded size, and one too large for that band by band, so that no task holds it whole.
3. A candidate pair's signatures are compared one batch after the other. After each batch, the
   share of equal values so far gives a posterior distribution of the similarity. The pair is given
   up when the distribution leaves less than ``miss`` for the similarity that is asked for.
4. The pairs that are left are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm.blocks import BLOCK_WEIGHT, assign_blocks, overlaps, spanning_links
from aeflow.llm.components import connected_components
from aeflow.llm.storage import stored
from aeflow.llm.words import mix, shingle_hashes, text_slices, word_hashes
from aeflow.sources.tables import read_table

#: Two sets with a similarity of 0.85 have no equal band with a probability of 4e-7.
BANDS, BAND_VALUES = 25, 5
#: Values of a signature that are compared before the next decision.
BATCH_VALUES = 25
#: Candidate pairs that a task compares at once.
PAIRS_AT_ONCE = 1 << 18

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32), (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_WEIGHTS = mix(np.arange(1001, 1001 + BAND_VALUES, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One signature for each run of ``hashes`` between two ``ends``; an empty run has zeros."""
    out = np.zeros((len(ends) - 1, len(_FLIPS)), np.uint32)
    some = np.flatnonzero(np.diff(ends))
    if len(some):
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
            out[some, k] = np.minimum.reduceat((values ^ flip) * factor, ends[:-1][some])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """The bands of each signature as one 64-bit key each; equal keys belong to the same band."""
    values = signature.reshape(len(signature), BANDS, BAND_VALUES).astype(np.uint64)
    return mix((values * _WEIGHTS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_equal(percent: int, miss: float) -> np.ndarray:
    """For each number of compared values, how many have to be equal to go on.

    With no earlier knowledge of the similarity, it exceeds ``percent`` after ``m`` equal values of
    ``n`` with the probability of at most ``m`` successes in n + 1 draws at ``percent``."""
    share, out = percent / 100, [0]
    for n in range(1, BANDS * BAND_VALUES + 1):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * share**m * (1 - share) ** (n + 1 - m)
        out.append(m)
    return np.array(out)


def _digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _sets(texts: pa.Array, size: int):
    """(sorted distinct shingles, signature) of each text."""
    for _, data, offsets in text_slices(texts):
        words, _, rows = word_hashes(data, offsets)
        hashes, ends = shingle_hashes(words, rows, size)
        for a, b, signature in zip(ends[:-1], ends[1:], signatures(hashes, ends)):
            yield np.unique(hashes[a:b]), signature


def _measure(size: int):
    def run(batches):
        for batch in batches:
            sets = list(_sets(batch["text"], size))
            if not sets:
                continue
            keys = pa.array(band_keys(np.stack([s for _, s in sets])).ravel())
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), keys)
            ids = pa.array([_digest(s) if len(s) else None for s, _ in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s, _ in sets], pa.int64()), ids, bands], ["doc_id", "n_shingles", "set_id", "bands"])

    return run


def _load(size: int):
    """The sets and signatures of the texts that blocks compare; a text with another set than its id says is a repeated doc_id."""

    def run(batches):
        for batch in batches:
            sets = list(_sets(batch["text"], size))
            right = pa.array([_digest(s) == i for (s, _), i in zip(sets, batch["id"].to_pylist())], pa.bool_())
            columns = [batch["id"], batch["blocks"], pa.array([s.tobytes() for s, _ in sets], pa.binary()), pa.array([s.tobytes() for _, s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "blocks", "shingles", "signature"]).filter(right)

    return run


def likely_pairs(signature: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with an equal band whose signatures pass every batch."""
    keys = band_keys(signature)
    meet = np.zeros((len(keys), len(keys)), bool)
    for band in keys.T:
        meet |= band[:, None] == band[None, :]
    found = np.flatnonzero(np.triu(meet, 1))
    left = []
    for at in range(0, len(found), PAIRS_AT_ONCE):
        a, b = np.divmod(found[at : at + PAIRS_AT_ONCE], len(keys))
        equal = np.zeros(len(a), np.int64)
        for start in range(0, signature.shape[1], BATCH_VALUES):
            batch = signature[:, start : start + BATCH_VALUES]
            equal += (batch[a] == batch[b]).sum(axis=1)
            going = equal >= least[start + batch.shape[1]]
            a, b, equal = a[going], b[going], equal[going]
        left.append((a, b))
    return tuple(np.concatenate(x) for x in zip(*left)) if left else (np.empty(0, int), np.empty(0, int))


def _confirm(percent: int, miss: float):
    """Links between the sets of a block, one fewer than sets in each linked group."""
    least = least_equal(percent, miss)

    def run(table: pa.Table) -> pa.Table:
        signature = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in table["signature"]])
        a, b = likely_pairs(signature, least)
        rows, pairs = np.unique(np.r_[a, b], return_inverse=True)
        if not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = pairs[: len(a)], pairs[len(a) :]
        table = table.take(pa.array(rows))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        shared = overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))[a, b].astype(np.float64)
        good = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[a[good], b[good]] = linked[b[good], a[good]] = True
        group = spanning_links(linked)
        own, ids = np.flatnonzero(group != np.arange(len(group))), table["id"].to_numpy()
        return pa.table({"a": ids[own], "b": ids[group[own]]})

    return run


def _placed(sets: DataFrame, largest_family: int) -> DataFrame:
    """(id, blocks) for all ``sets`` with a candidate: every two with an equal band share a block."""
    entries = sets.select("set_id", "n_shingles", F.explode("bands").alias("key"))
    hubs = entries.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    meetings = entries.join(hubs, "key").where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    families = connected_components(meetings).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    items = stored(sets.join(families, "set_id").select(F.col("set_id").alias("id"), "family", F.col("n_shingles").alias("weight"), "bands"), "family-members")
    large = items.groupBy("family").agg(F.sum(F.greatest("weight", F.lit(BLOCK_WEIGHT // 2000))).alias("all")).where(F.col("all") > largest_family).select("family")
    whole = assign_blocks(items.join(large, "family", "left_anti"))
    # Members of a large family meet in the blocks of the bands that they share with others.
    shared = items.join(large, "family", "left_semi").select("id", "weight", F.explode("bands").alias("family")).join(hubs.select(F.col("key").alias("family")), "family", "left_semi")
    by_band = assign_blocks(shared).select("id", F.transform("blocks", lambda b: F.concat(F.lit("band:"), b)).alias("blocks"))
    return whole.union(by_band.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")))


def minhash_groups(docs: DataFrame, percent: int = 85, size: int = 3, miss: float = 1e-6, largest_family: int = BANDS * BLOCK_WEIGHT) -> DataFrame:
    """Groups of documents linked by 100 * shared shingles >= ``percent`` * all shingles of the two.

    Takes the columns doc_id (a long) and text of ``docs``; other columns are ignored. Returns, for each
    row with a doc_id, doc_id, n_shingles (distinct runs of ``size`` words; a shorter text is one shingle),
    component_id (the smallest doc_id reachable by links) and kept (whether that is the document's own).
    A null or wordless text has no shingle and is its own group. Repeated rows are returned each; of
    different texts under one doc_id, each is grouped by its own words. An empty table gives an empty
    result. ``miss`` is the chance that is accepted of giving up a pair after a batch; lower ``percent``
    than 80 also makes the bands miss pairs.

    Sets of families with up to ``largest_family`` shingles are compared family by family."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    measured = stored(docs.mapInArrow(_measure(size), "doc_id long, n_shingles long, set_id long, bands array<long>"), "signatures")
    sets = measured.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    sets = stored(sets.select("set_id", F.col("first.doc_id").alias("first_doc"), "first.n_shingles", "first.bands"), "distinct-sets")

    placed = sets.select("set_id", "first_doc").join(_placed(sets, largest_family), F.col("set_id") == F.col("id"))
    texts = docs.join(placed.select(F.col("first_doc").alias("doc_id"), "id", "blocks"), "doc_id").select("id", "blocks", "text")
    loaded = texts.mapInArrow(_load(size), "id long, blocks array<string>, shingles binary, signature binary")
    links = loaded.select("id", "shingles", "signature", F.explode("blocks").alias("block")).groupBy("block").applyInArrow(_confirm(percent, miss), "a long, b long")

    linked = connected_components(links).withColumnRenamed("node", "set_id")
    groups = sets.select("set_id", "first_doc").join(linked, "set_id")
    smallest = groups.groupBy("component").agg(F.min("first_doc").alias("group_doc"))
    groups = sets.select("set_id", "first_doc").join(groups.join(smallest, "component").select("set_id", "group_doc"), "set_id", "left")
    component = F.coalesce("group_doc", "first_doc", "doc_id")
    return measured.join(groups, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of the two sets' three-word shingles in common."""
    return minhash_groups(read_table(spark, data_dir, "documents"))
