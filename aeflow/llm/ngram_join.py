"""Near-duplicate documents by the Jaccard similarity of their word shingles: an exact, size-aware join.

Documents with equal shingle sets count as one set. The rest follows the size-aware scheme for
overlap joins:

1. Each set contributes the lower half (by hash) of its shingles to an inverted index. Two similar
   sets share a known least number of these, so a set with fewer shared ones has no partner.
2. Small sets enumerate the 2-subsets of their rarest shared shingles; large sets scan the inverted
   lists of single ones. The boundary is the size at which both costs together are least.
3. Sets that meet in a subset or list form families, in which all pairs are compared exactly, in
   blocks. The result is the connected groups, so pairs are never expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm.blocks import assign_blocks, overlaps, spanning_links
from aeflow.llm.components import connected_components
from aeflow.llm.storage import stored
from aeflow.llm.words import shingle_sets
from aeflow.sources.tables import read_table

#: Shingles in one part of the inverted index.
INDEX_PART = 1_000_000
#: Sets up to this size put all of their shingles into the index.
WHOLE_SET = 64
#: Entries of inverted lists that a block compares in the time that one subset takes through a shuffle.
SCANS_PER_SUBSET = 2000

_PARTS = pa.schema([("part", pa.int64()), ("shingles", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary())])


def _digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _indexed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of each size puts into the index."""
    part = -(-sizes * min(100, 2 * (100 - percent)) // 100)
    return np.where(sizes <= WHOLE_SET, sizes, part)


def _least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many indexed shingles a set has in common with any similar but different set, at least."""
    partner = -(-sizes * percent // 100)
    part = -(-partner * (min(100, 2 * (100 - percent)) + percent - 100) // 100)
    return np.maximum(2, np.where(sizes * 100 <= WHOLE_SET * percent, partner, part))


def _packed(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """One row for each part, with the columns' values of the part as bytes."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for a, b in zip(cuts, [*cuts[1:], len(part)]):
        yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(schema), schema.types)], schema=schema)


def _measure_sets(size: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return run


def _index_rows(size: int, percent: int, parts: int):
    """Index entries by part; within a task, a set that several documents share is entered once."""

    def run(batches):
        seen: set[int] = set()
        held, weight = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"], size):
                digest = _digest(shingles)
                if not len(shingles) or digest in seen:
                    continue
                seen.add(digest)
                held.append((shingles[: int(_indexed(np.int64(len(shingles)), percent))], digest, len(shingles)))
                weight += len(held[-1][0])
                if weight >= INDEX_PART:
                    yield flush(held)
                    held, weight = [], 0
        if held:
            yield flush(held)

    def flush(held):
        counts = [len(s) for s, _, _ in held]
        shingles = np.concatenate([s for s, _, _ in held])
        # The part comes from mixed low bits, since the index holds the lower half of the hashes.
        part = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        digests = np.repeat(np.array([d for _, d, _ in held], np.int64), counts)
        return _batch(list(_packed(part, shingles, digests, np.repeat(np.array([n for _, _, n in held], np.int32), counts))), _PARTS)

    return run


def _unpacked(table: pa.Table, **kinds) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) if len(table) else np.empty(0, kind) for name, kind in kinds.items()]


def _shared_entries(parts: int):
    """Of one part of the index, the entries whose shingle occurs in several sets, with its frequency, by part of the sets."""

    def run(table: pa.Table) -> pa.Table:
        shingles, sets, sizes = _unpacked(table, shingles=np.uint64, sets=np.int64, sizes=np.int32)
        order = np.lexsort((sets, shingles))
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        new = np.r_[True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])]  # tasks may repeat a set
        shingles, sets, sizes = shingles[new], sets[new], sizes[new]
        starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
        counts = np.diff(np.r_[starts, len(shingles)])
        frequency = np.repeat(counts, counts)
        keep = frequency > 1
        part = (sets[keep].view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        rows = _packed(part.astype(np.int64), shingles[keep], sets[keep], sizes[keep], frequency[keep].astype(np.int64))
        return pa.Table.from_batches([_batch(list(rows), _PARTS.append(pa.field("frequencies", pa.binary())))])

    return run


_CANDIDATES = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("rarest", pa.list_(pa.int64())), ("scans", pa.int64())])


def _candidate_sets(percent: int):
    """Sets with enough shared entries, with the rarest of these: two similar sets have two of them in common."""

    def run(table: pa.Table) -> pa.Table:
        shingles, sets, sizes, frequency = _unpacked(table, shingles=np.uint64, sets=np.int64, sizes=np.int32, frequencies=np.int64)
        order = np.lexsort((shingles, frequency, sets))
        shingles, sets, sizes, frequency = shingles[order].view(np.int64), sets[order], sizes[order].astype(np.int64), frequency[order]
        starts = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]]) if len(sets) else np.empty(0, int)
        spare = np.diff(np.r_[starts, len(sets)]) - _least_shared(sizes[starts], percent)
        rows = [
            (int(sets[a]), int(sizes[a]), shingles[a : a + more + 2], int(frequency[a : a + more + 1].sum()))
            for a, more in zip(starts[spare >= 0], spare[spare >= 0])
        ]
        return pa.Table.from_batches([_batch(rows, _CANDIDATES)])

    return run


def _meetings(candidates: DataFrame) -> DataFrame:
    """(a, b): each candidate set beside one set of every subset or inverted list that it shares."""
    costs = candidates.groupBy(F.floor(F.log2("size") * 4).alias("step")).agg(
        F.max("size").alias("size"), F.sum(F.size("rarest").cast("double") * (F.size("rarest") - 1) / 2).alias("subsets"), F.sum(F.size("rarest") + F.col("scans") / SCANS_PER_SUBSET).alias("scans")
    )
    steps = sorted((r.size, r.subsets, r.scans) for r in costs.collect())  # four rows for each doubling of the size
    boundary = min([0, *(s for s, _, _ in steps)], key=lambda b: sum(x if s <= b else y for s, x, y in steps))
    small = candidates.where(F.col("size") <= boundary).select("set_id", F.posexplode("rarest").alias("at", "first"), "rarest")
    small = small.select("set_id", "first", F.explode(F.expr("slice(rarest, at + 2, size(rarest))")).alias("second"))
    small = small.select("set_id", F.xxhash64("first", "second").alias("key"), F.lit(0).alias("kind"), F.lit(True).alias("opens"))
    # Small sets stay in the lists as partners of large ones; no partner is smaller than half a large set.
    large = candidates.where(F.col("size") * 2 > boundary).select(
        "set_id", F.explode(F.expr("slice(rarest, 1, size(rarest) - 1)")).alias("key"), F.lit(1).alias("kind"), (F.col("size") > boundary).alias("opens")
    )
    entries = small.union(large)
    hubs = entries.groupBy("kind", "key").agg(F.min(F.when(F.col("opens"), F.col("set_id"))).alias("b"), F.count("*").alias("n")).where("n > 1 AND b IS NOT NULL")
    return entries.join(hubs, ["kind", "key"]).where("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()


def _load_sets(size: int):
    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["blocks"], pa.array(sets, pa.binary())], ["id", "blocks", "shingles"])

    return run


def _similar(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        shared = overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)).astype(np.float64)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        group = spanning_links(linked)
        own = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[own], "b": ids[group[own]]})

    return run


def jaccard_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Groups of documents linked by 100 * shared shingles >= ``percent`` * all shingles of the two.

    Takes the columns doc_id (unique, a long) and text of ``docs``; other columns are ignored. Returns
    doc_id, n_shingles (distinct runs of ``size`` words; a shorter text is one shingle) and
    component_id (the smallest doc_id reachable by links). A null or wordless text has no shingle and
    is its own group. Repeated texts, ties and hot groups need no care. An empty table gives an
    empty result. ``percent`` may lie between 67 and 99.
    """
    if not 67 <= percent <= 99:
        raise ValueError("percent must lie between 67 and 99")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(docs.mapInArrow(_measure_sets(size), "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    classes = measured.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))

    parts = max(1, (measured.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * INDEX_PART))
    packed = "part long, shingles binary, sets binary, sizes binary"
    index = docs.mapInArrow(_index_rows(size, percent, parts), packed)
    shared = index.groupBy("part").applyInArrow(_shared_entries(parts), f"{packed}, frequencies binary")
    candidates = shared.groupBy("part").applyInArrow(_candidate_sets(percent), "set_id long, size long, rarest array<long>, scans long")
    candidates = stored(candidates, "candidate-sets")

    families = connected_components(_meetings(candidates)).select(F.col("node").alias("id"), F.col("component").alias("family"))
    blocks = assign_blocks(families.join(candidates.select(F.col("set_id").alias("id"), F.col("size").alias("weight")), "id"))
    members = classes.join(blocks, F.col("set_id") == F.col("id")).select(F.col("first_doc").alias("doc_id"), "id", "blocks")
    texts = docs.join(members.hint("shuffle_hash"), "doc_id").select("id", "blocks", "text")
    sets = texts.mapInArrow(_load_sets(size), "id long, blocks array<string>, shingles binary")
    links = sets.select("id", "shingles", F.explode("blocks").alias("block")).groupBy("block").applyInArrow(_similar(percent), "a long, b long")

    linked = connected_components(links).withColumnRenamed("node", "set_id")
    groups = classes.join(linked, "set_id", "left").select("set_id", "first_doc", F.coalesce("component", "set_id").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    groups = groups.join(smallest, "group").select("set_id", "component_id")
    return measured.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 75 % of the two sets' five-word shingles in common."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the smallest doc_id stays."""
    groups = jaccard_groups(docs)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
