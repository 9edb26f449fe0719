"""Exact search for the largest inner products, with pruning by length.

Vectors are kept in blocks of descending length. A query first meets the longest vectors, whose
scores set its threshold. A block is skipped when the lengths alone stay below the threshold. In
other blocks, scores start as partial sums over the first directions of a rotation by singular
vectors, where most of the length lies; the Cauchy-Schwarz bound on the rest decides whether a
pair is worked out in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.storage import stored
from aeflow.llm.vectors import as_matrix, is_usable, whole_products, whole_steps
from aeflow.sources.tables import read_table

#: Vectors in a block, and queries that meet a block together.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024

_BLOCKS = pa.schema([("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])


def _blocks(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """``vectors`` (vec_id, vector, length) in blocks of neighbouring length, about ``size`` in each."""

    def run(batches):
        ids, rows = [], []
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids.append(part["vec_id"].to_numpy())
                rows.append(as_matrix(part["vector"], width))
                if sum(map(len, ids)) >= size:
                    yield block(ids, rows)
                    ids, rows = [], []
        if ids:
            yield block(ids, rows)

    def block(ids, rows):
        matrix = np.concatenate(rows)
        longest = float(np.sqrt((matrix**2).sum(axis=1).max()))
        return pa.RecordBatch.from_arrays([pa.array([longest]), pa.array([np.concatenate(ids).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], schema=_BLOCKS)

    parts = max(1, -(-vectors.count() // size))
    ordered = vectors.repartitionByRange(parts, F.col("length").desc(), "vec_id").sortWithinPartitions(F.col("length").desc(), "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(run, "longest double, ids binary, vectors binary")


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The singular vectors of all ``vectors``, the most important first, from summed products of components."""

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch["vector"], width)
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["row", "sums"])

    sums = vectors.select("vector").mapInArrow(run, "row long, sums array<double>").select("row", F.posexplode("sums").alias("column", "value"))
    cells = sums.groupBy("row", "column").agg(F.sum("value").alias("value")).collect()  # width x width numbers
    products = np.zeros((width, width))
    for cell in cells:
        products[cell["row"], cell["column"]] = cell["value"]
    return np.linalg.eigh(products)[1][:, ::-1]


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _search(rotation, k: int):
    """Of each query block and vector block, each query's ``k`` best vectors that reach its threshold."""
    head = max(1, len(rotation.value) // 4)

    def run(batches):
        turn = rotation.value
        for batch in batches:
            for row in range(len(batch)):
                query_ids, ids = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("query_ids", "ids"))
                queries, vectors = (np.frombuffer(batch[c][row].as_buffer()).reshape(-1, len(turn)) for c in ("queries", "vectors"))
                least = np.frombuffer(batch["least"][row].as_buffer(), np.int64) if batch["least"][row].is_valid else np.full(len(queries), np.iinfo(np.int64).min)
                yield best(query_ids, queries, least, ids, vectors, turn)

    def best(query_ids, queries, least, ids, vectors, turn):
        found = []
        lengths = np.sqrt((vectors**2).sum(axis=1))
        slack = 1e-6 * (1 + lengths.max() * np.sqrt((queries**2).sum(axis=1)))  # for rounding in the bounds
        reach = np.sqrt((queries**2).sum(axis=1)) * lengths.max() + slack >= least
        query_ids, queries, least, slack = query_ids[reach], queries[reach], least[reach], slack[reach]
        turned, turned_queries = vectors @ turn, queries @ turn
        rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
        rest_queries = np.sqrt((turned_queries[:, head:] ** 2).sum(axis=1))
        for at in range(0, len(queries), 128):
            some = slice(at, at + 128)
            bound = turned_queries[some, :head] @ turned[:, :head].T + rest_queries[some, None] * rest[None, :]
            possible = (bound + slack[some, None] >= least[some, None]) & (ids[None, :] != query_ids[some, None])
            columns = np.flatnonzero(possible.any(axis=0))
            if not len(columns):
                continue
            scores, possible, own = whole_products(queries[some], vectors[columns]), possible[:, columns], ids[columns]
            for q, (line, allowed) in enumerate(zip(scores, possible)):
                allowed = np.flatnonzero(allowed & (line >= least[at + q]))
                if len(allowed) > k:
                    cut = np.partition(line[allowed], -k)[-k]
                    allowed = allowed[line[allowed] >= cut]
                first = allowed[np.lexsort((own[allowed], -line[allowed]))[:k]]
                found.append((np.full(len(first), query_ids[at + q]), own[first], line[first]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=_FOUND)

    return run


def largest_inner_products(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` where ``queries`` holds, its ``k`` other rows with the largest inner product.

    Takes vec_id (unique) and vector (array<double> of whole numbers; a shorter vector is filled with
    zeros). Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Rows
    whose vector is null or holds a null or non-finite component take no part. With fewer
    than ``k`` other rows, all are returned."""
    usable = vectors.where(is_usable("vector")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), queries.alias("asks"))
    usable = usable.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    usable = stored(usable, "vectors")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    rotation = vectors.sparkSession.sparkContext.broadcast(_rotation(usable, width))

    blocks = stored(_blocks(usable, width, BLOCK_VECTORS), "vector-blocks")
    asked = _blocks(usable.where("asks"), width, BLOCK_QUERIES)
    asked = stored(asked.select(F.monotonically_increasing_id().alias("block"), F.col("longest").alias("query_longest"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")
    longest = blocks.agg(F.max(F.struct("longest", F.xxhash64("ids").alias("key")))).first()[0]
    is_first = F.xxhash64("ids") == F.lit(longest["key"] if longest else 0)
    shape = "query_id long, vec_id long, score long"

    # Query blocks meet vector blocks: a given query set against all rows, block by block.
    first = asked.crossJoin(blocks.where(is_first)).withColumn("least", F.lit(None).cast("binary"))
    first = stored(first.select("query_ids", "queries", "least", "ids", "vectors").mapInArrow(_search(rotation, k), shape), "first-results")
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = _with_thresholds(asked, least)
    others = asked.crossJoin(blocks.where(~is_first)).where(F.col("query_longest") * F.col("longest") * (1 + 1e-9) + 1 >= F.col("lowest"))
    rest = others.select("query_ids", "queries", "least", "ids", "vectors").mapInArrow(_search(rotation, k), shape)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return first.union(rest).withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_thresholds(asked: DataFrame, least: DataFrame) -> DataFrame:
    """Query blocks with the score that each of their queries has to reach (in the order of the block)."""

    def ids(batches):
        for batch in batches:
            for row in range(len(batch)):
                own = np.frombuffer(batch["query_ids"][row].as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), batch["block"][row].as_py())), pa.array(np.arange(len(own))), pa.array(own)], ["block", "at", "query_id"])

    lowest = -(1 << 63)
    places = asked.select("block", "query_ids").mapInArrow(ids, "block long, at long, query_id long").join(least, "query_id", "left")
    places = places.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("least", F.lit(lowest)).alias("least")))).alias("all"))

    def pack(batches):
        for batch in batches:
            packed = [np.array([x["least"] for x in row], np.int64).tobytes() for row in batch["all"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(packed, pa.binary()), batch["lowest"]], ["block", "least", "lowest"])

    packed = places.select("block", "all", F.array_min(F.transform("all", lambda x: x["least"])).alias("lowest"))
    return stored(asked.join(packed.mapInArrow(pack, "block long, least binary, lowest long"), "block"), "query-thresholds")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, on components in steps of 1/64."""
    table = read_table(spark, data_dir, "embeddings")
    return largest_inner_products(table.select("vec_id", whole_steps("embedding", 64).alias("vector")), F.col("vec_id") % 20 == 0)
