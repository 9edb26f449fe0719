"""Mix sources to target weights along a curriculum that changes over the training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.columns import words
from aeflow.llm.storage import stored
from aeflow.sources.tables import read_table

#: Sources in code-point order (null last) take these weights in turn.
WEIGHTS = [3.0, 1.0, 2.0]
#: How a source's weight changes from the start of training to its end: from (1 - x) to (1 + x) times its mean.
TRENDS = [-0.5, 0.5, 0.0]
#: Words of the mix against words of all documents, and the most that a source is repeated.
SHARE, MOST_REPEATS = 1.5, 2.0
#: Documents that are numbered together.
RUN_DOCS = 20_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, place, source_size, docs, target) from ``sizes`` (source, size), one row for each source.

    Targets share the words of the mix by weight. A source that would be repeated too often stops
    there, and the others share the rest by weight. Sources are ordered in one small table."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = sources.withColumn("weight", pick(WEIGHTS)).withColumn("trend", pick(TRENDS)).withColumn("most", F.col("source_size") * MOST_REPEATS)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("full", left * F.col("weight") >= F.col("most") * weights_left)
    rest = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    share = rest * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return sources.select("source", "place", "source_size", "docs", "trend", F.when(F.col("full"), F.col("most")).otherwise(share).alias("target"))


def schedule_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document of ``docs`` (doc_id, text, source), and when.

    Returns doc_id, size (words), source_size, target (words that the mix takes from the source),
    taken (words taken from the document, repeats counted) and passes, an array of (position, words):
    for each time the document is read, its place in training (0 to 1) and the words read. A source is
    read in a fixed pseudo-random order, again from the start where its target asks for more than it
    has, up to its target; so at most one document of a source is read in part. Null and empty texts
    have size 0 and are never taken. An empty table gives an empty result."""
    sizes = stored(docs.select("doc_id", "source", F.size(words("text")).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    order = F.xxhash64("doc_id", F.lit("order"))
    runs = F.ceil(F.col("docs") / RUN_DOCS)
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source", "docs_left")
    placed = placed.withColumn("order", order).withColumn("run", F.floor(F.pmod("order", F.lit(1 << 30)) * runs / (1 << 30)))

    # Running totals in two steps, so that a large source is spread over many tasks.
    totals = placed.groupBy("place", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("run_start", F.coalesce(F.sum("run_size").over(earlier), F.lit(0))).drop("run_size")
    within = Window.partitionBy("place", "run").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(totals, ["place", "run"])

    demand = F.round("target").cast("long")
    passes = []
    for start in (F.col("run_start") + F.col("before"), F.col("run_start") + F.col("before") + F.col("source_size")):
        # A source's words so far follow the integral of its weight; its inverse gives the position.
        share, trend = start / demand, F.col("trend")
        position = F.when(trend == 0, share).otherwise((F.sqrt((1 - trend) * (1 - trend) + 4 * trend * share) - (1 - trend)) / (2 * trend))
        taken = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), demand - start))
        passes.append(F.when(taken > 0, F.struct(position.alias("position"), taken.alias("words"))))
    placed = placed.withColumn("passes", F.filter(F.array(*passes), lambda p: p.isNotNull()))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "passes")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document, in the order in which training first meets them."""
    mix = schedule_documents(read_table(spark, data_dir, "documents"))
    return mix.withColumn("position", F.get("passes", F.lit(0))["position"]).drop("passes").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mix_sources(docs: DataFrame, position: str | None = None) -> DataFrame:
    """``docs`` as training reads them: sorted by position, repeated where the mix repeats them.

    A document that the mix takes in part is cut after the words taken. ``position`` names a column to
    add with the place in training (0 to 1): files that are written and read again may lose their order."""
    passes = schedule_documents(docs).select("doc_id", "size", F.explode("passes").alias("pass"))
    pieces = F.split("text", r"(?<=[ \t-\r])(?=[^ \t-\r])")  # a word and the space behind it; leading space is a piece of its own
    first = F.when(F.substring("text", 1, 1).rlike(r"[ \t-\r]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("pass.words").cast("int") + first), "")
    text = F.when(F.col("pass.words") < F.col("size"), cut).otherwise(F.col("text"))
    mixed = docs.join(passes, "doc_id").withColumn("text", text)
    columns = [F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return mixed.orderBy("pass.position", "doc_id").select(*columns, *([F.col("pass.position").alias(position)] if position else []))
