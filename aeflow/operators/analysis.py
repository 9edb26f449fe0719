"""Distributions, pivots, top-k lists and reaction profiles over warehouse rows.

All inputs are DataFrames with the warehouse (or analysis view) columns. Large
work is done by grouped aggregations with map-side partial aggregation; only
results bounded by k, the product list or the year range are ever windowed
without a partition key, and only the k top terms are brought to the driver
(to lay out a bounded grid of result rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.functions.cleaning import percent, round_half_even
from aeflow.session import checkpointed

TOP_K = 10


def distinct_counts(wh: DataFrame) -> DataFrame:
    """Exact distinct reports, drugs and non-null reaction terms, in one row."""
    return wh.agg(
        F.count_distinct("safety_report_id").alias("unique_reports"),
        F.count_distinct("drug_name").alias("unique_drugs"),
        F.count_distinct("reaction_term").alias("unique_reactions"),
    )


def rows_per_drug(wh: DataFrame) -> DataFrame:
    """Rows per drug name (a NULL name would be its own group), largest first."""
    return wh.groupBy("drug_name").agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("row_count"), F.asc_nulls_last("drug_name"))


def receive_date_range(wh: DataFrame) -> DataFrame:
    """Earliest and latest non-null receive date."""
    return wh.agg(F.min("receive_date").alias("earliest_report"), F.max("receive_date").alias("latest_report"))


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per non-null value of ``column``, largest first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(column))
    )


def reaction_value_counts(wh: DataFrame) -> DataFrame:
    """How often each non-null reaction term occurs, compared exactly."""
    return value_counts(wh, "reaction_term")


def seriousness_distribution(wh: DataFrame, digits: int = 3) -> DataFrame:
    """Share of rows per seriousness label, rounded half to even."""
    counts = wh.where(F.col("seriousness").isNotNull()).groupBy("seriousness").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("seriousness", round_half_even(F.col("n") / total, digits).alias("share"))


def rows_per_year(wh: DataFrame) -> DataFrame:
    """Rows per non-null receive year, in year order (gaps are not filled)."""
    return value_counts(wh, "receive_year").orderBy("receive_year")


def year_drug_pivot(wh: DataFrame, products: list[str]) -> DataFrame:
    """Rows per receive year and product as a zero-filled year x product matrix."""
    dated = wh.where(F.col("receive_year").isNotNull() & F.col("drug_name").isNotNull())
    cells = [F.count(F.when(F.col("drug_name") == F.lit(p), F.lit(1))).alias(p) for p in products]
    return dated.groupBy("receive_year").agg(*cells).orderBy("receive_year")


def pair_counts(wh: DataFrame) -> DataFrame:
    """Rows per (drug_name, reaction_term); a NULL term is its own group."""
    return wh.groupBy("drug_name", "reaction_term").agg(F.count(F.lit(1)).alias("n"))


def shared_pair_counts(wh: DataFrame) -> DataFrame:
    """Pair counts materialised once (reliable checkpoint) for several consumers.

    The result has one row per (drug, term) that occurs, far smaller than the
    rows; without it each consumer would scan and parse the input again,
    because pushed-down filters keep Spark from reusing the shuffle.
    """
    return pair_counts(wh).transform(checkpointed)


def rank_top(counts: DataFrame, key: str, n: str, k: int, nulls_last_key: bool = True) -> DataFrame:
    """The k largest ``n`` with ties by ``key`` ascending, with rank 1..k."""
    order = [F.desc(n), F.asc_nulls_last(key) if nulls_last_key else F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, n)


def top_terms_from_pairs(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k non-null reaction terms over all drugs, from pair counts."""
    per_term = pairs.where(F.col("reaction_term").isNotNull()).groupBy("reaction_term").agg(F.sum("n").alias("n"))
    return rank_top(per_term, "reaction_term", "n", k)


def top_reactions_overall(wh: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most common non-null reaction terms across all drugs, rank 1..k."""
    counts = wh.where(F.col("reaction_term").isNotNull()).groupBy("reaction_term").agg(F.count(F.lit(1)).alias("n"))
    return rank_top(counts, "reaction_term", "n", k)


def top_reactions_for_drug(wh: DataFrame, drug: str, k: int = TOP_K) -> DataFrame:
    """The k most common reactions of one drug; a NULL term is a group and can place."""
    counts = (
        wh.where(F.col("drug_name") == F.lit(drug))
        .groupBy("reaction_term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = rank_top(counts, "reaction_term", "n", k)
    return ranked.select("rank", F.lit(drug).alias("drug_name"), "reaction_term", "n")


def reaction_drug_count_matrix(wh: DataFrame, products: list[str], k: int = TOP_K) -> DataFrame:
    """Counts of the overall top-k terms per product, zero-filled, one column per product."""
    pairs = shared_pair_counts(wh)
    top = top_terms_from_pairs(pairs, k)
    cells = pairs.join(F.broadcast(top.select("rank", "reaction_term")), "reaction_term")
    counts = [F.coalesce(F.sum(F.when(F.col("drug_name") == F.lit(p), F.col("n"))), F.lit(0)).cast("long").alias(p) for p in products]
    matrix = cells.groupBy("rank", "reaction_term").agg(*counts)
    return top.select("rank", "reaction_term").join(matrix, ["rank", "reaction_term"], "left").select(
        "rank", "reaction_term", *[F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p) for p in products]
    ).orderBy("rank")


def reaction_share_matrix(wh: DataFrame, products: list[str], k: int = TOP_K, digits: int = 1) -> DataFrame:
    """Each overall top-k term's share of every product's rows, in percent.

    The denominator is all rows of the product, NULL and non-top terms included.
    A cell with no rows is 0.0; a product with no rows among the top terms (or no
    rows at all) gets a NULL column.
    """
    pairs = shared_pair_counts(wh)
    top = top_terms_from_pairs(pairs, k)
    totals = pairs.groupBy("drug_name").agg(F.sum("n").alias("total"))
    in_top = pairs.join(F.broadcast(top.select("rank", "reaction_term")), "reaction_term")
    with_total = in_top.join(F.broadcast(totals), "drug_name")
    shares = with_total.select("rank", "reaction_term", "drug_name", percent("n", "total").alias("pct"))
    aggs = [F.sum(F.when(F.col("drug_name") == F.lit(p), F.col("pct"))).alias(p) for p in products]
    matrix = shares.groupBy("rank", "reaction_term").agg(*aggs)
    grid = top.select("rank", "reaction_term").join(matrix, ["rank", "reaction_term"], "left")
    everywhere = Window.partitionBy()
    cols = []
    for p in products:
        has_rows = F.count(F.col(p)).over(everywhere) > 0
        cols.append(F.when(has_rows, round_half_even(F.coalesce(F.col(p), F.lit(0.0)), digits)).alias(p))
    return grid.select("rank", "reaction_term", *cols).orderBy("rank")


def drug_summary(wh: DataFrame) -> DataFrame:
    """Per drug: rows, distinct reports, distinct reactions and the date span."""
    return wh.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("safety_report_id").alias("reports"),
        F.count_distinct("reaction_term").alias("reactions"),
        F.min("receive_date").alias("earliest"),
        F.max("receive_date").alias("latest"),
    ).withColumn("rows_per_report", F.col("rows").cast("double") / F.col("reports").cast("double"))


def seriousness_by_drug(wh: DataFrame, digits: int = 3) -> DataFrame:
    """Rows and share of rows per seriousness label within each drug."""
    counts = wh.groupBy("drug_name", "seriousness").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("drug_name"))
    return counts.select("drug_name", "seriousness", "n", round_half_even(F.col("n") / total, digits).alias("share"))


def seriousness_trend(wh: DataFrame, digits: int = 3) -> DataFrame:
    """Per drug and receive year: rows, serious rows and their share; undated rows are left out."""
    counts = wh.where(F.col("receive_year").isNotNull()).groupBy("drug_name", "receive_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("seriousness") == "Serious").alias("serious_rows")
    )
    return counts.withColumn("serious_share", round_half_even(F.col("serious_rows") / F.col("rows"), digits))


def reports_per_country(wh: DataFrame) -> DataFrame:
    """Distinct reports and rows per drug and country; the case of a country code does not matter."""
    return wh.groupBy("drug_name", F.upper("source_country").alias("source_country")).agg(
        F.count_distinct("safety_report_id").alias("reports"), F.count(F.lit(1)).alias("rows")
    )


def _top_list(top: DataFrame) -> list[tuple[int, str]]:
    """The ranked top terms as driver values; bounded by k."""
    return [(r["rank"], r["reaction_term"]) for r in top.select("rank", "reaction_term").collect()]


def _explode_top(df: DataFrame, top_rows: list[tuple[int, str]]) -> DataFrame:
    """Pair every row of ``df`` with each of the (bounded) top terms."""
    items = F.array(*[F.struct(F.lit(r).cast("int").alias("rank"), F.lit(t).alias("reaction_term")) for r, t in top_rows])
    return df.select("*", F.inline(items))


def reaction_share_by_reports(wh: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of each drug's distinct reports that mention each overall top-k term."""
    wh = wh.groupBy("drug_name", "reaction_term", "safety_report_id").agg(F.count(F.lit(1)).alias("n")).transform(checkpointed)
    top_rows = _top_list(top_terms_from_pairs(wh, k))
    drug_reports = wh.groupBy("drug_name").agg(F.count_distinct("safety_report_id").alias("drug_reports"))
    if not top_rows:
        return drug_reports.select(
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("reaction_term"),
            "drug_name", F.lit(0).cast("long").alias("reports"), F.lit(0.0).alias("pct"),
        ).where(F.lit(False))
    terms = [t for _, t in top_rows]
    hits = (
        wh.where(F.col("reaction_term").isin(terms))
        .groupBy("drug_name", "reaction_term")
        .agg(F.count_distinct("safety_report_id").alias("reports"))
    )
    grid = _explode_top(drug_reports, top_rows)
    out = grid.join(hits, ["drug_name", "reaction_term"], "left")
    reports = F.coalesce(F.col("reports"), F.lit(0)).cast("long")
    return out.select("rank", "reaction_term", "drug_name", reports.alias("reports"), percent(reports, "drug_reports").alias("pct"))


def yearly_reaction_share(wh: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per receive year and drug: each overall top-k term's rows and share of that
    drug's rows in that year (denominator includes NULL and non-top terms)."""
    counts = wh.groupBy("receive_year", "drug_name", "reaction_term").agg(F.count(F.lit(1)).alias("n")).transform(checkpointed)
    top_rows = _top_list(top_terms_from_pairs(counts, k))
    dated = counts.where(F.col("receive_year").isNotNull())
    totals = dated.groupBy("receive_year", "drug_name").agg(F.sum("n").alias("total"))
    if not top_rows:
        return totals.select(
            "receive_year", "drug_name", F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("reaction_term"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("pct"),
        ).where(F.lit(False))
    terms = [t for _, t in top_rows]
    hits = dated.where(F.col("reaction_term").isin(terms))
    grid = _explode_top(totals, top_rows)
    out = grid.join(hits, ["receive_year", "drug_name", "reaction_term"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("receive_year", "drug_name", "rank", "reaction_term", n.alias("n"), percent(n, "total").alias("pct"))


def rows_per_report(wh: DataFrame) -> DataFrame:
    """Fan-out per report: rows, distinct drugs and distinct non-null reaction terms."""
    return wh.groupBy("safety_report_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drug_name").alias("drug_names"),
        F.count_distinct("reaction_term").alias("reaction_terms"),
    )


def latest_reports(reports: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently received reports, rank 1..n, ties by id then the other columns."""
    order = [
        F.desc_nulls_last("receive_date"),
        F.asc_nulls_last("safety_report_id"),
        F.asc_nulls_last("receive_year"),
        F.asc_nulls_last("source_country"),
        F.asc_nulls_last("seriousness"),
        F.asc_nulls_last("patient_age"),
        F.asc_nulls_last("patient_sex"),
    ]
    top = reports.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *reports.columns)


def view_figures(view: DataFrame, products: list[str]) -> DataFrame:
    """The figures of the profile analysis in one table: rows per product, seriousness shares, date range, rows per year
    and product, and the share of the top reactions. Columns that a section does not use are NULL."""
    kinds = {"label": "string", "drug_name": "string", "rank": "int", "value": "double", "day": "date"}

    def section(name: str, rows: DataFrame, **columns) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), *(columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()))

    def per_product(matrix: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(p).alias("drug_name"), F.col(p).cast("double").alias("value")) for p in products))
        return matrix.select("*", F.explode(cells).alias("cell"))

    cell = {"drug_name": F.col("cell.drug_name"), "value": F.col("cell.value")}
    counts = view.agg(*(F.count(F.when(F.col("drug_name") == p, F.lit(1))).alias(p) for p in products))
    dates = F.array(*(F.struct(F.lit(label).alias("label"), F.col(f"{label}_report").alias("day")) for label in ("earliest", "latest")))
    sections = [
        section("seriousness", seriousness_distribution(view), label=F.col("seriousness"), value=F.col("share")),
        section("date_range", receive_date_range(view).select(F.inline(dates)), label=F.col("label"), day=F.col("day")),
    ]
    if products:
        sections += [
            section("drug_rows", per_product(counts), **cell),
            section("year_rows", per_product(year_drug_pivot(view, products)), label=F.col("receive_year"), **cell),
            section("reaction_share", per_product(reaction_share_matrix(view, products)), label=F.col("reaction_term"), rank=F.col("rank"), **cell),
        ]
    figures = sections[0]
    for rows in sections[1:]:
        figures = figures.union(rows)
    return figures


def profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: Spark type name, non-null count and the total row count.

    ``counts`` (one row: total_rows and the non-null count of each column) saves the pass over ``df``."""
    if counts is None:
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(c).alias("non_null")) for c, kind in df.dtypes]
    return counts.select(F.inline(F.array(*entries)), "total_rows")


def drug_profile_similarity(wh: DataFrame, products: list[str]) -> DataFrame:
    """Cosine similarity between the reaction profiles of every two products.

    A product's profile is its share of rows per non-null reaction term; the
    cosine does not change when a profile is scaled, so plain counts serve. The
    counts are joined to themselves per term, which gives at most one row for
    each term and product pair. One output row per product pair (a before b in
    list order); 0 when they share no term, NULL when a product has no rows.
    """
    spark = wh.sparkSession
    listed = spark.createDataFrame(list(enumerate(products)), "place int, product string")
    counts = pair_counts(wh.where(F.col("reaction_term").isNotNull())).join(listed, F.col("drug_name") == F.col("product"))
    counts = counts.select("place", "reaction_term", F.col("n").cast("double").alias("n")).transform(checkpointed)
    a, b = counts.toDF("a", "reaction_term", "n_a"), counts.toDF("b", "reaction_term", "n_b")
    dots = a.join(b, "reaction_term").where("a < b").groupBy("a", "b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))
    norms = listed.join(counts.groupBy("place").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm")), "place", "left")
    pairs = norms.toDF("a", "product_a", "norm_a").join(norms.toDF("b", "product_b", "norm_b"), F.col("a") < F.col("b")).join(dots, ["a", "b"], "left")
    cosine = F.coalesce("dot", F.lit(0.0)) / (F.col("norm_a") * F.col("norm_b"))
    return pairs.select("product_a", "product_b", cosine.alias("cosine_similarity"))
