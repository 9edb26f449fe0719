"""The whole reaction-profile analysis over the analysis view, as one job.

The view is checkpointed once; every result table is computed from it and
written under the store. Only the share matrix (k rows, one column per product)
comes to the driver, to be drawn as a heatmap.
"""

from __future__ import annotations

import html

from pyspark.sql import DataFrame

from aeflow.operators import analysis as A
from aeflow.plans.store import TableStore
from aeflow.session import checkpointed

ANALYSIS_FOLDER = "analysis"


def heatmap_svg(matrix: list, products: list[str], title: str = "Share of each product's rows (%)") -> str:
    """An SVG heatmap of the share matrix: one row per reaction term, one column
    per product, darker for larger shares, grey where a column is NULL."""
    cell_w, cell_h, left, top = 90, 28, 230, 60
    values = [r[p] for r in matrix for p in products if r[p] is not None]
    peak = max(values) if values else 1.0
    width, height = left + cell_w * len(products) + 20, top + cell_h * len(matrix) + 20
    parts = [
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" font-family="sans-serif" font-size="12">',
        f'<text x="{left}" y="20" font-size="14">{html.escape(title)}</text>',
    ]
    for j, p in enumerate(products):
        parts.append(f'<text x="{left + j * cell_w + cell_w / 2}" y="{top - 8}" text-anchor="middle">{html.escape(p)}</text>')
    for i, row in enumerate(matrix):
        y = top + i * cell_h
        parts.append(f'<text x="{left - 8}" y="{y + cell_h * 0.65}" text-anchor="end">{html.escape(str(row["reaction_term"]))}</text>')
        for j, p in enumerate(products):
            v = row[p]
            if v is None:
                fill, label, ink = "#dddddd", "", "#000000"
            else:
                share = v / peak if peak else 0.0
                shade = int(255 - 200 * share)
                fill, label, ink = f"rgb(255,{shade},{shade})", f"{v:.1f}", "#ffffff" if share > 0.6 else "#000000"
            x = left + j * cell_w
            parts.append(f'<rect x="{x}" y="{y}" width="{cell_w}" height="{cell_h}" fill="{fill}" stroke="#ffffff"/>')
            parts.append(f'<text x="{x + cell_w / 2}" y="{y + cell_h * 0.65}" text-anchor="middle" fill="{ink}">{label}</text>')
    parts.append("</svg>")
    return "\n".join(parts)


def run_profile_analysis(view: DataFrame, products: list[str], store: TableStore, k: int = A.TOP_K) -> DataFrame:
    """Profile, distributions, yearly pivot, top reactions and the share matrix of
    the view, each written as a table, plus the heatmap; returns (output, rows)."""
    rows = view.transform(checkpointed)
    outputs = {
        "view_profile": A.profile(rows),
        "rows_per_drug": A.rows_per_drug(rows),
        "seriousness_distribution": A.seriousness_distribution(rows),
        "receive_date_range": A.receive_date_range(rows),
        "rows_per_year": A.rows_per_year(rows),
        "year_drug_pivot": A.year_drug_pivot(rows, products),
        "top_reactions": A.top_reactions_overall(rows, k),
        "share_matrix": A.reaction_share_matrix(rows, products, k),
    }
    counts = []
    for name, df in outputs.items():
        path = f"{ANALYSIS_FOLDER}/{name}"
        written = store.replace(path, df).count()
        counts.append((name, written, store.location(path)))
    matrix = store.read(f"{ANALYSIS_FOLDER}/share_matrix").orderBy("rank").collect()
    svg = heatmap_svg(matrix, products)
    spark = view.sparkSession
    heatmap = store.path(f"{ANALYSIS_FOLDER}/share_matrix_heatmap")
    spark.createDataFrame([(svg,)], "value string").coalesce(1).write.mode("overwrite").text(heatmap)
    counts.append(("share_matrix_heatmap", 1, heatmap))
    return spark.createDataFrame(counts, "output string, rows long, location string")
