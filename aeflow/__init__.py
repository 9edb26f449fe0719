"""aeflow: adverse-event report pipelines on Spark.

Raw JSON reports are landed as text, flattened into a report x drug x reaction
warehouse table, normalised into a star schema (drug and report dimensions and a
reaction fact) with key checks, and analysed with distributions, pivots, top-k
lists and per-drug reaction profiles. Every step is a DataFrame operator, so the
same code runs on a laptop session and on a cluster.
"""

__version__ = "0.1.0"
