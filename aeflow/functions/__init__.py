"""Column expressions: the scalar cleaning and decoding rules, all JVM-side."""

from aeflow.functions.cleaning import (
    SERIOUSNESS_LABELS,
    SEX_LABELS,
    clean_drug_name,
    decode,
    first_element,
    mentions_word,
    parse_age,
    parse_compact_date,
    percent,
    round_half_even,
)

__all__ = [
    "SERIOUSNESS_LABELS",
    "SEX_LABELS",
    "clean_drug_name",
    "decode",
    "first_element",
    "mentions_word",
    "parse_age",
    "parse_compact_date",
    "percent",
    "round_half_even",
]
