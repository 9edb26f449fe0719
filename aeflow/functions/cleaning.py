"""Scalar rules of the warehouse build, as native Column expressions.

Each function takes and returns a Column, so the rules stay inside whole-stage
code generation and can be reused by batch and streaming jobs alike.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the report format: seriousness and patient sex codes and the
# labels the warehouse stores for them. Any other code, or none, is 'Unknown'.
SERIOUSNESS_LABELS = {"1": "Serious", "2": "Non-serious"}
SEX_LABELS = {"1": "Male", "2": "Female"}
UNKNOWN_LABEL = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_drug_name(product: Column | str) -> Column:
    """Standardise a product name: the text before the first ASCII space, with dots
    and spaces stripped from both ends, upper-cased.

    'xyz. 500 mg' becomes 'XYZ'; 'XYZ,' keeps its comma; ' XYZ' becomes ''.
    NULL stays NULL.
    """
    first = F.split_part(_col(product), F.lit(" "), F.lit(1))
    return F.upper(F.btrim(first, F.lit(". ")))


def parse_compact_date(text: Column | str) -> Column:
    """A yyyyMMdd text to a date: spaces trimmed, exactly eight digits, a real
    calendar date; anything else gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def parse_age(text: Column | str) -> Column:
    """A numeric text to an integer age, rounded half away from zero; spaces are
    allowed and anything that is not a number gives NULL."""
    t = F.trim(_col(text))
    dec = t.try_cast("decimal(38,18)")
    return F.round(dec, 0).try_cast("int")


def decode(code: Column | str, labels: Mapping[str, str], default: str = UNKNOWN_LABEL) -> Column:
    """Map code texts to labels; any other value, or NULL, gives ``default``."""
    c = _col(code)
    out = None
    for key, label in labels.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def first_element(arr: Column | str) -> Column:
    """First element of an array; NULL when the array is NULL or empty."""
    return F.get(_col(arr), 0)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals (6.25 -> 6.2 at one).

    Scales, rounds to the nearest integer with ties to even, and scales back,
    which is how array libraries round; ``bround`` would go through the decimal
    text of the double instead.
    """
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def percent(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 in doubles: divide first, then scale."""
    return _col(part).cast("double") / _col(whole).cast("double") * F.lit(100.0)


def whole_word_pattern(word: str) -> str:
    """Regex that finds ``word`` with no letter or digit right before or after it."""
    return r"(?<![\p{L}\p{N}])" + re.escape(word) + r"(?![\p{L}\p{N}])"


def mentions_word(text: Column | str, word: str) -> Column:
    """True when upper(text) contains ``word`` as a whole word (NULL text gives false)."""
    return F.coalesce(F.upper(_col(text)).rlike(whole_word_pattern(word)), F.lit(False))


def text_digest(text: Column | str) -> Column:
    """A 128-bit digest of a text, for counting distinct long texts without
    shuffling them: two different texts share a digest with probability about
    2^-128 per pair."""
    return F.unhex(F.md5(_col(text)))


def load_time_literal(when) -> Column:
    """A wall-clock load time as a timestamp without time zone. Built from its text,
    so the session's time zone cannot shift it."""
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")
