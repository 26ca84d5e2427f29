"""Cleaning of the raw history's text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming: optional sign, digits with an optional
# point (or a leading point), optional exponent; or the literal NaN.
DECIMAL_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null; everything else, whitespace included, is kept."""
    text = col.cast("string")
    return F.when(text != F.lit(""), text)


def parse_decimal_text(col: Column) -> Column:
    """Read trimmed text as a double; null unless it is a decimal number or NaN."""
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def clean_order_count(col: Column) -> Column:
    """Order count as a double; null, blank, junk and negative values give -1.0.

    NaN compares above every number in Spark, so it is kept as NaN.
    """
    n = parse_decimal_text(col)
    return F.when(n >= 0, n).otherwise(F.lit(-1.0)).cast("double")


def is_whole_count(col: Column) -> Column:
    """True when the text is a non-negative whole number (after trimming)."""
    n = parse_decimal_text(col)
    return F.coalesce(
        (n >= 0) & ~F.isnan(n) & (n == F.floor(n)) & (n != F.lit(float("inf"))),
        F.lit(False),
    )
