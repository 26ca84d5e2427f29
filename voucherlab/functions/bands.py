"""Band definitions and banding expressions.

A band's label is its lower bound.  ``-1`` is the band for negative or
unknown measures and is a real band with its own winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the order-count (frequency) bands.
FREQUENCY_BANDS: tuple[int, ...] = (0, 5, 14, 38)
# Lower bounds of the days-since-last-order (recency) bands.
RECENCY_BANDS: tuple[int, ...] = (0, 30, 61, 91, 121, 181)

FREQUENT = "frequent_segment"
RECENCY = "recency_segment"
SEGMENT_KINDS = (FREQUENT, RECENCY)

# Every valid label per kind, including the unknown band.
VALID_LABELS = {
    FREQUENT: (-1,) + FREQUENCY_BANDS,
    RECENCY: (-1,) + RECENCY_BANDS,
}


def threshold_band(value: Column, bounds: Sequence[int]) -> Column:
    """Largest lower bound not above ``value``; -1 when negative, null when null.

    Compiles to one ``CASE WHEN`` chain over descending bounds, so it stays
    inside whole-stage codegen.
    """
    ordered = sorted(bounds, reverse=True)
    expr = F.when(value.isNull(), F.lit(None))
    for lo in ordered:
        expr = expr.when(value >= lo, F.lit(lo))
    return expr.otherwise(F.lit(-1)).cast("int")


def history_frequency_band(orders: Column) -> Column:
    """Frequency band of a cleaned (never null) order count from the history.

    The ranges are closed on both ends, so values between them (4.5, 13.5)
    and NaN fall through to the top band, as the history build defines it.
    """
    return (
        F.when(orders < 0, F.lit(-1))
        .when(orders.between(0, 4), F.lit(0))
        .when(orders.between(5, 13), F.lit(5))
        .when(orders.between(14, 37), F.lit(14))
        .otherwise(F.lit(38))
        .cast("int")
    )


def history_recency_band(days: Column) -> Column:
    """Recency band of calendar days; null or negative days give -1."""
    return F.coalesce(threshold_band(days, RECENCY_BANDS), F.lit(-1)).cast("int")


def is_valid_label(kind: Column, segment: Column) -> Column:
    """True when ``segment`` is one of the labels of ``kind``."""
    return (
        F.when(kind == FREQUENT, segment.isin(*VALID_LABELS[FREQUENT]))
        .when(kind == RECENCY, segment.isin(*VALID_LABELS[RECENCY]))
        .otherwise(F.lit(False))
    )
