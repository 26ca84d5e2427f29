"""Lookup tables: tie resolution, key filters and the request-to-lookup join.

The lookup side of every join is first reduced to one row per key.  Spark
chooses the join from its measured size: small lookups are broadcast, larger
ones are shuffled, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENT

KEY = ["segment_kind", "country_code", "segment"]

def resolve_ties(stacked: DataFrame) -> DataFrame:
    """One amount per (kind, country, segment): the smallest non-null one, else null.

    Null countries and segments are kept as their own keys; repeated rows
    change nothing.
    """
    return stacked.groupBy(*KEY).agg(F.min("voucher_amount").alias("voucher_amount"))


def filter_segment_key(frequency: DataFrame, country: str, band: int) -> DataFrame:
    """Every stored amount for one exact country and frequency band, ties and repeats kept.

    The parameters are bound as literals in a Column predicate (never pasted
    into SQL text), so the filter is pushed to the Parquet scan.
    """
    cond = (F.col("country_code") == F.lit(country)) & (F.col(FREQUENT) == F.lit(int(band)))
    return frequency.where(cond).select("voucher_amount")


def lookup_side(resolved: DataFrame) -> DataFrame:
    """Resolved lookup with a ``matched`` marker (tells a null winner from a miss)."""
    return resolved.select(
        *KEY,
        F.col("voucher_amount").alias("lookup_amount"),
        F.lit(True).alias("matched"),
    )


def attach_lookup(
    banded: DataFrame,
    resolved: DataFrame,
    segment_col: str = "segment",
    suffix: str = "",
) -> DataFrame:
    """Left-join banded rows (with ``segment_kind, country_code`` and a segment
    column) to the resolved lookup, adding ``matched`` and ``lookup_amount``
    (each with ``suffix``).

    One row out per row in; null keys never match.
    """
    side = lookup_side(resolved)
    cond: Column = (
        (banded["segment_kind"] == side["segment_kind"])
        & (banded["country_code"] == side["country_code"])
        & (banded[segment_col] == side["segment"])
    )
    joined = banded.join(side, cond, "left")
    return joined.select(
        banded["*"],
        F.coalesce(side["matched"], F.lit(False)).alias("matched" + suffix),
        side["lookup_amount"].alias("lookup_amount" + suffix),
    )
