"""Segmenting the history and finding the most used voucher amounts.

Plan shape for winners, at any scale:

    scan -> project bands -> partial count -> shuffle(key, amount) -> final count
         -> partial maximum -> shuffle(key) -> maximum per key -> join back

Counting happens first, so a country holding a large share of the rows
collapses to one row per amount on the map side before any shuffle.  The
largest count of each key is an ordinary aggregate that is joined back, so the
amounts of a country are never gathered in one task.  Nulls are ordinary group values throughout (a null country or a
null amount forms its own group and can win).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.functions.bands import (
    FREQUENT,
    RECENCY,
    history_frequency_band,
    history_recency_band,
)
from voucherlab.functions.cleaning import clean_order_count
from voucherlab.functions.times import calendar_days, with_history_times

KIND = "segment_kind"
SEGMENT = "segment"


def order_count(history: DataFrame) -> DataFrame:
    """Cleaned order count ``orders`` beside the raw ``total_orders``."""
    return history.select("total_orders", clean_order_count(F.col("total_orders")).alias("orders"))


def history_times(history: DataFrame) -> DataFrame:
    """The three raw time texts with their parsed UTC values."""
    raw = history.select("timestamp", "last_order_ts", "first_order_ts")
    return with_history_times(
        raw,
        {"event_time": "timestamp", "last_order_time": "last_order_ts", "first_order_time": "first_order_ts"},
    )


def with_measures(history: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus the cleaned order count ``_orders``, calendar ``_days`` and ``_month`` of use.

    The measures are projected on their own, so each text parse runs once per
    row and the banding expressions that read them stay small.
    """
    raw = history.select(*dict.fromkeys([*keep, "timestamp", "last_order_ts", "total_orders"]))
    timed = with_history_times(raw, {"_event_time": "timestamp", "_last_order_time": "last_order_ts"})
    return timed.select(
        *keep,
        clean_order_count(F.col("total_orders")).alias("_orders"),
        calendar_days(F.col("_event_time"), F.col("_last_order_time")).alias("_days"),
        F.trunc(F.col("_event_time").cast("date"), "month").alias("_month"),
    )


def days_since_last_order(history: DataFrame) -> DataFrame:
    """Calendar days between the last order and the voucher use, beside the raw texts."""
    return with_measures(history, "timestamp", "last_order_ts").select(
        "timestamp", "last_order_ts", F.col("_days").alias("days")
    )


def frequency_bands(history: DataFrame) -> DataFrame:
    """Raw ``total_orders`` with its frequency band."""
    return with_measures(history, "total_orders").select(
        "total_orders", history_frequency_band(F.col("_orders")).alias(FREQUENT)
    )


def recency_bands(history: DataFrame) -> DataFrame:
    """Raw time texts with the recency band."""
    return with_measures(history, "timestamp", "last_order_ts").select(
        "timestamp", "last_order_ts", history_recency_band(F.col("_days")).alias(RECENCY)
    )


def segment_history(history: DataFrame, *, with_month: bool = False) -> DataFrame:
    """Every history row with ``country_code, voucher_amount, frequent_segment, recency_segment``.

    Only the five needed source columns are read. ``with_month`` adds ``month``, the
    first day of the UTC month of use; null if the time does not parse.
    """
    return with_measures(history, "country_code", "voucher_amount").select(
        "country_code",
        "voucher_amount",
        history_frequency_band(F.col("_orders")).alias(FREQUENT),
        history_recency_band(F.col("_days")).alias(RECENCY),
        *([F.col("_month").alias("month")] if with_month else []),
    )


def long_segments(segmented: DataFrame, *keep: str) -> DataFrame:
    """One row per history row and band kind: ``segment_kind, country_code, segment, voucher_amount``, and ``keep``."""
    kinds = F.array(*[F.struct(F.lit(kind).alias(KIND), F.col(kind).alias(SEGMENT)) for kind in (FREQUENT, RECENCY)])
    rows = segmented.select("country_code", "voucher_amount", *keep, F.explode(kinds).alias("_band"))
    return rows.select(f"_band.{KIND}", "country_code", f"_band.{SEGMENT}", "voucher_amount", *keep)


def count_by_band(segmented: DataFrame, band_col: str) -> DataFrame:
    """Rows per ``country_code, <band_col>, voucher_amount`` as ``count``."""
    return segmented.groupBy("country_code", band_col, "voucher_amount").agg(
        F.count(F.lit(1)).alias("count")
    )


def with_group_values(rows: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """Add aggregates over the rows that share ``keys``, nulls included, to every row."""
    groups = rows.groupBy(*[F.col(k).alias(f"_group_{k}") for k in keys]).agg(*[v.alias(name) for name, v in values.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return rows.join(groups, same).select(*rows.columns, *values)


def leaders(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``count`` is the largest among those that share ``keys``."""
    return with_group_values(counts, keys, _most=F.max("count")).where(F.col("count") == F.col("_most")).drop("_most")


def rank_by_band(counts: DataFrame, band_col: str) -> DataFrame:
    """Rank amounts by descending count within country and band; ties share a rank.

    Only the different counts of a key are ranked together, each with the number
    of amounts that have it; there are far fewer of them than amounts.
    """
    keys = ["country_code", band_col]
    levels = counts.groupBy(*keys, "count").agg(F.count(F.lit(1)).alias("_amounts"))
    above = Window.partitionBy(*keys).orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("_amounts").over(above), F.lit(0)) + 1).cast("int")
    levels = levels.select(*[F.col(k).alias(f"_level_{k}") for k in [*keys, "count"]], rank.alias("rank"))
    same = [F.col(k).eqNullSafe(F.col(f"_level_{k}")) for k in [*keys, "count"]]
    return counts.join(levels, same).select(*counts.columns, "rank")


def top_voucher_by_band(segmented: DataFrame, band_col: str) -> DataFrame:
    """Most used amount(s) per country and band, ties kept."""
    best = leaders(count_by_band(segmented, band_col), ["country_code", band_col])
    return best.select("country_code", band_col, "voucher_amount")


def count_long(long: DataFrame) -> DataFrame:
    """Rows per ``segment_kind, country_code, segment, voucher_amount``."""
    return long.groupBy(KIND, "country_code", SEGMENT, "voucher_amount").agg(
        F.count(F.lit(1)).alias("count")
    )


def winners_from_counts(counts: DataFrame, keep_count: bool = False) -> DataFrame:
    """Amounts whose count is the largest of their kind, country and segment."""
    cols = [KIND, "country_code", SEGMENT, "voucher_amount"] + (["count"] if keep_count else [])
    return leaders(counts, [KIND, "country_code", SEGMENT]).select(*cols)


def voucher_winners(segmented: DataFrame) -> DataFrame:
    """Winners of both kinds from one pass over the segmented history.

    Output: ``segment_kind, country_code, segment, voucher_amount`` with ties.
    """
    return winners_from_counts(count_long(long_segments(segmented)))


def split_winners(winners: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Stacked winners as the two lookup tables (frequency, recency), with the columns ``keep``."""
    freq = winners.where(F.col(KIND) == FREQUENT).select(
        *keep, "country_code", F.col(SEGMENT).alias(FREQUENT), "voucher_amount"
    )
    rec = winners.where(F.col(KIND) == RECENCY).select(
        *keep, "country_code", F.col(SEGMENT).alias(RECENCY), "voucher_amount"
    )
    return freq, rec


def joint_segment_top_voucher(segmented: DataFrame) -> DataFrame:
    """Winners per country and combined (frequency, recency) band, with the winning count."""
    keys = ["country_code", FREQUENT, RECENCY]
    counts = segmented.groupBy(*keys, "voucher_amount").agg(F.count(F.lit(1)).alias("count"))
    return leaders(counts, keys).select(*keys, "voucher_amount", "count")
