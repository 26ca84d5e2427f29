"""Data-quality checks on the voucher history and the published lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.functions.bands import is_valid_label
from voucherlab.functions.cleaning import is_whole_count, parse_decimal_text
from voucherlab.functions.times import with_history_times
from voucherlab.sources.tables import HISTORY_SCHEMA

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
TIME_COLUMNS = ("timestamp", "last_order_ts", "first_order_ts")

# Quarantine reasons, in the order they are listed on a row.
QUARANTINE_REASONS = (
    "bad_timestamp",
    "bad_last_order_ts",
    "bad_total_orders",
    "null_country",
    "null_amount",
)


def with_quarantine_reasons(history: DataFrame) -> DataFrame:
    """History rows (six columns) plus ``reasons``: the reasons a row is unusable,
    in a fixed order; empty when the row is clean."""
    timed = with_history_times(history, {"_event_time": "timestamp", "_last_order_time": "last_order_ts"})
    return timed.select(*HISTORY_COLUMNS, quarantine_reasons().alias("reasons"))


def quarantine_reasons() -> Column:
    """Reasons array over ``_event_time`` and ``_last_order_time`` (see ``with_quarantine_reasons``)."""
    checks = {
        "bad_timestamp": F.col("_event_time").isNull(),
        "bad_last_order_ts": F.col("_last_order_time").isNull(),
        "bad_total_orders": ~is_whole_count(F.col("total_orders")),
        "null_country": F.coalesce(F.col("country_code") == "", F.lit(True)),
        "null_amount": F.col("voucher_amount").isNull(),
    }
    flagged = [F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]
    return F.filter(F.array(*flagged), lambda r: r.isNotNull())


def quarantined_rows(history: DataFrame) -> DataFrame:
    """History rows with at least one problem, six columns unchanged plus ``reasons``."""
    return with_quarantine_reasons(history).where(F.size("reasons") > 0)


def clean_rows(history: DataFrame) -> DataFrame:
    """History rows without any problem."""
    return with_quarantine_reasons(history).where(F.size("reasons") == 0).select(*HISTORY_COLUMNS)


def _cells(history: DataFrame, column: str) -> DataFrame:
    """The values of a column as ``text``, or as ``amount`` if it is the voucher amount."""
    value, none, is_amount = F.col(column), F.lit(None), column == "voucher_amount"
    text, amount = (none, value) if is_amount else (value, none)
    return history.select(F.lit(column).alias("column_name"), text.cast("string").alias("text"), amount.cast("double").alias("amount"))


def history_quality_report(history: DataFrame) -> DataFrame:
    """Per history column: rows, nulls, blanks, unparseable and distinct values.

    Rows are first reduced to distinct (column, value) pairs with their
    counts - a partial aggregation that shrinks the data before the shuffle -
    and the parse checks then run once per distinct value, not per row. Each
    column is scanned in tasks of its own, which hold its values only.
    """
    cells = reduce(DataFrame.unionByName, [_cells(history, c) for c in HISTORY_COLUMNS])
    values = cells.groupBy("column_name", "text", "amount").agg(F.count(F.lit(1)).alias("n"))
    time_text = F.when(F.col("column_name").isin(*TIME_COLUMNS), F.col("text"))
    values = with_history_times(values.withColumn("_time_text", time_text), {"_time": "_time_text"})
    name = F.col("column_name")
    text = F.col("text")
    is_null = F.when(name == "voucher_amount", F.col("amount").isNull()).otherwise(text.isNull())
    is_blank = (name != "voucher_amount") & text.isNotNull() & (F.trim(text) == "")
    parse_failed = (
        F.when(name.isin(*TIME_COLUMNS), F.col("_time").isNull())
        .when(name == "total_orders", parse_decimal_text(text).isNull())
        .otherwise(F.lit(False))
    )
    unparseable = ~is_null & ~F.coalesce(is_blank, F.lit(False)) & parse_failed
    n = F.col("n")
    report = values.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(is_null, n).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_blank, n).otherwise(0)).alias("blanks"),
        F.sum(F.when(unparseable, n).otherwise(0)).alias("unparseable"),
        F.count(F.when(~is_null, F.lit(1))).alias("distinct_values"),
    )
    names = history.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in HISTORY_COLUMNS])).alias("column_name"))
    report = names.join(report, "column_name", "left").na.fill(0)  # all columns, also for an empty history
    return report.select(
        "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "unparseable", "distinct_values")],
    )


def duplicate_history_rows(history: DataFrame) -> DataFrame:
    """Groups of identical history rows (nulls equal, text exact) with two or more copies."""
    return (
        history.groupBy(*HISTORY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def lookup_table_audit(stacked: DataFrame) -> DataFrame:
    """Per (kind, country, segment) of the published lookups: rows, distinct and
    null amounts, repeated rows and whether the key is malformed."""
    key = ["segment_kind", "country_code", "segment"]
    per_amount = stacked.groupBy(*key, "voucher_amount").agg(F.count(F.lit(1)).alias("n"))
    country = F.col("country_code")
    bad_key = (
        country.isNull()
        | F.col("segment").isNull()
        | (country == "")
        | (country != F.trim(country))
        | ~is_valid_label(F.col("segment_kind"), F.col("segment"))
    )
    return per_amount.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("voucher_amount").cast("bigint").alias("distinct_amounts"),
        F.sum(F.when(F.col("voucher_amount").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.first(F.coalesce(bad_key, F.lit(True))).alias("bad_key"),
    )
