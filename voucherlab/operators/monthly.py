"""Lookups as they stood month by month, from one scan of the history.

History rows are counted once per month, key and amount; a key is a kind, country
and segment. Counts only grow from month to month, so the largest count of a key
does too. An amount wins from the month in which it reaches the key's largest count
until that count is passed. No month is counted again for a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.operators.segmentation import KIND, SEGMENT, long_segments, segment_history

KEY = [KIND, "country_code", SEGMENT]


def monthly_counts(history: DataFrame) -> DataFrame:
    """History rows per kind, country, segment, amount and month of use; ``month`` is null if the time does not parse."""
    long = long_segments(segment_history(history, with_month=True), "month")
    return long.groupBy(*KEY, "voucher_amount", "month").agg(F.count("*").alias("uses"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    return [left[c].eqNullSafe(right[f"{c}_"]) for c in columns]


def _renamed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumnsRenamed({c: f"{c}_" for c in columns})


def winner_periods(counts: DataFrame) -> DataFrame:
    """When each amount was a most used one: ``since`` the build of that month, ``until`` the build of another, exclusive.

    ``counts`` comes from ``monthly_counts`` and has no null month. ``until`` is null for
    those that still win.
    """
    amount = Window.partitionBy(*KEY, "voucher_amount").orderBy("month")
    running = counts.select(*KEY, "voucher_amount", "month", F.sum("uses").over(amount).alias("total"))
    key = Window.partitionBy(*KEY).orderBy("month")
    tops = running.groupBy(*KEY, "month").agg(F.max("total").alias("top"))
    before = F.max("top").over(key.rowsBetween(Window.unboundedPreceding, -1))
    rises = tops.withColumn("before", before).where(F.col("before").isNull() | (F.col("top") > F.col("before")))
    levels = _renamed(rises.select(*KEY, "top", F.lead("month").over(key).alias("until")), KEY)
    reached = running.join(levels, [*_same(running, levels, KEY), running["total"] == levels["top"]])
    reached = reached.where(F.col("until").isNull() | (F.col("month") < F.col("until")))
    return reached.select(*KEY, "voucher_amount", F.col("month").alias("since"), "until")


def monthly_winners(counts: DataFrame) -> DataFrame:
    """The winners, ties kept, of a build after each month of use: ``build_month`` and the stacked lookup columns.

    A build counts its own and all earlier months, and the rows whose time does not parse.
    """
    months = counts.agg(F.sort_array(F.collect_set("month")).alias("months"))
    builds = months.scalar()
    known = counts.withColumn("month", F.coalesce("month", F.get(builds, F.lit(0)))).where("month is not null")
    known = known.groupBy(*KEY, "voucher_amount", "month").agg(F.sum("uses").alias("uses"))
    periods = winner_periods(known).withColumn("builds", builds)
    inside = F.filter("builds", lambda b: (b >= F.col("since")) & (F.col("until").isNull() | (b < F.col("until"))))
    return periods.select(F.explode(inside).alias("build_month"), *KEY, "voucher_amount")


def amount_changes(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's amount per key beside that of the snapshot before: ``added``, ``changed`` or ``unchanged``."""
    amounts = snapshots.groupBy("build_month", *KEY).agg(F.min("voucher_amount").alias("voucher_amount"))
    order = Window.partitionBy(*KEY).orderBy("build_month")
    previous = F.lag("voucher_amount").over(order)
    change = (
        F.when(F.row_number().over(order) == 1, "added")
        .when(previous.eqNullSafe(F.col("voucher_amount")), "unchanged")
        .otherwise("changed")
    )
    return amounts.select("build_month", *KEY, "voucher_amount", previous.alias("previous_amount"), change.alias("change"))


def backtest(counts: DataFrame) -> DataFrame:
    """How often each month's uses had the amount that lookups built from earlier months held.

    Per month of use, kind and country: ``uses``, those ``served`` with an amount,
    ``hits`` where it was the one used, and ``hit_rate``. Uses whose time does not parse
    take no part; a null country is never served.
    """
    counts = counts.where("month is not null")
    periods = winner_periods(counts.where("country_code is not null")).drop("month")
    asked = counts.select(*KEY, "month").distinct()
    in_force = asked.join(periods, KEY).where((F.col("since") < F.col("month")) & (F.col("until").isNull() | (F.col("month") <= F.col("until"))))
    in_force = in_force.groupBy(*KEY, "month").agg(F.min("voucher_amount").alias("served_amount"))
    tested = counts.join(in_force, [*KEY, "month"], "left")
    groups = tested.groupBy(F.col("month").alias("use_month"), KIND, "country_code").agg(
        F.sum("uses").alias("uses"),
        F.coalesce(F.sum(F.when(F.col("served_amount").isNotNull(), F.col("uses"))), F.lit(0)).alias("served"),
        F.coalesce(F.sum(F.when(F.col("served_amount") == F.col("voucher_amount"), F.col("uses"))), F.lit(0)).alias("hits"),
    )
    return groups.withColumn("hit_rate", F.col("hits") / F.col("uses"))
