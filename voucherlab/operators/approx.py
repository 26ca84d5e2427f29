"""Estimates with bounded error: sketches, approximate quantiles and sampling.

These trade exactness for fixed-size state per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
map-side before the shuffle, so memory per group does not grow with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.functions.cleaning import clean_order_count
from voucherlab.operators.segmentation import (
    KIND,
    SEGMENT,
    count_long,
    long_segments,
    winners_from_counts,
)

KEY3 = [KIND, "country_code", SEGMENT]

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_customers_by_country(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per non-null requested country."""
    return (
        requests.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def amount_quantiles_by_band(long: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the non-null amounts per kind, country and segment."""
    q = F.percentile_approx("voucher_amount", [0.25, 0.5, 0.75], accuracy)
    out = long.where(F.col("voucher_amount").isNotNull()).groupBy(*KEY3).agg(q.alias("_q"))
    return out.select(*KEY3, *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def order_count_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 20/40/60/80th percentiles of the cleaned order count per country.

    Only usable counts (non-negative, not NaN) take part.
    """
    orders = clean_order_count(F.col("total_orders"))
    used = history.select("country_code", orders.alias("orders")).where(
        (F.col("orders") >= 0) & ~F.isnan("orders")
    )
    q = F.percentile_approx("orders", [0.2, 0.4, 0.6, 0.8], accuracy)
    out = used.groupBy("country_code").agg(q.alias("_q"))
    return out.select(
        "country_code", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p20", "p40", "p60", "p80"))]
    )


def top_voucher(long: DataFrame) -> DataFrame:
    """One most used amount per kind, country and segment, with its count.

    Counts are exact (partial aggregation keeps them cheap) and a single
    ``max_by`` picks one leader per group without a window, which is within
    any error bound on the leader's count.
    """
    counts = count_long(long)
    return counts.groupBy(*KEY3).agg(
        F.max_by("voucher_amount", "count").alias("voucher_amount"),
        F.max("count").cast("double").alias("count_estimate"),
    )


def sampled_winners(segmented: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Winners estimated from a Bernoulli sample of history rows.

    Both band kinds see the same sampled rows.  ``estimated_count`` scales the
    sampled count by ``1 / fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = segmented.sample(withReplacement=False, fraction=fraction, seed=seed)
    winners = winners_from_counts(count_long(long_segments(sample)), keep_count=True)
    return winners.select(
        *KEY3,
        "voucher_amount",
        F.col("count").alias("sample_count"),
        (F.col("count") / F.lit(fraction)).alias("estimated_count"),
    )
