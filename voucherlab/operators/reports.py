"""Analytical reports over the segmented history and the requests.

Every report aggregates before it ranks or joins, so skewed keys (one
country holding a large share of rows, a few heavy customers) shrink in
map-side partial aggregation before any shuffle.  Totals used as
denominators are scalar subqueries, not cross joins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from voucherlab.functions.bands import FREQUENT, RECENCY
from voucherlab.functions.routing import route_segment
from voucherlab.functions.times import with_history_times
from voucherlab.operators.segmentation import KIND, SEGMENT, count_long, with_group_values

KEY3 = [KIND, "country_code", SEGMENT]


def voucher_stats_by_band(long: DataFrame) -> DataFrame:
    """Per kind, country and segment: rows, null amounts, distinct/min/max/mean amount."""
    amount = F.col("voucher_amount")
    return long.groupBy(*KEY3).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(amount.isNull(), F.lit(1))).alias("null_amounts"),
        F.count_distinct(amount).alias("distinct_amounts"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.avg(amount).alias("mean_amount"),
    )


def voucher_share_by_country(history: DataFrame) -> DataFrame:
    """Rows per (country, amount) and their share of the country's rows."""
    counts = history.groupBy("country_code", "voucher_amount").agg(F.count(F.lit(1)).alias("rows"))
    totalled = with_group_values(counts, ["country_code"], _total=F.sum("rows"))
    return totalled.withColumn("share", F.col("rows") / F.col("_total")).drop("_total")


def top_countries_by_history(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most rows (ties by code-point order), ranked 1..k."""
    counts = (
        history.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.desc("rows"), F.asc("country_code")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("country_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country_code", "rows")


def global_top_amounts(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used non-null amounts (ties by amount) with their share."""
    used = history.where(F.col("voucher_amount").isNotNull())
    counts = used.groupBy("voucher_amount").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.desc("rows"), F.asc("voucher_amount")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("voucher_amount"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "voucher_amount",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def winner_margin(long: DataFrame) -> DataFrame:
    """How clearly the winner leads per kind, country and segment.

    The largest count of each group is joined back to the per-amount counts; the
    runner-up is the next amount, which ties with the winner if two lead.
    """
    best = with_group_values(count_long(long), KEY3, _most=F.max("count"))
    leads = F.col("count") == F.col("_most")
    groups = best.groupBy(*KEY3).agg(
        F.sum("count").alias("rows"),
        F.count(F.lit(1)).alias("distinct_amounts"),
        F.max("_most").alias("top_count"),
        F.count(F.when(leads, 1)).alias("_leaders"),
        F.max(F.when(~leads, F.col("count"))).alias("_next"),
    )
    runner_up = F.when(F.col("_leaders") > 1, F.col("top_count")).otherwise(F.coalesce("_next", F.lit(0)))
    return groups.select(
        *KEY3, "rows", "distinct_amounts", "top_count", runner_up.alias("runner_up_count"), (F.col("top_count") / F.col("rows")).alias("top_share")
    )


def winner_hit_rate(long: DataFrame) -> DataFrame:
    """Share of each country's rows whose amount is a winner of its band, ties included."""
    best = with_group_values(count_long(long), KEY3, _most=F.max("count"))
    hits = F.when(F.col("count") == F.col("_most"), F.col("count")).otherwise(0)
    countries = best.groupBy(KIND, "country_code").agg(F.sum("count").alias("rows"), F.sum(hits).alias("hits"))
    return countries.withColumn("hit_rate", F.col("hits") / F.col("rows"))


def segment_matrix(segmented: DataFrame) -> DataFrame:
    """Rows and null amounts per country and (frequency, recency) band pair."""
    return segmented.groupBy("country_code", FREQUENT, RECENCY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("voucher_amount").isNull(), F.lit(1))).alias("null_amounts"),
    )


def segment_rollup(segmented: DataFrame) -> DataFrame:
    """Row counts at four levels: country+both bands (3), country+frequency (2),
    country (1) and the grand total (0).

    The finest level is counted first; the rollup then runs over those
    counts, so only already-aggregated rows are expanded fourfold.
    """
    fine = segmented.groupBy("country_code", FREQUENT, RECENCY).agg(F.count(F.lit(1)).alias("n"))
    total = fine.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))  # one row, also for an empty history
    rolled = fine.rollup("country_code", FREQUENT, RECENCY).agg(
        F.sum("n").alias("rows"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    parts = rolled.select(level.cast("int").alias("level"), "country_code", FREQUENT, RECENCY, "rows").where("level > 0")
    whole = total.select(F.lit(0).alias("level"), *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in ("country_code", FREQUENT, RECENCY)], "rows")
    return parts.unionByName(whole).withColumn("rows", F.col("rows").cast("bigint"))


def requests_per_customer(requests: DataFrame) -> DataFrame:
    """Per customer: requests, first and last request time, distinct countries."""
    return (
        requests.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
            F.count_distinct("country_code").alias("countries"),
        )
    )


def hourly_requests_by_segment(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour of ``requested_at`` and routed segment kind."""
    return (
        requests.select(
            F.window("requested_at", "1 hour").start.alias("window_start"),
            route_segment(F.col("segment_name")).alias("segment_kind"),
        )
        .groupBy("window_start", "segment_kind")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def unserved_request_countries(requests: DataFrame, stacked_lookups: DataFrame) -> DataFrame:
    """Requested countries present in neither lookup, with their request counts."""
    asked = (
        requests.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    served = stacked_lookups.where(F.col("country_code").isNotNull()).select("country_code").distinct()
    return asked.join(served, "country_code", "left_anti")


def request_redeliveries(bodies: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with delivery count and arrival time."""
    return (
        bodies.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("received_at"))
        .where(F.col("deliveries") >= 2)
    )


@F.pandas_udf(StringType())
def _normalize_country(values: pd.Series) -> pd.Series:
    def norm(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip().casefold()

    return values.map(norm)


def country_name_variants(*country_columns: DataFrame) -> DataFrame:
    """Raw country names that share a normalized form (NFC, trimmed, case-folded)
    with another raw name, with their row counts over all inputs.

    Inputs are single-column frames of ``country_code``.  Counting happens
    first, so the Python normalisation runs once per distinct name.
    """
    union = None
    for df in country_columns:
        part = df.select("country_code").where(F.col("country_code").isNotNull())
        union = part if union is None else union.unionByName(part)
    counts = union.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))
    normed = counts.withColumn("normalized", _normalize_country(F.col("country_code"))).where(
        F.col("normalized") != ""
    )
    w = Window.partitionBy("normalized")
    return (
        normed.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("normalized", F.col("country_code").alias("variant"), "rows")
    )


def monthly_voucher_share(history: DataFrame) -> DataFrame:
    """Per UTC month of use and country: rows per amount and its share of the month.

    Rows whose use time does not parse are left out.
    """
    timed = with_history_times(
        history.select("timestamp", "country_code", "voucher_amount"), {"_event_time": "timestamp"}
    )
    months = timed.where(F.col("_event_time").isNotNull()).select(
        F.trunc(F.col("_event_time").cast("date"), "month").alias("month"), "country_code", "voucher_amount"
    )
    counts = months.groupBy("month", "country_code", "voucher_amount").agg(F.count(F.lit(1)).alias("rows"))
    totalled = with_group_values(counts, ["month", "country_code"], _total=F.sum("rows"))
    return totalled.withColumn("share", F.col("rows") / F.col("_total")).drop("_total")


def lookup_drift(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Published against rebuilt tie-resolved lookups, key by key.

    Keys are (kind, country, segment) with nulls as ordinary values (a
    null-safe full outer join of two tables of one row per key); ``change``
    is added, removed, changed or unchanged.
    """
    key = ["segment_kind", "country_code", "segment"]
    p = published.select(*key, F.col("voucher_amount").alias("published_amount"), F.lit(True).alias("_p"))
    r = rebuilt.select(*key, F.col("voucher_amount").alias("rebuilt_amount"), F.lit(True).alias("_r"))
    cond = [p[k].eqNullSafe(r[k]) for k in key]
    j = p.join(r, cond, "full_outer")
    change = (
        F.when(p["_p"].isNull(), F.lit("added"))
        .when(r["_r"].isNull(), F.lit("removed"))
        .when(p["published_amount"].eqNullSafe(r["rebuilt_amount"]), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        *[F.coalesce(p[k], r[k]).alias(k) for k in key],
        p["published_amount"],
        r["rebuilt_amount"],
        change.alias("change"),
    )


def customer_band_transitions(requests: DataFrame) -> DataFrame:
    """How often successive requests of a customer move from one band to another, per kind and country.

    ``requests`` carries ``frequency_band`` and ``recency_band`` of each request.
    The country is that of the later request; ``share`` is taken over all moves
    from the same band in the same country. Requests without a customer are left out.
    """
    known = requests.where(F.col("customer_id").isNotNull())
    known = known.withColumnsRenamed({"frequency_band": FREQUENT, "recency_band": RECENCY})
    order = Window.partitionBy("customer_id").orderBy("requested_at", "request_id")
    pairs = known.select(
        "country_code",
        F.lag("request_id").over(order).alias("_earlier"),
        *[F.struct(F.lag(c).over(order).alias("from_segment"), F.col(c).alias("to_segment")).alias(c) for c in (FREQUENT, RECENCY)],
    ).where(F.col("_earlier").isNotNull())
    moves = pairs.unpivot(["country_code"], [FREQUENT, RECENCY], KIND, "_move").select(KIND, "country_code", "_move.*")
    counts = moves.groupBy(KIND, "country_code", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("transitions"))
    totalled = with_group_values(counts, [KIND, "country_code", "from_segment"], _total=F.sum("transitions"))
    return totalled.withColumn("share", F.col("transitions") / F.col("_total")).drop("_total")
