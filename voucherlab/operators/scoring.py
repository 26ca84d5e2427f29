"""Scoring requests against the lookup tables.

A request is routed to the frequency or recency lookup by its segment name,
banded, and joined to the resolved lookup.  Every request gives exactly one
row with a ``status``, the first that applies:

``bad_request``   a request field is null (or the raw body was invalid)
``bad_timestamp`` the last order time is not strict ``Y-M-D H:M:S``
``bad_segment``   the segment name routes to neither lookup
``no_match``      the lookup has no row for the country and band
``null_amount``   the lookup's winner for that key is null
``ok``            ``voucher_amount`` holds the amount

Two banding rules exist for the frequency lookup: by order count (the rule
the lookup tables are built with) and by elapsed days (the rule the service
was written with).  Recency always uses elapsed days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENCY_BANDS, FREQUENT, RECENCY, RECENCY_BANDS, threshold_band
from voucherlab.functions.routing import route_segment
from voucherlab.functions.times import elapsed_days, with_request_time
from voucherlab.operators.lookup import attach_lookup
from voucherlab.sources.bodies import REQUEST_FIELDS

BY_ORDERS = "orders"
BY_DAYS = "days"

SCORE_COLUMNS = ["request_id", "segment_kind", "segment", "voucher_amount", "status"]


def request_segment(kind: Column, total_orders: Column, days: Column, rule: str) -> Column:
    """Band of a routed request: frequency by orders (or days), recency by days."""
    freq_measure = total_orders if rule == BY_ORDERS else days
    return (
        F.when(kind == FREQUENT, threshold_band(freq_measure, FREQUENCY_BANDS))
        .when(kind == RECENCY, threshold_band(days, RECENCY_BANDS))
        .cast("int")
    )


def with_request_measures(requests: DataFrame, as_of: str) -> DataFrame:
    """Add ``_last_order_time``, ``_kind`` and ``_days`` in their own projection."""
    staged = with_request_time(requests, "_last_order_time").withColumn(
        "_kind", route_segment(F.col("segment_name"))
    )
    return staged.withColumn("_days", elapsed_days(F.col(as_of), F.col("_last_order_time")))


def band_requests(requests: DataFrame, as_of: str, rule: str = BY_ORDERS, valid_col: str | None = None) -> DataFrame:
    """Add ``pre_status``, ``segment_kind`` and ``segment`` to typed requests.

    ``as_of`` names the column holding the scoring time (UTC ``timestamp_ntz``).
    ``valid_col``, when given, names a boolean column; false means ``bad_request``.
    """
    complete = F.lit(True)
    for field in REQUEST_FIELDS:
        complete = complete & F.col(field).isNotNull()
    if valid_col is not None:
        complete = complete & F.coalesce(F.col(valid_col), F.lit(False))
    staged = with_request_measures(requests, as_of)
    pre_status = (
        F.when(~complete, F.lit("bad_request"))
        .when(F.col("_last_order_time").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_kind").isNull(), F.lit("bad_segment"))
    )
    segment = request_segment(F.col("_kind"), F.col("total_orders"), F.col("_days"), rule)
    return staged.withColumn("pre_status", pre_status).withColumns(
        {
            "segment_kind": F.when(F.col("pre_status").isNull(), F.col("_kind")),
            "segment": F.when(F.col("pre_status").isNull(), segment),
        }
    )


def finish_scores(looked_up: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Final status and amount from ``pre_status`` and the lookup columns."""
    status = F.coalesce(
        F.col("pre_status"),
        F.when(~F.col("matched"), F.lit("no_match"))
        .when(F.col("lookup_amount").isNull(), F.lit("null_amount"))
        .otherwise(F.lit("ok")),
    )
    amount = F.when(status == "ok", F.col("lookup_amount")).cast("double")
    extra = keep or []
    return looked_up.select(
        "request_id",
        "segment_kind",
        "segment",
        amount.alias("voucher_amount"),
        status.alias("status"),
        *extra,
    )


def score(
    requests: DataFrame,
    resolved: DataFrame,
    as_of: str = "requested_at",
    rule: str = BY_ORDERS,
    valid_col: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Score typed requests against a resolved lookup (see module doc for statuses)."""
    banded = band_requests(requests, as_of, rule, valid_col)
    return finish_scores(attach_lookup(banded, resolved), keep)


def lookup_voucher(requests: DataFrame, resolved: DataFrame, as_of: str = "requested_at") -> DataFrame:
    """Attach the routed lookup's amount to every request, keeping misses.

    Kind comes from the segment name and segment from order count (frequency)
    or elapsed days (recency), whatever the other fields hold; a request
    without kind, segment or country is unmatched.
    """
    banded = with_request_measures(requests, as_of).select(
        "request_id",
        "country_code",
        F.col("_kind").alias("segment_kind"),
        request_segment(F.col("_kind"), F.col("total_orders"), F.col("_days"), BY_ORDERS).alias("segment"),
    )
    joined = attach_lookup(banded, resolved)
    return joined.select(
        "request_id",
        "segment_kind",
        "segment",
        "matched",
        F.when(F.col("matched"), F.col("lookup_amount")).alias("voucher_amount"),
    )


def threshold_bands(requests: DataFrame, as_of: str = "requested_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """Both bands of each request from the service's threshold lists, beside the columns in ``keep``."""
    return with_request_measures(requests, as_of).select(
        "request_id",
        *keep,
        threshold_band(F.col("total_orders"), FREQUENCY_BANDS).alias("frequency_band"),
        threshold_band(F.col("_days"), RECENCY_BANDS).alias("recency_band"),
    )


def request_status_summary(scored: DataFrame) -> DataFrame:
    """Requests and summed amounts per segment kind and status."""
    return scored.groupBy("segment_kind", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("voucher_amount").alias("amount_sum")
    )


def score_coverage_by_country(scored: DataFrame) -> DataFrame:
    """Per requested country: requests, ok, null_amount, no_match, invalid and ok rate.

    ``scored`` must carry ``country_code`` beside the score columns.
    """
    status = F.col("status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    out = scored.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("requests"),
        n(status == "ok").alias("ok"),
        n(status == "null_amount").alias("null_amount"),
        n(status == "no_match").alias("no_match"),
        n(status.isin("bad_request", "bad_timestamp", "bad_segment")).alias("invalid"),
    )
    return out.withColumn("ok_rate", F.col("ok") / F.col("requests"))


def scoring_rule_disagreement(requests: DataFrame, resolved: DataFrame, as_of: str = "requested_at") -> DataFrame:
    """Requests whose result differs between banding frequency by orders and by days.

    Both rules are evaluated on the same row with two lookups of the
    (broadcast) resolved table, so the requests are never shuffled or
    joined with themselves.
    """
    banded = band_requests(requests, as_of, BY_ORDERS)
    banded = banded.withColumn(
        "segment_days",
        F.when(
            F.col("pre_status").isNull(),
            request_segment(F.col("segment_kind"), F.col("total_orders"), F.col("_days"), BY_DAYS),
        ),
    )
    both = attach_lookup(attach_lookup(banded, resolved), resolved, segment_col="segment_days", suffix="_days")

    def result(matched: str, amount: str):
        st = F.coalesce(
            F.col("pre_status"),
            F.when(~F.col(matched), F.lit("no_match"))
            .when(F.col(amount).isNull(), F.lit("null_amount"))
            .otherwise(F.lit("ok")),
        )
        return st, F.when(st == "ok", F.col(amount)).cast("double")

    st_o, amt_o = result("matched", "lookup_amount")
    st_d, amt_d = result("matched_days", "lookup_amount_days")
    out = both.select(
        "request_id",
        F.col("segment").alias("segment_by_orders"),
        F.col("segment_days").alias("segment_by_days"),
        amt_o.alias("amount_by_orders"),
        amt_d.alias("amount_by_days"),
        st_o.alias("status_by_orders"),
        st_d.alias("status_by_days"),
    )
    differs = (
        ~F.col("segment_by_orders").eqNullSafe(F.col("segment_by_days"))
        | ~F.col("amount_by_orders").eqNullSafe(F.col("amount_by_days"))
        | ~F.col("status_by_orders").eqNullSafe(F.col("status_by_days"))
    )
    return out.where(differs)
