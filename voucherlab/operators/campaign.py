"""Each customer's latest facts and the vouchers due to them on a campaign day.

Facts carry the time and id of the request that they come from. Of two facts of a
customer the later one stays, so facts may be merged in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENCY_BANDS, FREQUENT, RECENCY, RECENCY_BANDS, threshold_band
from voucherlab.functions.times import elapsed_days, with_request_time
from voucherlab.operators.lookup import attach_lookup

ORIGIN = ["requested_at", "request_id"]
FACTS = ["country_code", "total_orders", "last_order_ts"]
CAMPAIGN = ["customer_id", "campaign_date", "country_code", FREQUENT, RECENCY, "frequent_amount", "recency_amount"]


def latest_facts(facts: DataFrame) -> DataFrame:
    """The facts of each customer's latest request; of requests at the same time, the one with the highest id.

    Nulls are facts too. Requests without a customer are kept as if they were one
    customer's, since the latest of them may set the campaign day.
    """
    newest = F.max(F.struct(*ORIGIN, *FACTS)).alias("newest")
    return facts.groupBy("customer_id").agg(newest).select("customer_id", "newest.*")


def campaign_day(facts: DataFrame) -> Column:
    """The UTC day after the latest request, for use in another query."""
    return facts.agg(F.date_add(F.max("requested_at").cast("date"), 1)).scalar()


def due_vouchers(facts: DataFrame, resolved: DataFrame, day: Column) -> DataFrame:
    """Add ``campaign_date``, both bands as of the start of that day, and the amount of each.

    A band is null if its fact is null or no valid time; then its amount is null too.
    ``resolved`` has one amount per kind, country and band.
    """
    timed = with_request_time(facts.withColumn("campaign_date", day), "_last_order_time")
    days = elapsed_days(F.col("campaign_date").cast("timestamp_ntz"), F.col("_last_order_time"))
    bands = {FREQUENT: threshold_band(F.col("total_orders"), FREQUENCY_BANDS), RECENCY: threshold_band(days, RECENCY_BANDS)}
    due = timed.withColumns(bands)
    for kind, amount in ((FREQUENT, "frequent_amount"), (RECENCY, "recency_amount")):
        due = attach_lookup(due.withColumn("segment_kind", F.lit(kind)), resolved, segment_col=kind)
        due = due.withColumnRenamed("lookup_amount", amount).drop("matched", "segment_kind")
    return due.drop("_last_order_time")
