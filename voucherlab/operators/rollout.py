"""Decide per country whether rebuilt lookups may take the place of the current ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.operators.lookup import attach_lookup, resolve_ties
from voucherlab.operators.scoring import band_requests


def compare_coverage(requests: DataFrame, current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per country, the requests that get a voucher from either lookup, and whether ``rebuilt`` is ``released``.

    It is where it serves no fewer requests, so also in countries without requests.
    Countries come from the requests and both stacked lookups; null is one of them.
    ``lookup_rows`` counts the different rows of the lookup that is to be in force.
    Requests are read once and matched with both lookups.
    """
    banded = band_requests(requests, "requested_at")
    both = attach_lookup(attach_lookup(banded, resolve_ties(current)), resolve_ties(rebuilt), suffix="_rebuilt")

    def served(amount: str):
        return F.count(F.when(F.col("pre_status").isNull(), F.col(amount)))

    asked = both.groupBy("country_code").agg(
        F.count("*").alias("requests"), served("lookup_amount").alias("served_before"), served("lookup_amount_rebuilt").alias("served_after")
    )
    held = [lookup.distinct().groupBy("country_code").agg(F.count("*").alias(name)) for lookup, name in ((current, "current"), (rebuilt, "rebuilt"))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [asked, *held])
    numbers = ["requests", "served_before", "served_after", "current", "rebuilt"]
    countries = together.groupBy("country_code").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in numbers])
    released = F.col("served_after") >= F.col("served_before")
    return countries.select("country_code", *numbers[:3], released.alias("released"), F.when(released, F.col("rebuilt")).otherwise(F.col("current")).alias("lookup_rows"))


def choose_rows(current: DataFrame, rebuilt: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``rebuilt`` for released countries and of ``current`` for all others, ties kept, equal rows once."""
    verdicts = verdicts.select(F.col("country_code").alias("_country"), "released")
    same = F.col("country_code").eqNullSafe(F.col("_country"))
    old, new = (
        lookup.join(verdicts.where(chosen), same, "left_semi").distinct() for lookup, chosen in ((current, ~F.col("released")), (rebuilt, F.col("released")))
    )
    return old.unionByName(new)
