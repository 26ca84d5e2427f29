"""Routing of a request's segment name to a lookup kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENT, RECENCY


def route_segment(name: Column) -> Column:
    """``frequent_segment`` if the name contains 'frequent', else
    ``recency_segment`` if it contains 'recency', else null.

    Matching is case-sensitive on code points, so 'infrequent' routes to the
    frequency lookup and 'frequency_segment' or 'Recency' route nowhere.
    """
    return F.when(name.contains("frequent"), F.lit(FREQUENT)).when(
        name.contains("recency"), F.lit(RECENCY)
    )
