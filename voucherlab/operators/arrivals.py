"""How requests arrive: delays per hour and delivery, and requests under way.

A busy hour or a request delivered very often must not end up in one task. So running
numbers are built in steps: counts per short span of time first, then the sum of the
spans before, then the rows within a span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.functions.times import micros_between

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _micros(time: Column) -> Column:
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _start(micros: Column, span: int) -> Column:
    return micros - F.pmod(micros, F.lit(span))


def numbered_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries of known requests with ``delivery``, their number per request by arrival, ties by ``delivery_id``."""
    known = deliveries.where("request_id is not null").withColumn("span", F.date_trunc("hour", "received_at"))
    spans = known.groupBy("request_id", "span").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("request_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("request_id", "span", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("request_id", "span").orderBy("received_at", "delivery_id")
    numbered = known.withColumn("place", F.row_number().over(within)).join(spans, ["request_id", "span"])
    return numbered.select(*deliveries.columns, (F.col("before") + F.col("place")).cast("int").alias("delivery"))


def exact_percentiles(values: DataFrame, keys: list[str], value: str, percents: tuple[int, ...], span: int) -> DataFrame:
    """Per group, the smallest value that at least ``percent`` of its values do not exceed, as columns ``p<percent>``.

    Counts over ranges of ``span`` show which range holds the answer; only the values
    of that range are ordered. Keys and values are not null.
    """
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("range", _start(F.col(value), span))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    ranges = ranges.withColumns({"upto": F.sum("n").over(group.orderBy("range")), "all": F.sum("n").over(group)})
    wanted = ranges.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    wanted = wanted.withColumns({"position": F.ceil(F.col("all") * F.col("percent") / 100), "before": F.col("upto") - F.col("n")})
    wanted = wanted.where("before < position and position <= upto").select(*keys, "range", "percent", (F.col("position") - F.col("before")).alias("offset"))
    inside = counts.join(wanted, [*keys, "range"])
    inside = inside.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys, "percent").orderBy(value))).where("upto >= offset")
    return inside.groupBy(*keys).agg(*[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents])


def request_latency(requests: DataFrame, deliveries: DataFrame, allowance_hours: int = 6) -> DataFrame:
    """Delay from request to arrival, in seconds, per hour of request and number of delivery.

    Delays are negative where clocks disagree. Deliveries without a known request and
    requests without a delivery are left out. ``over_six_hours`` counts delays of more
    than ``allowance_hours``.
    """
    arrived = numbered_deliveries(deliveries).join(requests.select("request_id", "requested_at"), "request_id")
    delays = arrived.select(
        _start(_micros(F.col("requested_at")), HOUR).alias("hour"), "delivery", micros_between(F.col("requested_at"), F.col("received_at")).alias("delay")
    )
    keys = ["hour", "delivery"]
    late = F.count_if(F.col("delay") > allowance_hours * HOUR)
    groups = delays.groupBy(*keys).agg(F.count("*").alias("deliveries"), F.max("delay").alias("largest"), late.alias("over_six_hours"))
    found = groups.join(exact_percentiles(delays, keys, "delay", (50, 99), SECOND), keys)
    seconds = {"median_delay": "p50", "p99_delay": "p99", "max_delay": "largest"}
    return found.select(
        _time(F.col("hour")).alias("window_start"), "delivery", "deliveries", *[(F.col(c) / SECOND).alias(name) for name, c in seconds.items()], "over_six_hours"
    )


def request_backlog(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per hour, the requests made, lost and arrived, and how many were waiting to arrive.

    A request waits from ``requested_at`` until just before its first arrival; one that
    never arrives is lost and does not wait. ``peak_waiting`` is the most that waited at
    one instant of the hour, ``waiting_at_end`` those at its last. Hours in which no
    request was made or arrived are left out, as nothing changes in them.
    """
    first = deliveries.where("request_id is not null").groupBy("request_id").agg(F.min("received_at").alias("arrived_at"))
    known = requests.join(first, "request_id", "left").select(_micros(F.col("requested_at")).alias("made"), _micros(F.col("arrived_at")).alias("arrived"))
    waits, totals = F.col("arrived") > F.col("made"), ["made", "lost", "arrived"]

    def moment(at: Column, change: int = 0, **counts: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), *[counts.get(c, F.lit(0)).alias(c) for c in totals])

    # Counts belong to an hour and go to its start; only changes need their exact time.
    moments = F.array(
        moment(_start(F.col("made"), HOUR), made=F.lit(1), lost=F.col("arrived").isNull().cast("int")),
        moment(_start(F.col("arrived"), HOUR), arrived=F.lit(1)),
        moment(F.when(waits, F.col("made")), 1),
        moment(F.when(waits, F.col("arrived")), -1),
    )
    events = known.select(F.inline(moments)).where("at is not null").groupBy("at").agg(*[F.sum(c).alias(c) for c in ["change", *totals]])

    def summed(rows: DataFrame, span: str, order: str, high: Column) -> DataFrame:
        """Rows of a span as one: the sums, and the most that waited within it beyond those waiting before."""
        before = F.coalesce(F.sum("change").over(Window.partitionBy(span).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rows = rows.withColumn("high", before + high)
        return rows.groupBy(span).agg(F.max("high").alias("high"), *[F.sum(c).alias(c) for c in ["change", *totals]])

    events = events.withColumns({"second": _start(F.col("at"), SECOND), "at": F.pmod("at", F.lit(SECOND))})
    seconds = summed(events, "second", "at", F.col("change"))
    seconds = seconds.withColumns({"hour": _start(F.col("second"), HOUR), "second": F.pmod("second", F.lit(HOUR))})
    hours = summed(seconds, "hour", "second", F.col("high"))
    waiting = F.sum("change").over(Window.orderBy("hour"))
    return hours.select(
        _time(F.col("hour")).alias("window_start"), *totals, (waiting - F.col("change") + F.col("high")).alias("peak_waiting"), waiting.alias("waiting_at_end")
    ).select("window_start", "made", "lost", "arrived", "peak_waiting", "waiting_at_end")
