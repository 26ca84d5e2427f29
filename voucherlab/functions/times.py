"""Timestamp parsing and day arithmetic.

All parsed times are ``timestamp_ntz`` values holding the UTC wall clock, so
results never depend on the session time zone.  Input timestamps stored
without a zone (``timestamp_ntz``) are read as UTC as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Free-form history time text, after trimming spaces: a date with one- or
# two-digit month and day, optionally a space or T and a time with optional
# seconds (below 60) and a 1-6 digit fraction, and an optional Z or +-HH:MM
# offset.  Year 0000 (valid in Spark's proleptic calendar but no calendar
# year anywhere else) is rejected by the pattern itself, as is a time on
# 0001-01-01 with a positive offset (it could fall before the calendar start).  Groups: 1-3 date,
# 4-5 hour and minute, 6 second, 7 fraction, 8 offset sign, 9-10 offset
# hours and minutes.
HISTORY_TIME = (
    r"^(?!0000)(?!0001-0?1-0?1[ T][^+]*[+])([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-5]?[0-9])(?:\.([0-9]{1,6}))?)?"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?\z"
)

# The form that nearly all history times have; Spark casts it directly.
PLAIN_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# The scoring service's strict format: Y-M-D H:M:S with a four-digit year and
# one- or two-digit other fields (second below 60), nothing else; no year 0000.
REQUEST_TIME = r"^(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"

MICROS_PER_DAY = 86_400_000_000


def _canonical(text: Column, pattern: str, groups: int) -> Column:
    """A valid text rewritten as its capture groups joined by commas; null if invalid.

    One regex pass: the anchored pattern rewrites a matching text into the
    comma layout (groups that did not take part become empty) and leaves any
    other text unchanged.  A matching text always differs from its layout
    (its date parts are joined by '-'), so "unchanged" means "invalid".
    """
    layout = ",".join(f"${i}" for i in range(1, groups + 1))
    return F.nullif(F.regexp_replace(text, pattern, layout), text)


def _split(canonical: Column, groups: int) -> list[Column]:
    parts = F.split(canonical, ",", groups)
    return [F.element_at(parts, i) for i in range(1, groups + 1)]


def _digits(text: Column) -> Column:
    """Integer value of a digit group (optionally signed); null when empty.

    Empty text is turned into null before the cast: a failing cast is far
    slower than a null check, and most optional groups are empty.
    """
    return F.nullif(text, F.lit("")).try_cast("int")


def _or_zero(text: Column) -> Column:
    return F.coalesce(_digits(text), F.lit(0))


def _history_fields(canonical: Column) -> Column:
    """The rewritten text of a history time as a UTC ``timestamp_ntz``."""
    year, month, day, hour, minute, second, fraction, sign, off_h, off_m = _split(canonical, 10)
    whole_seconds = F.try_make_timestamp_ntz(
        _digits(year), _or_zero(month), _or_zero(day), _or_zero(hour), _or_zero(minute),
        _or_zero(second).cast("decimal(8,6)"),
    )
    # Fraction and offset in one integer shift; adding to a timestamp_ntz
    # never consults a time zone.
    offset_minutes = _or_zero(F.concat(sign, off_h)) * F.lit(60) + _or_zero(F.concat(sign, off_m))
    shift = _or_zero(F.rpad(fraction, 6, "0")).cast("bigint") - offset_minutes.cast("bigint") * F.lit(60_000_000)
    return F.timestamp_add("MICROSECOND", shift, whole_seconds)


def parse_history_time(col: Column) -> Column:
    """Parse free-form history time text into a UTC ``timestamp_ntz``.

    Without an offset the text is UTC.  Anything that does not match the
    accepted layout, or names an impossible date or time, is null.
    """
    text = F.trim(col.cast("string"))
    # Other forms are rare and need long expressions. As functions of an array's
    # only element these run apart from the generated code around them, which
    # stays small enough for the JVM to compile.
    rewritten = F.transform(F.array(text), lambda t: _canonical(t, HISTORY_TIME, 10))
    other = F.get(F.transform(rewritten, _history_fields), F.lit(0))
    return F.when(text.rlike(PLAIN_TIME), text.try_cast("timestamp_ntz")).otherwise(other)


def with_history_times(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Add parsed history times: ``outputs`` maps new column -> source text column."""
    return df.withColumns({out: parse_history_time(F.col(src)) for out, src in outputs.items()})


def parse_request_time(col: Column) -> Column:
    """Strict ``Y-M-D H:M:S`` parse of a request's last order time (UTC)."""
    year, month, day, hour, minute, second = _split(_canonical(col.cast("string"), REQUEST_TIME, 6), 6)
    return F.try_make_timestamp_ntz(
        _digits(year), _or_zero(month), _or_zero(day), _or_zero(hour), _or_zero(minute),
        _or_zero(second).cast("decimal(8,6)"),
    )


def with_request_time(df: DataFrame, output: str, source: str = "last_order_ts") -> DataFrame:
    """Add the strictly parsed request time as ``output`` (regex stage projected once)."""
    canonical = f"__canonical_{output}"
    staged = df.withColumn(canonical, _canonical(F.col(source).cast("string"), REQUEST_TIME, 6))
    year, month, day, hour, minute, second = _split(F.col(canonical), 6)
    parsed = F.try_make_timestamp_ntz(
        _digits(year), _or_zero(month), _or_zero(day), _or_zero(hour), _or_zero(minute),
        _or_zero(second).cast("decimal(8,6)"),
    )
    return staged.withColumn(output, parsed).drop(canonical)


def as_utc_ntz(col: Column, data_type: str) -> Column:
    """A stored timestamp as a UTC ``timestamp_ntz``.

    ``timestamp_ntz`` columns are already UTC wall clocks; zoned timestamps
    are converted to UTC explicitly, independent of the session zone.
    """
    if data_type == "timestamp_ntz":
        return col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(col.cast("timestamp")) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def calendar_days(end: Column, start: Column) -> Column:
    """Difference between the UTC calendar dates of two times; time of day ignored."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("int")


def elapsed_days(as_of: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``as_of``, rounded down.

    Uses exact integer arithmetic on microseconds, so one hour in the future
    gives -1 and 23 hours ago gives 0.
    """
    micros = micros_between(start, as_of)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("int")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both ``timestamp_ntz``).

    Subtracting wall clocks gives a day-time interval without consulting any
    time zone; its fields are summed as integers.  (``timestamp_diff`` would
    cast both sides to the session zone first.)
    """
    iv = end - start
    seconds = F.extract(F.lit("SECOND"), iv)
    return (
        F.extract(F.lit("DAY"), iv).cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.extract(F.lit("HOUR"), iv).cast("bigint") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), iv).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def ntz_to_instant(col: Column) -> Column:
    """A UTC ``timestamp_ntz`` as a zoned ``timestamp`` instant (for watermarks).

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, col))


def instant_to_ntz(col: Column) -> Column:
    """A zoned ``timestamp`` instant as its UTC wall clock (``timestamp_ntz``)."""
    return as_utc_ntz(col, "timestamp")
