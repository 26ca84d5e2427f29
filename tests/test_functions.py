"""Column expressions on small hand-built rows, including odd values (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from voucherlab.functions import (
    blank_to_null,
    calendar_days,
    clean_order_count,
    elapsed_days,
    history_frequency_band,
    history_recency_band,
    parse_history_time,
    parse_request_time,
    plain_decimal,
    response_body,
    route_segment,
    threshold_band,
    FREQUENCY_BANDS,
    RECENCY_BANDS,
)
from voucherlab.plans import queries


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_blank_to_null(spark):
    df = one_col(spark, ["", None, " ", "0", "n/a"])
    got = [r[0] for r in df.select(blank_to_null(F.col("v"))).collect()]
    assert got == [None, None, " ", "0", "n/a"]


def test_clean_order_count(spark):
    values = [None, "", " ", "abc", "-7", " 3 ", "1e2", "NaN", "12.0", "4.5", "n/a", "-0", "+5", ".5", "1d"]
    got = [r[0] for r in one_col(spark, values).select(clean_order_count(F.col("v"))).collect()]
    expected = [-1.0, -1.0, -1.0, -1.0, -1.0, 3.0, 100.0, float("nan"), 12.0, 4.5, -1.0, 0.0, 5.0, 0.5, -1.0]
    for g, e in zip(got, expected):
        assert (math.isnan(g) and math.isnan(e)) or g == e, (g, e)


def test_history_frequency_band_closed_ranges(spark):
    values = [-1.0, 0.0, 4.0, 5.0, 13.0, 14.0, 37.0, 38.0, 4.5, 13.5, 37.5, float("nan"), 1e9]
    df = one_col(spark, values, "double")
    got = [r[0] for r in df.select(history_frequency_band(F.col("v"))).collect()]
    assert got == [-1, 0, 0, 5, 5, 14, 14, 38, 38, 38, 38, 38, 38]


def test_history_recency_band(spark):
    values = [None, -1, 0, 29, 30, 60, 61, 90, 91, 120, 121, 180, 181, 5000]
    got = [r[0] for r in one_col(spark, values, "int").select(history_recency_band(F.col("v"))).collect()]
    assert got == [-1, -1, 0, 0, 30, 30, 61, 61, 91, 91, 121, 121, 181, 181]


def test_threshold_band_matches_closed_ranges_on_integers(spark):
    values = list(range(-3, 45))
    df = one_col(spark, values, "int")
    got = df.select(
        threshold_band(F.col("v"), FREQUENCY_BANDS).alias("a"),
        history_frequency_band(F.col("v").cast("double")).alias("b"),
        threshold_band(F.lit(None).cast("int"), RECENCY_BANDS).alias("n"),
    ).collect()
    assert all(r.a == r.b for r in got)
    assert all(r.n is None for r in got)


def test_parse_history_time(spark):
    cases = {
        "2020-05-20": dt.datetime(2020, 5, 20),
        "2020-05-20 23:30:00.123456-05:00": dt.datetime(2020, 5, 21, 4, 30, 0, 123456),
        " 2021-01-01 10:00:00 ": dt.datetime(2021, 1, 1, 10, 0),
        "2021-1-2T3:04": dt.datetime(2021, 1, 2, 3, 4),
        "2021-01-02T03:04:05Z": dt.datetime(2021, 1, 2, 3, 4, 5),
        "2021-01-02 03:04:05.5+01:30": dt.datetime(2021, 1, 2, 1, 34, 5, 500000),
        "junk": None,
        "": None,
        "2021-02-30 00:00:00": None,
        "2021-01-01 24:00:00": None,
        "2021-01-01 10:00:60": None,
        "2021-01-01 10:00:00.1234567": None,
        "21-01-01": None,
        "2021-01-01Z": None,
        "unknown": None,
    }
    df = one_col(spark, list(cases) + [None])
    got = [r[0] for r in df.select(parse_history_time(F.col("v"))).collect()]
    assert got == list(cases.values()) + [None]


def test_parse_request_time_is_strict(spark):
    cases = {
        "2021-05-03 00:00:00": dt.datetime(2021, 5, 3),
        "2021-5-3 0:0:0": dt.datetime(2021, 5, 3),
        "2021-5-3 7:4:9": dt.datetime(2021, 5, 3, 7, 4, 9),
        "2021-05-03": None,
        "2021-05-03T00:00:00": None,
        "2021-05-03 00:00:00.5": None,
        "2021-05-03 00:00:00+00:00": None,
        "2021-05-03 00:00:00 ": None,
        "2021-02-29 10:15:00": None,
        "": None,
    }
    df = one_col(spark, list(cases))
    got = [r[0] for r in df.select(parse_request_time(F.col("v"))).collect()]
    assert got == list(cases.values())


def test_calendar_and_elapsed_days(spark):
    rows = [
        ("2021-05-31 01:00:00", "2021-05-01 23:00:00", 30, 29),
        ("2021-05-31 12:00:00", "2021-05-31 13:00:00", 0, -1),
        ("2021-05-31 12:00:00", "2021-05-30 13:00:00", 1, 0),
        ("2021-05-31 12:00:00", "2021-05-30 12:00:00", 1, 1),
    ]
    df = spark.createDataFrame(rows, "end string, start string, cal int, ela int").select(
        F.col("end").cast("timestamp_ntz").alias("e"), F.col("start").cast("timestamp_ntz").alias("s"), "cal", "ela"
    )
    got = df.select(calendar_days(F.col("e"), F.col("s")).alias("c"), elapsed_days(F.col("e"), F.col("s")).alias("d"), "cal", "ela").collect()
    assert all(r.c == r.cal and r.d == r.ela for r in got), got


def test_elapsed_days_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2021-03-15 00:30:00' AS a, timestamp_ntz'2021-03-14 00:30:00' AS b")
        assert df.select(elapsed_days(F.col("a"), F.col("b"))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_route_segment(spark):
    names = ["infrequent", "recency_or_frequent", "my_recency", "frequency_segment", "Recency", "", None, "FREQUENT_SEGMENT"]
    got = [r[0] for r in one_col(spark, names).select(route_segment(F.col("v"))).collect()]
    assert got == ["frequent_segment", "frequent_segment", "recency_segment", None, None, None, None, None]


def test_plain_decimal_and_response(spark):
    values = [2640.0, 1499.99, 1e7, 12345678.9, 0.0001, 1.5e-5, -2.5e8, 0.1, None]
    df = one_col(spark, values, "double")
    got = [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]
    assert got == ["2640.0", "1499.99", "10000000.0", "12345678.9", "0.0001", "0.000015", "-250000000.0", "0.1", None]
    for text, value in zip(got[:-1], values[:-1]):
        assert float(text) == value
    bodies = [r[0] for r in df.select(response_body(F.col("v"))).collect()]
    assert bodies[0] == '{"vocher_amount":"2640.0"}'
    assert bodies[-1] == '{"vocher_amount":""}'


def test_history_parsing_stays_small_enough_to_compile(spark, sf_small, capsys):
    """The JVM leaves methods of more than 8,000 bytes uncompiled."""
    queries.segment_history(spark, sf_small).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
