"""Malformed bodies, line breaks in texts and empty histories (all input is made up)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from voucherlab.functions.cleaning import clean_order_count
from voucherlab.functions.times import parse_history_time, parse_request_time
from voucherlab.operators.quality import history_quality_report
from voucherlab.operators.reports import segment_rollup
from voucherlab.operators.segmentation import segment_history
from voucherlab.plans.jobs import quarantine_history
from voucherlab.sources.bodies import decode_request_bodies, inspect_bodies, rejection_reason
from voucherlab.sources.tables import HISTORY_SCHEMA

BAD_BODIES = {
    '{"note":"a\tb","total_orders":3,"country_code":"Chile"}': "unreadable",
    '{"total_orders":3,"country_code":{"a":1,"a":2}}': "bad_type",
    '{"total_orders":7} junk': "unreadable",
    '{"total_orders":7}}': "unreadable",
    '{"total_orders":7},{"total_orders":8}': "unreadable",
    "{'total_orders': 7}": "unreadable",
    '{"total_orders":"7\\n"}': "bad_type",
    '{"total_orders":NaN}': "unreadable",
}


def test_malformed_bodies_are_invalid(spark):
    bodies = spark.createDataFrame([(b,) for b in BAD_BODIES], "body string")
    assert decode_request_bodies(bodies).where("valid").count() == 0
    reasons = inspect_bodies(bodies).select("body", rejection_reason().alias("reason")).collect()
    assert {r.body: r.reason for r in reasons} == BAD_BODIES


@pytest.mark.parametrize("around", ["{}\n", "\n{}", "\t{}", "{}\r\n"])
def test_line_breaks_and_tabs_are_not_trimmed(spark, around):
    row = spark.range(1).select(
        parse_request_time(F.lit(around.format("2021-05-03 00:00:00"))).alias("request"),
        parse_history_time(F.lit(around.format("2021-05-03"))).alias("history"),
        clean_order_count(F.lit(around.format("12"))).alias("orders"),
    )
    assert tuple(row.first()) == (None, None, -1.0)


def test_empty_history(spark, scratch):
    none = spark.createDataFrame([], HISTORY_SCHEMA)
    report = history_quality_report(none).collect()
    assert len(report) == 6 and all(value == 0 for r in report for value in r if not isinstance(value, str))
    assert [(r.level, r.rows) for r in segment_rollup(segment_history(none)).collect()] == [(0, 0)]
    assert [table.count() for table in quarantine_history(none, f"{scratch}/split")] == [0, 0]


def test_quality_report_scans_each_column_apart(spark, scratch):
    row = ("2021-05-03 00:00:00", "Peru", " ", "2021-13-01", "x", 2640.0)
    spark.createDataFrame([row, row], HISTORY_SCHEMA).write.parquet(f"{scratch}/history")
    report = history_quality_report(spark.read.parquet(f"{scratch}/history"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"ReadSchema: struct<(\w+):\w+>", plan)) == sorted(HISTORY_SCHEMA.names)
    assert {tuple(r) for r in report.collect()} == {
        ("timestamp", 2, 0, 0, 0, 1), ("country_code", 2, 0, 0, 0, 1), ("last_order_ts", 2, 0, 2, 0, 1),
        ("first_order_ts", 2, 0, 0, 2, 1), ("total_orders", 2, 0, 0, 2, 1), ("voucher_amount", 2, 0, 0, 0, 1),
    }


def test_clean_and_quarantined_rows_are_the_input(spark, scratch):
    good = ("2021-05-03 00:00:00", "Peru", "2021-05-01 00:00:00", "2020-05-01 00:00:00", "3", 2640.0)
    history = spark.createDataFrame([good, good, ("unknown", *good[1:])], HISTORY_SCHEMA)
    clean, quarantined = quarantine_history(history, f"{scratch}/split")
    assert [tuple(r) for r in clean.collect()] == [good, good]
    assert [r.timestamp for r in quarantined.collect()] == ["unknown"]
    clean, quarantined = quarantine_history(history.limit(2), f"{scratch}/clean")
    assert (clean.count(), quarantined.count()) == (2, 0)
