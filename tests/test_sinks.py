"""Scans with schema checks, retrying overwrites and partition overwrites.

Rows and failing writers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from voucherlab.plans.jobs import publish_lookup, publish_scored_requests
from voucherlab.sources.sinks import publish_table
from voucherlab.sources.tables import SchemaMismatch, scan_history


def test_scan_history_rejects_wrong_schema(spark, scratch):
    path = os.path.join(scratch, "h")
    spark.createDataFrame([("a", 1)], "timestamp string, total_orders int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_history(spark, path)


def test_publish_retries_then_raises_last_error(spark):
    df = spark.range(1)
    calls = []

    def failing(_frame, _target):
        calls.append(1)
        raise OSError(f"attempt {len(calls)} failed")

    with pytest.raises(OSError, match="attempt 5 failed"):
        publish_table(df, "unused", writer=failing, backoff_seconds=0)
    assert len(calls) == 5


def test_publish_succeeds_after_transient_failures(spark, scratch):
    calls = []

    def flaky(frame, target):
        calls.append(1)
        if len(calls) < 3:
            raise OSError("transient")
        frame.write.mode("overwrite").parquet(target)

    target = os.path.join(scratch, "t")
    publish_table(spark.range(3), target, writer=flaky, backoff_seconds=0)
    assert spark.read.parquet(target).count() == 3


def test_publishing_twice_equals_once(spark, scratch):
    rows = [("Peru", 5, 1.0), ("Peru", 5, 1.0), (None, None, None)]
    df = spark.createDataFrame(rows, "country_code string, frequent_segment int, voucher_amount double")
    target = os.path.join(scratch, "lookup")
    publish_lookup(df, target)
    back = publish_lookup(df, target)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_partition_overwrite_keeps_other_dates(spark, scratch):
    schema = "request_id bigint, segment_kind string, segment int, voucher_amount double, status string, request_date date"
    d1, d2 = dt.date(2021, 10, 1), dt.date(2021, 10, 2)
    target = os.path.join(scratch, "scored")
    first = spark.createDataFrame([(1, None, None, None, "bad_request", d1), (2, None, None, None, "bad_request", d2)], schema)
    publish_scored_requests(first, target)
    second = spark.createDataFrame([(3, None, None, None, "bad_segment", d2)], schema)
    back = publish_scored_requests(second, target)
    assert sorted(r.request_id for r in back.collect()) == [1, 3]
    back = publish_scored_requests(second, target)
    assert sorted(r.request_id for r in back.collect()) == [1, 3]


def test_reset_and_catalog_round_trip(spark, scratch, sf_small):
    from voucherlab.operators.segmentation import segment_history, voucher_winners
    from voucherlab.plans.jobs import (
        publish_catalog_lookups,
        read_catalog_lookups,
        read_published,
        reset_catalog_tables,
        reset_tables,
    )
    from voucherlab.sources.tables import scan_history as scan

    target = os.path.join(scratch, "published")
    reset_tables(spark, target)
    reset_tables(spark, target)
    assert read_published(spark, target).count() == 0

    reset_catalog_tables(spark, "voucher_test_db")
    reset_catalog_tables(spark, "voucher_test_db")
    assert read_catalog_lookups(spark, "voucher_test_db").count() == 0
    winners = voucher_winners(segment_history(scan(spark, os.path.join(sf_small, "voucher_history.parquet"))))
    publish_catalog_lookups(winners, "voucher_test_db")
    publish_catalog_lookups(winners, "voucher_test_db")
    back = read_catalog_lookups(spark, "voucher_test_db")
    def key(r):
        return repr(tuple(r))

    assert sorted(back.collect(), key=key) == sorted(winners.collect(), key=key)
