"""Releases: readers see all tables of a release or none, dated snapshots stay, failed writes change nothing.

Rows and failing writes are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import as_multiset
from voucherlab.plans import jobs, queries
from voucherlab.sources import releases
from voucherlab.sources.releases import DATE, NothingReleased, current_release, read_release, release
from voucherlab.sources.tables import is_file, table_path

JAN, FEB, MAR = (dt.date(2021, month, 1) for month in (1, 2, 3))


def _numbers(spark, *rows):
    return spark.createDataFrame([*rows], f"n int, {DATE} date")


def _read(spark, target, name="a", **options):
    found = current_release(spark, target, **options)
    return sorted(r.n for r in read_release(spark, target, name, spark.createDataFrame([], "n int").schema, found).collect())


def test_nothing_is_read_before_the_first_release(spark, scratch):
    with pytest.raises(NothingReleased):
        current_release(spark, f"{scratch}/none")


def test_readers_keep_the_old_tables_while_new_ones_are_written(spark, scratch, monkeypatch):
    old, new = ({name: spark.range(n).selectExpr("cast(id as int) n") for name in "ab"} for n in (2, 3))
    release(old, scratch)
    seen, write = [], releases.publish_table

    def watched(table, path, *args, **kwargs):
        write(table, path, *args, **kwargs)
        seen.append((_read(spark, scratch, "a"), _read(spark, scratch, "b")))

    monkeypatch.setattr(releases, "publish_table", watched)
    release(new, scratch)
    assert seen == [([0, 1], [0, 1])] * 2 + [([0, 1, 2], [0, 1, 2])]


def test_a_failed_release_changes_nothing(spark, scratch):
    release({"a": _numbers(spark, (1, None)).drop(DATE)}, scratch)
    broken = spark.range(1).selectExpr("cast(raise_error('disk full') as int) n")
    with pytest.raises(Exception, match="disk full"):
        release({"a": _numbers(spark, (2, None)).drop(DATE), "b": broken}, scratch, attempts=2)
    assert _read(spark, scratch) == [1]
    release({"a": _numbers(spark, (3, None)).drop(DATE)}, scratch)
    assert _read(spark, scratch) == [3]


def test_dated_snapshots_stay_until_their_date_is_released_again(spark, scratch):
    rows = _numbers(spark, (1, JAN), (2, MAR), (2, MAR))
    dates = spark.createDataFrame([(JAN,), (FEB,), (MAR,), (MAR,)], "month date")
    for _ in range(2):
        release({"a": rows}, scratch, dates)
    release({"a": _numbers(spark, (9, JAN))}, scratch, dates.where("month = '2021-01-01'"))
    assert [_read(spark, scratch, on=day) for day in (JAN, FEB, dt.date(2021, 12, 1))] == [[9], [], [2, 2]]
    found = releases.read_snapshots(spark, scratch, "a", rows.drop(DATE).schema)
    assert sorted((r[DATE], r.n) for r in found.collect()) == [(JAN, 9), (MAR, 2), (MAR, 2)]


def test_monthly_snapshots_end_with_the_current_build(spark, odd_dir):
    changes = [queries.lookup_snapshot_history(spark, odd_dir) for _ in range(2)]
    assert as_multiset(changes[0].collect()) == as_multiset(changes[1].collect())
    last = jobs.read_published(spark, queries._target(spark, odd_dir, "monthly_lookups"))
    assert as_multiset(last.collect()) == as_multiset(queries.build_voucher_tables(spark, odd_dir).collect())


def test_tables_are_found_as_files_and_folders_under_any_uri(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/one.parquet")
    spark.range(1).write.parquet(f"{scratch}/two")
    for base in (scratch, f"file://{scratch}", f"file:{scratch}"):
        assert table_path(base, "one") == f"{base}/one.parquet" and table_path(base, "two") == f"{base}/two"
        assert [is_file(f"{base}/{name}") for name in ("two", "two/_SUCCESS", "three")] == [False, True, None]
