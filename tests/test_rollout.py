"""Guarded release of rebuilt lookups, compared with scoring all requests against each lookup."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import as_multiset
from voucherlab.operators.lookup import resolve_ties
from voucherlab.operators.scoring import score
from voucherlab.plans import jobs, queries
from voucherlab.sources.tables import table_path


def served(requests, lookup) -> Counter:
    rows = score(requests, resolve_ties(lookup), keep=["country_code"]).where("status = 'ok'").groupBy("country_code").count().collect()
    return Counter({r.country_code: r["count"] for r in rows})


def test_no_country_is_served_less_than_before(spark, odd_dir):
    found = {r.country_code: r for r in queries.release_rebuilt_lookups(spark, odd_dir).collect()}
    requests, current = queries._requests(spark, odd_dir), queries._stacked_lookups(spark, odd_dir)
    rebuilt = queries.build_voucher_tables(spark, odd_dir)
    released = jobs.read_published(spark, queries._target(spark, odd_dir, "guarded_lookups"))
    before, after, now = (served(requests, lookup) for lookup in (current, rebuilt, released))
    tables = [queries._history(spark, odd_dir), requests, current]
    assert set(found) == {r[0] for table in tables for r in table.select("country_code").distinct().collect()}
    rows = {True: as_multiset(rebuilt.distinct().collect()), False: as_multiset(current.distinct().collect())}
    wanted = Counter({row: n for chosen in rows for row, n in rows[chosen].items() if found[row[1]].released is chosen})
    assert as_multiset(released.collect()) == wanted
    for country, r in found.items():
        assert (r.served_before, r.served_after, r.released) == (before[country], after[country], after[country] >= before[country])
        assert now[country] == max(before[country], after[country])
        assert r.lookup_rows == sum(n for row, n in wanted.items() if row[1] == country)


def test_a_failed_run_keeps_the_lookups_in_force(spark, odd_dir, scratch, monkeypatch):
    jobs.release_lookups(queries._stacked_lookups(spark, odd_dir), scratch)
    before = as_multiset(jobs.read_published(spark, scratch).collect())

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "release", broken)
    with pytest.raises(OSError):
        jobs.release_where_better(spark, table_path(odd_dir, "voucher_history"), queries._requests(spark, odd_dir), scratch)
    assert as_multiset(jobs.read_published(spark, scratch).collect()) == before
