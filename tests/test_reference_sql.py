"""Every query with reference SQL is compared with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from voucherlab.plans import queries
from voucherlab.plans.reference_sql import all_reference_sql

from conftest import as_multiset

TABLES = ("voucher_history", "voucher_requests", "request_deliveries", "request_bodies", "frequency_lookup", "recency_lookup")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_query_matches_reference_sql(spark, cons, dataset, name):
    data_dir, con = cons[dataset]
    got = as_multiset(getattr(queries, name)(spark, data_dir).collect())
    expected = as_multiset(con.sql(all_reference_sql()[name]).fetchall())
    assert got == expected, (name, list((got - expected).items())[:3], list((expected - got).items())[:3])
