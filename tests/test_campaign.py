"""The campaign table: any order of batches, repeats, and a plain reading of the rules. Requests are made up for the test."""

from __future__ import annotations

import datetime as dt

from conftest import as_multiset
from voucherlab.operators.lookup import resolve_ties
from voucherlab.plans import jobs, queries
from voucherlab.sources.tables import REQUEST_SCHEMA

NOON = dt.datetime(2022, 1, 10, 12)


def request(number, customer, country="Peru", last="2021-12-31 00:00:00", orders=6, at=NOON):
    return {"request_id": number, "customer_id": customer, "country_code": country, "last_order_ts": last, "total_orders": orders, "requested_at": at}


def rows(spark, *requests):
    return spark.createDataFrame([tuple(r.get(name) for name in REQUEST_SCHEMA.names) for r in requests], REQUEST_SCHEMA)


def stored(spark, target):
    return {r.customer_id: r for r in jobs.read_customer_vouchers(spark, target).collect()}


def test_later_facts_stay_and_all_customers_move_on(spark, scratch):
    lookup = [("frequent_segment", "Peru", 5, 10.0), ("recency_segment", "Peru", 0, 20.0), ("recency_segment", "Peru", 30, 30.0), ("recency_segment", None, 0, 40.0)]
    lookup = spark.createDataFrame(lookup, "segment_kind string, country_code string, segment int, voucher_amount double")
    jobs.update_customer_vouchers(rows(spark, request(2, 1), request(1, 1, orders=50), request(3, 2, country=None), request(4, 3, last="x", orders=None)), lookup, scratch)
    found = stored(spark, scratch)
    assert {r.campaign_date for r in found.values()} == {dt.date(2022, 1, 11)}
    assert [(r.frequent_segment, r.recency_segment, r.frequent_amount, r.recency_amount) for _, r in sorted(found.items())] == [
        (5, 0, 10.0, 20.0), (5, 0, None, None), (None, None, None, None),
    ]
    later = dt.datetime(2022, 1, 30)
    batch = rows(spark, request(5, 1, orders=1, at=NOON - dt.timedelta(days=1)), request(6, None, at=later))
    jobs.update_customer_vouchers(batch, lookup, scratch)
    moved = stored(spark, scratch)
    assert set(moved) == {1, 2, 3} and (moved[1].total_orders, moved[1].recency_segment, moved[1].recency_amount) == (6, 30, 30.0)
    assert moved[1].campaign_date == dt.date(2022, 1, 31)
    jobs.update_customer_vouchers(batch, lookup, scratch)
    assert stored(spark, scratch) == moved


def test_batches_in_any_order_give_the_table_of_all_requests(spark, odd_dir, scratch):
    requests = queries._requests(spark, odd_dir)
    resolved = resolve_ties(queries._stacked_lookups(spark, odd_dir))
    for part in (2, 0, 1, 2):
        jobs.update_customer_vouchers(requests.where(f"pmod(hash(request_id), 3) = {part}"), resolved, scratch)
    jobs.update_customer_vouchers(requests, resolved, f"{scratch}/once")
    in_parts, once = (as_multiset(jobs.read_customer_vouchers(spark, path).collect()) for path in (scratch, f"{scratch}/once"))
    assert in_parts == once
    wanted = as_multiset(queries.maintain_customer_vouchers(spark, odd_dir).collect())
    assert wanted == as_multiset(jobs.read_customer_vouchers(spark, scratch).select(*queries.campaign.CAMPAIGN).collect())
    assert sum(wanted.values()) == requests.select("customer_id").distinct().where("customer_id is not null").count()
