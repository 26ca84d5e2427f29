"""Decoding and validating raw JSON request bodies (all bodies made up for the test)."""

from __future__ import annotations

import datetime as dt

from voucherlab.sources.bodies import body_problems, decode_request_bodies, inspect_bodies, rejection_reason

T0 = dt.datetime(2021, 10, 1, 12, 0)
FULL = '{"customer_id": 5, "country_code": "Peru", "last_order_ts": "2021-05-03 00:00:00", "first_order_ts": "2020-01-01 00:00:00", "total_orders": 7, "segment_name": "recency_segment"}'


def bodies(spark, texts):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(texts)], "request_id bigint, received_at timestamp_ntz, body string")


def decode(spark, texts):
    return {r.request_id: r for r in decode_request_bodies(bodies(spark, texts)).collect()}


def test_defaults_and_types(spark):
    out = decode(
        spark,
        [
            "{}",
            '{"total_orders":"7"}',
            '{"total_orders":" -7 "}',
            '{"total_orders":"+7"}',
            '{"country_code":"T\\u00fcrkiye","junk":{"a":[1,2]},"x":"' + "q" * 1200 + '"}',
            '{"total_orders":1,"total_orders":2}',
            FULL,
        ],
    )
    d = out[0]
    assert d.valid and (d.customer_id, d.country_code, d.last_order_ts, d.first_order_ts, d.total_orders, d.segment_name) == (
        123, "Peru", "2018-05-03 00:00:00", "2017-05-03 00:00:00", 15, "frequent_segment")
    assert out[1].valid and out[1].total_orders == 7
    assert out[2].valid and out[2].total_orders == -7
    assert out[3].valid and out[3].total_orders == 7
    assert out[4].valid and out[4].country_code == "Türkiye"
    assert out[5].valid and out[5].total_orders == 2
    assert out[6].valid and out[6].customer_id == 5 and out[6].segment_name == "recency_segment"


def test_invalid_bodies(spark):
    texts = [
        '{"total_orders":null}',
        '{"total_orders":"x"}',
        '{"total_orders":7.5}',
        '{"total_orders":7e2}',
        '{"total_orders":99999999999999999999}',
        '{"country_code":5}',
        '{"segment_name":{"a":1}}',
        "{oops",
        "[]",
        '[{"total_orders":1}]',
        "",
        None,
        '"text"',
        '{"customer_id":"1.0"}',
    ]
    out = decode(spark, texts)
    for i in range(len(texts)):
        r = out[i]
        assert r.valid is False, texts[i]
        assert all(getattr(r, f) is None for f in ("customer_id", "country_code", "last_order_ts", "first_order_ts", "total_orders", "segment_name"))


def test_problems_and_reasons(spark):
    texts = ['{"total_orders":null,"customer_id":"x"}', "{oops", "{}", '{"country_code":1}', FULL]
    df = inspect_bodies(bodies(spark, texts)).select("request_id", body_problems().alias("p"), rejection_reason().alias("r"))
    got = {r.request_id: (sorted(r.p), r.r) for r in df.collect()}
    assert got[0][1] == "null_field" and "total_orders_null" in got[0][0] and "customer_id_bad_type" in got[0][0]
    assert got[1] == (["unreadable"], "unreadable")
    assert got[2][1] is None and len(got[2][0]) == 6 and all(p.endswith("_absent") for p in got[2][0])
    assert got[3][1] == "bad_type" and "country_code_bad_type" in got[3][0]
    assert got[4] == ([], None)
