"""Scoring: the service's twelve cases, statuses, ties and lookups.

All requests and lookup rows are made up for the test, including the
injection-shaped country name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voucherlab.operators.lookup import filter_segment_key, resolve_ties
from voucherlab.operators.scoring import BY_DAYS, BY_ORDERS, lookup_voucher, score, scoring_rule_disagreement
from voucherlab.sources.tables import stack_lookups

AS_OF = dt.datetime(2021, 5, 31, 12, 0)
REQ = (
    "request_id bigint, customer_id bigint, country_code string, last_order_ts string, first_order_ts string, "
    "total_orders bigint, segment_name string, requested_at timestamp_ntz"
)
FREQ_BANDS = (-1, 0, 5, 14, 38)
REC_BANDS = (-1, 0, 30, 61, 91, 121, 181)

# The service's twelve published cases: (segment, last order day, total orders,
# expected band by orders, expected band by days).
CASES = [
    ("recency_segment", "2022-05-03", 15, -1, -1),
    ("recency_segment", "2021-05-03", 15, 0, 0),
    ("recency_segment", "2021-04-30", 15, 30, 30),
    ("recency_segment", "2021-03-30", 15, 61, 61),
    ("recency_segment", "2021-02-26", 15, 91, 91),
    ("recency_segment", "2020-12-26", 15, 121, 121),
    ("recency_segment", "2020-10-26", 15, 181, 181),
    ("frequent_segment", "2022-05-03", -29, -1, -1),
    ("frequent_segment", "2022-05-03", 3, 0, -1),
    ("frequent_segment", "2022-05-03", 12, 5, -1),
    ("frequent_segment", "2022-05-03", 35, 14, -1),
    ("frequent_segment", "2022-05-03", 40, 38, -1),
]


def lookups(spark):
    freq = spark.createDataFrame([("Peru", b, 1000.0 + b) for b in FREQ_BANDS], "country_code string, frequent_segment int, voucher_amount double")
    rec = spark.createDataFrame([("Peru", b, 2000.0 + b) for b in REC_BANDS], "country_code string, recency_segment int, voucher_amount double")
    return freq, rec


def requests(spark, cases):
    rows = [
        (i, 123, "Peru", f"{day} 00:00:00", "2017-05-03 00:00:00", orders, seg, AS_OF)
        for i, (seg, day, orders, *_rest) in enumerate(cases)
    ]
    return spark.createDataFrame(rows, REQ)


def test_twelve_service_cases(spark):
    freq, rec = lookups(spark)
    resolved = resolve_ties(stack_lookups(freq, rec))
    reqs = requests(spark, CASES)
    for rule, idx in ((BY_ORDERS, 3), (BY_DAYS, 4)):
        got = {r.request_id: r for r in score(reqs, resolved, rule=rule).collect()}
        for i, case in enumerate(CASES):
            band = case[idx]
            base = 1000.0 if case[0] == "frequent_segment" else 2000.0
            r = got[i]
            assert (r.status, r.segment, r.voucher_amount) == ("ok", band, base + band), (rule, case, r)


def test_statuses_first_match_wins(spark):
    freq = spark.createDataFrame(
        [("Peru", 5, None), ("Peru", 5, None), ("Chile", 5, 10.0), ("Chile", 5, 5.0), ("Chile", 5, None)],
        "country_code string, frequent_segment int, voucher_amount double",
    )
    rec = spark.createDataFrame([], "country_code string, recency_segment int, voucher_amount double")
    resolved = resolve_ties(stack_lookups(freq, rec))
    rows = [
        (1, None, "Peru", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (2, 1, "Peru", "2021-05-03", "x", 7, "frequent_segment", AS_OF),
        (3, 1, "Peru", "2021-05-03 00:00:00", "x", 7, "frequency_segment", AS_OF),
        (4, 1, "Peru", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (5, 1, "Chile", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (6, 1, "Atlantis", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (7, 1, "peru", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (8, 1, "x' OR '1'='1", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF),
        (9, 1, "Peru", "2021-02-29 00:00:00", "x", None, "recency_segment", AS_OF),
    ]
    got = {r.request_id: (r.status, r.segment_kind, r.segment, r.voucher_amount) for r in score(spark.createDataFrame(rows, REQ), resolved).collect()}
    assert got[1] == ("bad_request", None, None, None)
    assert got[2] == ("bad_timestamp", None, None, None)
    assert got[3] == ("bad_segment", None, None, None)
    assert got[4] == ("null_amount", "frequent_segment", 5, None)
    assert got[5] == ("ok", "frequent_segment", 5, 5.0)
    assert got[6][0] == got[7][0] == got[8][0] == "no_match"
    assert got[9][0] == "bad_request"
    assert len(got) == len(rows)


def test_lookup_voucher_keeps_one_row_per_request(spark):
    freq, rec = lookups(spark)
    dup = freq.unionByName(freq).unionByName(freq.withColumn("voucher_amount", F.lit(1.0)))
    resolved = resolve_ties(stack_lookups(dup, rec))
    rows = [(1, 1, "Peru", "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF), (2, 1, None, "2021-05-03 00:00:00", "x", 7, "frequent_segment", AS_OF)]
    got = {r.request_id: r for r in lookup_voucher(spark.createDataFrame(rows, REQ), resolved).collect()}
    assert len(got) == 2 and got[1].matched and got[1].voucher_amount == 1.0 and not got[2].matched


def test_disagreement_lists_only_frequency_differences(spark):
    freq, rec = lookups(spark)
    resolved = resolve_ties(stack_lookups(freq, rec))
    out = scoring_rule_disagreement(requests(spark, CASES), resolved).collect()
    assert sorted(r.request_id for r in out) == [8, 9, 10, 11]


def test_filter_segment_key_is_exact(spark):
    freq = spark.createDataFrame(
        [("Mexico", 14, 1.0), ("Mexico", 14, 1.0), ("Mexico", 14, None), ("mexico", 14, 2.0), ("Mexico ", 14, 3.0), (None, 14, 4.0), ("Mexico", 5, 5.0)],
        "country_code string, frequent_segment int, voucher_amount double",
    )
    got = sorted((r[0] is None, r[0]) for r in filter_segment_key(freq, "Mexico", 14).collect())
    assert got == [(False, 1.0), (False, 1.0), (True, None)]
    assert filter_segment_key(freq, "x' OR '1'='1", 14).count() == 0
