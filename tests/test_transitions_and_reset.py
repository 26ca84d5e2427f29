"""Band transitions against plain Python, and resetting published lookups."""

from __future__ import annotations

from collections import Counter

from voucherlab.plans import queries


def test_transitions_match_plain_python(spark, sf_small):
    bands = {r.request_id: (r.frequency_band, r.recency_band) for r in queries.threshold_band_requests(spark, sf_small).collect()}
    last, moves = {}, Counter()
    requests = spark.read.parquet(f"{sf_small}/voucher_requests.parquet").where("customer_id is not null")
    for r in sorted(requests.collect(), key=lambda r: (r.requested_at, r.request_id)):
        if r.customer_id in last:
            for kind, a, b in zip(("frequent_segment", "recency_segment"), last[r.customer_id], bands[r.request_id]):
                moves[kind, r.country_code, a, b] += 1
        last[r.customer_id] = bands[r.request_id]
    rows = queries.customer_band_transitions(spark, sf_small).collect()
    assert {tuple(r)[:4]: r.transitions for r in rows} == moves
    totals = Counter()
    for (*key, _), n in moves.items():
        totals[tuple(key)] += n
    assert all(abs(r.share - r.transitions / totals[tuple(r)[:3]]) < 1e-12 for r in rows)


def test_reset_leaves_two_empty_tables(spark, sf_small):
    for _ in range(2):
        rows = {r.segment_kind: (r.rows_before, r.rows_after) for r in queries.reset_tables(spark, sf_small).collect()}
        stored = [spark.read.parquet(f"{sf_small}/{name}_lookup.parquet").count() for name in ("frequency", "recency")]
        assert rows == {"frequent_segment": (stored[0], 0), "recency_segment": (stored[1], 0)}
