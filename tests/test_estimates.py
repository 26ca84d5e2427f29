"""Estimates against exact answers, learned models against brute force and held-out data."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from voucherlab.operators.segmentation import count_long
from voucherlab.plans import queries


def test_distinct_customers_within_bounds(spark, odd_dir):
    est = {r.country_code: r.customers_estimate for r in queries.approx_distinct_customers_by_country(spark, odd_dir).collect()}
    exact_df = queries._requests(spark, odd_dir).where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count_distinct("customer_id").alias("n")
    )
    exact = {r.country_code: r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    errors = [abs(est[c] - exact[c]) / max(exact[c], 1) for c in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, q, estimate):
    """True when ``estimate`` is a value whose rank is within 0.01 n (at least 1) of q n."""
    values = sorted(values)
    n = len(values)
    tol = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= tol + 1 for r in ranks)


def test_amount_quantiles_rank_error(spark, sf_small):
    got = queries.approx_amount_quantiles_by_band(spark, sf_small).collect()
    groups = defaultdict(list)
    for r in queries._long(spark, sf_small).where(F.col("voucher_amount").isNotNull()).collect():
        groups[(r.segment_kind, r.country_code, r.segment)].append(r.voucher_amount)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.segment_kind, r.country_code, r.segment)]
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, est), (r, q)


def test_top_voucher_estimate_is_a_leader(spark, sf_small):
    counts = count_long(queries._long(spark, sf_small)).collect()
    per_key = defaultdict(dict)
    for r in counts:
        per_key[(r.segment_kind, r.country_code, r.segment)][r.voucher_amount] = r["count"]
    got = queries.approx_top_voucher(spark, sf_small).collect()
    assert len(got) == len(per_key)
    for r in got:
        amounts = per_key[(r.segment_kind, r.country_code, r.segment)]
        rows = sum(amounts.values())
        top = max(amounts.values())
        assert amounts[r.voucher_amount] >= top - 0.001 * rows
        assert abs(r.count_estimate - amounts[r.voucher_amount]) <= 0.001 * rows + 1e-9


def test_sampled_winners_are_winners_of_the_sample(spark, sf_small):
    full = queries.sampled_winner_estimate(spark, sf_small, fraction=1.0)
    exact = queries.build_voucher_tables(spark, sf_small)

    def key(r):
        return (r.segment_kind, r.country_code, r.segment, r.voucher_amount)

    assert sorted(map(key, full.collect()), key=repr) == sorted(map(key, exact.collect()), key=repr)
    sampled = queries.sampled_winner_estimate(spark, sf_small, fraction=0.3).collect()
    assert sampled and all(math.isclose(r.estimated_count, r.sample_count / 0.3) for r in sampled)


def test_country_variants_match_python(spark, sf_small):
    got = {(r.normalized, r.variant): r.rows for r in queries.country_name_variants(spark, sf_small).collect()}
    counts = Counter()
    for table in ("voucher_history", "voucher_requests", "frequency_lookup", "recency_lookup"):
        for r in spark.read.parquet(f"{sf_small}/{table}.parquet").select("country_code").collect():
            if r[0] is not None:
                counts[r[0]] += 1
    groups = defaultdict(set)
    for raw in counts:
        norm = unicodedata.normalize("NFC", raw).strip().casefold()
        if norm:
            groups[norm].add(raw)
    expected = {(n, v): counts[v] for n, vs in groups.items() if len(vs) >= 2 for v in vs}
    assert got == expected
