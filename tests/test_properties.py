"""Properties on generated histories: partitioning never changes results, and
winners equal a plain-Python count.  All rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from conftest import as_multiset
from voucherlab.operators.segmentation import segment_history, voucher_winners
from voucherlab.sources.tables import HISTORY_SCHEMA

COUNTRIES = ["Peru", "peru", " Peru", "Chile", "", None, "Côte"]
AMOUNTS = [500.0, 1000.0, 1000.0, 2500.0, None, 1499.99]
ORDERS = ["3", "12.0", " 7 ", "", None, "n/a", "NaN", "1e2", "-4", "4.5", "40"]
TIMES = [
    ("2021-05-31 10:00:00", "2021-05-01 23:00:00"),
    ("2021-05-31 10:00:00", "2021-05-31 09:00:00"),
    ("2021-05-31T10:00:00Z", "2021-01-01"),
    ("2021-05-31 10:00:00", "2030-01-01 00:00:00"),
    ("junk", "2021-05-01 00:00:00"),
    ("2021-02-30 00:00:00", None),
    ("2021-05-31 10:00:00+05:00", "2020-11-01 00:00:00.5"),
]


def generated_history(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts, last = rng.choice(TIMES)
        rows.append((ts, rng.choice(COUNTRIES), last, "2019-01-01", rng.choice(ORDERS), rng.choice(AMOUNTS)))
    rows += rows[: n // 20]
    return rows


def python_winners(segmented_rows):
    counts = defaultdict(Counter)
    for r in segmented_rows:
        counts[("frequent_segment", r.country_code, r.frequent_segment)][r.voucher_amount] += 1
        counts[("recency_segment", r.country_code, r.recency_segment)][r.voucher_amount] += 1
    out = []
    for (kind, country, segment), per_amount in counts.items():
        top = max(per_amount.values())
        out += [(kind, country, segment, amount) for amount, c in per_amount.items() if c == top]
    return out


def test_partitioning_never_changes_results(spark):
    for seed in (1, 2, 3):
        df = spark.createDataFrame(generated_history(seed), HISTORY_SCHEMA)
        one = voucher_winners(segment_history(df.repartition(1))).collect()
        many = voucher_winners(segment_history(df.repartition(7))).collect()
        assert as_multiset(one) == as_multiset(many)


def test_winners_equal_python_count(spark):
    for seed in (4, 5):
        df = spark.createDataFrame(generated_history(seed), HISTORY_SCHEMA)
        segmented = segment_history(df)
        assert segmented.count() == df.count()
        expected = python_winners(segmented.collect())
        assert as_multiset(voucher_winners(segmented).collect()) == as_multiset(expected)
