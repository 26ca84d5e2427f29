"""Band limits: compared with trying every set of limits, and with a plain count of the hits on stored uses."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from voucherlab.functions.bands import FREQUENT, RECENCY
from voucherlab.operators import tuning
from voucherlab.operators.tuning import BANDS, END, band_hits, best_limits, compare_limits, measured_uses
from voucherlab.plans import queries

USES = "segment_kind string, country_code string, voucher_amount double, value int, uses long"


def hits(rows, limits) -> int:
    used = defaultdict(Counter)
    for _, country, amount, value, uses in rows:
        used[country, max(x for x in limits if x <= value)][amount] += uses
    return sum(max(amounts.values()) for amounts in used.values())


def tuned(spark, rows):
    uses = spark.createDataFrame(rows, USES)
    return {r.segment_kind: r for r in compare_limits(uses, best_limits(band_hits(uses))).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_no_set_of_limits_has_more_hits(spark, seed, monkeypatch):
    monkeypatch.setattr(tuning, "CELLS", 20)  # several groups of countries
    pick = random.Random(seed)
    keys = {(kind, pick.choice(["Peru", "Chile", None]), pick.choice([1.0, 2.0, None, float("nan")]), pick.choice([0, 1, 2, 4, 5, 7, 8, END - 1])) for kind in BANDS for _ in range(60)}
    rows = [(*key, pick.randint(1, 9)) for key in sorted(keys, key=str)]
    found = tuned(spark, rows)
    for kind, today in BANDS.items():
        mine = [(k, c, str(a), v, n) for k, c, a, v, n in rows if k == kind]
        best = max(hits(mine, (0, *more)) for more in combinations([1, 2, 4, 5, 7, 8, END - 1], len(today) - 1))
        assert found[kind].best_hits == best == hits(mine, found[kind].limits)
        assert found[kind].present_hits == hits(mine, today) and found[kind].uses == sum(r[4] for r in mine)


def test_few_and_no_uses_still_give_rising_limits(spark):
    found = tuned(spark, [(FREQUENT, "Peru", 1.0, 3, 2), (FREQUENT, "Peru", 2.0, 9, 1)])
    assert (found[FREQUENT].best_hits, found[RECENCY].best_hits, found[RECENCY].uses) == (3, 0, 0)
    for kind, row in found.items():
        assert row.limits[0] == 0 and len(row.limits) == len(BANDS[kind]) and row.limits == sorted(set(row.limits))


def test_limits_of_a_history_reach_their_hits(spark, odd_dir):
    rows = [tuple(r) for r in measured_uses(queries.scan_history(spark, odd_dir)).collect()]
    for row in queries.tune_band_limits(spark, odd_dir).collect():
        mine = [r for r in rows if r[0] == row.segment_kind]
        assert row.present_hits == hits(mine, BANDS[row.segment_kind]) <= row.best_hits == hits(mine, row.limits)
