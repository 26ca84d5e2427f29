"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voucherlab.llm import hard_negatives
from voucherlab.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, row string, block int"


def _expected(rows, every, scale=256):
    usable = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(scale * float(np.float32(x))) for x in vector], label)

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][0], usable[b][0]))

    out = set()
    for anchor in (k for k in usable if k % every == 0):
        ranked = sorted((-score(anchor, k), k) for k in usable if k != anchor)
        alike = [(-s, k) for s, k in ranked if usable[k][1] == usable[anchor][1]][:5]
        for best, positive in alike:
            fit = [(-s, k) for s, k in ranked if usable[k][1] != usable[anchor][1] and 30 * best <= -100 * s <= 90 * best]
            out |= {(anchor, positive, rank, k, best, s) for rank, (s, k) in enumerate(fit[:10], 1)}
    return out


@pytest.fixture(params=[1.0, 3e5], ids=["small", "beyond-exact-floats"])
def rows(request):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(k, [request.param * (c + rng.gauss(0, 0.3)) for c in rng.choice(centres)], rng.randrange(3)) for k in range(300)]
    rows += [(300 + k, rows[0][1], k % 3) for k in range(40)]
    odd = [(None, rows[1][1], 1), (400, None, 1), (410, rows[1][1], None), (420, [1.0, None], 1), (430, [math.nan], 1), (440, [math.inf], 2), (450, [], 1), (460, rows[2][1][:3], 1)]
    return rows + odd


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[0], rows[10]]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    expected = _expected(rows, 10)
    assert set(map(tuple, found)) == expected and len(expected) > 500


@pytest.mark.parametrize("same_label", [True, False])
def test_a_block_gives_each_window_its_best_rows_once(same_label, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SLICE", 16)
    rng = np.random.default_rng(5)
    vectors, ids, labels = rng.integers(-9, 9, (200, 4)), rng.permutation(200) // 2, rng.integers(0, 3, 200)
    order, parents = spanning_tree(vectors[:30])
    starts = np.tile([-(1 << 62), -40, 50, 0, 60], (30, 1))
    ends = np.tile([1 << 62, 30, 90, 0, 20], (30, 1))
    arrays = {"ids": np.stack([ids, ids]), "labels": labels, "vectors": vectors}
    arrays |= {"a_ids": np.stack([ids[:30], ids[:30]])[:, order], "a_labels": labels[order], "a_vectors": vectors[order]}
    arrays |= {"a_parents": parents, "a_starts": starts, "a_ends": ends}
    cell = {"n": 200, "a_n": 30} | {name: values.tobytes() for name, values in arrays.items()}

    expected = {}
    for k, anchor in enumerate(order):
        fit = sorted((-int(vectors[r] @ vectors[anchor]), int(ids[r])) for r in range(200) if (labels[r] == labels[anchor]) == same_label and ids[r] != ids[anchor])
        for window, (start, end) in enumerate(zip(starts[k], ends[k])):
            if best := [(key, -s) for s, key in fit if start <= -s < end][:4]:
                expected[k, window] = best
    found = list(hard_negatives._search(cell, same_label, 4))
    assert len(found) == len(expected)
    assert {(k, w): list(zip(ids.tolist(), scores.tolist())) for k, w, ids, scores in found} == expected


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_spans_with_least_length():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (30, 3))
    order, parents = spanning_tree(vectors)
    assert sorted(order) == list(range(30)) and all(parents[1:] < np.arange(1, 30))
    placed = vectors[order]
    total = np.sqrt(((placed - placed[parents]) ** 2).sum(axis=1)).sum()
    edges = sorted((float(np.sqrt(((vectors[a] - vectors[b]) ** 2).sum())), a, b) for a in range(30) for b in range(a))
    group, least = list(range(30)), 0.0
    for length, a, b in edges:
        if group[a] != group[b]:
            least += length
            group = [group[a] if g == group[b] else g for g in group]
    assert total == pytest.approx(least)
