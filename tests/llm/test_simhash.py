"""Fingerprint groups against a plain-Python version, and the anchors' promise to bring close fingerprints together."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from voucherlab.llm import simhash
from voucherlab.llm.simhash import _shared_anchors, anchors, simhash_components

from .conftest import WORD, lower_ascii
from .test_near_duplicates import _roots


def _fingerprint(text: str | None, words: int) -> int:
    found = WORD.findall(lower_ascii(text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(len(found) - words + 1)] or [" ".join(found)] * bool(found)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark, corpus, odd_texts):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 8)]
    texts = [*odd_texts, *near, " ".join(base).upper()]
    prints = [_fingerprint(t, 3) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = _roots(range(len(texts)), links)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(corpus(texts), words=3).collect()}
    assert found == {k: (f"{prints[k]:016x}", roots[k]) for k in range(len(texts))}
    assert len({p for k, p in enumerate(prints) if k >= len(odd_texts)}) > 10, "near copies must have several fingerprints"


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(1)
    for flipped in (0, 1, 2, 3) * 100:
        a = int(rng.integers(-(2**63), 2**63))
        bits = rng.choice(64, flipped, replace=False)
        b = int(np.int64(a) ^ np.bitwise_xor.reduce(np.int64(1) << bits.astype(np.int64))) if flipped else a
        at = []
        for value in (a, b):
            odd = (value & (2**64 - 1)).bit_count() % 2
            _, anchor, steps = anchors(np.array([value]), 1 + odd)
            at.append(dict(zip(anchor.tolist(), steps.tolist())))
            assert len(at[-1]) == len(anchor), "no anchor twice"
        assert any(at[0][x] + at[1][x] <= 3 for x in at[0].keys() & at[1].keys())


def test_only_shared_anchors_are_kept_after_one_exchange_of_copies(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DEALT", 2)
    values = [0b0, 0b11, 0b111, 1 << 62, -(2**63) + 12345678901]
    shared = _shared_anchors(spark.createDataFrame([(v,) for v in values], "bits long"), 3)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(anchor") == 1

    at = {}
    for value in values:
        _, anchor, steps = anchors(np.array([value]), 1 + (value & (2**64 - 1)).bit_count() % 2)
        for a, s in zip(anchor.tolist(), steps.tolist()):
            assert 0 <= a < 2**32
            at.setdefault(a, []).append((s, value))
    expected = {(a, v, s, min(held)[1]) for a, held in at.items() if len(held) > 1 for s, v in held}
    rows = [tuple(r) for r in shared.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert {v for _, v, _, _ in rows} >= {0b0, 0b11, 0b111}


def test_empty_table_and_missing_keys(spark, corpus):
    assert simhash_components(corpus([])).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (None, None), (4, "A b  c"), (4, "other words here")], "doc_id int, text string")
    found = Counter((r.doc_id, r.component_id) for r in simhash_components(rows).collect())
    assert found == {(None, 4): 1, (None, None): 1, (4, 4): 2}
