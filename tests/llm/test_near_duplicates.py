"""Near copies and components against plain-Python versions."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from voucherlab.llm.components import connected_components
from voucherlab.llm.near_duplicates import near_duplicate_components

from .conftest import WORD


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_components_match_all_pairs(corpus, odd_texts, words, percent):
    rng = random.Random(1)
    texts = list(odd_texts)
    base = [f"w{k}" for k in range(200)]
    for _ in range(40):  # a chain of edits: far ends are only linked through others
        base = list(base)
        base[rng.randrange(200)] = f"x{rng.random()}"
        texts.append(" ".join(base))
    sets = []
    for text in texts:
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    roots = _roots(range(len(sets)), links)
    rows = near_duplicate_components(corpus(texts), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), roots[k]) for k, s in enumerate(sets)}


def test_rows_without_key_and_empty_table(corpus):
    documents = corpus(["a b c d e f"] * 3).selectExpr("nullif(doc_id, 1) doc_id", "text")
    rows = near_duplicate_components(documents).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows if r.doc_id is not None) == [(-1, 0), (2, 0)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert near_duplicate_components(documents.where("false")).count() == 0


def test_all_texts_of_a_repeated_key_link(corpus):
    first, second, third = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    documents = corpus([first, f"{second} end", third]).union(corpus([first, second], 5).selectExpr("5L doc_id", "* except (doc_id)"))
    rows = near_duplicate_components(documents).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 0), (2, 2), (5, 0), (5, 0)]


def test_long_chain_of_edges(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "u int, v int")).collect()
    assert {r.node: r.component for r in rows} == {k: 0 for k in range(61)} | {100: 100, 101: 100}
