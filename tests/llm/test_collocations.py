"""Phrase counts and ranks against a plain-Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from voucherlab.llm.collocations import Chunk, find_collocations, frequent_phrases

from .conftest import lower_ascii


def _counts(rows, longest):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    return counts, words


def _ranked(rows, longest, min_count, keep, containment):
    out = []
    counts, words = _counts(rows, longest)
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in found.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = (b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= containment * a for b in longer):
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:keep], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows(odd_texts):
    rng = random.Random(2)
    stock = ["New York", "in  spite\tof", "é è", "as well as", "a", "b", "c", "of", "York", "one two. three", "x\vy", "as well; as"]
    texts = [" ".join(rng.choices(stock, k=rng.randrange(1, 60))) for _ in range(60)]
    return [(t, rng.choice(["en", "fr", None, "und"])) for t in [*odd_texts, *texts]]


def test_ranks_equal_plain_counting(spark, rows):
    documents = spark.createDataFrame([(k, t, lang, "x", 1) for k, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, phrase string, words int")
    for min_count, keep, containment in ((5, 25, 80), (12, 1000, 50)):
        found = find_collocations(frequent_phrases(documents, min_count=min_count), keep, containment)
        assert sorted(map(tuple, found.collect())) == _ranked(rows, 4, min_count, keep, containment)


def test_no_documents_give_no_phrases(corpus):
    assert find_collocations(frequent_phrases(corpus([]))).count() == 0
    assert find_collocations(frequent_phrases(corpus([None, "", " . "]))).count() == 0


def test_phrases_that_share_a_fingerprint_are_told_apart(monkeypatch):
    rows = pa.table({"text": ["red fox red fox blue sky red fox"], "lang": ["en"]})
    chunk = Chunk(rows)
    monkeypatch.setattr(chunk, "phrases", lambda n: (np.arange(9 - n), np.full(9 - n, 7, np.uint64)))
    found = {}
    for length in (1, 2):
        for _, counts, _, texts in chunk.distinct(*chunk.phrases(length), length):
            found |= dict(zip(texts, counts.tolist()))
    assert found == {b"red": 3, b"fox": 3, b"blue": 1, b"sky": 1, b"red fox": 3, b"fox red": 1, b"fox blue": 1, b"blue sky": 1, b"sky red": 1}
