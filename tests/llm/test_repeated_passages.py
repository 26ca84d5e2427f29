"""Substring and line dedup against plain-Python versions."""

from __future__ import annotations

from collections import Counter

from voucherlab.llm.line_dedup import remove_repeated_lines
from voucherlab.llm.substrings import remove_repeated_passages

from .conftest import WORD


def _without_repeated_windows(texts, size):
    split = [WORD.findall(text or "") for text in texts]
    found = Counter(tuple(w[k : k + size]) for w in split for k in range(len(w) - size + 1))
    for words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if found[tuple(words[k : k + size])] > 1:
                gone |= set(range(k, k + size))
        yield " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)


def test_passages_match_brute_force(corpus, odd_texts):
    rows = remove_repeated_passages(corpus(odd_texts), words=35).collect()
    expected = dict(enumerate(_without_repeated_windows(odd_texts, 35)))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == expected
    assert sum(removed > 0 for _, _, removed in expected.values()) > 10


def test_repeated_rows_and_missing_keys_stay(corpus):
    text = " ".join(f"w{k}" for k in range(40))
    documents = corpus([text]).union(corpus([text])).selectExpr("nullif(doc_id, 0) doc_id", "text")
    assert [tuple(r) for r in remove_repeated_passages(documents).collect()] == [(None, "", 40, 40)] * 2


def test_empty_table(corpus):
    none = corpus(["x"]).where("false")
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_lines(none).count() == 0


def _without_repeated_lines(texts, run, long_line):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        at = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for s in range(len(at)):
            for n in range(1, min(run, len(at) - s) + 1):
                content = tuple(lines[k] for k in at[s : s + n])
                if n < run and sum(len(WORD.findall(line)) for line in content) < long_line:
                    continue
                if content in seen:
                    gone |= set(at[s : s + n])
                seen.add(content)
        yield None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(at), len(gone)


def test_lines_match_brute_force(corpus, odd_texts):
    block = "first line\nsecond line\n\nthird line\nfourth line"
    texts = [*odd_texts, block, f"other\n{block}\nend", "second line\nthird line", f"{block}\n{block}"]
    rows = remove_repeated_lines(corpus(texts)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows} == dict(enumerate(_without_repeated_lines(texts, 3, 40)))
    assert rows[0].source == "host"


def test_passages_on_few_lines_are_measured_by_their_words(corpus):
    first, second, short = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("a", 23), ("b", 36), ("c", 9)))
    texts = [f"one\n{first}\n{second}\ntwo", f"three\n{first}\n\n{second}\nfour", f"{short}\n{first}\nfive", f"six\n{short}\nseven\n{second}"]
    rows = remove_repeated_lines(corpus(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "three\n\nfour", *texts[2:]]
    assert [r.n_removed for r in rows] == [0, 2, 0, 0]
    texts = [f"{first}\n{short}\n{short}\n{short}", f"{first}\n{short}\nx\n{first}\n{short}\n{short}\ny"]
    for run, long_line in ((4, 40), (3, 30), (2, 20), (1, 10)):
        rows = remove_repeated_lines(corpus(texts), run=run, long_line=long_line).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows} == dict(enumerate(_without_repeated_lines(texts, run, long_line)))
