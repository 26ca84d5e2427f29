"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, id long, chunk string, ids string, n_words string, kept string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from texts; extra columns bear names that operators use themselves."""

    def build(texts, first_id=0, source="host", lang="en"):
        rows = [(k, text, source, lang, 7, "x", "y", "z", None) for k, text in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, nulls, empty, blank, short and very long texts (all made up)."""
    rng = random.Random(5)
    words = ["ana", "bel", "çor", "dun,", "ERA", "fo-fi", "日本", "g", "h’i", "…"]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) + str(rng.randrange(40)) for _ in range(n)]

    passage, base = prose(60), prose(120)
    texts = [" ".join(prose(20) + passage + prose(rng.randrange(30))) for _ in range(6)]
    texts += [" ".join(base)] * 3
    for k in range(6):
        near = list(base)
        near[10 + k * 9] = "changed"
        texts.append("\n".join([" ".join(near[:50]), " ".join(near[50:])]))
    texts += [None, "", " \t\n ", "one", "one", "One two three", "é", "a" * 5000, " ".join(["again"] * 90), "\n".join(["same line here"] * 8)]
    texts.append(" ".join(prose(3000)) + "\n" + " ".join(passage))
    return texts


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case, all else as it is."""
    return text.translate({c: c + 32 for c in range(65, 91)})
