"""How often tokens occur in a whole corpus, answered chunk by chunk.

A token is a 64-bit hash. Each chunk of documents sends its distinct tokens
with their counts, packed by hash range, and gets one byte back for each of
them, in the same order. A token that a third of all documents hold arrives
once per chunk, so no hash range grows with a token's frequency.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COUNTS = "part long, chunk long, tokens binary, counts binary"
CODES = "chunk long, part long, codes binary"


def shorten(tokens: np.ndarray, width: int) -> np.ndarray:
    """The leading ``width`` bytes of 64-bit tokens."""
    return tokens >> np.uint64(64 - 8 * width)


def chunk_counts(chunk: int, tokens: np.ndarray, parts: int, width: int) -> pa.Table:
    """Rows of ``COUNTS`` for all tokens of one chunk, repeated ones included."""
    distinct, counts = np.unique(shorten(tokens, width), return_counts=True)
    part = ((distinct >> np.uint64(8 * width - 32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)] if len(part) else [0]
    packed = distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    counts = np.minimum(counts, 255).astype(np.uint8)
    spans = list(zip(cuts, cuts[1:]))
    return pa.table(
        {
            "part": pa.array([int(part[a]) for a, _ in spans], pa.int64()),
            "chunk": pa.array([chunk] * len(spans), pa.int64()),
            "tokens": pa.array([packed[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def corpus_codes(counts: DataFrame, width: int) -> DataFrame:
    """Turn rows of ``COUNTS`` into rows of ``CODES``: 0 for tokens that occur once, else 8 * log2 of the count."""

    def add_up(rows: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x, np.uint8).reshape(-1, width) for x in rows["tokens"].to_pylist()]
        tokens = np.zeros((sum(map(len, packed)), 8), np.uint8)
        tokens[:, :width] = np.concatenate(packed)
        found = np.concatenate([np.frombuffer(x, np.uint8) for x in rows["counts"].to_pylist()])
        _, place = np.unique(tokens.view("<u8").ravel(), return_inverse=True)
        total = np.bincount(place, found)
        codes = np.minimum(np.round(8 * np.log2(total)), 255).astype(np.uint8)[place]
        cuts = np.cumsum([0, *map(len, packed)])
        return pa.table(
            {
                "chunk": rows["chunk"],
                "part": rows["part"],
                "codes": pa.array([codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    return counts.groupBy("part").applyInArrow(add_up, CODES)


def codes_of(rows: pa.Table, tokens: np.ndarray, width: int) -> np.ndarray:
    """The code of each of the tokens that a chunk sent, repeated ones included."""
    answers = dict(zip(rows["part"].to_pylist(), rows["codes"].to_pylist()))
    tokens = shorten(tokens, width)
    order = np.argsort(tokens)
    place = np.cumsum(np.diff(tokens[order], prepend=tokens[order][:1]) != 0)
    codes = np.empty(len(tokens), np.uint8)
    codes[order] = np.frombuffer(b"".join(answers[k] for k in sorted(answers)), np.uint8)[place]
    return codes


class Codes:
    """The answers for one chunk, looked up by token."""

    def __init__(self, rows: pa.Table, tokens: np.ndarray, width: int):
        order = np.argsort(rows["part"].to_numpy())
        answers = rows["codes"].to_pylist()
        self._codes = np.frombuffer(b"".join(answers[k] for k in order), np.uint8)
        self._tokens = np.unique(shorten(tokens, width))
        self._width = width

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        """The code of each token; all must be among the chunk's tokens."""
        return self._codes[np.searchsorted(self._tokens, shorten(tokens, self._width))]
