"""Remove word sequences that occur more than once in a corpus.

Two equal windows of ``words`` words lie at unrelated positions of their
documents. Positions of a difference cover modulo ``PERIOD`` have, for any two
positions, a common shift of less than ``PERIOD`` that puts both on the cover.
So it is enough to hash short anchors at cover positions, about a quarter of
all: two equal windows share an aligned anchor. Only windows around anchors that
occur again are then hashed in full and judged by their own count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.census import CODES, COUNTS, Codes, chunk_counts, corpus_codes
from voucherlab.llm.tables import id_and_text, in_chunks
from voucherlab.llm.wordhash import Words, split_words, text_slices
from voucherlab.sources.tables import table_path

PERIOD = 21
COVER = [0, 1, 4, 14, 16]

ANCHOR_BYTES = 6
WINDOW_BYTES = 8


def _marked(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _anchors(found: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = found.windows(words - PERIOD + 1)
    place = (at - found.first[found.text[at]]) % PERIOD
    on_cover = np.isin(place, COVER)
    return at[on_cover], hashes[on_cover]


def _all_anchors(texts: pa.ChunkedArray, words: int) -> np.ndarray:
    found = [_anchors(split_words(texts.slice(a, b - a)), words)[1] for a, b in text_slices(texts)]
    return np.concatenate([np.empty(0, np.uint64), *found])


def _candidates(texts: pa.ChunkedArray, words: int, repeated: Codes) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """For each slice of texts, its words and the windows that hold an anchor found again."""
    for a, b in text_slices(texts):
        found = split_words(texts.slice(a, b - a))
        at, hashes = _anchors(found, words)
        at = at[repeated(hashes) > 0]
        near = _marked(np.maximum(at - PERIOD + 1, 0), at + 1, len(found.hash))
        starts, windows = found.windows(words)
        yield found, starts[near[starts]], windows[near[starts]]


def _kept_texts(found: Words, removed: np.ndarray) -> pa.Array:
    """The words that stay, joined by one space."""
    size = np.bincount(found.text[~removed], minlength=len(found.first) - 1)
    kept = np.flatnonzero(~removed)
    last = np.cumsum(size)[size > 0] - 1
    joined = np.delete(kept, last)
    data = found.data.copy()
    data[found.end[joined]] = 32
    span_end = found.end[kept]
    span_end[np.searchsorted(kept, joined)] += 1
    stays = _marked(found.start[kept], span_end, len(data))
    sizes = np.bincount(found.text[kept], span_end - found.start[kept], len(size)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])]
    return pa.Array.from_buffers(pa.large_string(), len(size), buffers).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 35) -> DataFrame:
    """Every document without the words of passages that occur anywhere else.

    A word goes if it lies in a window of ``words`` consecutive words whose
    sequence also starts at another place, in the same document or another; all
    places count, the first included. Words are runs of bytes other than ASCII
    white space, compared as they are.

    Returns one row for each input row: the key, ``text`` (the words that stay,
    joined by one space), ``n_words`` and ``n_removed``. A null text has no words
    and gives an empty text; shorter texts than a window stay whole. Rows that
    repeat a key are texts of their own.
    """
    if words <= PERIOD:
        raise ValueError(f"words must be over {PERIOD}")
    texts, chunks = in_chunks(id_and_text(documents, id_col, text_col))
    by_chunk = texts.groupBy("chunk")

    def count_anchors(rows: pa.Table) -> pa.Table:
        return chunk_counts(rows["chunk"][0].as_py(), _all_anchors(rows["text"], words), chunks, ANCHOR_BYTES)

    anchor_codes = corpus_codes(by_chunk.applyInArrow(count_anchors, COUNTS), ANCHOR_BYTES)

    def windows(rows: pa.Table, codes: pa.Table) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        return _candidates(rows["text"], words, Codes(codes, _all_anchors(rows["text"], words), ANCHOR_BYTES))

    def count_windows(rows: pa.Table, codes: pa.Table) -> pa.Table:
        found = [hashes for _, _, hashes in windows(rows, codes)]
        return chunk_counts(rows["chunk"][0].as_py(), np.concatenate(found), chunks, WINDOW_BYTES)

    counted = by_chunk.cogroup(anchor_codes.groupBy("chunk")).applyInArrow(count_windows, COUNTS)
    window_codes = corpus_codes(counted, WINDOW_BYTES)

    def remove(rows: pa.Table, codes: pa.Table) -> pa.Table:
        of_anchors = codes.filter(pc.equal(codes["step"], 1))
        found = list(windows(rows, of_anchors))
        hashes = np.concatenate([x for _, _, x in found])
        repeated = Codes(codes.filter(pc.equal(codes["step"], 2)), hashes, WINDOW_BYTES)
        kept, n_words, n_removed = [], [], []
        for text_words, starts, tokens in found:
            starts = starts[repeated(tokens) > 0]
            removed = _marked(starts, starts + words, len(text_words.hash))
            kept.append(_kept_texts(text_words, removed))
            n_words.append(np.diff(text_words.first))
            n_removed.append(np.bincount(text_words.text[removed], minlength=len(n_words[-1])))
        return pa.table({"id": rows["id"], "text": pa.chunked_array(kept), "n_words": np.concatenate(n_words).astype(np.int64), "n_removed": np.concatenate(n_removed).astype(np.int64)})

    codes = anchor_codes.withColumn("step", F.lit(1)).unionByName(window_codes.withColumn("step", F.lit(2)))
    key_type = texts.schema["id"].dataType.simpleString()
    result = by_chunk.cogroup(codes.groupBy("chunk")).applyInArrow(remove, f"id {key_type}, text string, n_words long, n_removed long")
    return result.withColumnRenamed("id", id_col)


def substring_dedup(spark, data_dir: str) -> DataFrame:
    """Each document's word counts and the digest of what is left without passages of 35 words found elsewhere."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    kept = remove_repeated_passages(documents, words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
