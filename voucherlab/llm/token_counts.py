"""Count tokens per section of a document without cutting the text for the tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voucherlab.llm.byte_bpe import share_tokenizer, tokenizer_of, tokenizer_path
from voucherlab.llm.tables import id_and_text
from voucherlab.llm.wordhash import text_slices
from voucherlab.sources.tables import table_path


def _sections(text: str, separator: str) -> np.ndarray:
    """Where each section starts, and the end of the text; a separator belongs to the section it ends."""
    sizes = [len(part) + len(separator) for part in text.split(separator)]
    borders = np.cumsum([0, *sizes])
    borders[-1] = len(text)
    return borders[:-1] if len(borders) > 2 and borders[-2] == len(text) else borders


def section_token_counts(
    documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n"
) -> DataFrame:
    """Tokens of each section of every text, encoded as a whole with the tokenizer file at ``path``.

    A section ends with ``separator`` or with the text. Token and section spans are
    joined by character. A token that crosses a border counts for the section that
    holds its first character, so the counts of a text add up to its tokens.

    Returns for each input row a row per section: the key, ``section`` (from 0),
    ``first_char``, ``n_chars``, ``n_tokens`` and ``n_crossing`` (tokens of the
    section that end in a later one). An empty or null text is one empty section.
    """
    shared = share_tokenizer(documents.sparkSession, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer_of(shared)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                texts = [x or "" for x in batch["text"].slice(a, b - a).to_pylist()]
                rows = []
                for text, ids in zip(texts, bpe.encode(texts)):
                    borders = _sections(text, separator)
                    starts, _ = bpe.starts(text, ids)
                    cuts = np.searchsorted(starts, borders[1:-1])
                    counts = np.diff([0, *cuts, len(starts)])
                    ends = np.append(starts[1:], len(text))[np.maximum(np.append(cuts, len(starts)) - 1, 0)] if len(starts) else borders[1:]
                    rows.append((borders[:-1], np.diff(borders), counts, (counts > 0) & (ends > borders[1:])))
                first, chars, counts, crossing = (np.concatenate(x).astype(np.int64) for x in zip(*rows))
                size = [len(x[0]) for x in rows]
                columns = {
                    "id": batch["id"].slice(a, b - a).take(pa.array(np.repeat(np.arange(len(size)), size))),
                    "section": np.concatenate([np.arange(n) for n in size]),
                    "first_char": first,
                    "n_chars": chars,
                    "n_tokens": counts,
                    "n_crossing": crossing,
                }
                yield pa.RecordBatch.from_pydict(columns)

    texts = id_and_text(documents, id_col, text_col)
    key_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {key_type}, section long, first_char long, n_chars long, n_tokens long, n_crossing long"
    return texts.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def paragraph_token_counts(spark, data_dir: str) -> DataFrame:
    """Tokens of each paragraph of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return section_token_counts(documents, tokenizer_path("byte_bpe_50k.json"))
