"""Tables that the corpus operators share: document columns, chunks of text and staged results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.sources.sinks import workspace

CHUNK_BYTES = 4 << 20
SHARES = 16


def id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, as ``id`` and ``text``; other columns cannot clash with an operator's own."""
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def in_chunks(texts: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Deal rows of ``id_and_text`` into chunks of about ``chunk_bytes`` of text; also return their number.

    The size of all texts is measured, so chunks stay as small however large the
    table is. Rows that repeat both key and text fall into one chunk.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // chunk_bytes + 1
    return texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks))), chunks


def share_of(key: str) -> Column:
    """One of ``SHARES`` shares for each key, so that a join value that very many rows hold is spread over tasks."""
    return F.pmod(F.xxhash64(key), F.lit(SHARES))


def every_share() -> Column:
    """A row for each share: for the other side of a join on ``share_of``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long")))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared workspace and return the stored rows.

    Results that several later steps read are stored instead of cached, so the
    loss of an executor costs nothing, and joins know their size. The folder is
    new for each call and belongs to the session's checkpoint folder.
    """
    path = workspace(df.sparkSession, "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
