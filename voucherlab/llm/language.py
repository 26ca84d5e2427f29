"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and scaled
to length 1. Each language is described by a few cluster centres, since its texts
differ in topic and form; a text gets the language of the nearest centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.wordhash import NOT_ALPHANUMERIC, mix, text_buffer, text_slices
from voucherlab.sources.tables import table_path

BUCKETS = 4096
UNDETERMINED = "und"
_ROWS = 256


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed sequence occurs in each text; all but letters and digits count as space."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, offsets = text_buffer(padded)
    data = np.where(NOT_ALPHANUMERIC[data], 32, data).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & (codes != 0x202020)
    buckets = mix(codes[inside].astype(np.uint64)) >> np.uint64(64 - 12)
    places = text[:-2][inside] * BUCKETS + buckets.astype(np.int64)
    return np.bincount(places, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weighted = (np.log1p(_counts(texts)) * idf).astype(np.float32)
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, count: int, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, begun with texts from the most typical to the least: centres, and the lowest similarity of the nearest 99% of each centre's texts."""
    by_likeness = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = vectors[by_likeness[(2 * np.arange(min(count, len(vectors))) + 1) * len(vectors) // (2 * min(count, len(vectors)))]]
    for _ in range(steps):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-9), centres)
    similar = vectors @ centres.T
    nearest = np.argmax(similar, axis=1)
    floor = [np.quantile(similar[nearest == k, k], 0.01) if (nearest == k).any() else 1.0 for k in range(len(centres))]
    return centres.astype(np.float32), np.array(floor, np.float32)


@dataclass
class LanguageModel:
    """Centres with their languages, commonest language first, and the similarity below which a text is rejected."""

    languages: list[str]
    centres: np.ndarray
    floor: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 4, sample: int = 1000) -> LanguageModel:
    """Learn the languages of ``labelled``; rows with a null text or language are ignored.

    Sequence frequencies come from all labelled rows. The centres of a language are
    fitted to about ``sample`` of its distinct texts, chosen by a hash of the text, so
    that copies count once. Without a labelled row, the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = rows.groupBy("lang").agg(F.count("*").alias("texts"), F.count_distinct(F.xxhash64("text")).alias("distinct")).collect()
    sizes = {r.lang: r.texts for r in counted}
    if not sizes:
        return LanguageModel([], np.empty((0, BUCKETS), np.float32), np.empty(0), np.ones(BUCKETS))

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in text_slices(batch["text"], max_rows=_ROWS):
                total += np.count_nonzero(_counts(batch["text"].slice(a, b - a)), axis=0)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "texts": total})

    found = rows.select("text").mapInArrow(document_counts, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    held = np.zeros(BUCKETS)
    for r in found.collect():
        held[r.bucket] = r.texts
    idf = np.log((1 + sum(sizes.values())) / (1 + held)) + 0.1

    def centres(texts: pa.Table) -> pa.Table:
        column = texts["text"].combine_chunks()
        vectors = np.concatenate([_vectors(column.slice(a, b - a), idf) for a, b in text_slices(column, max_rows=_ROWS)])
        found, floor = _clusters(vectors, clusters)
        return pa.table({"lang": [texts["lang"][0].as_py()] * len(found), "centre": [c.tobytes() for c in found], "floor": floor.astype(float)})

    share = F.create_map(*[F.lit(x) for r in counted for x in (r.lang, min(1.0, sample / r.distinct))])
    place = F.xxhash64("text") / 2.0**64 + 0.5
    chosen = rows.where(place <= share[F.col("lang")]).distinct()
    fitted = chosen.groupBy("lang").applyInArrow(centres, "lang string, centre binary, floor double").collect()
    fitted.sort(key=lambda r: (-sizes[r.lang], r.lang))
    return LanguageModel(
        [r.lang for r in fitted], np.stack([np.frombuffer(r.centre, np.float32) for r in fitted]), np.array([r.floor for r in fitted]), idf
    )


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row for each input row: the key, ``lang_pred``, ``score`` (cosine
    similarity to the nearest centre, 0 to 1) and ``rejected``, true where the text
    is farther from that centre than 99% of the texts it was fitted to. A null text
    or one without a letter is ``und`` with score 0, and rejected; so is every text if
    the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages, centres, floor = model.languages, model.centres, model.floor
        if not languages:
            languages, centres, floor = [UNDETERMINED], np.zeros((1, BUCKETS), np.float32), np.ones(1)
        for batch in batches:
            for a, b in text_slices(batch["text"], max_rows=_ROWS):
                part = batch.slice(a, b - a)
                similar = _vectors(part["text"], model.idf) @ centres.T
                nearest = np.argmax(similar, axis=1)
                score = np.clip(similar[np.arange(len(nearest)), nearest], 0, 1).astype(float)
                written = part["written"].to_numpy(zero_copy_only=False)
                columns = {
                    "id": part["id"],
                    "lang_pred": [languages[k] if w else UNDETERMINED for k, w in zip(nearest, written)],
                    "score": np.where(written, score, 0.0),
                    "rejected": ~written | (score < floor[nearest]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    written = F.coalesce(F.col(text_col).rlike(r"\p{L}") & bool(model.languages), F.lit(False)).alias("written")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), written)
    key_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(identify, f"id {key_type}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
