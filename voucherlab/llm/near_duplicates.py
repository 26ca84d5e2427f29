"""Exact similarity join of documents on their word shingles.

Two sets can only be similar if they share one of their rarest shingles. The
index lists the documents of each such shingle with its position in the
document's order from rare to frequent. The join uses relations between sets to
skip most of a list:

* Equal sets are joined once, through their smallest key.
* A position bounds what two documents can still share. Lists are cut into
  blocks by size, and a document only looks at blocks within that bound.
* Each document is first compared with the most central one of its lists. Those
  similar to it are linked already, so that among them nothing is compared any
  more; only documents outside the largest linked group of a list look further.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.census import COUNTS, Codes, chunk_counts, corpus_codes
from voucherlab.llm.components import connected_components
from voucherlab.llm.tables import every_share, id_and_text, in_chunks, share_of, staged
from voucherlab.llm.wordhash import split_words, text_slices
from voucherlab.sources.tables import table_path

TOKEN_BYTES = 6
BAND_WIDTH = 0.02


def shingle_sets(texts: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text with fewer words is one shingle."""
    sets = []
    for a, b in text_slices(texts):
        found = split_words(texts.slice(a, b - a), lower_ascii=True)
        size = np.diff(found.first)
        parts = []
        for length in range(1, words + 1):
            at, hashes = found.windows(length)
            if length < words:
                whole = size[found.text[at]] == length
                at, hashes = at[whole], hashes[whole]
            parts.append((at, hashes))
        at, hashes = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(at, kind="stable")
        cuts = np.searchsorted(at[order], found.first)
        hashes = hashes[order]
        sets += [np.unique(hashes[i:j]) for i, j in zip(cuts, cuts[1:])]
    return sets


def _index(texts: DataFrame, chunks: int, words: int, percent: int) -> DataFrame:
    """One row per document: set size, signature, its rarest shingles with their positions, and all that others hold too."""
    by_chunk = texts.groupBy("chunk")

    def count(rows: pa.Table) -> pa.Table:
        return chunk_counts(rows["chunk"][0].as_py(), np.concatenate(shingle_sets(rows["text"], words)), chunks, TOKEN_BYTES)

    def index(rows: pa.Table, codes: pa.Table) -> pa.Table:
        sets = shingle_sets(rows["text"], words)
        code_of = Codes(codes, np.concatenate(sets), TOKEN_BYTES)
        out = {"n": [], "signature": [], "rare": [], "position": [], "shared": []}
        for tokens in sets:
            n = len(tokens)
            codes_here = code_of(tokens)
            order = np.argsort(codes_here, kind="stable")[: n - -(-percent * n // 100) + 1] if n else np.empty(0, np.int64)
            position = np.flatnonzero(codes_here[order])
            out["n"].append(n)
            out["signature"].append(f"{n} {int(np.bitwise_xor.reduce(tokens)):x} {int(np.sum(tokens * (tokens | np.uint64(1)))):x}" if n else None)
            out["rare"].append(tokens[order[position]].view(np.int64))
            out["position"].append(position.astype(np.int32))
            out["shared"].append(tokens[codes_here > 0].view(np.int64) if len(position) else np.empty(0, np.int64))
        kinds = {"n": pa.int64(), "signature": pa.string(), "rare": pa.list_(pa.int64()), "position": pa.list_(pa.int32()), "shared": pa.list_(pa.int64())}
        return pa.table({"id": rows["id"]} | {k: pa.array(v, kinds[k]) for k, v in out.items()})

    codes = corpus_codes(by_chunk.applyInArrow(count, COUNTS), TOKEN_BYTES)
    key_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {key_type}, n long, signature string, rare array<long>, position array<int>, shared array<long>"
    return by_chunk.cogroup(codes.groupBy("chunk")).applyInArrow(index, schema)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    for side in ("b", "a"):  # a document that many are compared with is b: its set joins light rows
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shared").alias(f"shared_{side}")), side)
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return pairs.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _can_be_similar(percent: int) -> F.Column:
    """Whether the documents ``a`` and ``b`` of a list can share enough, given what is left from their positions on."""
    need = F.col("n_a") + F.col("n_b")
    return F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b")) * (100 + percent) >= percent * need


def _side(entries: DataFrame, side: str, *more: str) -> DataFrame:
    return entries.select("token", *more, *[F.col(c).alias(f"{x}_{side}") for c, x in (("id", "id"), ("n", "n"), ("position", "position"), ("component", "component")) if c in entries.columns])


def near_duplicate_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    A document's set holds its distinct shingles of ``words`` consecutive words,
    with A-Z lower-cased; a text with fewer words is one shingle. Two documents
    link when their sets' Jaccard similarity is at least ``percent`` / 100. All
    such links count, however many documents share a text or a passage.

    Returns one row for each input row: the key, ``n_shingles`` and
    ``component_id``, the smallest key that can be reached over links. Null texts
    and texts without words have an empty set and link with nothing. Rows that
    repeat a key are one node of the graph; rows without a key get no component.
    """
    texts, chunks = in_chunks(id_and_text(documents, id_col, text_col))
    index = staged(_index(texts, chunks, words, percent), "shingle-index")
    keyed = index.where("id is not null")
    same = keyed.where("signature is not null").groupBy("signature").agg(F.min("id").alias("first"), F.count("*").alias("members"))
    same = same.where("members > 1").select("signature", "first", every_share().alias("share"))  # a set of very many documents is joined in shares
    copies = keyed.withColumn("share", share_of("id")).join(same, ["signature", "share"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"), "signature")
    copies = staged(copies.distinct(), "equal-sets")
    sets = keyed.where("size(rare) > 0").join(copies.select(F.col("a").alias("id"), "signature"), ["id", "signature"], "left_anti")
    sets = staged(sets, "distinct-sets")

    entries = sets.select("id", "n", F.explode(F.arrays_zip("rare", "position")).alias("entry"))
    entries = entries.select("id", "n", F.col("entry.rare").alias("token"), F.col("entry.position").alias("position"))
    central = F.min(F.struct((F.col("position") / F.col("n")).alias("depth"), "id", "n", "position"))
    centres = entries.groupBy("token").agg(central.alias("c"), F.count("*").alias("listed")).where("listed > 1").select("token", "c.*")
    first = _side(entries, "a").join(_side(centres, "b"), "token").where("id_a <> id_b").where(_can_be_similar(percent))
    links = staged(_similar(first.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), sets, percent), "central-links")

    known = staged(connected_components(links), "linked")
    entries = entries.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = entries.groupBy("token", "component").agg(F.count("*").alias("members"))
    largest = groups.groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups"))
    open_lists = largest.where("groups > 1").drop("groups")
    entries = staged(entries.join(open_lists, "token"), "open-lists")

    def band(n: F.Column) -> F.Column:
        return F.floor(F.log(n) / math.log(1 + BAND_WIDTH))

    reach = F.col("n") - F.col("position")
    most = F.least(F.floor(reach * (100 + percent) / percent) - F.col("n"), F.floor(F.col("n") * 100 / percent))
    least = F.ceil(F.col("n") * percent / 100)
    outside = entries.where("component <> largest").where(most >= least)
    outside = outside.withColumn("band", F.explode(F.sequence(band(least), band(most))))
    inside = entries.withColumn("band", band(F.col("n")))
    pairs = _side(outside, "a", "band").join(_side(inside, "b", "band"), ["token", "band"])
    pairs = pairs.where("component_a <> component_b").where(_can_be_similar(percent))
    pairs = pairs.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()
    more = _similar(pairs, sets, percent)

    components = connected_components(copies.select("a", "b").union(links).union(more))
    result = index.select("id", F.col("n").alias("n_shingles")).join(components.withColumnRenamed("node", "id"), "id", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def ngram_jaccard_components(spark, data_dir: str) -> DataFrame:
    """Each document's shingle count and its group of near copies: four-word shingles, similarity of 0.85 or more."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_components(documents, words=4, percent=85)
