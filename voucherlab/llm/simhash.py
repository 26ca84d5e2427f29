"""Group texts whose SimHash fingerprints differ in a few bits only.

Fingerprints meet at anchors. These are the codewords of a covering code: every
pattern of bits lies within the code's radius of some codeword. The code joins two
perfect binary Golay codes of 23 bits and two Hamming codes of 7, which gives 2^32
anchors; the last 4 bits only count when fingerprints are compared. With so many,
fingerprints that are not alike rarely share an anchor.

Take two fingerprints that differ in ``bits`` bits, and a pattern between them,
half of the way from each. Its anchor is within the radius and half of ``bits``
of both. So each fingerprint is copied to all anchors within the radius and half
of ``bits``, and compared there. If that is no whole number, one of the two has an
even and the other an odd number of set bits; only the odd one goes the longer half.
For 3 bits this makes about 15 and 125 copies.

A large group of near copies fills an anchor with fingerprints that are all alike.
Each is first compared with the one closest to the anchor. Those linked that way
are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from voucherlab.llm.components import connected_components
from voucherlab.llm.tables import id_and_text, staged
from voucherlab.sources.tables import table_path

SEED = 42
SLICE = 1 << 16
DEALT = 1 << 15

# Perfect codes, one for each part of a fingerprint from the lowest bits on: length, radius,
# and the polynomial whose multiples are the codewords (a bit for each power of x).
GOLAY = (23, 3, 0b101011100011)
HAMMING = (7, 1, 0b1011)
CODES = (GOLAY, GOLAY, HAMMING, HAMMING)


def fingerprint(text: bytes, words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(islice(found, k, None) for k in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, SLICE), "<u8")):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _remainders(values: np.ndarray, code: tuple[int, int, int]) -> np.ndarray:
    """What is left of polynomials after division by the code's own: 0 for codewords."""
    length, _, generator = code
    size = generator.bit_length()
    for bit in range(length - 1, size - 2, -1):
        values = np.where(values >> bit & 1, values ^ (generator << (bit - size + 1)), values)
    return values


@lru_cache(maxsize=8)
def _changes(code: tuple[int, int, int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Changes of up to ``reach`` bits more than the radius, by remainder and steps beyond the radius, and where each such group starts."""
    length, radius, generator = code
    changes = [sum(1 << b for b in bits) for n in range(radius + reach + 1) for bits in combinations(range(length), n)]
    changes = np.array(changes, np.int64)
    steps = np.maximum(np.bitwise_count(changes).astype(np.int64) - radius, 0)
    group = _remainders(changes, code) * (reach + 1) + steps
    order = np.argsort(group, kind="stable")
    groups = (reach + 1) << (generator.bit_length() - 1)
    return changes[order], np.searchsorted(group[order], np.arange(groups + 1))


def _codewords(values: np.ndarray, code: tuple[int, int, int], steps: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords that are ``steps`` beyond the radius from each value, with the value's place."""
    changes, starts = _changes(code, reach)
    group = _remainders(values, code) * (reach + 1) + steps
    first, count = starts[group], starts[group + 1] - starts[group]
    place = np.repeat(np.arange(len(values)), count)
    offset = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
    return place, values[place] ^ changes[first[place] + offset]


def anchors(fingerprints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within ``reach`` steps beyond the radius: place of the fingerprint, anchor, steps.

    A codeword follows from its upper bits, those above the code's check bits. An anchor
    is made of these, so it has 32 bits.
    """
    place, anchor, steps = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64), np.zeros(len(fingerprints), np.int32)
    shift = width = 0
    for code in CODES:
        checks = code[2].bit_length() - 1
        found = []
        for more in range(reach + 1):
            open_ = np.flatnonzero(steps + more <= reach)
            part = fingerprints[place[open_]] >> shift & (1 << code[0]) - 1
            inner, codeword = _codewords(part, code, more, reach)
            inner = open_[inner]
            found.append((place[inner], anchor[inner] | codeword >> checks << width, steps[inner] + np.int32(more)))
        place, anchor, steps = (np.concatenate(x) for x in zip(*found))
        shift += code[0]
        width += code[0] - checks
    return place, anchor, steps


def _fingerprints(texts: DataFrame, words: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "bits"])

    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, bits long")


def _entries(distinct: DataFrame, bits: int) -> DataFrame:
    """Each fingerprint at each of its anchors, so that those up to ``bits`` bits apart share one.

    Copies are many times the fingerprints, so a task gets about ``DEALT`` fingerprints only.
    """

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["bits"].to_numpy()
            odd = np.bitwise_count(values.view(np.uint64)) % 2 == 1
            for mine, reach in ((values[~odd], bits // 2), (values[odd], bits - bits // 2)):
                for k in range(0, len(mine), 1000):
                    place, anchor, steps = anchors(mine[k : k + 1000], reach)
                    yield pa.RecordBatch.from_pydict({"bits": mine[k + place], "anchor": anchor, "steps": steps})

    dealt = distinct.select("bits").repartition(distinct.count() // DEALT + 1, "bits")
    return dealt.mapInArrow(copies, "bits long, anchor long, steps int")


def _shared_anchors(distinct: DataFrame, bits: int) -> DataFrame:
    """The entries of anchors that hold several fingerprints, with ``centre``, the fingerprint closest to the anchor."""
    anchor = Window.partitionBy("anchor")
    entries = _entries(distinct, bits).withColumns({"centre": F.min(F.struct("steps", "bits")).over(anchor), "n": F.count("*").over(anchor)})
    return entries.where("n > 1").select("anchor", "bits", "steps", F.col("centre.bits").alias("centre"))


def _links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints which can be reached over differences of up to ``bits`` bits."""
    entries = staged(_shared_anchors(distinct, bits), "shared-anchors")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    central = entries.select(F.col("bits").alias("a"), F.col("centre").alias("b")).where(F.col("a") != F.col("b")).where(close)
    central = staged(central.distinct(), "central-links")
    entries = entries.drop("centre")

    known = connected_components(central).withColumnRenamed("node", "bits")
    entries = entries.join(known, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    groups = entries.groupBy("anchor", "component").agg(F.count("*").alias("members"))
    largest = groups.groupBy("anchor").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups"))
    entries = staged(entries.join(largest.where("groups > 1").drop("groups"), "anchor"), "open-anchors")
    a, b = (entries.select("anchor", "largest", *[F.col(c).alias(new) for c, new in names.items()]) for names in (
        {"bits": "a", "steps": "steps_a", "component": "component_a"}, {"bits": "b", "steps": "steps_b", "component": "component_b"},
    ))
    pairs = a.where("component_a <> largest").join(b.drop("largest"), "anchor").where("component_a <> component_b")
    return central.union(pairs.where(F.col("steps_a") + F.col("steps_b") <= bits).where(close).select("a", "b"))


def simhash_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, bits: int = 3) -> DataFrame:
    """Group documents that are linked by fingerprints which differ in at most ``bits`` bits.

    Fingerprints are made of shingles of ``words`` consecutive words, repeats
    included, with A-Z lower-cased; a text with fewer words is one shingle.

    Returns one row for each input row: the key, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest key that can be reached over links.
    Null texts and texts without words have the fingerprint zero, which links like
    any other. Rows that repeat a key are texts of their own; rows without a key
    take part and get the key of their group, if it has one.
    """
    found = staged(_fingerprints(id_and_text(documents, id_col, text_col), words), "fingerprints")
    distinct = staged(found.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(_links(distinct, bits)).withColumnRenamed("node", "bits")
    groups = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    keys = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = staged(groups.join(keys, "component").select("bits", "component_id"), "fingerprint-groups")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return found.join(groups, "bits").select(F.col("id").alias(id_col), digits, "component_id")


def simhash_groups(spark, data_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its group of fingerprints at most three bits apart."""
    return simhash_components(spark.read.parquet(table_path(data_dir, "documents")), words=3)
