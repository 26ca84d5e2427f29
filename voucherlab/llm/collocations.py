"""Find phrases whose parts mostly occur together, per language.

Nearly every sequence of three or four words of a corpus occurs just once, so
phrases are counted as fingerprints, and only frequent ones are ever written out:

1. Each chunk of texts hashes its words and word pairs by prefix polynomials and
   learns which of them are frequent in the whole corpus.
2. A longer phrase can only be frequent if all its pairs are. The fingerprints that
   are left are added up, each with the chunk that it occurs in as a pointer. Phrases
   that share a fingerprint are told apart by their text: within a chunk word by
   word, between chunks by a second hash of the text.
3. The chunk that a frequent fingerprint points to writes out the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from voucherlab.llm.census import COUNTS, chunk_counts, codes_of, corpus_codes
from voucherlab.llm.tables import in_chunks, staged
from voucherlab.llm.wordhash import WHITE_SPACE, Words, mix, split_words, text_slices
from voucherlab.sources.tables import table_path

PAIR_BYTES = 6
KEY = np.dtype([("fingerprint", "<u8"), ("text", "<u4")])
KEYS = "part long, chunk long, keys binary, counts binary"
FOUND = "chunk long, keys binary, counts binary"
PHRASES = "lang string, words int, phrase string, count long"


def _between_pieces() -> np.ndarray:
    found = np.zeros(256, bool)
    found[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
    return found


# No phrase runs across punctuation or a line break.
BORDERS = _between_pieces()


class Chunk:
    """The words of a chunk of texts, and the fingerprints of its phrases."""

    def __init__(self, rows: pa.Table):
        texts, slices, at, words = rows["text"], [], 0, 0
        self.size = []
        for a, b in text_slices(texts):
            found = split_words(texts.slice(a, b - a), WHITE_SPACE | BORDERS, lower_ascii=True)
            piece = np.cumsum(BORDERS[found.data], dtype=np.int32)[found.start]
            first = np.union1d(found.first, np.flatnonzero(np.diff(piece)) + 1)
            slices.append((found.data, first[:-1] + words, found.start + at, found.end + at, found.hash))
            self.size.append(np.diff(found.first))
            at, words = at + len(found.data), words + len(found.hash)
        data, first, start, end, hashes = (np.concatenate(x) for x in zip(*slices))
        self.found = Words(data, np.append(first, words), start, end, hashes)
        self.size = np.concatenate(self.size)
        self.lang = rows["lang"].to_pylist()
        salts = np.array([xxh64_intdigest(lang) for lang in self.lang], np.uint64)
        self._salt = np.repeat(salts, self.size)
        self._text = bytes(data).lower()

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every phrase of ``length`` words; equal phrases of two languages differ."""
        at, hashes = self.found.windows(length)
        return at, mix(hashes ^ self._salt[at])

    def pairs(self) -> np.ndarray:
        """Fingerprints of all words and word pairs."""
        return np.concatenate([self.phrases(1)[1], self.phrases(2)[1]])

    def written(self, first: np.ndarray, length: int) -> list[bytes]:
        """The phrases that start at ``first``, in lower case, their words joined by one space."""
        spans = zip(self.found.start[first].tolist(), self.found.end[first + length - 1].tolist())
        return [b" ".join(self._text[a:b].split()) for a, b in spans]

    @cached_property
    def number(self) -> np.ndarray:
        """A number for each word, equal only for equal words."""
        n = len(self.found.hash)
        if not n:
            return np.empty(0, np.int64)
        borders = np.stack([self.found.start, self.found.end], axis=1).ravel()
        spans = pa.Array.from_buffers(pa.large_binary(), 2 * n - 1, [None, pa.py_buffer(borders), pa.py_buffer(self._text)])
        return spans.take(pa.array(np.arange(0, 2 * n, 2))).dictionary_encode().indices.to_numpy()

    def distinct(self, at: np.ndarray, hashes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """The different phrases among those that start at ``at``: keys, counts, places and texts.

        Phrases that share a fingerprint come one after the other.
        """
        while len(at):
            fingerprints, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            same = np.all([self.number[at + k] == self.number[at[one] + k][which] for k in range(length)], axis=0)
            texts = self.written(at[one], length)
            keys = np.empty(len(one), KEY)
            keys["fingerprint"], keys["text"] = fingerprints, list(map(xxh32_intdigest, texts))
            yield keys, np.bincount(which[same], minlength=len(one)).astype(np.uint32), at[one], texts
            at, hashes = at[~same], hashes[~same]

    def candidates(self, codes: np.ndarray, least: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of the different phrases whose words and pairs all have a code of ``least`` or more."""
        often = codes >= least
        pair = np.zeros(len(self.number), bool)
        keys, counts = [np.empty(0, KEY)], [np.empty(0, np.uint32)]
        for length in range(1, longest + 1):
            at, hashes = self.phrases(length)
            if length <= 2:
                chosen, often = often[: len(at)], often[len(at) :]
                if length == 2:
                    pair[at[chosen]] = True
            else:
                chosen = np.all([pair[at + k] for k in range(length - 1)], axis=0)
            for key, count, _, _ in self.distinct(at[chosen], hashes[chosen], length):
                keys.append(key)
                counts.append(count)
        return np.concatenate(keys), np.concatenate(counts)


def _packed(group: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Keys and counts packed by group, sorted within it."""
    order = np.lexsort((keys["fingerprint"], group))
    group, keys, counts = group[order], keys[order], counts[order]
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    spans = list(zip(cuts, cuts[1:]))
    return group[cuts[:-1]], *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, counts))


def frequent_phrases(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30) -> DataFrame:
    """Count the phrases of 1 to ``longest`` words that occur at least ``min_count`` times in a language.

    A-Z are lower-cased. Words are separated by spaces and tabs; phrases end at
    ``.,;:!?`` and line breaks. All occurrences count, overlapping ones too.

    Returns ``lang``, ``words`` (their number), ``phrase`` (joined by one space) and
    ``count``. Rows without a phrase hold numbers of words; they add up to all words
    of a language. A null text has no words; a null language counts as ``und``.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    texts, chunks = in_chunks(texts)
    by_chunk = texts.groupBy("chunk")
    least = min(int(np.round(8 * np.log2(min(min_count, 255)))), 255)

    def count_pairs(rows: pa.Table) -> pa.Table:
        return chunk_counts(rows["chunk"][0].as_py(), Chunk(rows).pairs(), chunks, PAIR_BYTES)

    codes = corpus_codes(by_chunk.applyInArrow(count_pairs, COUNTS), PAIR_BYTES)

    def count_phrases(rows: pa.Table, codes: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        keys, counts = chunk.candidates(codes_of(codes, chunk.pairs(), PAIR_BYTES), least, longest)
        part, keys, counts = _packed((keys["fingerprint"] % np.uint64(chunks)).astype(np.int64), keys, counts)
        return pa.table({"part": part, "chunk": np.full(len(part), rows["chunk"][0].as_py()), "keys": keys, "counts": counts})

    def add_up(rows: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("keys", KEY), ("counts", np.uint32)))
        chunk = np.repeat(rows["chunk"].to_numpy(), [len(x) // KEY.itemsize for x in rows["keys"].to_pylist()])
        order = np.lexsort((chunk, keys["text"], keys["fingerprint"]))
        keys, chunk = keys[order], chunk[order]
        first = np.append(True, keys[1:] != keys[:-1]).nonzero()[0]
        total = np.add.reduceat(counts[order].astype(np.int64), first)
        often = total >= min_count
        chunk, keys, counts = _packed(chunk[first][often], keys[first][often], total[often])
        return pa.table({"chunk": chunk, "keys": keys, "counts": counts})

    counted = by_chunk.cogroup(codes.groupBy("chunk")).applyInArrow(count_phrases, KEYS)
    found = counted.groupBy("part").applyInArrow(add_up, FOUND)

    def write_out(rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if len(rows):
            chunk = Chunk(rows)
            keys, counts = (np.frombuffer(b"".join(answers[c].to_pylist()), kind) for c, kind in (("keys", KEY), ("counts", np.int64)))
            total = dict(zip(keys.tolist(), counts.tolist()))
            document = np.repeat(np.arange(len(chunk.lang)), chunk.size)
            out += [(lang, 0, None, n) for lang, n in zip(chunk.lang, chunk.size.tolist()) if n]
            for length in range(1, longest + 1):
                at, hashes = chunk.phrases(length)
                mine = np.isin(hashes, keys["fingerprint"])
                for found, _, first, texts in chunk.distinct(at[mine], hashes[mine], length):
                    rows_found = zip(found.tolist(), document[first].tolist(), texts)
                    out += [(chunk.lang[d], length, text.decode(), total[key]) for key, d, text in rows_found if key in total]
        columns = zip(*out) if out else [[]] * 4
        kinds = {"lang": pa.string(), "words": pa.int32(), "phrase": pa.string(), "count": pa.int64()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})

    return by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(write_out, PHRASES)


def find_collocations(phrases: DataFrame, keep: int = 2000, containment: int = 80) -> DataFrame:
    """Rank the phrases of ``frequent_phrases`` by how strongly their words belong together.

    A phrase that occurs ``a`` times is cut in two after each of its words. Parts that
    occur ``l`` and ``r`` times give the score ``2000000 * a / (l + r)``, rounded down; the
    weakest cut counts, the first of equal ones. Phrases found within a longer phrase
    that occurs at least ``containment`` percent as often are left out.

    Returns the first ``keep`` of each language: ``lang, rank, phrase, a, l, r, n, score``,
    where ``n`` is the number of words in the language. Ties go to the phrase that occurs
    more often, then by the phrase's bytes.
    """
    counts = phrases.where("words > 0")
    totals = phrases.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    candidates = counts.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(first: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(parts, {first}, {length}), ' ')")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "words - k").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("(a * cast(2000000 as decimal(7, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, words - length + 1)")))
    inner = inner.groupBy("lang", part("first", "length").alias("phrase")).agg(F.max("a").alias("within"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < containment * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language of the documents."""
    phrases = frequent_phrases(spark.read.parquet(table_path(data_dir, "documents")))
    return find_collocations(staged(phrases, "phrases"))
