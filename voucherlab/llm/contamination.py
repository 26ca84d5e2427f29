"""Find benchmark items in documents, also when their passages were reordered.

Greedy string tiling covers an item with the longest passages that it shares with
a document, each word used once. Shared sequences of a few words, found by rolling
hashes, are the seeds; runs of seeds are the matches that tiles are taken from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from voucherlab.llm.tables import every_share, id_and_text, share_of, staged
from voucherlab.llm.wordhash import NOT_ALPHANUMERIC, Words, split_words, text_slices
from voucherlab.sources.tables import table_path

BROADCAST_BYTES = 8 << 20
MAX_PAIRS = 1 << 20


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), NOT_ALPHANUMERIC)


def tile(document_at: np.ndarray, item_at: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Tiles (document position, item position, words) from the positions of shared seeds of ``seed`` words.

    The longest match comes first, at equal length the first in the item. A match
    that meets earlier tiles is cut, and what is left comes back in its turn.
    """
    order = np.lexsort((item_at, document_at - item_at))
    document_at, item_at = document_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(item_at) != 1) | (np.diff(document_at) != 1)) + 1
    first = np.concatenate([[0], breaks])
    length = np.diff(np.append(first, len(item_at))) + seed - 1
    matches = [(-int(n), int(i), int(d)) for n, i, d in zip(length, item_at[first], document_at[first])]
    heapify(matches)
    used_item, used_document, tiles = set(), set(), []
    while matches:
        n, i, d = heappop(matches)
        free = [i + k not in used_item and d + k not in used_document for k in range(-n)]
        if all(free):
            tiles.append((d, i, -n))
            used_item.update(range(i, i - n))
            used_document.update(range(d, d - n))
            continue
        start = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - start >= seed:
                    heappush(matches, (start - k, i + start, d + start))
                start = k + 1
    return tiles


def tile_by_length(document: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """The tiles of ``tile`` from the word hashes of both sides, without a list of all shared seeds.

    The longest match is found by trying lengths: a length is possible if rolling hashes
    of windows without used words agree. Memory grows with the words of both sides
    only, also where the same words repeat all over.
    """
    border = len(document)
    words = Words.of_hashes([document, item])
    used = np.zeros(len(words.hash), bool)

    def match(length: int) -> tuple[int, int, int] | None:
        at, hashes = words.windows(length)
        before = np.append(0, np.cumsum(used))
        free = before[at + length] == before[at]
        at, hashes = at[free], hashes[free]
        cut = np.searchsorted(at, border)
        shared = np.flatnonzero(np.isin(hashes[cut:], hashes[:cut]))
        if not len(shared):
            return None
        first = cut + shared[0]
        return int(at[np.argmax(hashes[:cut] == hashes[first])]), int(at[first]) - border, length

    tiles, most = [], len(item)
    while True:
        longest, low, high = None, seed, most
        while low <= high:
            middle = (low + high) // 2
            found = match(middle)
            if found:
                longest, low = found, middle + 1
            else:
                high = middle - 1
        if longest is None:
            return tiles
        tiles.append(longest)
        d, i, most = longest
        used[d : d + most] = used[border + i : border + i + most] = True


@dataclass
class _Items:
    """Benchmark items: their word hashes, and their seeds sorted by hash, with item and position."""

    keys: list
    first: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray

    def words_of(self, item: int) -> np.ndarray:
        return self.words[self.first[item] : self.first[item + 1]]


def _items(keys: list, texts: list[str], seed: int) -> _Items:
    words = _words(pa.array(texts, pa.string()))
    at, hashes = words.windows(seed)
    order = np.argsort(hashes, kind="stable")
    item = words.text[at]
    return _Items(keys, words.first, words.hash, hashes[order], item[order], (at - words.first[item])[order])


def _ranges(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` on, ``size`` of them."""
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


def _parts(values: np.ndarray) -> list[np.ndarray]:
    """The places of each run of equal values."""
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values)) + 1) if len(values) else []


def _found(texts: pa.Array, items: _Items, seed: int, coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """Text, item, share of the item's words in tiles and number of tiles."""
    words = _words(texts)
    at, hashes = words.windows(seed)
    low = np.searchsorted(items.hashes, hashes, "left")
    hits = np.searchsorted(items.hashes, hashes, "right") - low
    seen = np.flatnonzero(hits)
    at, hashes, low, hits = at[seen], hashes[seen], low[seen], hits[seen]
    text = words.text[at]
    pairs = np.bincount(text, hits, len(texts))
    many = pairs > MAX_PAIRS
    group = np.where(many, -1, np.cumsum(np.where(many, 0, pairs)) // MAX_PAIRS)  # texts whose pairs are listed together

    def result(text: int, item: int, tiles: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float, int]]:
        share = sum(n for _, _, n in tiles) / len(items.words_of(item))
        if share >= coverage:
            yield int(text), int(item), float(share), len(tiles)

    for k in np.unique(group[text[~many[text]]]):
        own = np.flatnonzero(group[text] == k)
        place, owner = _ranges(low[own], hits[own]), np.repeat(own, hits[own])
        order = np.lexsort((items.item[place], text[owner]))
        place, owner = place[order], owner[order]
        for pair in _parts(text[owner] * len(items.keys) + items.item[place]):
            tiles = tile(at[owner[pair]], items.at[place[pair]], seed)
            yield from result(text[owner[pair[0]]], items.item[place[pair[0]]], tiles)

    for t in np.flatnonzero(many):
        own = np.flatnonzero(text == t)
        own = own[np.unique(hashes[own], return_index=True)[1]]
        place = _ranges(low[own], hits[own])
        place = place[np.argsort(items.item[place], kind="stable")]
        for pair in _parts(items.item[place]):
            item = items.item[place[pair[0]]]
            if seed * len(pair) >= coverage * len(items.words_of(item)):
                tiles = tile_by_length(words.hash[words.first[t] : words.first[t + 1]], items.words_of(item), seed)
                yield from result(t, item, tiles)


def _seeds(texts: DataFrame, seed: int) -> DataFrame:
    """The distinct seeds of each text: ``row`` as given, ``token``, how many ``times`` it occurs, and the text's ``size`` in words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                words = _words(batch["text"].slice(a, b - a))
                at, hashes = words.windows(seed)
                text = words.text[at]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(hashes, prepend=hashes[:1]) != 0))
                columns = {
                    "row": batch["row"].slice(a, b - a).take(pa.array(text[first])),
                    "token": hashes[first].view(np.int64),
                    "times": np.diff(np.append(first, len(text))),
                    "size": np.diff(words.first)[text[first]],
                }
                yield pa.RecordBatch.from_pydict(columns)

    return texts.select("row", "text").mapInArrow(find, "row long, token long, times long, size long")


def _joined(texts: DataFrame, items: DataFrame, seed: int, coverage: float, schema: str) -> DataFrame:
    """Join documents and items by shared seeds, and tile the pairs that share enough of them.

    Tiles of ``seed`` words or more that cover a share of an item hold at least that share
    of its words, divided by ``seed``, as seeds. A seed that very many documents hold is
    joined in shares.
    """
    texts, items = (x.where("text is not null").withColumn("row", F.xxhash64("id", "text")) for x in (texts, items))
    of_texts = _seeds(texts, seed).select("token", F.col("row").alias("document"), share_of("row").alias("share"))
    of_items = _seeds(items.dropDuplicates(["row"]), seed).withColumn("share", every_share())
    shared = of_texts.join(of_items, ["token", "share"]).groupBy("document", "row").agg(F.sum("times").alias("seeds"), F.max("size").alias("size"))
    shared = staged(shared.where(seed * F.col("seeds") >= coverage * F.col("size")).select("document", F.col("row").alias("item_row")), "shared-seeds")
    items = items.select(F.col("row").alias("item_row"), F.col("id").alias("item"), F.col("text").alias("item_text"))
    pairs = texts.join(shared.join(items, "item_row"), texts["row"] == shared["document"]).select("id", "text", "item", "item_text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                sides = [_words(part[c]) for c in ("text", "item_text")]
                found = []
                for k in range(b - a):
                    document, item = (x.hash[x.first[k] : x.first[k + 1]] for x in sides)
                    tiles = tile_by_length(document, item, seed)
                    found.append((sum(n for _, _, n in tiles) / len(item), len(tiles)))
                share, tiles = (np.array(x) for x in zip(*found))
                columns = {"id": part["id"], "item": part["item"], "coverage": share, "n_tiles": tiles}
                yield pa.RecordBatch.from_pydict(columns).filter(pa.array(share >= coverage))

    return pairs.mapInArrow(find, schema)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    seed: int = 5,
    coverage: float = 0.6,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in passages of ``seed`` words or more.

    Words are runs of letters and digits, lower-cased. A benchmark whose texts have at
    most ``broadcast_bytes`` is sent to the tasks, which read the documents once; a
    larger one is joined with them by shared seeds. Both give the same rows.

    Returns a row for each document and item found: the document's key, the item's
    key, ``coverage`` and ``n_tiles``. Items with fewer than ``seed`` words, null and
    empty texts match nothing. Rows that repeat a key are reported each.
    """
    texts, items = id_and_text(documents, id_col, text_col), id_and_text(benchmark, item_col, item_text_col)
    items = items.where(F.length("text") >= seed)
    key_type, item_type = (x.schema["id"].dataType for x in (texts, items))
    schema = f"id {key_type.simpleString()}, item {item_type.simpleString()}, coverage double, n_tiles long"

    def against(known: _Items) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(known)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                for a, b in text_slices(batch["text"]):
                    found = list(_found(batch["text"].slice(a, b - a), known, seed, coverage))
                    columns = {
                        "id": batch["id"].slice(a, b - a).take(pa.array([x[0] for x in found], pa.int64())),
                        "item": pa.array([known.keys[x[1]] for x in found], to_arrow_type(item_type)),
                        "coverage": pa.array([x[2] for x in found], pa.float64()),
                        "n_tiles": pa.array([x[3] for x in found], pa.int64()),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

        return texts.mapInArrow(find, schema)

    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= broadcast_bytes:
        rows = items.collect()
        found = against(_items([r.id for r in rows], [r.text for r in rows], seed))
    else:
        found = _joined(texts, items, seed, coverage, schema)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "n_tiles")


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and the share found."""
    documents, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return find_contamination(documents, benchmark)
