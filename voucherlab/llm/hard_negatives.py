"""Mine hard negatives: rows of other labels that score nearly as well as an anchor's positives.

Anchors and rows are packed into blocks, and every block of anchors meets every
block of rows. The anchors of a block form a minimum spanning tree. A row's score
with an anchor differs from its score with the parent anchor by at most the length
of the edge times the length of the row's vector. So scores known at the parent
bound those of the child, and only rows whose bounds reach into a window of wanted
scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.llm.tables import staged

BLOCK = 4096
SLICE = 1024
ANY = 1 << 62
PACKED = "block long, n long, ids binary, labels binary, vectors binary, starts binary, ends binary, parents binary"
HITS = "anchor_id long, anchor long, window int, id long, score long"


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each comes after its parent, and the parents' places in that order."""
    n = len(vectors)
    vectors = vectors.astype(float)
    squares = (vectors**2).sum(axis=1)
    order, parents = np.zeros(n, np.int64), np.zeros(n, np.int64)
    nearest, distance = np.zeros(n, np.int64), np.full(n, np.inf)
    distance[0] = -np.inf
    left = np.ones(n, bool)
    for k in range(n):
        new = int(np.argmin(np.where(left, distance, np.inf))) if k else 0
        order[k], parents[k], left[new] = new, nearest[new], False
        to_new = squares + squares[new] - 2 * (vectors @ vectors[new])
        closer = left & (to_new < distance)
        distance[closer], nearest[closer] = to_new[closer], k
    return order, parents


def _pack(rows: DataFrame, tree: bool) -> tuple[DataFrame, int]:
    """Rows dealt into blocks of about ``BLOCK``, each packed into one row; also the number of blocks."""
    blocks = rows.count() // BLOCK + 1

    def pack(group: pa.Table) -> pa.Table:
        vectors = _matrix(group["vector"])
        order, parents = spanning_tree(vectors) if tree else (np.arange(len(vectors)), np.empty(0, np.int64))
        ids = np.stack([group["id"].to_numpy(), group["row"].to_numpy()])[:, order]
        packed = {"ids": ids, "labels": group["label"].to_numpy()[order], "vectors": vectors[order], "parents": parents}
        packed |= {c: _matrix(group[c])[order] if tree else parents for c in ("starts", "ends")}
        columns = {k: pa.array([v.tobytes()], pa.binary()) for k, v in packed.items()}
        return pa.table({"block": group["block"][:1], "n": pa.array([len(order)], pa.int64())} | columns).select([f.split()[0] for f in PACKED.split(", ")])

    dealt = rows.withColumn("block", F.pmod(F.col("row"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(pack, PACKED), blocks


def _array(cell: dict, name: str) -> np.ndarray:
    values = np.frombuffer(cell[name], np.int64)
    n = cell["a_n" if name.startswith("a_") else "n"]
    return values.reshape(n, -1) if name.endswith(("vectors", "starts", "ends")) and n else values


def _widened(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _ranges(ranked: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the best ``keep`` of each window begin and end among ``ranked``, scores with the sign changed in rising order."""
    first = np.searchsorted(ranked, -ends, "right")
    return first, np.clip(np.searchsorted(ranked, -starts, "right"), first, first + keep)


def _search(cell: dict, same_label: bool, keep: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Place of the anchor, window, ids and scores of the best ``keep`` rows of a block.

    Once a window has ``keep`` rows, its floor rises to the worst of them, and lower rows are left out.
    """
    anchors, vectors = _array(cell, "a_vectors"), _array(cell, "vectors")
    width = max(anchors.shape[1], vectors.shape[1])
    anchors, vectors = _widened(anchors, width), _widened(vectors, width)
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    if largest < 2**53:  # floats are exact, and faster
        anchors, vectors = anchors.astype(float), vectors.astype(float)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    parents, starts, ends = (_array(cell, f"a_{c}") for c in ("parents", "starts", "ends"))
    edges = np.sqrt(((anchors - anchors[parents]).astype(float) ** 2).sum(axis=1))
    slack = 1e-9 * np.sqrt((anchors.astype(float) ** 2).sum(axis=1))
    a_ids, a_labels = _array(cell, "a_ids")[: len(anchors)], _array(cell, "a_labels")
    all_ids, all_labels = _array(cell, "ids")[: len(vectors)], _array(cell, "labels")

    floors, tops = np.where(starts < ends, starts, np.iinfo(np.int64).max).astype(anchors.dtype), ends.astype(anchors.dtype)
    best = [np.empty((2, 0), np.int64)] * len(anchors)
    for first in range(0, len(vectors), SLICE):
        rows, length = vectors[first : first + SLICE], lengths[first : first + SLICE]
        ids, labels = all_ids[first : first + SLICE], all_labels[first : first + SLICE]
        low, high = np.empty((2, len(anchors), len(rows)))
        for k in range(len(anchors)):
            wanted = ((labels == a_labels[k]) == same_label) & (ids != a_ids[k])
            if k:
                reach = length * (edges[k] + slack[k]) + 1e-6
                low[k], high[k] = low[parents[k]] - reach, high[parents[k]] + reach
                wanted &= ((high[k] >= floors[k][:, None]) & (low[k] < tops[k][:, None])).any(axis=0)
            wanted = np.flatnonzero(wanted)
            if k and 2 * len(wanted) < len(rows):
                scores = rows[wanted] @ anchors[k]
                low[k, wanted] = high[k, wanted] = scores
            else:  # scoring all rows costs less than picking most of them
                low[k] = high[k] = scores = rows @ anchors[k]
                scores = scores[wanted]
            near = np.flatnonzero((scores >= floors[k].min()) & (scores < tops[k].max()))
            if len(near):
                ranked = np.concatenate([best[k], [-scores[near].astype(np.int64), ids[wanted[near]]]], axis=1)
                ranked = ranked[:, np.lexsort((ranked[1], ranked[0]))]
                begin, stop = _ranges(ranked[0], starts[k], ends[k], keep)
                full = np.flatnonzero(stop - begin == keep)
                floors[k, full] = -ranked[0, stop[full] - 1]
                place = np.arange(ranked.shape[1])
                best[k] = ranked[:, ((place >= begin[:, None]) & (place < stop[:, None])).any(axis=0)]
    for k, ranked in enumerate(best):
        for window, (begin, stop) in enumerate(zip(*_ranges(ranked[0], starts[k], ends[k], keep))):
            if begin < stop:
                yield k, window, ranked[1, begin:stop], -ranked[0, begin:stop]


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """For each anchor and each of its windows of scores, the ``keep`` best rows of its own label or of other labels.

    ``rows`` has ``row`` (a hash of the whole row), ``id``, ``label`` and ``vector``;
    ``anchors`` also has ``starts`` and ``ends``, the windows' least score and the first
    one above. Equal scores are ordered by ``id``.
    """
    packed_anchors, n_anchors = _pack(anchors, tree=True)
    packed_rows, n_rows = _pack(rows.withColumns({"starts": F.array(), "ends": F.array()}), tree=False)
    packed_anchors = packed_anchors.select(F.col("block").alias("a_block"), *[F.col(c).alias(f"a_{c}") for c in packed_anchors.columns[1:]])
    left = packed_anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1)).cast("array<long>")))
    right = packed_rows.drop("starts", "ends", "parents").withColumn("a_block", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1)).cast("array<long>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                cell = batch.slice(k, 1).to_pylist()[0]
                a_ids = np.frombuffer(cell["a_ids"], np.int64).reshape(2, -1)
                found = list(_search(cell, same_label, keep))
                if not found:
                    continue
                place, window, ids, scores = zip(*found)
                size = [len(x) for x in ids]
                place = np.repeat(place, size)
                columns = [a_ids[0][place], a_ids[1][place], np.repeat(window, size).astype(np.int32), np.concatenate(ids), np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in HITS.split(", ")])

    hits = left.join(right.hint("shuffle_hash"), ["a_block", "block"]).mapInArrow(search, HITS)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score clearly below the positive.

    Components become ``floor(scale * x)``; a score is the inner product of two such
    vectors, where a shorter one ends in zeros. Rows chosen by ``is_anchor`` are the
    anchors. An anchor's positives are the best ``positives`` rows of its label with
    another key; its negatives for a positive are the best ``negatives`` rows of other
    labels whose score is within ``percent`` of the positive's, both ends included.
    Equal scores are ordered by key.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Keys are integers. Rows with a null key, label or vector, or with a component that is
    null or not finite, take no part. Equal rows count once.
    """
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~unusable
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    rows = rows.distinct().withColumn("row", F.xxhash64("id", "label", "vector"))
    rows = staged(rows, "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    everything = anchors.withColumns({"starts": F.array(F.lit(-ANY)), "ends": F.array(F.lit(ANY))})
    found = staged(best_in_windows(everything, rows, True, positives), "positives")
    best = found.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    least, most = percent
    windows = {
        "starts": F.transform("positives", lambda p: F.ceil((p["score"] * least).cast("decimal(38,0)") / 100).cast("long")),
        "ends": F.transform("positives", lambda p: F.floor((p["score"] * most).cast("decimal(38,0)") / 100).cast("long") + 1),
    }
    hits = best_in_windows(anchors.join(best.select("row", *[c.alias(k) for k, c in windows.items()]), "row"), rows, False, negatives)
    of = found.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hits.join(of, ["anchor", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
