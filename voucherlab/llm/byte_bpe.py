"""Byte-level BPE over Arrow batches: encode texts, map tokens to characters, decode ids.

The vocabulary works on bytes written as printable characters. A byte table
turns ids back into bytes, also where a token holds part of a character only.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from voucherlab.llm.tables import id_and_text
from voucherlab.llm.wordhash import text_slices
from voucherlab.sources.tables import table_path

# The split pattern of these vocabularies. Its matches are encoded separately, so
# each distinct one needs to be encoded only once.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KNOWN_PIECES = 300_000
RUN = 1000

LETTER, NUMBER, SPACE = 1, 2, 3


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


@lru_cache(maxsize=1)
def _points() -> np.ndarray:
    """The code point that stands for each byte."""
    return np.array([*map(ord, byte_characters())], "<u4")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or none of them (0), for each code point."""
    points = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(points), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, points):
            kinds[run.start() : run.end()] = kind
    return kinds


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which code points begin a match of ``PATTERN``, for texts that begin at ``texts`` and lie one after the other."""
    n = len(points)
    begins = np.zeros(n + 3, bool)
    begins[texts] = True
    kind = _kinds()[points]
    starts = begins.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    # White space leaves its last character to what follows; a blank becomes the first of the next piece.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:n])
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    # An apostrophe that begins a piece keeps the letters of a short form.
    points = np.concatenate([points, np.zeros(2, np.uint32)])
    mark = np.flatnonzero(starts[:n] & (points[:n] == ord("'")))
    one, two = points[mark + 1], points[mark + 2]
    same_text = ~begins[mark + 1]
    short = np.isin(one, [*map(ord, "stmd")]) & same_text
    pair = np.isin(one.astype(np.uint64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & same_text & ~begins[mark + 2]
    for found, length in ((mark[short], 2), (mark[pair], 3)):
        starts[found + 1] = False
        starts[found + length] = True
    return starts[:n]


def _from_ranks(content: bytes) -> Tokenizer:
    """A tokenizer that merges like the ranks: any pair that makes a token, lowest rank first."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token, rank in ranks.items():
        halves = ((token[:i], token[i:]) for i in range(1, len(token)))
        merges += [(rank, ranks[a], written[a], written[b]) for a, b in halves if a in ranks and b in ranks]
    merges.sort()
    vocabulary = {written[token]: rank for token, rank in ranks.items()}
    return Tokenizer(models.BPE(vocab=vocabulary, merges=[(a, b) for _, _, a, b in merges], ignore_merges=True))


@lru_cache(maxsize=1)
def _load(content: bytes) -> Tokenizer:
    """The tokenizer of a file, kept by the worker for its next tasks. It takes lines in the vocabulary's characters, each of them a piece."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode()) if content.lstrip()[:1] == b"{" else _from_ranks(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    return tokenizer


def byte_table(content: bytes) -> list[bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    if content.lstrip()[:1] == b"{":
        file = json.loads(content)
        bytes_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = {k: bytes(bytes_of[c] for c in token) for token, k in file["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"].encode() for token in file["added_tokens"]}
    else:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [tokens.get(k, b"") for k in range(max(tokens) + 1)]


class ByteBpe:
    """An encoder with its byte table; pieces that were met before are looked up.

    The file's tokenizer must be byte-level and split texts by ``PATTERN``.
    """

    def __init__(self, content: bytes):
        self.tokenizer = _load(content)
        self.table = byte_table(content)
        self.sizes = np.array([len(x) for x in self.table])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = [text or "" for text in texts]
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        begins = np.cumsum([0, *map(len, texts)])
        at = np.flatnonzero(piece_starts(points, begins))
        data = joined.encode()
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        borders = np.append(characters[at], len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(borders), pa.py_buffer(data)]).dictionary_encode()
        which, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(distinct) > KNOWN_PIECES:
            self._known = {}
        self._learn([p for p in distinct if p not in self._known])
        found = [self._known[p] for p in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(size) - size
        ends = np.cumsum(size[which])
        ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[which] - ends + size[which], size[which])]
        return np.split(ids, np.append(0, ends)[np.searchsorted(at, begins[1:-1])]) if texts else []

    def _learn(self, pieces: list[bytes]) -> None:
        """Look up new pieces. They go to the tokenizer as lines of long texts, already in the vocabulary's characters."""
        runs = [pieces[k : k + RUN] for k in range(0, len(pieces), RUN)]
        ends = [np.cumsum(list(map(len, run))) for run in runs]
        points = [np.insert(_points()[np.frombuffer(b"".join(run), np.uint8)], end[:-1], ord("\n")) for run, end in zip(runs, ends)]
        lines = [x.tobytes().decode("utf-32-le") for x in points]
        for run, end, encoded in zip(runs, ends, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            cuts = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), end) + 1)
            packed, cuts = ids.tobytes(), cuts.tolist()
            self._known.update(zip(run, [packed[a:b] for a, b in zip([0, *cuts], cuts)]))

    def starts(self, text: str | None, ids: np.ndarray) -> tuple[np.ndarray, int]:
        """The character where each token starts, and how many tokens start inside a character."""
        begins = (np.frombuffer((text or "").encode(), np.uint8) & 0xC0) != 0x80
        first = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        return (np.cumsum(begins) - 1)[first], int(np.count_nonzero(~begins[first]))


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file of a few MB to the executors, which need no such file of their own."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def tokenizer_of(shared: Broadcast) -> ByteBpe:
    """The worker's encoder, which keeps up to ``KNOWN_PIECES`` pieces for its next tasks."""
    return _encoder(shared.value)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def encode_texts(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", with_starts: bool = True) -> DataFrame:
    """Encode every text with a byte-level BPE, without special tokens.

    ``path`` is a ``tokenizers`` JSON file or a file of ranks. Returns one row for
    each input row: the key, ``ids``, ``starts`` (the character where each token
    starts) and ``n_split`` (tokens that start inside a character); the last two only
    if ``with_starts``. A null text is encoded as an empty one.
    """
    shared = share_tokenizer(documents.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer_of(shared)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                texts = batch["text"].slice(a, b - a).to_pylist()
                ids = bpe.encode(texts)
                columns = {"id": batch["id"].slice(a, b - a), "ids": _lists(ids, pa.int32())}
                if with_starts:
                    starts = [bpe.starts(text, x) for text, x in zip(texts, ids)]
                    columns["starts"] = _lists([x for x, _ in starts], pa.int32())
                    columns["n_split"] = pa.array([n for _, n in starts], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    texts = id_and_text(documents, id_col, text_col)
    key_type = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(encode, f"id {key_type}, ids array<int>" + (", starts array<int>, n_split long" if with_starts else ""))
    return encoded.withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """Replace ``ids_col`` by ``decoded``, the bytes that the ids stand for; null ids give null.

    All ids together give back the text. A part of them may begin or end inside a
    character, so the result is binary.
    """
    shared = share_tokenizer(encoded.sparkSession, path)
    rest = [c for c in encoded.columns if c not in (ids_col, "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(byte_table(shared.value), object)
        for batch in batches:
            texts = [None if x.values is None else b"".join(table[x.values.to_numpy(zero_copy_only=False)]) for x in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(texts, pa.binary())], [*rest, "decoded"])

    schema = encoded.select(*rest, F.lit(b"").alias("decoded")).schema
    return encoded.select(*rest, ids_col).mapInArrow(decode, schema)


def bpe_round_trip(spark, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), path, with_starts=False)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(digests, path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
