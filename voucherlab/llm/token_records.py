"""Token ids of a corpus as binary record files with an offset index.

A shard file is a sequence of records, each framed as

    length      8 bytes, little-endian: bytes of the payload
    check       4 bytes: masked CRC-32 of the length field
    payload     token ids, little-endian, 2 bytes each if the vocabulary allows it, else 4
    check       4 bytes: masked CRC-32 of the payload

The index is a Parquet table that names the shard and offset of each record, so
that a reader can fetch records in any order. Files are written by the tasks
through ``pyarrow.fs``, under a temporary name first; a repeated task replaces
its file by an equal one.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.llm.byte_bpe import share_tokenizer, tokenizer_of, tokenizer_path
from voucherlab.llm.tables import id_and_text
from voucherlab.llm.wordhash import text_slices
from voucherlab.sources.sinks import workspace
from voucherlab.sources.tables import table_path

SHARD_BYTES = 16 << 20
_MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    """A checksum that stays useful when the data hold checksums themselves: rotated by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_record(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ``ValueError`` if its frame is damaged."""
    file.seek(offset)
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError(f"damaged length at {offset}")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError(f"damaged record at {offset}")
    return body[:size]


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.records"


def write_token_records(
    documents: DataFrame,
    path: str,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode all texts with the tokenizer file at ``path`` and write them to ``folder`` in ascending key order.

    ``end_id`` closes every sequence. ``folder`` must be new and visible to all
    executors. Returns the stored index: the key, ``shard``, ``offset`` (of the
    record), ``width`` (bytes per id), ``first_token`` (ids before it in the shard)
    and ``n_tokens``. A null text is an empty one; rows without a key come first;
    rows that repeat a key follow each other in the order of their texts.
    """
    shared = share_tokenizer(documents.sparkSession, path)
    texts = id_and_text(documents, id_col, text_col)
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer_of(shared)
        kind = np.dtype("<u2" if len(bpe.table) <= 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = f"{root}/.{_shard_name(shard)}.{uuid.uuid4().hex}"
        offset = tokens = 0
        with store.open_output_stream(part) as file:
            for batch in batches:
                for a, b in text_slices(batch["text"]):
                    rows = []
                    for ids in bpe.encode(batch["text"].slice(a, b - a).to_pylist()):
                        record = frame(np.append(ids, end_id).astype(kind).tobytes())
                        file.write(record)
                        rows.append((shard, offset, kind.itemsize, tokens, len(ids) + 1))
                        offset += len(record)
                        tokens += len(ids) + 1
                    names = ("shard", "offset", "width", "first_token", "n_tokens")
                    columns = {name: pa.array(x, pa.int64()) for name, x in zip(names, zip(*rows))}
                    yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(a, b - a)} | columns)
        store.move(part, f"{root}/{_shard_name(shard)}")

    ordered = texts.repartitionByRange(shards, "id").sortWithinPartitions("id", "text")
    key_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {key_type}, shard long, offset long, width long, first_token long, n_tokens long"
    index = os.path.join(folder, "index")
    written = ordered.mapInArrow(write, schema).withColumnRenamed("id", id_col)
    written.write.parquet(index)
    return documents.sparkSession.read.schema(written.schema).parquet(index)


def read_token_records(index: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Fetch the records that ``index`` names, each shard by one task.

    Returns the index columns and ``ids``, the sequence as little-endian unsigned
    32-bit integers in one binary value. A damaged record fails the read.
    """

    def read(rows: pa.Table) -> pa.Table:
        store, root = fs.FileSystem.from_uri(folder)
        ids = []
        with store.open_input_file(f"{root}/{_shard_name(rows['shard'][0].as_py())}") as file:
            for offset, width in zip(rows["offset"].to_pylist(), rows["width"].to_pylist()):
                ids.append(np.frombuffer(read_record(file, offset), f"<u{width}").astype("<u4").tobytes())
        return rows.append_column("ids", pa.array(ids, pa.binary()))

    return index.groupBy("shard").applyInArrow(read, index.withColumn("ids", F.lit(b"")).schema)


def token_record_files(spark, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and tell where each sequence lies in the corpus."""
    folder = workspace(spark, "token-records", uuid.uuid4().hex)
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    index = write_token_records(documents, tokenizer_path("byte_bpe_50k.json"), folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    read_back = (F.length("ids") / 4).cast("long").alias("n_tokens")
    records = read_token_records(index, folder).select("doc_id", "shard", "first_token", read_back, F.crc32("ids").alias("ids_crc32"))
    start = (F.col("before") + F.col("first_token")).alias("start")
    return records.join(shards, "shard").select("doc_id", start, "n_tokens", "ids_crc32")
