"""Encoding, section counts and record files against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import io

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from voucherlab.llm.byte_bpe import PATTERN, decode_ids, encode_texts, tokenizer_path
from voucherlab.llm.token_counts import section_token_counts
from voucherlab.llm.token_records import frame, read_record, read_token_records, write_token_records

RANKS, JSON = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def texts(odd_texts):
    return [*odd_texts, "it's  12 o’clock \n\n now\t!?", "👩‍👩‍👧 naïve ﷽", "<|endoftext|> is text here", "  x  "]


def test_round_trip_equals_tiktoken(corpus, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer_path(RANKS), "rb"))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(corpus(texts), tokenizer_path(RANKS))
    for r in encoded.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        sizes = np.cumsum([0, *(len(library.decode_single_token_bytes(k)) for k in r.ids)])[:-1]
        first_bytes = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert r.starts == (np.searchsorted(first_bytes, sizes, "right") - 1).tolist()
        assert r.n_split == np.count_nonzero(~np.isin(sizes, first_bytes))
    decoded = decode_ids(encoded, tokenizer_path(RANKS)).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == {k: text or "" for k, text in enumerate(texts)}


def test_section_counts_add_up(corpus, texts):
    library = Tokenizer.from_file(tokenizer_path(JSON))
    library.encode_special_tokens = True
    rows = section_token_counts(corpus(texts), tokenizer_path(JSON)).orderBy("doc_id", "section").collect()
    for k, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == k]
        offsets = library.encode(text or "", add_special_tokens=False).offsets
        assert [r.section for r in own] == list(range(len(own)))
        assert sum(r.n_chars for r in own) == len(text or "")
        for r in own:
            inside = [(a, b) for a, b in offsets if r.first_char <= a < r.first_char + r.n_chars]
            assert (r.n_tokens, r.n_crossing) == (len(inside), sum(b > r.first_char + r.n_chars for _, b in inside))


def test_records_are_read_back_in_order(corpus, texts, scratch):
    documents = corpus(texts)
    index = write_token_records(documents, tokenizer_path(JSON), f"{scratch}/records", shard_bytes=4000)
    rows = sorted(read_token_records(index, f"{scratch}/records").collect(), key=lambda r: (r.shard, r.first_token))
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert len({r.shard for r in rows}) > 3
    ids = {r.doc_id: r.ids for r in encode_texts(documents, tokenizer_path(JSON)).collect()}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 0] for r in rows)


def test_damaged_records_are_noticed():
    record = frame(b"payload")
    assert read_record(io.BytesIO(b"xx" + record), 2) == b"payload"
    for k in range(len(record)):
        broken = bytearray(record)
        broken[k] ^= 1
        with pytest.raises(ValueError):
            read_record(io.BytesIO(bytes(broken)), 0)


def test_empty_table(corpus, scratch):
    none = corpus(["x"]).where("false")
    assert encode_texts(none, tokenizer_path(RANKS)).count() == 0
    assert section_token_counts(none, tokenizer_path(JSON)).count() == 0
    assert write_token_records(none, tokenizer_path(JSON), f"{scratch}/none").count() == 0
