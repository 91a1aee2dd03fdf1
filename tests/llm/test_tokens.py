"""Token counts and record files against the tokenizer library; the file format as an exact round trip."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm.token_counts import count_tokens
from gridcast.llm.token_records import frame, read_record_at, read_records, read_token_records, write_token_records

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "\t", "a", "the", " of", "'s", "12", "é", "中文", "😀", "<|endoftext|>", "<|", "\x1c", "\x85", " ", "Ж", "՘", "“", "…", "!", "word"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [None, "", " ", "   ", "long " * 30_000, "a" + "\n" * 200_000 + "b"] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(3_000)]


@pytest.fixture(scope="module")
def encoded(texts):
    return [e.ids for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(documents, texts, encoded):
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(texts, "n_tokens"), FILE).collect()}
    assert rows == {i: (len((t or "").encode()), len(encoded[i])) for i, t in enumerate(texts)}


def test_records_hold_all_ids_in_key_order(documents, texts, encoded):
    files = write_token_records(documents(texts), FILE).cache()
    rows = {r.key: r for r in read_token_records(files).collect()}
    start = 0
    for i, ids in enumerate(encoded):
        ids = [*ids, 0]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert rows[i].ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    path = files.orderBy("part").first().path
    offsets = np.fromfile(path.removeprefix("file:").removesuffix(".rec") + ".idx", "<u8")
    payloads = list(read_records(path))
    assert [read_record_at(path, int(o)) for o in offsets[:50]] == payloads[:50] and len(offsets) == len(payloads)
    assert write_token_records(documents([]), FILE).count() == 0


def test_a_damaged_record_is_noticed(tmp_path):
    record = bytearray(frame(b"payload"))
    record[14] ^= 1
    (tmp_path / "x.rec").write_bytes(record)
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(str(tmp_path / "x.rec")))
