"""Byte-pair encoding against the tokenizer library, and decoding as an exact round trip."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from gridcast.llm import byte_pairs
from gridcast.llm.byte_pairs import decode_tokens, encode_texts
from gridcast.llm.jobs import byte_pair_tokens
from gridcast.llm.token_pieces import PIECES

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PARTS = [" ", "  ", "\n", "\t", "a", "the", " of", "'s", "12", "é", "中文", "😀", "<|endoftext|>", "\x1c", "\x85", "　", "Ж", "“", "…", "!", "word", "internationalisation"]


@pytest.fixture(scope="module")
def library():
    with open(FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    letters = ["".join(rng.choice("abcdehinorst") for _ in range(rng.choice([3, 9, 30, 300]))) for _ in range(300)]
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(1_000)]
    return [None, "", " ", "a" * 70_001, "ab" * 5_000, "=" * 3_001, "\n" * 999 + "b", "long " * 30_000, *letters, *mixed, *mixed[:20]]


def test_ids_equal_the_library_and_decode_to_the_text(documents, library, texts):
    docs = documents(texts, "Tokens").withColumnRenamed("doc_id", "decoded")
    ids = encode_texts(docs, FILE)
    assert {r.decoded: r.tokens for r in ids.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = decode_tokens(ids.withColumnRenamed("decoded", "c"), FILE)
    assert back.columns == ["c", "text", "tokens", "decoded"]
    assert all(r.decoded == (r.text or "").encode() for r in back.collect())


def test_long_merges_resume_and_forgotten_words_come_back(documents, library, texts, monkeypatch):
    ranks = {library.decode_single_token_bytes(i): i for i in range(library.n_vocab)}
    monkeypatch.setattr(byte_pairs, "ROWS", 3_000)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    monkeypatch.setattr(byte_pairs, "AT_ONCE", 900)
    encoder = byte_pairs.Encoder(ranks)
    some = texts[8:48]
    for part in (some[:20], some[20:40], some[:20]):
        ids, begins = encoder.encode(part)
        assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])] == [library.encode_ordinary(t) for t in part]


def test_unknown_ids_raise_and_missing_lists_are_empty(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [50_000])], "k long, tokens array<int>")
    assert [bytes(r.decoded) for r in decode_tokens(rows.where("k < 3"), FILE).orderBy("k").collect()] == [b"", b""]
    with pytest.raises(Exception, match="outside the vocabulary"):
        decode_tokens(spark.createDataFrame([(1, [-1])], "k long, tokens array<int>"), FILE).collect()


def test_job_describes_ids_and_texts(spark, documents, library, texts, tmp_path):
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in byte_pair_tokens(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    empty = f"{tmp_path}/empty"
    documents([None]).limit(0).write.parquet(f"{empty}/documents.parquet")
    assert byte_pair_tokens(spark, empty).count() == 0


def test_pieces_that_are_tokens_need_no_merging(library, monkeypatch):
    ranks = {library.decode_single_token_bytes(i): i for i in range(library.n_vocab)}
    encoder = byte_pairs.Encoder(ranks)
    monkeypatch.setattr(encoder, "merge", None)
    ids, _ = encoder.encode(["the word of the\nword"])
    assert ids.tolist() == library.encode_ordinary("the word of the\nword")
