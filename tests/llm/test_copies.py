"""Benchmark passages, near duplicates and repeated text against brute-force versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import near_duplicates as near
from gridcast.llm import repeated_text
from gridcast.llm.decontamination import cut_passages, find_passages, words_hit
from gridcast.llm.repeated_text import cut_repeated_text


def benchmark_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("window, block_bytes", [(10, 20_000_000), (4, 900)])
def test_passages(spark, documents, window, block_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "é", "x1"]
    items = [(i, "-".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 9, 10, 14])))) for i in range(20)]
    texts = [None, "", "!!"]
    for _ in range(200):
        words = [rng.choice([*vocabulary, "q", "z"]) for _ in range(rng.randint(0, 20))]
        texts.append(" ".join(words + benchmark_words(items[rng.randrange(20)][1])[rng.randint(0, 2) :]))
    table = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    found = find_passages(documents(texts, "items"), table, window, block_bytes=block_bytes).cache()
    rows = {r.doc_id: r for r in found.withColumn("hit", words_hit()).collect()}
    for i, text in enumerate(texts):
        words, hit, owners = benchmark_words(text), set(), set()
        for name, item in items:
            item = benchmark_words(item)
            size = min(len(item), window)
            grams = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if size else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in grams:
                    hit |= set(range(a, a + size))
                    owners.add(str(name))
        assert (rows[i].n_words, rows[i].hit, rows[i]["items"]) == (len(words), len(hit), sorted(owners))
    cut = cut_passages(found)
    assert cut.columns == ["doc_id", "text"]
    clean = {i for i, r in rows.items() if not r.hit}
    assert clean <= {r.doc_id for r in cut.collect()}


def test_items_without_an_id_are_found(spark, documents):
    items = spark.createDataFrame([(None, "a b c d"), (7, "e f g h"), (8, None)], "item_id long, text string")
    found = find_passages(documents(["x a b c d y", "a b c d e f g h", "x y"]), items, window=4)
    hits = {r.doc_id: (r.hit, r["items"]) for r in found.withColumn("hit", words_hit()).collect()}
    assert hits == {0: (4, []), 1: (8, ["7"]), 2: (0, [])}


def plain_shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicates_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = [None, "", " ", "a b", "A  b", "a b c"]
    for _ in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    sets, parent = [plain_shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = documents(texts)
    rows = {r.doc_id: (r.n_shingles, r.component) for r in near.near_duplicates(docs).collect()}
    assert rows == {i: (len(s), root(i)) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in near.keep_one(docs).collect()}
    assert kept == {i for i in range(len(texts)) if root(i) == i}


def test_repeated_text_equals_all_strings(documents):
    rng = random.Random(7)

    def noise(size):
        return "".join(rng.choice("abcdefgh é") for _ in range(size))

    passages = [noise(rng.randint(30, 200)) for _ in range(12)] + ["a" * 90, "ab" * 60]
    texts = [None, "", "short"]
    for _ in range(250):
        chosen = [rng.choice(passages) for _ in range(rng.randint(0, 5))]
        texts.append("".join(noise(rng.randint(0, 60)) + p[rng.randint(0, 20) : len(p) - rng.randint(0, 20)] for p in chosen))
    rows = {r.doc_id: r for r in cut_repeated_text(documents(texts, "n_spans")).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = bytearray(len(data))
        for s, string in enumerate(strings):
            if string in seen:
                gone[s : s + 50] = b"\1" * 50
        seen |= set(strings)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept_bytes)) == (len(data), sum(gone), spans, kept)


def test_text_after_a_passage_many_documents_share_is_kept(documents):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(80))
    texts = [passage + "".join(rng.choice("abcdefgh ") for _ in range(40)) for _ in range(30_000)]
    removed = {r.doc_id: r.n_removed for r in cut_repeated_text(documents(texts)).select("doc_id", "n_removed").collect()}
    seen: set[str] = set()
    for i, text in enumerate(texts):
        starts = [text[:end] for end in range(len(passage), len(text) + 1)]
        assert removed[i] == max((len(s) for s in starts if s in seen), default=0), i
        seen.update(starts)


def test_pages_of_one_template_are_not_compared_with_each_other():
    template, count = np.arange(60), 3_000
    sets = [np.concatenate([template, 1_000 + 60 * i + np.arange(60)]) for i in range(count)]
    sets[7] = np.concatenate([sets[5][:115], [5, 6, 7, 8, 9_999_999]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mates = near._sharing_rare(codes, np.array([len(s) for s in sets]), 85)
    met = [set(mates(i).tolist()) - {i} for i in range(count)]
    assert met[5] == {7} and met[7] == {5} and sum(map(len, met)) == 2


def test_members_of_a_large_bucket_are_written_once():
    # One bucket of different stretches that share their left side, over many batches.
    bucket = 1 << 2 * repeated_text.SIDE_BITS | 1 << repeated_text.SIDE_BITS
    rows = 5_000
    columns = [np.full(rows, bucket), np.arange(rows), np.arange(rows) << 31, np.arange(rows) * 7 + 1]
    batches = [pa.RecordBatch.from_arrays([pa.array(c[a : a + 100]) for c in columns], names=["b", "k", "p", "s"]) for a in range(0, rows, 100)]
    keys = np.concatenate([b.column(0).to_numpy() for b in repeated_text._refine(iter(batches))])
    assert sorted(keys) == list(range(rows))
