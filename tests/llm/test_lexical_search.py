"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from gridcast.llm import lexical_search
from gridcast.llm.jobs import item_search
from gridcast.llm.lexical_search import index_documents, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(texts, items, k=10):
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    count, total = len(docs), sum(sum(d.values()) for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    out = {}
    for item in items:
        scores = []
        for i, d in docs.items():
            m = 25 + (75 * sum(d.values()) * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * m)) for t in terms(item) if t in d)
            if score > 0:
                scores.append((-score, i))
        out[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)]
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3_000)] + ["É", "Zoë", "x-1"]
    some = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 40, 400]))) for _ in range(500)]
    return [None, "", " !? ", "the " * 50_000, *some, *some[:60], *["w1 w2"] * 30, "W1 w2"]


@pytest.fixture(scope="module")
def items(texts):
    rng = random.Random(14)
    return ["", "never seen", "w1", "w1 w1 W2 zoë", *[" ".join(rng.choice(texts[4:]).split()[:20] + ["w3", "w3"]) for _ in range(40)]]


@pytest.mark.parametrize("held, block_bytes", [(2_000_000, 4_000_000), (900, 600)])
def test_search_equals_scoring_every_document(spark, documents, texts, items, monkeypatch, held, block_bytes):
    monkeypatch.setattr(lexical_search, "HELD", held)
    table = spark.createDataFrame([*enumerate(items), (2, items[2]), (98, None), (None, items[3])], "rank long, text string")
    found = search(index_documents(documents(texts, "size")), table, item_id="rank", block_bytes=block_bytes)
    assert found.columns == ["rank", "rank", "key", "score"]
    rows = {}
    for number, rank, key, score in found.collect():
        rows.setdefault(number, []).append((rank, key, score))
    expected = ranked(texts, items)
    assert {n: sorted(r) for n, r in rows.items()} == {
        n: expected[i] for n, i in [*enumerate(items), (None, items[3])] if expected[i]}


def test_job_and_empty_tables(spark, documents, texts, items, tmp_path):
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(items)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    job = item_search(spark, str(tmp_path))
    assert job.dtypes == [("item_id", "string"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert job.count() == sum(map(len, (ranked(texts, [t])[t] for t in items)))
    table = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(index_documents(documents([])), table).count() == 0
    assert search(index_documents(documents(texts)), table.limit(0)).count() == 0
