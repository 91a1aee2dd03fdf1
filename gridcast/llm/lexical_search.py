"""Ranked search of short texts in a document table, by sequential reads of impact-sorted lists.

Documents are indexed once as (key, size, terms, times). Each task then holds
the lists of the searched terms for its own share of the documents, sorted by
impact, and reads them from the top down for every item. What has been read of
a document is its lower score; the impacts where the reading stands bound what
may still come, which gives its upper score. Reading goes on, for documents
that can still matter, until the best ones, their order and their scores are
certain. The best of all tasks are ranked again to give the final ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.batches import text_slices
from gridcast.llm.hashing import word_hashes
from gridcast.llm.shared_files import stored

# ASCII letters and digits, and everything beyond ASCII.
IN_TERM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Postings and documents that one search holds at a time, and the share of the greatest impact at which each step of reading stops.
HELD, HELD_DOCUMENTS = 2_000_000, 100_000
STEPS = (0.8, 0.6, 0.45, 0.3, 0.15, 0.0)


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with a term: ``key``, ``size`` (terms with repeats), distinct ``terms`` as hashes, and their ``times``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. Rows with a null key are left out; of equal keys each row counts as a document.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind)] + T._parse_datatype_string("size long, terms array<long>, times array<int>").fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                hashes, starts = word_hashes(texts, IN_TERM)
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])])[: len(doc)])
                ends = np.searchsorted(doc[first], np.arange(len(texts) + 1)).astype(np.int32)
                times = np.diff(np.append(first, len(doc))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[first].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(times)),
                ], names=["key", "size", "terms", "times"])

    named = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where("key is not null")
    return stored(named.mapInArrow(count, schema).where("size > 0"), "lexical-index")


@dataclass
class Items:
    """A block of searched texts: the sorted terms of all, and for each item the places of its terms and how often it has them."""

    names: list
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]


def _read_items(rows: Iterator) -> Items:
    rows = list(rows)
    if not rows:
        return Items([], np.empty(0, np.int64), [])
    hashes, starts = word_hashes(pa.array([(r.text or "").encode() for r in rows], pa.large_binary()), IN_TERM)
    terms, places = np.unique(hashes.view(np.int64), return_inverse=True)
    wanted = [np.unique(places[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
    return Items([r.item for r in rows], terms, wanted)


def _found_terms(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term place, times) of the searched terms in a batch of the index."""
    lists, times = (batch.column(batch.schema.get_field_index(n)) for n in ("terms", "times"))
    hashes, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    there = np.flatnonzero(terms[place] == hashes)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
    return rows[there], place[there], times.flatten().to_numpy()[there].astype(np.int64)


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            total += np.bincount(_found_terms(batch, terms)[1], minlength=len(terms))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "times").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.place] = row.n
    return out


class Shard:
    """The lists of some documents, each sorted by falling impact."""

    def __init__(self, keys: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.keys, self.doc, self.impact, self.falling = keys, doc[order], impact[order], -impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best with a score of at least ``least``, ties by key."""
        begins, ends = self.starts[terms], self.starts[terms + 1]
        useful = np.flatnonzero((weights > 0) & (ends > begins))
        begins, ends, weights = begins[useful], ends[useful], weights[useful]
        lists = range(len(useful))
        at, top = begins.copy(), weights * self.impact[begins] if len(useful) else weights
        lower, seen = np.zeros(len(self.keys), np.int64), np.zeros((len(useful), len(self.keys)), bool)
        alive = np.arange(len(self.keys))
        for share in STEPS:
            stop = int(top.max(initial=0) * share)
            for i in lists:
                # Sequential read down to the impact where this step stops.
                last = at[i] + np.searchsorted(self.falling[at[i] : ends[i]], -(stop // weights[i]), "right")
                doc = self.doc[at[i] : last]
                lower[doc] += weights[i] * self.impact[at[i] : last]
                seen[i, doc] = True
                at[i] = last
            rest = np.array([weights[i] * self.impact[at[i]] if at[i] < ends[i] else 0 for i in lists], np.int64)
            upper = lower[alive] + rest.sum() - rest @ seen[:, alive]
            if len(alive) > k:
                least = max(least, int(np.partition(lower[alive], -k)[-k]))
            # What cannot reach the k-th best any more is out; equal scores stay, as the key decides.
            alive, upper = alive[upper >= least], upper[upper >= least]
            if (upper == lower[alive]).all():
                break
        alive = alive[lower[alive] >= max(least, 1)]
        order = np.lexsort((self.keys[alive], -lower[alive]))[:k]
        return self.keys[alive[order]], lower[alive[order]]


def search(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", k: int = 10, block_bytes: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``key`` and ``score``; equal scores by ascending key.

    ``index`` comes from ``index_documents``; its keys must be numbers. Of N
    documents with L terms in all, df hold a term: it weighs
    floor(1000 * ln((2N + 2) / (2df + 1))), and its impact in a document of n
    terms that has it tf times is 10^9 tf div (1000 tf + 8 (25 + 75 n N div L)).
    A score sums weight times impact over the item's terms, repeats included.
    Documents without a score and items without a term give no rows. Items
    that are equal in id and text count once; texts that share an id are
    ranked one by one. Items are taken in blocks of about ``block_bytes``, so their number is not limited.
    """
    kind = items.schema[item_id].dataType
    asked = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`").alias("text")).dropna(subset="text").distinct()
    found = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("score", T.LongType())])
    names = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item", kind)])
    documents, total = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text") + 40)).first()[0] or 0) // block_bytes
    spark, parts = index.sparkSession, []
    for block in range(blocks):
        part = _read_items(asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator())
        ranked = spark.createDataFrame([], found)
        if len(part.terms) and documents:
            weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in _frequencies(index, part.terms).tolist()], np.int64)
            ranked = index.mapInArrow(_best_of_task(spark.sparkContext.broadcast((part, weights)), documents, total, k), found)
        best = Window.partitionBy("number").orderBy(F.col("score").desc(), "key")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        parts.append(ranked.join(spark.createDataFrame(list(enumerate(part.names)), names), "number"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.select(F.col("item").alias(item_id), "rank", "key", "score")


def _best_of_task(shared, documents: int, total: int, k: int):
    """Function from a task's part of the index to its best documents for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items.names)
        held: list[tuple[np.ndarray, ...]] = []

        def rank() -> None:
            sizes = np.cumsum([0, *[len(h[0]) for h in held]])
            doc = np.concatenate([h[1] + first for h, first in zip(held, sizes)])
            shard = Shard(np.concatenate([h[0] for h in held]), doc, *(np.concatenate([h[i] for h in held]) for i in (2, 3)), len(items.terms))
            for number, (terms, times) in enumerate(items.wanted):
                keys, scores = best[number]
                least = int(scores[-1]) if len(scores) == k else 0
                more = shard.best(terms, weights[terms] * times, k, least)
                keys, scores = np.concatenate([keys, more[0]]), np.concatenate([scores, more[1]])
                order = np.lexsort((keys, -scores))[:k]
                best[number] = keys[order], scores[order]

        for batch in batches:
            doc, term, times = _found_terms(batch, items.terms)
            size = batch.column(batch.schema.get_field_index("size")).to_numpy()
            length = 25 + 75 * size * documents // total
            held.append((batch.column(batch.schema.get_field_index("key")).to_numpy().astype(np.int64), doc, term,
                         1_000_000_000 * times // (1000 * times + 8 * length[doc])))
            if sum(len(h[1]) for h in held) > HELD or sum(len(h[0]) for h in held) > HELD_DOCUMENTS:
                rank()
                held = []
        if held:
            rank()
        for number, (keys, scores) in enumerate(best):
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number, np.int32)), pa.array(keys), pa.array(scores)], names=["number", "key", "score"])

    return run
