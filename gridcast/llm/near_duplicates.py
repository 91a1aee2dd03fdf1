"""Near-duplicate documents by min-max hashing over word shingles, confirmed on the full sets.

Each permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so a signature costs half the hash evaluations.
Signatures are cut into bands; documents that share a band's key meet. In
every such bucket the document with the most bucket mates is the hub, and all
documents that met a hub form a family. A family's sets are compared in full,
so every pair that shares a bucket is decided exactly, but only the links
that join its parts are written. With 20 bands of 3 values, a pair at
similarity 0.85 shares no bucket with probability 5e-9.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns
from gridcast.llm.hashing import ODD, U, mix, word_hashes

BANDS, ROWS = 20, 3
FACTORS = mix(np.arange(1, BANDS * ROWS // 2 + 1, dtype=U)) | U(1)
# A family is compared in blocks of about this many shingles.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words, starts = word_hashes(texts)
    sets = []
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
        own = words[first:last]
        width = min(size, len(own))
        if not width:
            sets.append(own)
            continue
        rolled = np.full(len(own) - width + 1, width, U)
        for k in range(width):
            rolled = rolled * U(ODD) + own[k : len(own) - width + 1 + k]
        sets.append(np.unique(mix(rolled)))
    return sets


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per non-empty set and band."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((len(sets), BANDS * ROWS), U)
    for k, factor in enumerate(FACTORS):
        permuted = values * factor
        signature[:, k] = np.minimum.reduceat(permuted, starts)
        signature[:, len(FACTORS) + k] = np.maximum.reduceat(permuted, starts)
    keys = np.empty((len(sets), BANDS), U)
    for band in range(BANDS):
        rolled = np.full(len(sets), band, U)
        for value in signature[:, band * ROWS : (band + 1) * ROWS].T:
            rolled = mix(rolled * U(ODD) + value)
        keys[:, band] = rolled
    return keys


def _signed(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Add n_shingles, set_id (equal for equal sets) and the band keys."""

    def make():
        def sign(texts):
            sets = shingle_sets(texts, size)
            full = [s for s in sets if len(s)]
            counts = [len(s) for s in sets]
            ids = [int(mix(np.array([s.sum(dtype=U) ^ mix(np.bitwise_xor.reduce(s, keepdims=True))[0]], U)).view(np.int64)[0]) if len(s) else None for s in sets]
            keys = iter(_band_keys(full).view(np.int64)) if full else iter(())
            return [counts, ids, [next(keys) if n else None for n in counts]]

        return sign

    return add_columns(docs, "n_shingles long, set_id long, bands array<long>", text, make)


def _families(sets: DataFrame) -> DataFrame:
    """(hub, set_id, n_shingles) for every set that shares a bucket with the hub of that bucket."""
    members = sets.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(shared, "bucket").checkpoint()
    mates = met.groupBy("set_id").agg(F.sum("size").alias("mates"))
    hubs = met.join(mates, "set_id").groupBy("bucket").agg(F.max(F.struct("mates", "set_id"))["set_id"].alias("hub"))
    return met.join(hubs, "bucket").select("hub", "set_id", "n_shingles").distinct()


def _sharing_rare(codes: np.ndarray, counts: np.ndarray, percent: int):
    """Function from a set to all sets that can be ``percent`` similar to it.

    With the shingles of every set in one order, rarest first, two sets that
    similar have a shingle in common among the first few of each: those that
    may be missing from the other set, and one more. Texts that only share
    common shingles, such as a template's, never meet.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    often = np.bincount(codes)
    order = np.lexsort((codes, often[codes], owner))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    early = place <= (counts - -(-percent * counts // 100))[owner]
    shingle = codes[order][early & (often[codes[order]] > 1)]
    holder = owner[early & (often[codes[order]] > 1)]
    by_shingle = np.argsort(shingle, kind="stable")
    ranked, holders = shingle[by_shingle], holder[by_shingle]
    edges = np.searchsorted(holder, np.arange(len(counts) + 1))

    def mates(one: int) -> np.ndarray:
        rare = shingle[edges[one] : edges[one + 1]]
        spans = zip(np.searchsorted(ranked, rare).tolist(), np.searchsorted(ranked, rare, "right").tolist())
        return np.unique(np.concatenate([np.empty(0, np.int64), *[holders[a:b] for a, b in spans]]))

    return mates


def _compare(size: int, percent: int):
    """Function of one family block: links that join all its sets connected by similarity."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = np.array(table["set_id"].to_pylist(), np.int64)
        ids, first = np.unique(ids, return_index=True)
        hub = int(np.searchsorted(ids, table["hub"][0].as_py()))
        texts = table["text"].combine_chunks().cast(pa.large_binary()).take(pa.array(first))
        sets = [s for at in range(0, len(texts), 200) for s in shingle_sets(pa.concat_arrays([texts.slice(at, 200)]), size)]
        counts = np.array([len(s) for s in sets])
        starts = np.cumsum(counts) - counts
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        part = np.arange(len(ids))
        own = np.zeros(len(distinct), np.int32)

        def join(one: int, others: np.ndarray) -> None:
            """Put ``one`` and those of the ``others`` that it links to in one part."""
            sizes = counts[others]
            first = np.cumsum(sizes) - sizes
            theirs = codes[np.repeat(starts[others] - first, sizes) + np.arange(sizes.sum())]
            mine = codes[starts[one] : starts[one] + counts[one]]
            own[mine] = 1
            both = np.add.reduceat(own[theirs], first)
            own[mine] = 0
            linked = others[100 * both >= percent * (sizes + counts[one] - both)]
            part[np.isin(part, part[linked])] = part[one]

        if hub < len(ids) and ids[hub] == table["hub"][0].as_py():
            join(hub, np.arange(len(ids)))
            rest = np.flatnonzero(part != part[hub])
        else:
            rest = np.arange(len(ids))
        # A link between two parts has an end outside the hub's part.
        if len(rest):
            mates = _sharing_rare(codes, counts, percent)
            for one in rest.tolist():
                others = mates(one)
                others = others[part[others] != part[one]]
                if len(others):
                    join(one, others)
        roots = ids[np.array([np.flatnonzero(part == p)[0] for p in np.unique(part)])]
        root = roots[np.searchsorted(np.unique(part), part)]
        apart = root != ids
        return pa.table({"a": root[apart], "b": ids[apart]})

    return links


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are tied to the smallest it knows.
    The links stay in Spark; each round is stored before the next.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        links = (
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct().checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Per document: ``key``, ``row`` (a hash of key and text), ``n_shingles`` and ``component``.

    Two documents are linked when their sets of ``size``-word shingles (A-Z
    lower-cased) share at least ``percent`` of their union; a text of fewer
    words is one shingle. ``component`` is the smallest key reachable over
    links. Null and empty texts have no shingles and are their own component,
    as are documents whose component has only null keys (null). Equal sets
    are compared once, however many documents have them. Shingles and sets
    are identified by 64-bit hashes. An empty table gives an empty one.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    signed = _signed(rows, "text", size).drop("text").checkpoint()
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("low"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    ).checkpoint()
    families = _families(sets).checkpoint()
    # Large families are dealt out as pairs of blocks; the hub goes to every pair.
    blocks = families.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    own_pairs = F.transform(every, lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    all_pairs = F.flatten(F.transform(every, lambda i: F.transform(F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    dealt = families.join(blocks, "hub").select(
        "hub", "set_id", F.explode(F.when(F.col("hub") == F.col("set_id"), all_pairs).otherwise(own_pairs)).alias("pair")
    )
    needed = dealt.join(sets.select("set_id", "row"), "set_id")
    links = (
        rows.select("row", "text").join(needed, "row").select("hub", "pair", "set_id", "text")
        .groupBy("hub", "pair").applyInArrow(_compare(size, percent), "a long, b long")
    )
    roots = connected(links)
    lows = sets.select("set_id", "low").join(roots, F.col("set_id") == F.col("node"))
    components = lows.groupBy("root").agg(F.min("low").alias("component")).join(roots, "root").select(F.col("node").alias("set_id"), "component")
    classes = sets.select("set_id", "low").join(components, "set_id", "left").select("set_id", F.coalesce("component", "low").alias("component"))
    return signed.join(classes, "set_id", "left").select(
        F.col("key").alias(key), "row", "n_shingles", F.coalesce("component", "key").alias("component")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each component: the one with the smallest key; of repeated rows, one.

    Documents without words, null texts too, all stay. Columns keep their values, whatever their names.
    """
    found = near_duplicates(docs, key, text, **options)
    kept = found.where(F.col(f"`{key}`").eqNullSafe(F.col("component")))
    first = kept.where("n_shingles > 0").groupBy("component").agg(F.min("row").alias("row")).select("row")
    blank = F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("row"), blank.alias("blank"))
    chosen = marked.where("not blank").join(first, "row").dropDuplicates(["row"])
    return chosen.select("doc.*").unionByName(marked.where("blank").select("doc.*"))
