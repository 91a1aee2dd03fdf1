"""Cut text that already stands in an earlier document, by refining buckets of equal substrings.

A string of ``length`` bytes repeats exactly when the same string starts in a
document with a smaller key. Sorting every suffix would move each byte many
times, so only some positions take part: of the short grams inside each
string, the one with the smallest hash is its anchor, and equal strings have
equal anchors. About one position in 18 anchors a run of neighbouring strings.

1. Anchors fall into buckets by their gram. A bucket that only one document
   uses is done: nothing around it repeats.
2. Within a bucket, members are told apart by the identifier of the whole
   stretch their run covers. A member whose stretch an earlier document has
   is repeated as a whole.
3. Where stretches differ, repeats may begin or end inside them. A repeated
   string shares at least half of its other bytes on one side of the gram, so
   only members that share such a side with another document are refined
   again, string by string, by the hashes of each string's two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, bytes_and_offsets, text_slices
from gridcast.llm.hashing import ODD, U, mix, prefix_hashes, span_hashes
from gridcast.llm.shared_files import stored

GRAM = 16
# Bits of the identifiers of the bytes just before and after the gram. They only choose what to refine. Both
# are packed below the gram's bucket, which leaves a whole number for the identifier of the stretch.
SIDE_BITS = 12
# A run is packed into one number: where it starts, how many strings it covers, and a tag of its text.
COVER_BITS, TAG_BITS = 7, 24


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document index, first and last string start, gram bucket with its sides and stretch hash of every anchor's run."""
    none = tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, U, U))
    if len(data) < length:
        return none
    sums = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    bits = U(max(1, len(data).bit_length()))
    anchors = _lowest((grams >> bits << bits) | at.astype(U), length - GRAM + 1) & ((U(1) << bits) - U(1))
    sizes = np.diff(offsets)
    starts = np.arange(len(anchors))
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(anchors)]
    inside = starts + length <= offsets[doc + 1]
    starts, doc, anchors = starts[inside], doc[inside], anchors[inside].astype(np.int64)
    if not len(starts):
        return none
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])]))
    first, last = starts[new], starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])]
    gram = anchors[new]
    side = (length - GRAM) // 2
    before = np.where(gram - side >= first, gram - side, gram)
    after = np.where(gram + GRAM + side <= last + length, gram + GRAM + side, gram + GRAM)
    sides = [span_hashes(sums, before, gram), span_hashes(sums, gram + GRAM, after)]
    full = (U(1) << U(SIDE_BITS)) - U(1)
    left, right = (np.where(there, h % full + U(1), U(0)) for h, there in zip(sides, (before < gram, after > gram + GRAM)))
    bucket = (grams[gram] >> U(2 * SIDE_BITS) << U(SIDE_BITS) | left) << U(SIDE_BITS) | right
    return doc[new], first, last, bucket, span_hashes(sums, first, last + length)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(bucket, key, place, stretch) of every run of strings; the lowest bits of bucket are its sides."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text", 1_000_000):
                data, offsets = bytes_and_offsets(texts)
                doc, first, last, bucket, stretch = _runs(data, offsets, length)
                keys, tags = (rows.column(i).to_numpy() for i in (0, 1))
                place = ((first - offsets[doc]) << COVER_BITS | (last - first)) << TAG_BITS | tags[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(keys[doc]), pa.array(place), pa.array(stretch.view(np.int64))],
                    names=["bucket", "key", "place", "stretch"],
                )

    return docs.select("key", "tag", "text").mapInArrow(find, "bucket long, key long, place long, stretch long")


def _shared(bucket: np.ndarray, side: np.ndarray, key: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Members whose side (0: none) another document has in the same bucket, within another stretch."""
    order = np.lexsort((side, bucket))
    b, s, k, t = bucket[order], side[order], key[order], stretch[order]
    starts = np.flatnonzero(np.concatenate([[True], (b[1:] != b[:-1]) | (s[1:] != s[:-1])]))
    several = np.logical_and(*[np.maximum.reduceat(x, starts) > np.minimum.reduceat(x, starts) for x in (k, t)])
    out = np.empty(len(key), bool)
    out[order] = np.repeat(several, np.diff(np.append(starts, len(key)))) & (s > 0)
    return out


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket and key to those repeated as a whole and those to refine string by string.

    Of a bucket that goes on in the next batch, only the first member of each
    stretch is carried over, so a bucket may be of any size. Each member is
    written at most once, however many batches its bucket spans.
    """
    carried, written = np.empty((4, 0), np.int64), np.empty(0, bool)
    side = (1 << SIDE_BITS) - 1
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([carried, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        old = np.arange(rows.shape[1]) < carried.shape[1]
        done = np.concatenate([written, np.zeros(batch.num_rows, bool)])
        packed, key, place, stretch = rows
        bucket = packed >> 2 * SIDE_BITS
        order = np.lexsort((np.arange(len(key)), key, stretch, bucket))
        b, s = bucket[order], stretch[order]
        opens = np.concatenate([[True], (b[1:] != b[:-1]) | (s[1:] != s[:-1])])
        lead = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        first_key = np.empty_like(key)
        first_key[order] = key[lead]
        leads = np.zeros(len(key), bool)
        leads[order] = opens
        # Members of the smallest key of a stretch repeat nothing within it.
        whole = (key > first_key) & ~old
        near = _shared(bucket, packed >> SIDE_BITS & side, key, stretch) | _shared(bucket, packed & side, key, stretch)
        partly = ~whole & near & (leads | (key == first_key))
        out = whole | (partly & ~done)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[out]), pa.array(place[out]), pa.array(bucket[out], mask=whole[out])], names=["key", "place", "bucket"]
        )
        kept = leads & (bucket == bucket[-1])
        carried, written = rows[:, kept], (done | out)[kept]


def _unpacked(rows: DataFrame) -> DataFrame:
    tag = F.col("place").bitwiseAND(F.lit((1 << TAG_BITS) - 1))
    run = F.shiftright("place", TAG_BITS)
    first = F.shiftright(run, COVER_BITS)
    return rows.select("key", tag.alias("tag"), first.alias("first"), (first + run.bitwiseAND(F.lit((1 << COVER_BITS) - 1))).alias("last"), "bucket")


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """(bucket, key, tag, first, stretch) of the runs that column ``runs`` lists; stretch is the text they cover."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (run["bucket"], key, tag, run["first"], text[run["first"] : run["last"] + length])
                for key, tag, value, runs in zip(*(batch.column(i) for i in range(4))) if runs.is_valid
                for key, tag, text in [(key.as_py(), tag.as_py(), value.as_py().encode())]
                for run in runs.as_py()
            ]
            names = ["bucket", "key", "tag", "first", "stretch"]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("key", "tag", "text", "runs").mapInArrow(find, "bucket long, key long, tag long, first long, stretch binary")


def _repeated_strings(length: int):
    """Function of stretches sorted by bucket and key to the (key, tag, first) of strings an earlier key has.

    Of a bucket that goes on in the next batch, each string's first key is carried over.
    """
    half = length // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = (np.empty(0, U), np.empty(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = bytes_and_offsets(batch.column(4).cast(pa.large_binary()))
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start, sums = at + offsets[row], prefix_hashes(data)
            pair = mix(span_hashes(sums, start, start + half) * U(ODD) + span_hashes(sums, start + half, start + length))
            bucket, key, tag, first = (batch.column(i).to_numpy() for i in range(4))
            pairs, keys = np.concatenate([carried[0], pair]), np.concatenate([carried[1], key[row]])
            order = np.lexsort((keys, pairs))
            opens = np.concatenate([[True], pairs[order][1:] != pairs[order][:-1]])
            earliest = np.empty_like(keys)
            earliest[order] = keys[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
            again = np.flatnonzero((keys > earliest)[len(carried[0]) :])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[row][again]), pa.array(tag[row][again]), pa.array((first[row] + at)[again])], names=["key", "tag", "first"]
            )
            last = np.concatenate([np.full(len(carried[0]), bucket[0] == bucket[-1]), bucket[row] == bucket[-1]])
            lead = order[opens & last[order]]
            carried = (pairs[lead], keys[lead])

    return find


def cut_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``, the text without what earlier documents have.

    A byte is removed when a string of ``length`` UTF-8 bytes around it also
    starts in a document with a smaller key. Texts are judged as given, not
    as cut. Rows of equal key never cut each other; rows with a null key
    neither cut nor are cut. Null and empty texts stay empty. Strings are compared by
    64-bit hashes. ``length`` is 30 to 128. Other columns pass through;
    columns named like a new one are replaced.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    columns = [c for c in docs.columns if c not in new]
    others = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns) if c not in (key, text)]
    tag = F.pmod(F.xxhash64(F.col(f"`{text}`")), F.lit(1 << TAG_BITS)).alias("tag")
    # Both joins below take the same columns of all rows, so Spark shuffles the texts once for the two.
    rows = docs.select(F.col(f"`{key}`").alias("key"), tag, F.col(f"`{text}`").alias("text"), *others)
    judged = rows.where("key is not null").withColumn("key", F.col("key").cast("bigint"))
    bucket = F.shiftright("bucket", 2 * SIDE_BITS)
    sorted_anchors = _anchors(judged, length).repartition(bucket).sortWithinPartitions(bucket, "key")
    found = _unpacked(stored(sorted_anchors.mapInArrow(_refine, "key long, place long, bucket long"), "repeated-runs"))
    runs = found.where("bucket is not null").groupBy("key", "tag").agg(F.collect_set(F.struct("first", "last", "bucket")).alias("runs"))
    stretches = _stretches(rows.join(runs, ["key", "tag"], "left"), length).repartition("bucket").sortWithinPartitions("bucket", "key")
    single = stretches.mapInArrow(_repeated_strings(length), "key long, tag long, first long").withColumn("last", F.col("first"))
    spans = (
        found.where("bucket is null").select("key", "tag", "first", "last").union(single)
        .groupBy("key", "tag").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_spans"))
    )
    marked = rows.join(spans, ["key", "tag"], "left")
    # The spans travel in front of the text, so that both reach the cutting function in one column.
    ranges = F.array_join(F.transform("_spans", lambda s: F.concat_ws("-", s["first"], s["last"])), ",")
    packed = F.concat(F.coalesce(ranges, F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    names = {key: "key", text: "text"} | {c: f"_{i}" for i, c in enumerate(columns) if c not in (key, text)}

    def make():
        def cut(texts):
            results = [_cut(value, length) for value in texts.to_pylist()]
            return [list(column) for column in zip(*results)]

        return cut

    schema = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    done = add_columns(marked.withColumn("_packed", packed), schema, "_packed", make)
    return done.select(*[F.col(names[c]).alias(c) for c in columns], *new)


def _cut(packed: bytes, length: int) -> tuple[int, int, int, bytes]:
    ranges, _, text = packed.partition(b"\n")
    kept, at, spans, removed = [], 0, 0, 0
    end = -1
    for pair in ranges.split(b",") if ranges else ():
        first, last = map(int, pair.split(b"-"))
        if first > end:
            spans += 1
            kept.append(text[at:first])
            removed -= first
            removed += last + length
        else:
            removed += max(0, last + length - end)
        end = at = max(end, last + length)
    return len(text), removed, spans, b"".join([*kept, text[at:]])
