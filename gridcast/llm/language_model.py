"""Interpolated modified Kneser-Ney bigram model, counted in Spark and read through memory maps.

Words are 64-bit hashes. The model lies in the shared folder as sorted
arrays, split into segments of even size:

    words   sorted word hashes; a word's number is its segment and place there
    pairs   sorted (previous number, number) pairs with their counts
    stats   per word number: occurrences, back-off weight, and lower-order probability

Workers map these files and search them with the sorted distinct words and
pairs of a slice of texts, so memory holds only the pages they touch. Texts
are one stream: each ends with an end token, which is also the context of the
next text's first word.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, text_slices
from gridcast.llm.hashing import U, word_hashes
from gridcast.llm.shared_files import run_folder, store, stored, write_file

END = U(0x0123456789ABCDEF)
# Counts over this are kept beside the one-byte counts.
SMALL = 255
HELD = 4_000_000
LEAST_DISCOUNT = 0.05


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and the number of tokens of each."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), np.diff(starts) + 1


def discounts(times: list[int]) -> np.ndarray:
    """What is taken off counts of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Never nothing, so that some probability is left for what was not seen.
    """
    n1, n2, n3, n4 = (max(int(t), 1) for t in times)
    base = n1 / (n1 + 2 * n2)
    taken = [1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3]
    return np.array([0.0, *(min(max(d, LEAST_DISCOUNT), most) for d, most in zip(taken, (1, 2, 3)))])


def mapped(path: str, kind: str) -> np.ndarray:
    """A file of the shared folder as a read-only array; a remote one is copied to an unnamed local file first."""
    system, inner = store(path)
    if system.get_file_info(inner).size == 0:
        return np.empty(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(inner, kind, "r")
    local = tempfile.TemporaryFile()
    with system.open_input_stream(inner) as remote:
        while part := remote.read(1 << 22):
            local.write(part)
    local.flush()
    return np.memmap(local, kind, "r")


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(parts) else [0]
    for first, last in zip(edges[:-1], edges[1:]):
        yield int(parts[first]), slice(int(first), int(last))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Rows sorted by their first column, the segment, as (segment, other columns): one segment at a time is held."""
    segment, held = -1, []
    for batch in batches:
        columns = [values.to_numpy(zero_copy_only=False) for values in batch.columns]
        for part, here in _by_part(columns[0]):
            if held and part != segment:
                yield segment, [np.concatenate(column) for column in zip(*held)]
                held = []
            segment = part
            held.append([values[here].copy() for values in columns[1:]])
    if held:
        yield segment, [np.concatenate(column) for column in zip(*held)]


@dataclass
class Model:
    """Where the model's files are, and the few numbers that hold for all of it."""

    bits: int
    words: dict[int, str] = field(default_factory=dict)
    pairs: dict[int, str] = field(default_factory=dict)
    stats: dict[int, str] = field(default_factory=dict)
    tokens: int = 0
    kinds: int = 0
    taken: np.ndarray = field(default_factory=lambda: np.zeros(4))
    unseen: float = 1.0

    def numbers(self, tokens: np.ndarray, maps: dict) -> np.ndarray:
        """Word numbers of token hashes; -1 for words never seen in training."""
        distinct, back = np.unique(tokens, return_inverse=True)
        found = np.full(len(distinct), -1, np.int64)
        for part, here in _by_part((distinct >> U(64 - self.bits)).astype(np.int64)):
            if part in self.words:
                table = _map(maps, self.words[part], "<u8")
                at = np.minimum(np.searchsorted(table, distinct[here]), len(table) - 1)
                found[here] = np.where(table[at] == distinct[here], at | part << (32 - self.bits), -1)
        return found[back]


def _map(maps: dict, path: str, kind: str) -> np.ndarray:
    if path not in maps:
        maps[path] = mapped(path, kind)
    return maps[path]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for batch in batches:
        for _, texts in text_slices(batch, "text"):
            held.append(np.unique(token_stream(texts)[0]))
            if sum(map(len, held)) > HELD:
                held = [np.unique(np.concatenate(held))]
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(held)).view(np.int64))], names=["word"])


def _counted_pairs(model: Model) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(pairs, kind="stable")
            pairs, counts = pairs[order], counts[order]
            starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            return pairs[starts], np.add.reduceat(counts, starts)

        def emitted(pairs, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "times"])

        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                tokens = model.numbers(np.concatenate([[END], token_stream(texts)[0]]), maps).astype(U)
                held.append(np.unique(tokens[:-1] << U(32) | tokens[1:], return_counts=True))
                size += len(held[-1][0])
                if size > 2 * HELD:
                    yield emitted(*merged())
                    held, size = [], 0
        if held:
            yield emitted(*merged())

    return count


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the model over every text. Null texts count as empty; without rows everything is unseen."""
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    model = Model(bits)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (words,) in _segments(batches):
            path = f"{folder}/words-{part}-{uuid.uuid4().hex[:8]}"
            distinct = np.unique(words.view(U))
            if len(distinct) > 1 << (32 - bits):
                raise ValueError("more distinct words than 32-bit numbers")
            write_file(path, [distinct.tobytes()])
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path}])

    part = F.shiftrightunsigned("word", 64 - bits)
    words = texts.mapInArrow(_distinct_words, "word long").select(part.alias("part"), "word")
    files = words.repartition("part").sortWithinPartitions("part").mapInArrow(write_words, "part long, path string")
    model.words = {r.part: r.path for r in files.collect()}  # one row per segment

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (pairs, times) in _segments(batches):
            starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            distinct, counts = pairs[starts].view(U), np.add.reduceat(times, starts)
            order = np.argsort(distinct)  # Spark sorts numbers over 2^63 first
            distinct, counts = distinct[order], counts[order]
            path = f"{folder}/pairs-{part}-{uuid.uuid4().hex[:8]}"
            large = np.flatnonzero(counts >= SMALL)
            write_file(f"{path}.keys", [distinct.tobytes()])
            write_file(f"{path}.counts", [np.minimum(counts, SMALL).astype(np.uint8).tobytes()])
            write_file(f"{path}.large", [np.stack([large, counts[large]]).astype("<i8").tobytes()])
            previous, of = np.unique((distinct >> U(32)).astype(np.int64), return_inverse=True)
            following, preceded = np.unique((distinct & U(0xFFFFFFFF)).astype(np.int64), return_counts=True)
            none = np.zeros(len(previous), np.int64)
            sums = [np.bincount(of, weights, len(previous)).astype(np.int64)
                    for weights in (counts, counts == 1, counts == 2, counts >= 3, counts == 3, counts == 4)]
            yield table(previous, *sums, none, path, part)
            yield table(following, *[np.zeros(len(following), np.int64)] * 6, preceded, None, part)

    def table(word, total, n1, n2, n3, exactly3, exactly4, preceded, path, part) -> pa.RecordBatch:
        names = ["word", "total", "n1", "n2", "n3", "exactly3", "exactly4", "preceded", "path", "part"]
        paths = pa.array([path] + [None] * (len(word) - 1), pa.string())
        arrays = [pa.array(a) for a in (word, total, n1, n2, n3, exactly3, exactly4, preceded)]
        return pa.RecordBatch.from_arrays([*arrays, paths, pa.array(np.full(len(word), part))], names=names)

    counted = texts.mapInArrow(_counted_pairs(model), "pair long, times long")
    segment = F.pmod(F.shiftrightunsigned("pair", 32), F.lit(1 << bits)).alias("part")
    sums = ["total", "n1", "n2", "n3", "exactly3", "exactly4", "preceded"]
    known = stored(
        counted.select(segment, "pair", "times").repartition("part").sortWithinPartitions("part", "pair")
        .mapInArrow(write_pairs, ", ".join(["word long", *[f"{s} long" for s in sums], "path string", "part long"]))
        .groupBy("word").agg(*[F.sum(s).alias(s) for s in sums], F.collect_list(F.when(F.col("path").isNotNull(), F.struct("part", "path"))).alias("files")),
        "word-statistics",
    )
    model.pairs = {r.part: r.path for r in known.where("size(files) > 0").select(F.inline("files")).collect()}
    every = known.agg(
        F.count("*"), *[F.sum(s) for s in ("total", "n1", "n2", "exactly3", "exactly4", "preceded")],
        *[F.count_if(F.col("preceded") == n) for n in (1, 2, 3, 4)], F.count_if(F.col("preceded") >= 3),
    ).first()
    if not every[0]:
        return model
    model.kinds, model.tokens = every[0], every[1]
    model.taken, low = discounts(every[2:6]), discounts(every[7:11])
    bigrams, kinds = every[6], model.kinds
    model.unseen = float(low[1] * every[7] + low[2] * every[8] + low[3] * every[11]) / bigrams / (kinds + 1)
    taken, unseen = model.taken, model.unseen

    def write_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (_, total, n1, n2, n3, preceded) in _segments(batches):
            path = f"{folder}/stats-{part}-{uuid.uuid4().hex[:8]}"
            weight = (taken[1] * n1 + taken[2] * n2 + taken[3] * n3) / total
            lower = (preceded - low[np.minimum(preceded, 3)]) / bigrams + unseen
            write_file(path, [np.stack([total, weight, lower], axis=1).astype("<f8").tobytes()])
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path}])

    placed = known.select(F.shiftright("word", 32 - bits).alias("part"), "word", "total", "n1", "n2", "n3", "preceded")
    files = placed.repartition("part").sortWithinPartitions("part", "word").mapInArrow(write_stats, "part long, path string")
    model.stats = {r.part: r.path for r in files.collect()}
    return model


def _statistics(model: Model, numbers: np.ndarray, maps: dict) -> np.ndarray:
    """(occurrences, back-off weight, lower-order probability) of each word number."""
    distinct, back = np.unique(numbers, return_inverse=True)
    found = np.tile([0.0, 1.0, model.unseen], (len(distinct), 1))
    for part, here in _by_part(distinct >> (32 - model.bits)):
        if part >= 0:
            table = _map(maps, model.stats[part], "<f8").reshape(-1, 3)
            found[here] = table[distinct[here] & ((1 << (32 - model.bits)) - 1)]
    return found[back]


def _pair_counts(model: Model, previous: np.ndarray, numbers: np.ndarray, maps: dict) -> np.ndarray:
    seen = (previous >= 0) & (numbers >= 0)
    part = previous & ((1 << model.bits) - 1)
    pairs = previous.astype(U) << U(32) | (numbers.astype(U) & U(0xFFFFFFFF))
    order = np.flatnonzero(seen)
    order = order[np.lexsort((pairs[order], part[order]))]
    counts = np.zeros(len(pairs))
    for number, here in _by_part(part[order]):
        if number not in model.pairs:
            continue
        path, asked = model.pairs[number], pairs[order[here]]
        keys = _map(maps, f"{path}.keys", "<u8")
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        times = np.where(keys[at] == asked, _map(maps, f"{path}.counts", "u1")[at], 0).astype(np.int64)
        large = _map(maps, f"{path}.large", "<i8").reshape(2, -1)
        many = np.flatnonzero(times == SMALL)
        times[many] = large[1][np.searchsorted(large[0], at[many])]
        counts[order[here]] = times
    return counts


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    ``score`` is the log10 probability under the model, ``base_score`` that
    under add-one word frequencies; ``n_known`` counts tokens seen in
    training. Null and empty texts have one token, the end. Perplexity is
    10 ** (-score / n_tokens). Other columns pass through; columns named like a new one are replaced.
    """

    def make():
        maps: dict = {}

        def rate(texts):
            tokens, lengths = token_stream(texts)
            numbers = model.numbers(np.concatenate([[END], tokens]), maps)
            stats = _statistics(model, numbers, maps)
            times = _pair_counts(model, numbers[:-1], numbers[1:], maps)
            total, weight = stats[:-1, 0], stats[:-1, 1]
            off = model.taken[np.minimum(times, 3).astype(np.int64)]
            chance = (times - off) / np.maximum(total, 1) + weight * stats[1:, 2]
            base = np.log10((stats[1:, 0] + 1) / (model.tokens + model.kinds + 1))
            starts = np.cumsum(lengths) - lengths
            return [lengths, np.add.reduceat((stats[1:, 0] > 0).astype(np.int64), starts),
                    np.add.reduceat(base, starts), np.add.reduceat(np.log10(chance), starts)]

        return rate

    return add_columns(docs, "n_tokens long, n_known long, base_score double, score double", text, make)
