"""Find and cut passages of benchmark items in training texts.

The items' words form a suffix automaton of all items together. Streaming a
document's words through it gives, at every word, the longest passage ending
there that occurs in any item. Passages of ``window`` words or more are hits;
an item with fewer words is hit when it occurs whole.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns

# Words: ASCII letters (lower-cased) and digits, and everything beyond ASCII.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class PassageIndex:
    """Suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        self.ids: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        coded = [[self.ids.setdefault(w, len(self.ids)) for w in words] for _, words in items]
        for words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(w), window) for w in coded if w), default=window)
        # State of each window, or of a whole short item, to the items that contain it.
        self.owners: dict[int, set[int]] = {}
        self.short: dict[int, int] = {}
        for number, words in enumerate(coded):
            size = min(len(words), window)
            if size:
                for end, state, length in self._walk(words):
                    if length >= size and (size == window or end == size - 1):
                        at = self._holding(state, size)
                        if size == window:
                            self.owners.setdefault(at, set()).add(number)
                        else:
                            self.owners.setdefault(-at, set()).add(number)
                            self.short[at] = size

    def _add_state(self, moves: dict, link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word`` that holds exactly the strings one word longer."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add_state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add_state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words, given a state whose match is at least that long."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, words):
        """(position, state, length of the longest match ending there) for each word id."""
        state = length = 0
        for end, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield end, state, length

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged hit ranges of words (end exclusive), and the items that own them."""
        known = np.fromiter(map(self.ids.get, words, _MISSING), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known >= 0, [0]))))
        hits: list[tuple[int, int]] = []
        owners: set[int] = set()
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first < self.shortest:
                continue
            for end, state, length in self._walk(known[first:last].tolist()):
                size = 0
                if length >= self.window:
                    owners |= self.owners[self._holding(state, self.window)]
                    size = self.window
                if self.short:
                    at = state
                    while at > 0:
                        whole = self.short.get(at, 0)
                        if whole and whole <= length:
                            owners |= self.owners[-at]
                            size = max(size, whole)
                        at = self.link[at]
                if size:
                    start, stop = first + end + 1 - size, first + end + 1
                    while hits and hits[-1][1] >= start:
                        start = min(start, hits.pop()[0])
                    hits.append((start, stop))
        return hits, owners


class _Missing:
    """An endless supply of -1, the id of words no item has."""

    def __iter__(self):
        return self

    def __next__(self):
        return -1


_MISSING = _Missing()


def _union(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = 20_000_000,
) -> DataFrame:
    """Add ``n_words``, ``passages`` (word ranges found in items) and ``items`` (ids as sorted text).

    Items are taken in blocks of about ``block_bytes``, and one block's
    automaton is broadcast at a time, so their number is not limited;
    documents stream past one block after another and are never shuffled. Null and empty texts have no words; items without words are
    never found, and repeated item ids count once. Items with a null id are
    found like others, so their passages are listed, but they add nothing to
    ``items``. Other columns pass through;
    columns named like a new one are replaced.
    """
    spark = docs.sparkSession
    item = items.select(F.col(f"`{item_id}`").cast("string").alias("item_id"), F.col(f"`{item_text}`").alias("text")).dropna(subset="text")
    total = item.agg(F.sum(F.octet_length("text") + 40)).first()[0] or 0
    blocks = 1 + total // block_bytes
    found = docs
    for block in range(blocks):
        members = item.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator()
        index = PassageIndex([(r.item_id, r.text.encode().translate(NORMAL).split()) for r in members], window)
        found = _match_block(found, spark.sparkContext.broadcast(index), text, first=block == 0)
        if blocks > 1:
            found = found.checkpoint()
    return found


def _match_block(docs: DataFrame, shared, text: str, first: bool) -> DataFrame:
    """Match one block; after the first, earlier results are carried along and united."""
    schema = "n_words long, passages array<struct<first:long,end:long>>, items array<string>"
    if not first:
        docs = docs.select("*", F.col("passages").alias("_before"), F.col("items").alias("_items_before"))

    def make():
        index = shared.value

        def match(texts):
            counts, ranges, names = [], [], []
            for value in texts.to_pylist():
                words = value.translate(NORMAL).split()
                hits, owners = index.search(words)
                counts.append(len(words))
                ranges.append([{"first": a, "end": b} for a, b in _union(hits)])
                names.append(sorted({index.names[o] for o in owners} - {None}))
            return [counts, ranges, names]

        return match

    found = add_columns(docs, schema, text, make)
    if first:
        return found
    joined = F.array_sort(F.concat("_before", "passages"))
    start = F.array().cast("array<struct<first:bigint,end:bigint>>")
    united = F.aggregate(joined, start, lambda done, r: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= r["first"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1),
                 F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                                  F.greatest(F.element_at(done, -1)["end"], r["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(r))))
    return (
        found.withColumn("passages", united)
        .withColumn("items", F.array_sort(F.array_distinct(F.concat("_items_before", "items"))))
        .drop("_before", "_items_before")
    )


def words_hit(passages: str = "passages"):
    return F.aggregate(F.transform(passages, lambda r: r["end"] - r["first"]), F.lit(0).cast("bigint"), lambda a, x: a + x)


def cut_passages(found: DataFrame, text: str = "text", most_coverage: float = 0.8) -> DataFrame:
    """Cut the found passages out of the texts; drop texts that are little else.

    ``found`` comes from ``find_passages``, whose columns are dropped again.
    Texts of which passages cover more than ``most_coverage`` of the words are
    dropped whole. Texts without passages, null ones too, stay as they are.
    A line break takes the place of each passage.
    """
    columns = [c for c in found.columns if c not in ("n_words", "passages", "items")]
    covered = words_hit() > F.lit(most_coverage) * F.col("n_words")

    def make():
        def cut(texts):
            return [[_without(value) for value in texts.to_pylist()]]

        return cut

    # The ranges travel in front of the text: the text then follows from one column.
    clean = found.where("size(passages) = 0").select(*columns)
    hit = found.where((F.size("passages") > 0) & ~covered)
    packed = F.concat(F.array_join(F.transform("passages", lambda r: F.concat_ws("-", r["first"], r["end"])), ","), F.lit("\n"), F.col(f"`{text}`"))
    mended = add_columns(hit.withColumn(text, packed).select(*columns), "_cut string", text, make)
    return clean.unionByName(mended.withColumn(text, F.col("_cut")).select(*columns))


def _without(packed: bytes) -> str:
    """The text after the first line without the word ranges that line lists."""
    ranges, _, text = packed.partition(b"\n")
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    kept, at = [], 0
    for pair in ranges.split(b","):
        first, end = map(int, pair.split(b"-"))
        kept += [text[at : words[first][0]], b"\n"]
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()
