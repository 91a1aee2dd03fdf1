"""Byte-pair encoding of whole texts, and decoding of token ids, by queries inside each task.

A text is cut into the pieces of the tokenizer's pattern. The bytes of all
pieces a task has not met before become rows (piece, place, token), and a
recursive DuckDB query joins neighbouring tokens: every round looks up each
pair in the table of merges and contracts the leftmost pair of least rank in
every piece, until no pair is left. Words met before are remembered, so the
query only sees new ones. Decoding looks up the bytes of each token and joins
them in order.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridcast.llm.batches import add_columns
from gridcast.llm.token_pieces import CUTS, INNER_SPACE, PIECES

# Words remembered by each worker, and bytes or token ids in one query.
REMEMBERED, AT_ONCE = 600_000, 100_000
# Rows that all rounds of a query may make, about; after as many rounds it starts again from its result.
ROWS = 2_000_000
# Longer pieces contract all places of their least pair in one round: rows of one character would take a round for each.
SHORT = 64

PAIRS = """
WITH RECURSIVE state AS (
  SELECT piece, place, next, token, 0 AS round FROM start
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT s.*, n.next AS after, m.merged
     FROM state s LEFT JOIN state n ON s.next = n.place LEFT JOIN merges m ON m.pair = (s.token::BIGINT << 32) | n.token
     WHERE s.round < {rounds}
  ), {contracted})
)
SELECT piece, place, next, token, round FROM state
WHERE (piece, round) IN (SELECT (piece, max(round)) FROM state GROUP BY piece)
"""
LEFTMOST = """best AS MATERIALIZED (
  SELECT piece, (min((merged::BIGINT << 32) | place) & 4294967295)::INT AS place, arg_min(next, (merged::BIGINT << 32) | place) AS gone
  FROM pairs WHERE merged IS NOT NULL GROUP BY piece
)
SELECT p.piece, p.place, if(p.place = b.place, p.after, p.next), if(p.place = b.place, p.merged, p.token), p.round + 1
FROM pairs p JOIN best b ON p.piece = b.piece WHERE p.place <> b.gone"""
# In a run such as "aaaa" every pair is the least one; only every other one is contracted, from the left.
EVERYWHERE = """best AS MATERIALIZED (
  SELECT piece, min(merged) AS merged FROM pairs WHERE merged IS NOT NULL GROUP BY piece
), found AS (
  SELECT p.place, p.next, lag(p.next) OVER (ORDER BY p.place) IS DISTINCT FROM p.place AS opens
  FROM pairs p JOIN best b ON p.piece = b.piece AND p.merged = b.merged
), runs AS (
  SELECT place, next, sum(opens::INT) OVER (ORDER BY place) AS run FROM found
), chosen AS MATERIALIZED (
  SELECT place, next AS gone FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY place) AS n FROM runs) WHERE n % 2 = 1
)
SELECT p.piece, p.place, if(c.place IS NULL, p.next, p.after), if(c.place IS NULL, p.token, p.merged), p.round + 1
FROM pairs p JOIN best b ON p.piece = b.piece LEFT JOIN chosen c ON c.place = p.place ANTI JOIN chosen g ON g.gone = p.place"""
DECODED = "SELECT unhex(array_to_string(list_select(letters, places), '')) AS data FROM ids, vocabulary ORDER BY word"


def read_ranks(tokens: bytes) -> dict[bytes, int]:
    """Token bytes to ranks, from lines with a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tokens.splitlines())}


def _database(name: str, **columns):
    """An in-memory database with one table."""
    import duckdb

    database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
    database.register("given", pa.table(columns))
    database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
    database.unregister("given")
    return database


def _groups(sizes: np.ndarray) -> Iterator[range]:
    """Neighbouring items in groups of about ``AT_ONCE`` in size; a larger item is alone or the last of its group."""
    group = np.cumsum(sizes) // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    yield from (range(a, b) for a, b in zip(edges[:-1], edges[1:]) if a < b)


class Encoder:
    """The merges of one tokenizer in a database, and the words already encoded, as packed 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.pattern = regex.compile(PIECES)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = dict(zip(ranks, np.array(list(ranks.values()), "<i4").reshape(-1, 1).view("V4").ravel().tolist()))
        merges = np.array([
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        ])
        self.database = _database("merges", pair=merges[:, 0], merged=merges[:, 1].astype(np.int32))
        # Words that follow a space are kept without it.
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def merge(self, pieces: Sequence[bytes], contracted: str) -> list[bytes]:
        """The token ids of each piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        following = np.arange(1, len(data) + 1, dtype=np.int32)
        following[np.cumsum(sizes) - 1] = -1
        piece, place = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), np.arange(len(data), dtype=np.int32)
        rows = pa.table({"piece": piece, "place": place, "next": following, "token": self.single[data]})
        most = max(1, ROWS // len(data))
        query = PAIRS.format(rounds=most, contracted=contracted)
        while True:
            self.database.register("start", rows)
            rows = self.database.sql(query).to_arrow_table()
            if rows["round"].to_numpy().max() < most:
                break
        # Places grow from piece to piece, so the tokens go back to where their first bytes were.
        token, there = np.zeros(len(data), "<i4"), np.zeros(len(data), bool)
        at = rows["place"].to_numpy()
        token[at], there[at] = rows["token"].to_numpy(), True
        packed = token[there].tobytes()
        ends = np.append(0, np.cumsum(there) * 4)[np.append(0, np.cumsum(sizes))].tolist()
        return [packed[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def known(self, text: str) -> bytes | None:
        """The ids of a word or piece met before."""
        return self.spaced.get(text[1:]) if text[:1] == " " else self.plain.get(text)

    def _learn(self, plain: set[str], spaced: set[str]) -> None:
        """Encode new words: cut them into pieces, and merge the pieces that are new as well."""
        # A word of plain letters is one piece; only the others need the pattern.
        new, cut = set(), {}
        for before, words in (("", plain), (" ", spaced)):
            for word in words:
                if word.isascii() and word.isalpha():
                    new.add(before + word)
                else:
                    cut[before + word] = self.pattern.findall(before + word)
        new.update(piece for piece in set(chain.from_iterable(cut.values())) if self.known(piece) is None)
        data = {piece: piece.encode() for piece in new}
        # A piece that is a token needs no merging.
        self._remember((piece, self.tokens[some]) for piece, some in data.items() if some in self.tokens)
        left = [(piece, some) for piece, some in data.items() if some not in self.tokens]
        for contracted, long in ((LEFTMOST, False), (EVERYWHERE, True)):
            group = [pair for pair in left if (len(pair[1]) > SHORT) == long]
            for places in _groups(np.array([len(some) for _, some in group])):
                pieces, some = zip(*group[places.start : places.stop])
                self._remember(zip(pieces, self.merge(some, contracted)))
        self._remember([(word, b"".join(map(self.known, pieces))) for word, pieces in cut.items() if len(pieces) != 1])

    def _remember(self, found: Iterable[tuple[str, bytes]]) -> None:
        for text, ids in found:
            if text[:1] == " ":
                self.spaced[text[1:]] = ids
            else:
                self.plain[text] = ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        if len(self.spaced) > REMEMBERED:
            self.spaced.clear()
            self.plain.clear()
        # A space between visible characters always opens a piece, so the words between spaces stand alone.
        words, counts = [], []
        for text in texts:
            parts = CUTS.split(text) if INNER_SPACE.search(text) else text.split(" ")
            words += parts
            counts.append(len(parts))
        firsts = np.cumsum([0, *counts[:-1]]).tolist()
        values = list(map(self.spaced.get, words))
        new = [at for at, value in enumerate(values) if value is None]
        self._learn({words[at] for at in firsts if self.known(words[at]) is None}, {words[at] for at in new})
        for at in new:
            values[at] = self.spaced[words[at]]
        for at in firsts:
            values[at] = self.known(words[at])
        ends = np.append(0, np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))) // 4
        return np.frombuffer(b"".join(values), "<i4"), ends[np.cumsum([0, *counts])]


class Decoder:
    """The bytes of a tokenizer's tokens in a database."""

    def __init__(self, ranks: dict[bytes, int]):
        self.known = np.zeros(max(ranks.values()) + 1, bool)
        self.known[list(ranks.values())] = True
        letters = {rank: token.hex() for token, rank in ranks.items()}
        # One row with the list of all tokens' bytes, by id.
        self.database = _database("vocabulary", letters=[[letters.get(rank) for rank in range(len(self.known))]])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of lists of ids that lie in a row."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.known) and self.known[ids].all()):
            raise ValueError("token ids outside the vocabulary")
        # Places in a list begin at 1.
        places = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids + 1, pa.int32()))
        self.database.register("ids", pa.table({"word": np.arange(len(sizes)), "places": places}))
        return self.database.sql(DECODED).to_arrow_table()["data"].to_pylist()


@functools.lru_cache(maxsize=2)
def _kept(kind: type, tokens: bytes):
    """An encoder or decoder that the worker keeps for its next tasks."""
    return kind(read_ranks(tokens))


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of every whole text under the ranks in the file ``path``.

    ``path`` is read once by the caller and travels with the job. Special
    tokens do not exist: their strings are ordinary text. Null and empty texts
    have no tokens. Other columns pass through; a column named ``tokens`` is replaced.
    """
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = _kept(Encoder, shared.value)

        def encode(texts: pa.Array) -> list:
            ids, begins = encoder.encode([t.decode() for t in texts.to_pylist()])
            return [np.split(ids, begins[1:-1])]

        return encode

    return add_columns(docs, "tokens array<int>", text, make)


def decode_tokens(rows: DataFrame, path: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids of each row stand for; the inverse of ``encode_texts``.

    Null and empty lists give no bytes. Ids outside the vocabulary raise an
    error. Other columns pass through; a column named ``decoded`` is replaced.
    """
    with open(path, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = rows.drop("decoded")
    names = [f"c{i}" for i in range(len(kept.columns))]
    at = kept.columns.index(tokens)
    schema = T.StructType([*[T.StructField(n, f.dataType) for n, f in zip(names, kept.schema)], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _kept(Decoder, shared.value)
        for batch in batches:
            ids, begins = batch.column(at).values.to_numpy(zero_copy_only=False), batch.column(at).offsets.to_numpy()
            for some in _groups(np.diff(begins)):
                data = decoder.decode(ids[begins[some.start] : begins[some.stop]], np.diff(begins[some.start : some.stop + 1]))
                rows = batch.slice(some.start, len(some))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(data, pa.binary())], names=[*names, "decoded"])

    return kept.toDF(*names).mapInArrow(run, schema).toDF(*kept.columns, "decoded")
