"""Language of a text by prediction by partial matching over the bytes of its words.

For each language, counts of every byte after up to ``ORDER`` bytes of the
same word form a context tree. A byte costs its code length under the longest
context seen in training; a byte new to that context first pays an escape and
is then coded by the next shorter one. The statistics stay as trained. A text
belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns

ORDER = 4
# ASCII letters lower-cased; other ASCII characters separate words; bytes beyond ASCII are kept.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of `` word ``, after the first: it and up to ORDER bytes before it, its place, its word.

    Row k of the first result holds the last k + 1 bytes as a number.
    """
    data = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    grams = np.empty((ORDER + 1, len(data)), np.uint64)
    grams[0] = data
    for k in range(1, ORDER + 1):
        grams[k] = grams[k - 1]
        grams[k, k:] += data[:-k] << np.uint64(8 * k)
    real = place > 0
    return grams[:, real], place[real], owner[real]


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class ContextTrees:
    """Code lengths in bits of every trained context and byte, for all languages at once."""

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        count = len(self.languages)
        one = 1e-9  # keeps logarithms of unseen contexts finite; they are never used
        parts = [_grams(samples[name]) if samples[name] else None for name in self.languages]
        self.orders = []
        lower = None
        for k in range(ORDER + 1):
            seen = [np.unique(p[0][k][p[1] >= k], return_counts=True) if p else (np.empty(0, np.uint64), np.empty(0, int)) for p in parts]
            keys = np.unique(np.concatenate([np.empty(0, np.uint64), *[s[0] for s in seen]]))
            if not len(keys):
                break
            hits = np.zeros((len(keys), count))
            for j, (own, times) in enumerate(seen):
                hits[np.searchsorted(keys, own), j] = times
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), count)), np.zeros((len(contexts), count))
            np.add.at(total, of, hits)
            np.add.at(kinds, of, hits > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, one) / np.maximum(kinds, 1)), 0.0)
            if lower is None:
                shorter = np.full((len(keys), count), 8.0)
            else:
                shorter = lower[1][np.searchsorted(lower[0], keys & np.uint64((1 << 8 * k) - 1))]
            here = np.log2(np.maximum(total + kinds, one)[of] / np.maximum(hits, 1))
            bits = np.where(hits > 0, here, escape[of] + shorter)
            lower = (keys, bits)
            self.orders.append((keys, bits.astype(np.float32), contexts, escape.astype(np.float32)))

    def costs(self, words: list[bytes]) -> np.ndarray:
        """Bits of each word under each language."""
        grams, place, owner = _grams(words)
        bits = np.zeros((grams.shape[1], len(self.languages)), np.float32)
        rest = np.arange(grams.shape[1])
        for k in range(len(self.orders) - 1, -1, -1):
            keys, known, contexts, escape = self.orders[k]
            deep = place[rest] >= k
            asked = rest[deep]
            at, found = _find(keys, grams[k][asked])
            bits[asked[found]] += known[at[found]]
            missed = asked[~found]
            above, there = _find(contexts, grams[k][missed] >> np.uint64(8))
            bits[missed[there]] += escape[above[there]]
            rest = np.concatenate([rest[~deep], missed])
        bits[rest] += 8.0
        out = np.zeros((len(words), len(self.languages)))
        np.add.at(out, owner, bits)
        return out


def train_trees(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = 400_000, longest: int = 50_000) -> ContextTrees:
    """Learn from about ``sample_bytes`` of each language's distinct texts.

    The sample is drawn by a hash of the text, so it is the same on every
    run, and only it reaches the driver. Of a text over ``longest`` bytes, a
    stretch of a quarter as many characters takes part, from a place that the hash chooses. Every
    language has at least one text in the sample. Rows with a null text or label are left out.
    """
    hashed = F.xxhash64("text")
    most = longest // 4
    start = F.pmod(hashed, F.greatest(F.lit(1), F.length("text") - most)).cast("int") + 1
    part = F.when(F.octet_length("text") <= longest, F.col("text")).otherwise(F.substring("text", start, F.lit(most)))
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).dropna()
    rows = rows.withColumn("draw", F.pmod(hashed, F.lit(1_000_000_007)) / 1_000_000_007)
    size = F.least(F.octet_length("text"), F.lit(longest)).alias("size")
    totals = rows.select("lang", "draw", size).distinct().groupBy("lang").agg(F.sum("size").alias("size"), F.min("draw").alias("least")).collect()
    chosen = F.lit(False)
    for r in totals:
        chosen = chosen | ((F.col("lang") == r.lang) & (F.col("draw") <= max(sample_bytes / max(r.size, 1), r.least)))
    samples: dict[str, list[bytes]] = {r.lang: [] for r in totals}
    for row in rows.where(chosen).select("lang", part.alias("text")).distinct().collect():
        samples[row.lang] += row.text.encode().translate(LETTERS).split()
    return ContextTrees(samples)


def predict_language(docs: DataFrame, trees: ContextTrees, text: str = "text", most: int = 250_000) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the learned languages.

    Null texts and texts without a letter, and all texts when nothing was
    learned, get ``und`` with score 0. Each distinct word is coded once in a
    task. Other columns pass through; columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        trees, known, table = shared.value, {}, []

        def predict(texts):
            nonlocal table
            split = [value.translate(LETTERS).split() for value in texts.to_pylist()]
            if len(known) > most:
                known.clear()
                table = []
            new = list({w for words in split for w in words if w not in known})
            if new and trees.orders:
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = [np.concatenate([*table, trees.costs(new)])]
            names, scores = [], []
            for value, words in zip(texts.to_pylist(), split):
                if not trees.orders or not words or not any(map(str.isalpha, value.decode("utf-8", "replace"))):
                    names.append("und")
                    scores.append(0.0)
                    continue
                bits = table[0][np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(bits.argmin())
                names.append(trees.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            return [names, scores]

        return predict

    return add_columns(docs, "lang_pred string, score double", text, make)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose key, as text, hashes into the fold; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).cast("binary")) % folds == fold
