"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

Two words are one edit apart when their common prefix and common suffix
together reach the longer word's length minus one. A single edit leaves
everything outside a small part of the word alone, so words are dealt into
groups that agree outside one part, one group for every part. Groups are laid
out as matrices of code points, padded to one width, and a block of rows is
compared with the same block shifted by one, two, ... rows. No pair is written
out: each word leaves a group with the number of its near words there and the
most frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.shared_files import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
# A part has two letters, so a group of words of up to 64 letters has at most as many words as there are pairs and
# single letters of the alphabet. Longer words have 32 parts.
PART, MOST_PARTS = 2, 32


def text_words(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """One row per word of at least ``shortest`` letters, in ``word``: runs of letters up to U+00FF, with A-Z in lower case.

    Null and empty texts have no words. Other columns are repeated for each word; a column named ``word`` is replaced.
    """
    capitals = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


def _part_length(longest):
    return F.greatest(F.lit(PART), F.ceil(longest / MOST_PARTS)).cast("int")


def _grouped(words: DataFrame) -> DataFrame:
    """(longest, part, size, bucket, word, n): each word once for every part that an edit may lie in.

    ``longest`` is the length of a pair's longer word, so each word stands with its own length and the next.
    """
    part: Column = F.col("part")
    start = part * F.col("size")
    after = F.greatest(F.col("longest") - start - F.col("size"), F.lit(0))
    length = F.length("word")
    return (
        words.withColumn("longest", F.explode(F.array(length, length + 1)))
        .withColumn("size", _part_length(F.col("longest")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("longest") / F.col("size")).cast("int") - 1)))
        .select("longest", "part", "size", F.xxhash64("longest", "part", F.left("word", start), F.right("word", after)).alias("bucket"), "word", "n")
    )


def _near_words(longest: int, part: np.ndarray, size: int, bucket: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by bucket: how many near words each has in its bucket, and the row of the most frequent one."""
    letters = words.astype(f"U{longest}").view(np.uint32).reshape(len(words), longest)
    length = np.where(letters[:, -1] > 0, longest, longest - 1)
    backwards = letters[:, ::-1].copy()
    shorter = length < longest
    backwards[shorter] = np.roll(backwards[shorter], -1, axis=1)
    order = np.lexsort((words, -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    row, shift = np.arange(len(words)), 0
    while len(row):
        shift += 1
        row = row[: np.searchsorted(row, len(words) - shift)]
        row = row[bucket[row] == bucket[row + shift]]
        other = row + shift
        prefix = (letters[row] != letters[other]).argmax(axis=1)
        suffix = (backwards[row] != backwards[other]).argmax(axis=1)
        near = (prefix + suffix >= longest - 1) & ~(shorter[row] & shorter[other])
        # Other parts may show the same pair; it counts where the first difference lies.
        near &= np.minimum(prefix, longest - 1) // size == part[row]
        for one, two in ((row[near], other[near]), (other[near], row[near])):
            count[one] += 1
            best[one] = np.minimum(best[one], rank[two])
    return count, np.append(order, -1)[best]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by length and bucket to the near words of each; a bucket that may go on waits for the next batch."""
    waiting: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        longest, part, size, bucket, n = (rows[c].to_numpy() for c in ("longest", "part", "size", "bucket", "n"))
        words = rows["word"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], longest[1:] != longest[:-1], [True]])) if len(longest) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            count, best = _near_words(int(longest[a]), part[a:b], int(size[a]), bucket[a:b], words[a:b], n[a:b])
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[a:b][some], pa.string()), pa.array(count[some]), pa.array(n[a:b][best[some]]), pa.array(words[a:b][best[some]], pa.string())],
                names=["word", "near", "form_n", "form"],
            )

    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch["bucket"].to_numpy()
        last = int(np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))[-1])
        if waiting and (last or bucket[0] != waiting[-1]["bucket"][-1].as_py()):
            yield from compared(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        elif last:
            yield from compared(pa.Table.from_batches([batch.slice(0, last)]))
        waiting.append(batch.slice(last))
    if waiting:
        yield from compared(pa.Table.from_batches(waiting))


def spelling_forms(words: DataFrame, word: str = "word", n: str = "n", times: int = 10) -> DataFrame:
    """For every word its ``form``, the near word it is a variant of, and its ``root``, the last of a chain of forms.

    ``words`` has words and how often each occurs; repeated words are added
    up, and null or empty ones left out. The result is one row per word:
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and
    ``form_n``. The form is the most frequent near word, of equal ones the
    first in code-point order, if it occurs ``times`` as often; else it is
    null and the word is its own root. Words must not hold the character NUL.
    """
    counted = words.select(F.col(f"`{word}`").alias("word"), F.col(f"`{n}`").cast("bigint").alias("n")).where("word > ''")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    near = (
        _grouped(counted).repartition("bucket").sortWithinPartitions("longest", "bucket")
        .mapInArrow(_compare, "word string, near long, form_n long, form string")
    )
    every = counted.select("word", "n", F.lit(0).cast("bigint").alias("near"), F.lit(None).cast("bigint").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form"))).alias("best")
    joined = every.unionByName(near.withColumn("n", F.lit(None).cast("bigint"))).groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best)
    frequent = -F.col("best.order") >= times * F.col("n")
    forms = stored(joined.select("word", F.when(frequent, F.col("best.form")).alias("form"), "n", "n_near", F.when(frequent, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow links to their ends, doubling the reach each time. Counts grow along a chain, so there are no circles."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links
