"""Near words and their forms against comparing all pairs."""

import random
from collections import Counter

from gridcast.llm.spelling import spelling_forms, text_words


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def words_of(rng):
    """Words that this test makes up: common ones and misspelt copies of them."""
    words = Counter({"aaaaaaa": 20_000, "aaaaaaaa": 500, "aaaaaaaaa": 7, "é" * 9: 3, "ab": 30, "a": 1, "b": 2, "x" * 3_000: 50, "x" * 2_999: 2, "x" * 1_500 + "y" + "x" * 1_499: 3})
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.choice([7, 8, 12, 40, 70])))
        words[word] += rng.choice([1, 10, 1_000])
        for _ in range(12):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "b" + word[at]]) + word[at + 1 :]] += rng.choice([1, 1, 10, 100])
    return words


def test_forms_equal_all_pairs(spark):
    counts = words_of(random.Random(11))
    rows = [(w, n, 0) for w, n in counts.items()] + [("ab", 5, 1), (None, 9, 1), ("", 9, 1)]
    counts["ab"] += 5
    table = spark.createDataFrame(rows, "word string, n long, root long").repartition(5)
    for size in ("10000", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        found = spelling_forms(table)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(counts)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert spelling_forms(table.limit(0)).count() == 0


def test_words_of_texts(documents):
    texts = [None, "", "Übermut ÜBERMUT x-ray ABCDEFG1hijklmn short Ωmegaword", "a" * 100_000, "ABCDEFG1hijklmn"]
    rows = text_words(documents(texts, "word")).collect()
    assert Counter((r.doc_id, r.word) for r in rows) == Counter(
        [(2, "Übermut"), (2, "ÜBermut".replace("B", "b")), (2, "abcdefg"), (2, "hijklmn"), (2, "megaword"), (3, "a" * 100_000), (4, "abcdefg"), (4, "hijklmn")])
