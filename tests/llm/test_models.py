"""Language identification by held-out accuracy; the language model against its formula."""

import collections
import math
import os
import random
import re

from pyspark.sql import functions as F

from gridcast.llm.language_id import in_fold, predict_language, train_trees
from gridcast.llm.language_model import discounts, score, train


def test_held_out_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    trees = train_trees(docs.where(~in_fold("doc_id", 5, 0)))
    found = predict_language(docs.where(in_fold("doc_id", 5, 0)), trees)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("² ½",), ("the and of",)], "text string")
    assert [r.lang_pred for r in predict_language(odd, trees).collect()] == ["und"] * 4 + ["en"]
    untrained = train_trees(docs.limit(0))
    assert predict_language(odd, untrained).where("lang_pred != 'und'").count() == 0


def test_scores_follow_the_formula(documents):
    rng = random.Random(8)
    vocabulary = ["the", "of", "a", "B"] + [f"w{i}" for i in range(60)]
    texts = [None, "", "zzz"] + [" ".join(rng.choice(vocabulary[: rng.choice([4, 20, 64])]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    docs = documents(texts, "score")
    model = train(docs.where("doc_id % 3 != 0"))
    pairs = collections.Counter()

    def stream(text):
        return ["END", *re.findall(r"[^ \t-\r]+", (text or "").lower()), "END"]

    for i, text in enumerate(texts):
        if i % 3:
            pairs.update(zip(stream(text), stream(text)[1:]))

    def taken(counts):
        counts = list(counts)
        return discounts([counts.count(k) for k in (1, 2, 3, 4)])

    once, times = collections.Counter(w for _, w in pairs), collections.Counter()
    for (previous, _), count in pairs.items():
        times[previous] += count
    off, low = taken(pairs.values()), taken(once.values())
    unseen = sum(low[min(c, 3)] for c in once.values()) / len(pairs) / (len(once) + 1)
    weight = collections.Counter()
    for (previous, _), count in pairs.items():
        weight[previous] += off[min(count, 3)] / times[previous]

    def chance(previous, word):
        lower = (once[word] - low[min(once[word], 3)]) / len(pairs) + unseen
        if not times[previous]:
            return lower
        return (pairs[previous, word] - off[min(pairs[previous, word], 3)]) / times[previous] + weight[previous] * lower

    assert abs(sum(chance("the", w) for w in once) + weight["the"] * unseen - 1) < 1e-9
    for r in score(docs, model).collect():
        tokens = stream(texts[r.doc_id])
        assert math.isclose(r.score, sum(math.log10(chance(a, b)) for a, b in zip(tokens, tokens[1:])), rel_tol=1e-6)
        base = sum(math.log10((times[w] + 1) / (sum(times.values()) + len(times) + 1)) for w in tokens[1:])
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(tokens) - 1, sum(times[w] > 0 for w in tokens[1:]))
    assert {r.score for r in score(docs, train(docs.limit(0))).collect()} == {0.0}


def test_scores_stay_finite_when_all_counts_are_equal(documents):
    """Many pairs that each occur exactly four times once left no probability for new ones."""
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(12)) for _ in range(20)]
    model = train(documents(texts * 4))
    assert all(math.isfinite(r.score) for r in score(documents([*texts, "never seen before", None]), model).collect())
