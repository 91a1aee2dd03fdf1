"""Every pipeline stage on odd rows: nulls, repeated rows, an empty table and clashing column names. All texts are made up."""

import random

import pytest

from gridcast.llm import language_id, stages

KIND = ("doc_id long, text string, lang string, source string, n_chars int, _row long, score double, lang_pred string, "
        "n_words long, passages string, items string, key long, size long, `a.b` long")
KEEPING = [stages.keep_known_languages, stages.keep_one_of_each_copy, stages.cut_benchmark_passages, stages.mix_sources]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows():
    rng = random.Random(1)
    vocabulary = {"en": "the river and a house with old windows near green hills".split(), "de": "der Fluss und das Haus mit alten Fenstern bei Hügeln".split()}
    out = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(vocabulary[lang]) for _ in range(40))
        out.append((i, text, lang, rng.choice(["a", "b"]), len(text), i * 3, i / 7, "x", 9, "y", "z", i, 1, i))
    out += [out[3], out[3], (None, None, None, None, None, None, None, None, None, None, None, None, None, None), (70, "", "en", None, 0, 7, 1.0, "q", 1, "r", "s", 2, 2, 3)]
    return out


@pytest.mark.parametrize("stage", KEEPING)
def test_stages_keep_columns_and_their_values(spark, folder, stage):
    given = spark.createDataFrame(rows(), KIND)
    kept = stage(spark, given, folder)
    assert kept.columns == given.columns
    found = [tuple(r) for r in kept.collect()]
    assert found and set(found) <= set(rows())
    assert stage(spark, given.limit(0), folder).count() == 0


def test_one_row_of_repeated_rows_stays_and_passages_go(spark, folder):
    given = spark.createDataFrame(rows(), KIND)
    once = [r.doc_id for r in stages.keep_one_of_each_copy(spark, given, folder).collect()]
    assert len(once) == 62 and once.count(3) == 1 and None in once
    item = " ".join(f"item{i}" for i in range(12))
    hit = given.where("doc_id = 5").selectExpr("doc_id", f"concat(text, ' {item} ', text) AS text", "n_chars", "passages")
    cut = stages.cut_benchmark_passages(spark, hit, folder).first()
    assert "item" not in cut.text and cut.n_chars == len(cut.text) and cut.passages == "y"


def test_records_hold_every_row(spark, folder, monkeypatch, tmp_path):
    given = spark.createDataFrame(rows(), KIND)
    found = stages.encode_records(spark, given, folder)
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in found.collect()) == sorted((r[0] is not None, r[0] or 0) for r in rows())


def test_languages_of_long_texts_and_of_copies_are_learned(spark):
    english, german = "the river and a house " * 5_000, "der Fluss und das Haus"
    docs = spark.createDataFrame([(english, "en")] + [(german, "de")] * 500 + [(f"une maison verte {i}", "fr") for i in range(50)], "text string, lang string")
    trees = language_id.train_trees(docs, sample_bytes=200)
    found = language_id.predict_language(docs.distinct(), trees)
    assert found.where("lang = lang_pred").count() == 52
