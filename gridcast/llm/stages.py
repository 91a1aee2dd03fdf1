"""Stages of the corpus pipeline: each applies one operator and keeps the columns of its documents.

A stage takes (spark, docs, folder); ``folder`` holds the other tables, such
as ``benchmark``. An empty table goes through every stage. Columns that a
stage does not need pass through with their values, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import cut_passages, find_passages
from gridcast.llm.jobs import default_tokenizer
from gridcast.llm.language_id import predict_language, train_trees
from gridcast.llm.mixing import mix
from gridcast.llm.near_duplicates import keep_one
from gridcast.llm.shared_files import stored
from gridcast.llm.token_records import read_token_records, write_token_records
from gridcast.plans.workspace import prepare_workers, read_table


def _on_columns(docs: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of a step that keeps its input's columns; those not in ``used`` have neutral names meanwhile."""
    names = [c if c in used else f"column{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the labelled languages; those without a letter or a clear language, null texts too, go.

    Repeated rows are judged alike and all stay or go.
    """
    prepare_workers(spark)
    trees = train_trees(docs)
    return _on_columns(docs, ("text",), lambda rows: predict_language(rows, trees).where("lang_pred != 'und' and score >= 0.5"))


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies and repeated rows. Word shingles of five, similarity 0.8 or more.

    Documents without words, null texts too, all stay.
    """
    prepare_workers(spark)
    return keep_one(docs, percent=80)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; documents that are little else go.

    Null texts and repeated rows stay. ``n_chars`` follows the cut text.
    """
    prepare_workers(spark)
    items = read_table(spark, sf_dir, "benchmark")
    # Stored in between, the search runs once for both the texts to cut and the others, and no task needs two Python workers.
    cut = _on_columns(docs, ("text",), lambda rows: cut_passages(stored(find_passages(rows, items), "found-passages")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as their source's share of the mix asks for."""
    prepare_workers(spark)
    return mix(docs)


def encode_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token records; one row per document, described from the files read back."""
    prepare_workers(spark)
    return read_token_records(write_token_records(docs, default_tokenizer())).withColumnRenamed("key", "doc_id")
