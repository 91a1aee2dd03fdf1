"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns of ``documents``; the last returns one row per document of
the encoded corpus. ``run`` writes every stage's result as Parquet in the
shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm import stages
from gridcast.llm.shared_files import run_folder
from gridcast.plans.workspace import prepare_workers, read_table

STAGES = [
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_copy),
    ("benchmark_passages", stages.cut_benchmark_passages),
    ("source_mixture", stages.mix_sources),
    ("token_records", stages.encode_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
