"""The corpus operators on the ``documents`` table of an input folder, one result row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.byte_pairs import decode_tokens, encode_texts
from gridcast.llm.decontamination import find_passages, words_hit
from gridcast.llm.language_id import in_fold, predict_language, train_trees
from gridcast.llm.language_model import score, train
from gridcast.llm.lexical_search import index_documents, search
from gridcast.llm.mixing import mixture_plan, planned, sized
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.personal_data import find_personal_data, finding_labels
from gridcast.llm.quality_ledger import passes, quality_ledger
from gridcast.llm.repeated_text import cut_repeated_text
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.token_records import read_token_records, write_token_records
from gridcast.plans.workspace import prepare_workers, read_table

BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the four base kinds, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(finding_labels(F.col("findings"), BASE_KINDS), 256).alias("base_sha256"),
        finding_labels(F.col("findings")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and failure bits per document, and whether the current policy keeps it."""
    ledger = quality_ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"), "failed",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document, with its source's size and target."""
    prepare_workers(spark)
    rows = sized(read_table(spark, sf_dir, "documents"), keep=("doc_id",)).checkpoint()
    return planned(rows, mixture_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token context."""
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, default_tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit")
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids as binary records and describe each from the files read back."""
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return read_token_records(write_token_records(docs, default_tokenizer())).withColumnRenamed("key", "doc_id")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside ten-word passages of benchmark items, and which items."""
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    prepare_workers(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    trees = train_trees(docs.where(~in_fold("doc_id", 5, 0)))
    held_out = in_fold("doc_id", 5, 0).alias("held_out")
    return predict_language(docs.select("doc_id", "text", held_out), trees).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    prepare_workers(spark)
    found = near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without 50-byte strings that earlier documents have."""
    prepare_workers(spark)
    cut = cut_repeated_text(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of six sevenths of them."""
    prepare_workers(spark)
    held_out = in_fold("doc_id", 7, 2).alias("held_out")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out)
    model = train(docs.where("not held_out"))
    return score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def byte_pair_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a table of byte-pair ranks, decode the ids again, and describe both."""
    prepare_workers(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    both = decode_tokens(encode_texts(docs, path).drop("text"), path)
    return both.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def item_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, with their scores."""
    prepare_workers(spark)
    index = index_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return search(index, read_table(spark, sf_dir, "benchmark")).withColumnRenamed("key", "doc_id")
