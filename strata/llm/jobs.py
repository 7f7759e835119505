"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document (or per total) with stable
digests in place of long texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    context_tree, decontaminate, graded_quality, host_rules, language_id, mixing, near_duplicates, packing,
    repeated_passages, token_files,
)
from strata.llm.columns import word_count
from strata.sources.io import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def byte_tokenizer() -> str:
    """The byte-level BPE vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps once passages of earlier documents are cut out."""
    return repeated_passages.remove_repeated_passages(_documents(spark, data_dir)).drop("kept_text")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into packed token files and list the documents read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), path, byte_tokenizer())
    return token_files.read_token_files(spark, path)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    found = decontaminate.find_passages(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighing 1, 2, 3 in turn takes."""
    rows = _documents(spark, data_dir).select(
        F.col("doc_id").alias("payload"), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")
    )
    return mixing.sample_copies(rows).select(
        F.col("payload").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every document and whether it is kept."""
    judged = host_rules.judge_documents(_documents(spark, data_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is under a context tree and under word frequencies."""
    return context_tree.score_texts(_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return near_duplicates.near_duplicate_classes(_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 2048 tokens."""
    return packing.pack_pieces(packing.cut_documents(_documents(spark, data_dir), byte_tokenizer()))


def _held_out(remainder: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = language_id.learn_languages(docs.where(~_held_out(2, 4)))
    found = language_id.identify(docs, model)
    return found.select("doc_id", _held_out(2, 4).alias("held_out"), "lang_pred", "score", "accepted")


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every text: 0 toxic, 1 poor, 2 good, learned from three quarters of the ratings."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(2, 4))
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = graded_quality.learn_grades(docs, labels.select("doc_id", grade.alias("grade")), 3)
    found = graded_quality.grade_texts(docs, model, wanted=2)
    return found.select("doc_id", _held_out(2, 4).alias("held_out"), "expected_grade", "tail_probability", "selected")
