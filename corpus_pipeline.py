"""Turn a folder of raw documents into packed training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of
``docs``; the last one returns the documents as read back from the token files. Decisions are made per
row, so rows that share an id or lack one are judged like any others. ``run`` writes every
stage's result to the shared work folder before the next one starts, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, host_rules, mixing, near_duplicates, token_files
from strata.llm.jobs import byte_tokenizer
from strata.sources.io import new_run_dir, write_and_read


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; NULL and empty texts fail."""
    return host_rules.judge_documents(docs, with_rows=True).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class of near copies, the first one stored; repeated rows are copies too."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), row)
    numbered = write_and_read(numbered, new_run_dir(spark, "numbered-documents"))  # which fixes the numbers
    texts = numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    first = near_duplicates.near_duplicate_classes(texts).where("doc_id = class_id").select(F.col("doc_id").alias("number"))
    first = write_and_read(first, new_run_dir(spark, "first-of-class"))  # so that its size is known to the join
    return numbered.join(first, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_passages(docs, benchmark, with_rows=True)
    return found.where(~decontaminate.is_contaminated(F.size("hit_words"), F.col("n_words"))).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares; NULL is a source."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and list the documents in them; a NULL or empty text is its end id alone."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, path, byte_tokenizer())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
