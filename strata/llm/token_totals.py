"""Token totals by source, language and tokenizer, kept up to date from changes.

A corpus changes by documents that arrive, leave or are counted anew. Each change is a signed
difference, so a batch of changes is summed per group first and totals are the sum of all batches;
no document is ever counted twice or read again.

A batch is written under an attempt of its own and takes effect with one row in the list of
commits. A batch that is sent again after a failure, or twice at once, has several attempts but only
the first commit counts; an attempt that died half way has no commit and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.tokenizing import encoder, share_tokenizer
from strata.sources.io import table_exists

GROUP = ["source", "lang", "tokenizer"]
_TOTALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in GROUP] + [T.StructField(c, T.LongType()) for c in ("n_docs", "n_tokens")]
)


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Tokens of every row of ``docs`` (``doc_id``, ``source``, ``lang``, ``text``) under one tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` (the given version name) and ``n_tokens``.
    A NULL or empty text has none. Other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(shared).encode(batch.column("text").to_pylist())
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lengths], ["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, n_tokens long"
    )
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum a batch of changes per group.

    ``changes`` has the group columns, ``change`` (``insert``, ``delete`` or ``revise``), ``n_tokens``
    and, for revisions, ``old_n_tokens``. NULL counts as 0 tokens, and a NULL group column is a value
    like any other. Any other change raises an error rather than being left out.
    """
    change, n = F.col("change"), F.coalesce("n_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("NULL"))))
    docs = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0).otherwise(unknown.cast("int"))
    tokens = F.when(change == "revise", n - F.coalesce("old_n_tokens", F.lit(0))).otherwise(n * docs)
    return changes.groupBy(*GROUP).agg(F.sum(docs).alias("n_docs"), F.sum(tokens).alias("n_tokens"))


class TokenTotals:
    """Totals under one folder of shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._deltas, self._commits = f"{path}/deltas", f"{path}/commits"

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch once; returns False if it was committed before."""
        if table_exists(self._spark, self._commits):
            if not self._spark.read.parquet(self._commits).where(F.col("batch_id") == batch_id).isEmpty():
                return False
        attempt = uuid.uuid4().hex
        signed_totals(changes).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._deltas)
        commit = self._spark.range(1).select(
            F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at")
        )
        commit.write.mode("append").parquet(self._commits)
        return True

    def read(self) -> DataFrame:
        """Current totals: the group columns, ``n_docs`` and ``n_tokens``; groups without documents are left out."""
        if not table_exists(self._spark, self._commits):
            return self._spark.createDataFrame([], _TOTALS)
        valid = self._spark.read.parquet(self._commits).groupBy("batch_id").agg(
            F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt")
        )
        deltas = self._spark.read.parquet(self._deltas).join(valid, "attempt")
        totals = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return totals.where("n_docs <> 0 or n_tokens <> 0")
