"""Token-id files: a tokenized corpus packed with Simple-8b, in document order.

A corpus is a Parquet folder whose rows are *groups* of consecutive documents. A row holds the
documents' ids and token counts, the Simple-8b words of all their token ids and the word at which
each block of 1,024 ids begins, so a reader decodes any block, or a whole group at once, without
touching the rest. ``shard`` and ``first_token`` order the groups: shards hold ascending document
ids, and ``first_token`` counts the ids before a group within its shard.

Documents are range-partitioned by id before they are encoded, so every shard is written by one
task from a bounded part of the corpus and a lost task only repeats its own shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import simple8b
from strata.llm.tokenizing import encoder, share_tokenizer

GROUP_TOKENS = 500_000

_GROUP_SCHEMA = """shard int, first_token long, n_tokens long, doc_ids array<long>,
    doc_tokens array<long>, block_words array<long>, words binary"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a token-file folder at ``path``.

    ``end_id`` closes every document. A NULL or empty text is just that id. Rows that share a
    ``doc_id`` are all written, next to each other; rows without one come first. Other columns
    are ignored. The folder must be new.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(shard, first, ids, counts, blobs):
        values = np.frombuffer(b"".join(blobs), dtype="<u4")
        words, begins = simple8b.encode(values)
        return {
            "shard": shard, "first_token": first, "n_tokens": len(values), "doc_ids": ids,
            "doc_tokens": counts, "block_words": begins.tolist(), "words": words.astype("<u8").tobytes(),
        }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, text_encoder = TaskContext.get().partitionId(), encoder(shared)
        first = held = 0
        ids, counts, blobs = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                blob = text_encoder.encode([text.as_py()])[0] + end
                ids.append(doc_id)
                counts.append(len(blob) // 4)
                blobs.append(blob)
                held += len(blob) // 4
                if held >= GROUP_TOKENS:
                    yield pa.RecordBatch.from_pylist([pack(shard, first, ids, counts, blobs)], _ARROW)
                    first, held, ids, counts, blobs = first + held, 0, [], [], []
        if ids:
            yield pa.RecordBatch.from_pylist([pack(shard, first, ids, counts, blobs)], _ARROW)

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text"))
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, _GROUP_SCHEMA)
        .write.parquet(path)
    )


_ARROW = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("block_words", pa.list_(pa.int64())), ("words", pa.binary()),
])


def decode_group(words: bytes, block_words: list[int], n_tokens: int) -> np.ndarray:
    """All token ids of one group, as unsigned 32-bit integers."""
    packed = np.frombuffer(words, dtype="<u8")
    return simple8b.decode(packed, np.array(block_words, dtype=np.int64), n_tokens).astype("<u4")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a token-file folder, decoded.

    Returns ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens`` (with the
    end id), ``ids_crc32`` of the ids as little-endian 32-bit integers and, on request, the
    ``ids`` themselves.
    """
    groups = spark.read.parquet(path)
    schema = "doc_id long, shard int, within long, n_tokens long, ids_crc32 long"
    schema += ", ids array<long>" if with_ids else ""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_group(row["words"], row["block_words"], row["n_tokens"])
                counts = np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(counts)
                begins = ends - counts
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(counts), row["shard"], dtype=np.int32)),
                    pa.array(begins + row["first_token"]),
                    pa.array(counts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
                ]
                names = ["doc_id", "shard", "within", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([ids[a:b].tolist() for a, b in zip(begins, ends)], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    # one row per shard, a few thousand at most whatever the corpus
    totals = groups.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("before"))
    found = groups.mapInArrow(decode, schema).join(offsets, "shard")
    columns = ["doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"]
    return found.select(*columns, *(["ids"] if with_ids else []))
