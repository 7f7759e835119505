"""The prefix trie of a set of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns, the root the empty one. It is known by its smallest
conversation and its depth. Training on a trie encodes a shared beginning once, so a node of n
conversations saves n - 1 times the bytes of its last turn.

Turns are dealt to tasks by conversation and turn, so one endless conversation is spread like many
short ones; its numbering and its prefix keys are put together from totals per part. Texts are
read once, for their digests. Sums over subtrees come from :mod:`strata.llm.tree_rollup`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import tree_rollup
from strata.sources.io import new_run_dir, write_and_read

_IDS_PER_CHUNK = 50_000


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a ``digest`` of role and text, and ``n_bytes`` of the text in UTF-8.

    A NULL role or text is an empty one. Rows without a conversation are left out.
    """
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long"), turns["turn"].cast("long"), F.md5(content.cast("binary")).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def _running(
    rows: DataFrame, order: list[str], columns: dict[str, Column], total: Callable[[str], Column],
    join: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals of ``columns`` within each conversation, by part and then across parts."""
    whole = ["conv_id", "part"]
    here = Window.partitionBy(*whole).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(columns)
    parts = rows.groupBy(*whole).agg(*[total(c).alias(c) for c in columns]).select(
        *whole, *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns]
    )
    found = rows.withColumns({c: total(c).over(here) for c in columns}).join(parts, whole)
    found = found.withColumns({c: join(F.col(c), F.col(f"{c}_before")) for c in columns})
    return found.drop(*[f"{c}_before" for c in columns])


def number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, from 1, and the ``part`` it was dealt to.

    Turns go by ``turn``, NULL first; those that share a number go by digest.
    """
    dealt = turns.repartitionByRange("conv_id", "turn", "digest").withColumn("part", F.spark_partition_id())
    dealt = write_and_read(dealt, new_run_dir(turns.sparkSession, "turns"))
    return _running(dealt, ["turn", "digest"], {"position": F.lit(1)}, F.sum, lambda a, b: a + b)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Add the 128-bit key of the turns up to each one (``key``) and up to the one before it.

    A key is the exclusive or of a hash of every turn with its position, two halves of 64 bits.
    """
    half = lambda begin: F.xxhash64("position", F.substring("digest", begin, 16))
    numbered = number_turns(turns).withColumns({"own_a": half(1), "own_b": half(17)})
    keys = {"key_a": F.col("own_a"), "key_b": F.col("own_b")}
    keyed = _running(numbered, ["position"], keys, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return keyed.select(
        "conv_id", F.col("position").cast("int").alias("depth"), "n_bytes", "key_a", "key_b",
        F.col("key_a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
    )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, nodes_per_task: int = tree_rollup.NODES_PER_TASK
) -> DataFrame:
    """All nodes of the trie over turns from :func:`digest_turns`.

    ``conversations`` (``conv_id``) may name conversations without any turn; they belong to the
    root. Returns ``conv_id``, the smallest of the node's conversations; ``depth``;
    ``parent_conv_id``, that of its parent (NULL for the root); ``n_convs``, its conversations;
    ``n_children``; ``n_leaves``, the childless nodes at or below it; ``saved_bytes``, what sharing
    saves at or below it; and ``ends_sha256``, the SHA-256 of the ids of conversations that end
    here, ascending and joined by commas. No conversation gives no node.
    """
    spark = turns.sparkSession
    rows = write_and_read(_prefixes(turns), new_run_dir(spark, "prefixes"))
    key, zero = ["key_a", "key_b"], F.lit(0).cast("long")
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct("depth", *key), "depth").alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        last = known.join(last, "conv_id", "full").select(
            "conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), *[F.coalesce(k, zero).alias(k) for k in key]
        )
    last = write_and_read(last, new_run_dir(spark, "last-turns"))

    # the weight counts turns at or below a node, one for the root of each conversation
    rows = rows.join(last.select("conv_id", F.col("depth").alias("length")), "conv_id")
    roots = last.select(
        "conv_id", F.lit(0).alias("depth"), zero.alias("n_bytes"), zero.alias("key_a"), zero.alias("key_b"),
        F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"), F.col("depth").alias("length"),
    )
    nodes = rows.unionByName(roots).groupBy("depth", *key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes").alias("n_bytes"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = write_and_read(nodes, new_run_dir(spark, "trie-nodes"))

    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, ["depth", *key], "left")
    nodes = write_and_read(
        nodes.join(_digest_ends(last), ["depth", *key], "left").select(
            "conv_id", "depth", "parent_conv_id", *key, "n_convs", F.coalesce("n_children", zero).alias("n_children"), "weight",
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        ),
        new_run_dir(spark, "trie"),
    )
    paths = rows.select("conv_id", "depth", *key).join(
        nodes.select("depth", *key, F.col("conv_id").alias("node_conv_id"), "parent_conv_id"), ["depth", *key]
    ).drop(*key)
    sums = tree_rollup.subtree_sums(nodes, paths, ["n_leaves", "saved_bytes"], nodes_per_task)
    return nodes.drop("n_leaves", "saved_bytes").join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"
    )


def _digest_ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node.

    A node may end millions of conversations. Their ids are sorted and joined by many tasks, in
    chunks; only the digest itself reads a node's chunks one after another.
    """
    node = ["depth", "key_a", "key_b"]
    fields = [("depth", pa.int32()), ("key_a", pa.int64()), ("key_b", pa.int64())]

    def of_node(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[tuple, object]]:
        for batch in batches:
            yield from zip(zip(*(batch.column(c).to_pylist() for c in node)), batch.column(column).to_pylist())

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*fields, ("first", pa.int64()), ("ids", pa.string())])
        held, ids, rows = None, [], []
        for at, conv_id in of_node(batches, "conv_id"):
            if ids and (at != held or len(ids) >= _IDS_PER_CHUNK):
                rows.append((*held, ids[0], ",".join(map(str, ids))))
                ids = []
                if len(rows) >= 1000 or len(rows[-1][-1]) > 100_000:
                    yield _batch(rows, schema)
                    rows = []
            held = at
            ids.append(conv_id)
        if ids:
            yield _batch([*rows, (*held, ids[0], ",".join(map(str, ids)))], schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*fields, ("ends_sha256", pa.string())])
        held, sha, rows = None, None, []
        for at, ids in of_node(batches, "ids"):
            if at != held:
                if held:
                    rows.append((*held, sha.hexdigest()))
                held, sha = at, hashlib.sha256(ids.encode())
                if len(rows) >= 1000:
                    yield _batch(rows, schema)
                    rows = []
            else:
                sha.update(f",{ids}".encode())
        if held:
            yield _batch([*rows, (*held, sha.hexdigest())], schema)

    order = [*node, "conv_id"]
    chunks = last.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    chunks = chunks.mapInArrow(chunk, "depth int, key_a long, key_b long, first long, ids string")
    chunks = chunks.repartition(*node).sortWithinPartitions(*node, "first")
    return chunks.mapInArrow(digest, "depth int, key_a long, key_b long, ends_sha256 string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
