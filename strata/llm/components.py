"""Connected components of a graph given as edges, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.io import new_run_dir, write_and_read


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each component: ``node``, ``root`` for all nodes but the roots.

    ``edges`` has ``a`` and ``b`` of an orderable type. Every round links neighbours to the smallest
    node around them, first the larger neighbours, then the smaller ones; the number of rounds grows
    with the logarithm of the longest path. Only minima per node are gathered, never lists, and each
    round is written to the shared work folder, so lineage stays short.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = write_and_read(edges, new_run_dir(spark, "edges"))
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
        edges = write_and_read(smaller.where("a > b").distinct(), new_run_dir(spark, "edges"))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
