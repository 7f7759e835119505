"""Sums over all subtrees of very deep or very wide trees, by centroid decomposition.

Adding every node's values to each of its ancestors costs as much as the tree is deep. Instead, each
component of the tree is split at its centroid, the deepest node that holds more than half of the
component's weight: what lies at or below it is summed once and added to the nodes from the centroid
up to the component's top. Then the centroid is taken out and the components around it, none heavier
than half, are split in turn. So the number of steps is the logarithm of the weight, however the
tree is shaped.

The nodes from the top to the centroid are those that hold more than half of the weight, so a step
finds them by a comparison and never walks along edges. Large components are split by Spark jobs;
components of bounded size go to tasks, which finish them in memory by the same steps.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.io import new_run_dir, write_and_read

#: Components up to so many nodes are finished inside a task.
NODES_PER_TASK = 100_000

_TOP = ["top_conv_id", "top_depth"]


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], nodes_per_task: int = NODES_PER_TASK) -> DataFrame:
    """``conv_id``, ``depth`` and the sum of each of ``values`` over the node and all below it.

    A node is known by ``conv_id`` and ``depth``: it lies on the path of that conversation, so many
    levels below the root. ``nodes`` also has ``parent_conv_id`` (the parent is one level up; NULL
    for the root) and ``weight``, a positive number summed over the subtree already. ``paths`` lists,
    for every conversation and depth, its node there (``node_conv_id``) and that node's parent
    (``parent_conv_id``); only trees too large for a task read it. There may be several trees.
    """
    spark = nodes.sparkSession
    state = nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "conv_id").alias("parent_conv_id"), F.col("weight").cast("long"),
        *[F.col(v).cast("long") for v in values], *[F.lit(0).cast("long").alias(f"sum_{v}") for v in values],
        F.lit(0).cast("long").alias("top_conv_id"), F.lit(0).cast("long").alias("top_depth"),
    )
    state = write_and_read(state, new_run_dir(spark, "tree"))
    total = state.count()
    finished, small, written_paths = [], [], None
    while True:
        sizes = state.groupBy(*_TOP).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
        state = state.join(sizes, _TOP)
        small.append(state.where(F.col("n") <= nodes_per_task).drop("n", "whole"))
        large = state.where(F.col("n") > nodes_per_task)
        if large.isEmpty():
            break
        if written_paths is None:
            written_paths = write_and_read(paths, new_run_dir(spark, "tree-paths"))
        done, state = _split(large, written_paths, values)
        finished.append(done)
    columns = ["conv_id", "depth", *[f"sum_{v}" for v in values]]
    buckets = total // nodes_per_task + 1
    rest = reduce(DataFrame.unionByName, small).withColumn("bucket", F.pmod(F.xxhash64(*_TOP), F.lit(buckets)))
    schema = ", ".join(f"{c} long" for c in columns)
    rest = rest.groupBy("bucket").applyInPandas(lambda part: _finish(part, values)[columns], schema)
    return reduce(DataFrame.unionByName, [d.select(columns) for d in finished], rest).select(
        "conv_id", F.col("depth").cast("int").alias("depth"), *[F.col(f"sum_{v}").alias(v) for v in values]
    )


def _split(nodes: DataFrame, paths: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component: the centroids with their sums, and all other nodes."""
    spark = nodes.sparkSession
    heavy = F.col("weight") * 2 > F.col("whole")
    # one row per large component, so few that Spark can send them to every task
    centres = nodes.where(heavy).groupBy(*_TOP).agg(F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("centre"))
    centres = write_and_read(centres, new_run_dir(spark, "centroids"))
    # the node below the centroid on each conversation's path tells where that conversation's nodes go
    crossing = paths.withColumnsRenamed({"parent_conv_id": "above", "depth": "below_depth"}).join(
        centres, (F.col("above") == F.col("centre.conv_id")) & (F.col("below_depth") == F.col("centre.depth") + 1)
    ).select("conv_id", *_TOP, F.col("node_conv_id").alias("below_conv_id"), "below_depth")
    marked = nodes.join(centres, _TOP).join(crossing, ["conv_id", *_TOP], "left")
    is_centre = (F.col("conv_id") == F.col("centre.conv_id")) & (F.col("depth") == F.col("centre.depth"))
    moves = F.coalesce(F.col("depth") >= F.col("below_depth"), F.lit(False))
    marked = marked.select(
        *nodes.columns, F.col("centre.weight").alias("removed"), heavy.alias("heavy"), is_centre.alias("is_centre"),
        moves.alias("moves"), "below_conv_id", "below_depth",
    )
    marked = write_and_read(marked, new_run_dir(spark, "tree"))
    below = marked.where("moves or is_centre").groupBy(*_TOP).agg(*[F.sum(v).alias(f"add_{v}") for v in values])
    added = marked.join(below, _TOP).withColumns(
        {f"sum_{v}": F.col(f"sum_{v}") + F.when(F.col("heavy"), F.col(f"add_{v}")).otherwise(0) for v in values}
    )
    kept = [c for c in nodes.columns if c not in ("n", "whole", "weight", *_TOP)]
    rest = added.where("not is_centre").select(
        *kept, (F.col("weight") - F.when(F.col("heavy"), F.col("removed")).otherwise(0)).alias("weight"),
        F.when(F.col("moves"), F.col("below_conv_id")).otherwise(F.col("top_conv_id")).alias("top_conv_id"),
        F.when(F.col("moves"), F.col("below_depth")).otherwise(F.col("top_depth")).cast("long").alias("top_depth"),
    )
    return added.where("is_centre"), write_and_read(rest, new_run_dir(spark, "tree"))


def _ends(step: np.ndarray) -> np.ndarray:
    """Where following ``step`` from each position ends, doubling the distance each time."""
    while True:
        further = step[step]
        if np.array_equal(further, step):
            return step
        step = further


def _finish(nodes, values: list[str]):
    """Split all components of some nodes until none is left; adds to the ``sum_`` columns."""
    import pandas as pd

    conv, depth = nodes["conv_id"].to_numpy(), nodes["depth"].to_numpy()
    places = pd.MultiIndex.from_arrays([conv, depth])
    parent = places.get_indexer(pd.MultiIndex.from_arrays([nodes["parent_conv_id"].to_numpy(), depth - 1]))
    own = np.arange(len(nodes))
    parent = np.where(parent < 0, own, parent)  # a parent taken out earlier is not here
    weight = nodes["weight"].to_numpy().copy()
    table = nodes[values].to_numpy()
    sums = nodes[[f"sum_{v}" for v in values]].to_numpy().copy()
    left = np.ones(len(nodes), dtype=bool)
    while left.any():
        up = np.where(left & left[parent], parent, own)
        top = _ends(up)
        heavy = left & (weight * 2 > weight[top])
        above_heavy = np.zeros(len(nodes), dtype=bool)
        above_heavy[up[heavy & (up != own)]] = True
        centre = heavy & ~above_heavy
        centre_of = np.zeros(len(nodes), dtype=np.int64)  # by the top of a component
        centre_of[top[centre]] = own[centre]
        reached = _ends(np.where(centre, own, up))
        below = left & centre[reached]
        totals = np.zeros_like(sums)
        np.add.at(totals, reached[below], table[below])
        sums[heavy] += totals[centre_of[top[heavy]]]
        kept = heavy & ~centre
        weight[kept] -= weight[centre_of[top[kept]]]
        left &= ~centre
    return nodes.assign(**{f"sum_{v}": sums[:, i] for i, v in enumerate(values)})
