"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size`` times. Laid end to end,
these expectations make a line per source; with one random offset, a document is emitted once for
each whole number its piece of the line crosses. Lines run in the order of a hash, and the offset of
a source is the one of a few random draws whose words come nearest to its target, so even a source
of few documents with uneven lengths comes close to it.

The line is never summed row by row across a source, which may hold a third of all rows: documents
fall into cells by id hash, the few cells are summed first, and each document only needs
its place inside its cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import word_count
from strata.sources.io import new_run_dir, write_and_read

CELLS_PER_SOURCE = 4096
OFFSET_DRAWS = 32


def source_targets(totals: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Words to take from each source of ``totals`` (``source``, ``source_size``).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``most_copies`` times its source; the excess goes to the others by
    weight. A target is ``least(cap, level * weight)``, and the level that makes the targets add
    up is the highest of the levels that result from capping the first 0, 1, 2, ... sources in
    order of cap per weight. One row per source, so plain windows are enough.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[turn % len(weights)]
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    everything = Window.partitionBy()
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return capped.withColumn("level", left / F.sum("weight").over(onwards)).select(
        "source", "source_size",
        F.least("cap", F.greatest(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def sample_copies(
    rows: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: float = 3, seed: int = 0
) -> DataFrame:
    """How often each row enters the mix.

    ``rows`` has ``payload`` (anything, returned as it is), ``id`` (any type; its hash orders the rows),
    ``source`` and ``size``. Adds ``source_size``, ``target`` and ``copies``. NULL is a source like
    any other. The same rows, seed and weights give the same copies; rows equal in source, id and
    size may swap theirs.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(CELLS_PER_SOURCE)))
    keys = ["source", "cell"]
    cells = write_and_read(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("words")),
        new_run_dir(spark, "mix-cells"),
    )
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*keys, F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("rows_before"))
    # stored first, as are the offsets: then Spark knows how small they are and need not move the rows to join them
    cells = write_and_read(_null_safe_join(cells, targets, ["source"]), new_run_dir(spark, "mix-targets"))

    def placed(part: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id", "size"))
        found = _null_safe_join(part.withColumn("place", place), cells, keys)
        rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))
        return found.withColumn("at", F.col("rows_before") + F.col("place")).withColumn(
            "rate", F.when(F.col("source_size") > 0, rate).otherwise(0.0)
        )

    def copies(offset: Column) -> Column:
        crossed = lambda at: F.floor(F.col("rate") * at + offset)
        return (crossed(F.col("at")) - crossed(F.col("at") - 1)).cast("long")

    # multiples of 1/1024, so that sums with whole numbers are exact
    draws = [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "source"), F.lit(1024)) / 1024 for i in range(OFFSET_DRAWS)]
    taken = placed(rows.drop("payload")).groupBy("source", "target").agg(
        *[F.sum(F.col("size") * copies(d)).alias(f"taken_{i}") for i, d in enumerate(draws)]
    )
    misses = [F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), d.alias("offset")) for i, d in enumerate(draws)]
    offsets = taken.select("source", F.array_min(F.array(*misses))["offset"].alias("offset"))
    offsets = write_and_read(offsets, new_run_dir(spark, "mix-offsets"))
    return _null_safe_join(placed(rows), offsets, ["source"]).select(
        "payload", "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.withColumnsRenamed({k: f"{k}_joined" for k in keys})
    on = [left[k].eqNullSafe(renamed[f"{k}_joined"]) for k in keys]
    return left.join(renamed, on).drop(*[f"{k}_joined" for k in keys])


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it was sampled, with its own columns."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("payload"), docs["doc_id"].alias("id"),
        docs["source"], word_count(docs["text"]).alias("size"),
    )
    mixed = sample_copies(rows, weights, most_copies, seed).where("copies > 0")
    return mixed.select("payload", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("payload.*")
