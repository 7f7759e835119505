"""A refresh that holds back sources whose delivery looks incomplete.

A file cut short deactivates every assignment it should have confirmed. So the assignments are first
computed as delivered; a source that would lose too large a share of its active ones is held back:
its feed counts as not delivered and all its tables stay as they were.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import ods, refresh as rf
from strata.sources import schemas as S
from strata.sources.io import write_and_read, write_tables

#: The tables that only one source's feed maintains, besides its assignments.
TABLES_OF_SOURCE = {
    "registry": ("stage_registry", "organizations", "branches"),
    "predicted": ("stage_predictions",),
    "manual": ("stage_annotations",),
}


def source_losses(before: DataFrame, after: DataFrame, most_lost: float) -> DataFrame:
    """Per source the active assignments ``before``, how many of them ``after`` has inactive, that
    ``loss`` as a share, and whether it is above ``most_lost`` (``held_back``)."""
    keys = list(S.KEYS["assignments"])
    active = before.where("active").select(keys)
    inactive = after.where("not active").select(*[F.col(k).alias(f"after_{k}") for k in keys], F.lit(1).alias("lost"))
    match = [active[k].eqNullSafe(inactive[f"after_{k}"]) for k in keys]
    found = active.join(inactive, match, "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("active_before"), F.count("lost").alias("lost")
    )
    loss = F.col("lost") / F.col("active_before")
    return found.select("source", "active_before", "lost", loss.alias("loss"), (loss > most_lost).alias("held_back"))


def guarded_refresh(
    spark: SparkSession, feeds: Mapping[str, DataFrame], previous: Mapping[str, DataFrame], run_ts: datetime,
    out_dir: str, most_lost: float = 0.5,
) -> rf.RunOutput:
    """Run the refresh without the sources that would lose more than ``most_lost`` of their rows.

    The verdict on each source is written to ``<out_dir>/source_report``. The raw tables show every
    feed as delivered, held back or not. A source without active rows is never held back.
    """
    staged = rf.build_stage(feeds, previous, run_ts)
    staged = write_tables({name: (df, f"{out_dir}/delivered/{name}") for name, df in staged.items()})
    delivered = ods.assign_all(
        staged["stage_registry"], staged["stage_predictions"], staged["stage_annotations"], previous["assignments"], run_ts
    )
    delivered = write_and_read(delivered, f"{out_dir}/delivered/assignments")
    report = write_and_read(source_losses(previous["assignments"], delivered, most_lost), f"{out_dir}/source_report")
    held = [r.source for r in report.where("held_back").select("source").collect()]  # one row per source

    frames = {**rf.raw_frames(feeds), **staged, **rf.build_ods(spark, staged, previous, run_ts)}
    frames |= {name: previous[name] for source in held for name in TABLES_OF_SOURCE.get(source, ())}
    is_held = F.coalesce(F.col("source").isin(held), F.lit(False))
    frames["assignments"] = delivered.where(~is_held).unionByName(previous["assignments"].where(is_held))
    return rf.RunOutput(
        out_dir, write_tables({name: (df, rf.table_location(out_dir, name)) for name, df in frames.items()})
    )
