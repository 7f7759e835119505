"""Replays of registry history: batches run in order, and backfills one mutation date at a time.

``replay_registry_batches`` runs a short list of batches literally, each run reading the
tables the previous one wrote. A date-by-date backfill of years of history would need one run
per distinct mutation date (hundreds), each rereading whole tables; the backfill functions here
compute the same final tables and per-run figures in a single set-at-a-time pass instead:

* the stage registry after the run for date d holds, per branch, its state of the latest date
  up to d, because each batch holds one date and later batches replace earlier rows;
* a registry assignment (code, company) is active after that run exactly when a branch of the
  company holds the code in one of its slots in that state; its level is the best such slot;
* organizations are only ever inserted, so each company's row is the one written by the run
  of its earliest mutation date.

Tests check both functions against a literal run-per-date loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import MICROS_PER_DAY, midnight_utc
from strata.operators.transforms import keep_first
from strata.plans import ods, stage
from strata.plans.refresh import table_location
from strata.sources.io import write_and_read

REPLAY_LAG_DAYS = 7


def replay_registry_batches(
    batches: Sequence[tuple[DataFrame, datetime]],
    stage_registry: DataFrame,
    assignments: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Run stage registry and registry assignments once per batch, in order.

    Each run writes its two tables to ``out_dir/run-<i>`` and the next run reads them back,
    so every run starts from files (and a failure resumes from the last finished run).
    Returns the assignment table after the last run.
    """
    for i, (batch, run_ts) in enumerate(batches):
        run_dir = f"{out_dir.rstrip('/')}/run-{i:04d}"
        stage_registry = write_and_read(
            stage.stage_registry(batch, stage_registry), table_location(run_dir, "stage_registry")
        )
        assignments = write_and_read(
            ods.assign_registry(stage_registry, assignments, run_ts),
            table_location(run_dir, "assignments"),
        )
    return assignments


def _run_ts(d) -> "F.Column":
    """Run time of a date's batch: midnight UTC seven days after the date."""
    return F.timestamp_micros(
        (F.unix_date(d).cast("long") + F.lit(REPLAY_LAG_DAYS)) * F.lit(MICROS_PER_DAY)
    )


def backfill_organizations(raw_registry: DataFrame) -> DataFrame:
    """The organization table after replaying the registry one mutation date at a time,
    starting from empty tables: one active row per company (NULL a key value), created at
    midnight of its earliest mutation date and stamped by that date's run."""
    dated = stage.registry_dated(raw_registry).where(F.col("mutation_date").isNotNull())
    first = dated.groupBy("company_id").agg(F.min("mutation_date").alias("_first"))
    return first.select(
        "company_id",
        F.lit(True).alias("active"),
        midnight_utc("_first").alias("create_date"),
        _run_ts(F.col("_first")).alias("modify_date"),
    )


def _branch_states(raw_registry: DataFrame) -> DataFrame:
    """Per branch (NULL keys included) and mutation date, the least code triple."""
    dated = stage.registry_dated(raw_registry).where(F.col("mutation_date").isNotNull())
    return keep_first(
        dated, ["company_id", "branch_id", "mutation_date"], stage.code_triple_order()
    ).select("company_id", "branch_id", "mutation_date", "main_code", "side_code_1", "side_code_2")


def _assignment_status_changes(raw_registry: DataFrame) -> DataFrame:
    """Per (company, code), the event dates of a date-by-date replay where the registry
    assignment's status changes: ``d``, the best slot after the run (``_best``, NULL when the
    assignment is inactive), the best slot before it (``_prev``) and ``_first`` for the date
    the key first appears.

    Each branch state holds from its date until the branch's next state. Its code slots become
    +1/-1 events per (company, code, slot); running sums per (company, code) give, at every
    event date, how many branches hold the code in each slot, hence the key's status. Windows
    are per (company, code) over its event dates, bounded by the feed's time span.
    """
    states = _branch_states(raw_registry)
    w_branch = Window.partitionBy("company_id", "branch_id").orderBy("mutation_date")
    spans = states.withColumn("_to", F.lead("mutation_date").over(w_branch)).where(
        F.col("company_id").isNotNull()
    )
    slots = spans.select(
        "company_id",
        "mutation_date",
        "_to",
        F.inline(
            F.array(
                F.struct(F.col("main_code").alias("code"), F.lit(1).alias("slot")),
                F.struct(F.col("side_code_1").alias("code"), F.lit(2).alias("slot")),
                F.struct(F.col("side_code_2").alias("code"), F.lit(3).alias("slot")),
            )
        ),
    ).where(F.col("code").isNotNull())
    starts = slots.select("company_id", "code", "slot", F.col("mutation_date").alias("d"), F.lit(1).alias("delta"))
    ends = slots.where(F.col("_to").isNotNull()).select(
        "company_id", "code", "slot", F.col("_to").alias("d"), F.lit(-1).alias("delta")
    )
    events = starts.unionByName(ends)
    per_date = events.groupBy("company_id", "code", "d").agg(
        *[F.sum(F.when(F.col("slot") == s, F.col("delta")).otherwise(0)).alias(f"_d{s}") for s in (1, 2, 3)]
    )
    w_key = Window.partitionBy("company_id", "code").orderBy("d")
    running = per_date.withColumns(
        {f"_c{s}": F.sum(f"_d{s}").over(w_key.rowsBetween(Window.unboundedPreceding, 0)) for s in (1, 2, 3)}
    )
    best = (
        F.when(F.col("_c1") > 0, F.lit(1))
        .when(F.col("_c2") > 0, F.lit(2))
        .when(F.col("_c3") > 0, F.lit(3))
    )
    status = running.withColumn("_best", best).select("company_id", "code", "d", "_best")
    status = status.withColumns(
        {
            "_prev": F.lag("_best").over(w_key),
            "_first": F.row_number().over(w_key) == 1,
        }
    )
    was_active = F.col("_prev").isNotNull()
    is_active = F.col("_best").isNotNull()
    changed = (
        F.col("_first")
        | (was_active != is_active)
        | (was_active & is_active & (F.col("_prev") != F.col("_best")))
    )
    return status.where(changed)


def backfill_assignment_snapshots(raw_registry: DataFrame) -> DataFrame:
    """Registry assignment counts after each run of a date-by-date replay from empty tables.

    Status changes per (company, code) are summed per date, then accumulated over the run
    dates with a window over the dates themselves (one row per date, bounded by the feed's
    time span). ``run_date`` is the day of the run, seven days after the mutation date it loads.
    """
    was_active = F.col("_prev").isNotNull()
    is_active = F.col("_best").isNotNull()
    delta_active = is_active.cast("int") - F.when(F.col("_first"), 0).otherwise(was_active.cast("int"))
    per_run = (
        _assignment_status_changes(raw_registry)
        .groupBy("d")
        .agg(
            F.count(F.lit(1)).alias("_changed"),
            F.sum(delta_active).alias("_delta_active"),
            F.count(F.when(F.col("_first"), 1)).alias("_new"),
        )
    )
    run_dates = (
        stage.registry_dated(raw_registry)
        .where(F.col("mutation_date").isNotNull())
        .select(F.col("mutation_date").alias("d"))
        .distinct()
    )
    w_runs = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    joined = run_dates.join(per_run, "d", "left").fillna(0, ["_changed", "_delta_active", "_new"])
    totals = joined.withColumns(
        {
            "active": F.sum("_delta_active").over(w_runs).cast("long"),
            "_seen": F.sum("_new").over(w_runs).cast("long"),
        }
    )
    return totals.select(
        F.date_add("d", REPLAY_LAG_DAYS).alias("run_date"),
        "active",
        (F.col("_seen") - F.col("active")).alias("inactive"),
        F.col("_changed").cast("long").alias("changed"),
    )


def registry_assignment_history(raw_registry: DataFrame) -> DataFrame:
    """Type-2 history of registry assignments over a date-by-date replay from empty tables.

    One row per (code, company) and interval in which the assignment was active at one level:
    ``valid_from`` is the mutation date of the run that made it so, ``valid_to`` the mutation
    date of the run that changed its level or deactivated it (NULL while it holds). The
    operational table keeps only the latest state; this keeps every earlier one.
    """
    changes = _assignment_status_changes(raw_registry)
    w_key = Window.partitionBy("company_id", "code").orderBy("d")
    level = F.element_at(F.array(*[F.lit(v) for v in ods.SLOT_LEVELS.values()]), F.col("_best"))
    return (
        changes.withColumn("valid_to", F.lead("d").over(w_key))
        .where(F.col("_best").isNotNull())
        .select(
            "code",
            "company_id",
            level.alias("level"),
            F.col("d").alias("valid_from"),
            "valid_to",
        )
    )
