"""Which codes each company had, according to whom, and from when to when.

Each source's history is computed from the days on which a company's rows changed: the state
after such a day holds until the company's next one. States are reduced to the codes a refresh of
that day would have assigned, and neighbouring states with the same level become one interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.transforms import filter_nonempty, filter_threshold, keep_first, unpivot_columns
from strata.plans.ods import SLOT_LEVELS
from strata.plans.replay import registry_assignment_history
from strata.plans.stage import PREDICTION_THRESHOLD, annotation_order, dated_annotations

COLUMNS = ["source", "company_id", "code", "level", "valid_from", "valid_to"]


def _join_intervals(states: DataFrame) -> DataFrame:
    """Intervals of one (company, code) that adjoin at the same level, as one.

    An interval ends where the row before the next interval's first one does. All windows share one
    order, so the rows are sorted once.
    """
    w = Window.partitionBy("company_id", "code").orderBy("valid_from")
    before, after = F.lag("valid_to").over(w), F.lead("valid_from").over(w)
    goes_on = (before == F.col("valid_from")) & (F.lag("level").over(w) == F.col("level"))
    marked = states.withColumns({"_starts": ~F.coalesce(goes_on, F.lit(False)), "_before": before, "_last": after.isNull()})
    edges = marked.where("_starts or _last")
    ends = F.when(F.col("_last"), F.col("valid_to")).when(
        F.lead("_starts").over(w), F.lead("_before").over(w)
    ).otherwise(F.lead("valid_to").over(w))
    return edges.withColumn("valid_to", ends).where("_starts").select("company_id", "code", "level", "valid_from", "valid_to")


def manual_history(raw_annotations: DataFrame) -> DataFrame:
    """Intervals of the annotators' codes. A day whose annotations are all empty ends them."""
    days = keep_first(dated_annotations(raw_annotations), ["company_id", "day"], annotation_order())
    w = Window.partitionBy("company_id").orderBy("day")
    days = days.withColumns({"valid_from": F.col("day"), "valid_to": F.lead("day").over(w)})
    slots = {column: place for place, column in enumerate(SLOT_LEVELS, start=1)}
    codes = unpivot_columns(
        filter_nonempty(days, "code_primary"), ["company_id", "valid_from", "valid_to"], slots, "slot", "code"
    )
    best = codes.where("code is not null").groupBy("company_id", "code", "valid_from", "valid_to").agg(F.min("slot").alias("slot"))
    level = F.element_at(F.array(*[F.lit(v) for v in SLOT_LEVELS.values()]), F.col("slot"))
    return _join_intervals(best.withColumn("level", level))


def predicted_history(deliveries: DataFrame) -> DataFrame:
    """Intervals of the classifier's codes, from results with the day of their delivery.

    After each delivery the newest version with a confident result counts, each of its codes with
    its highest probability so far. Only days on which such a highest value rises can change a
    level, so results that repeat what is known drop out before anything is joined.
    """
    confident = filter_threshold(deliveries, "probability", PREDICTION_THRESHOLD).where(
        "predictor_id is not null and delivered_on is not null"
    )
    daily = confident.groupBy("dossier_id", "predictor_id", "sector_code", "delivered_on").agg(
        F.max("probability").alias("probability")
    )
    in_order = Window.partitionBy("dossier_id", "predictor_id", "sector_code").orderBy("delivered_on")
    known = F.max("probability").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rises = daily.withColumn("known", known).where("known is null or probability > known")
    rises = rises.withColumn("until", F.lead("delivered_on").over(in_order))

    company = Window.partitionBy("company_id").orderBy("valid_from")
    states = (
        rises.groupBy(F.col("dossier_id").alias("company_id"), F.col("delivered_on").alias("valid_from"))
        .agg(F.max("predictor_id").alias("risen"))
        .withColumn("version", F.max("risen").over(company))
        .where("risen = version")  # a rise in an older version changes nothing
        .withColumn("valid_to", F.lead("valid_from").over(company))
    )
    codes = states.join(
        rises,
        states["company_id"].eqNullSafe(rises["dossier_id"])
        & (states["version"] == rises["predictor_id"])
        & (rises["delivered_on"] <= states["valid_from"])
        & (rises["until"].isNull() | (rises["until"] > states["valid_from"])),
    ).select("company_id", F.col("sector_code").alias("code"), "valid_from", "valid_to", "probability")
    by_probability = Window.partitionBy("company_id", "valid_from").orderBy(F.col("probability").desc())
    return _join_intervals(codes.withColumn("level", F.dense_rank().over(by_probability).cast("string")))


def assignment_history(raw_registry: DataFrame, deliveries: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """The intervals of all three sources: ``source``, company, code, level and validity.

    ``valid_to`` is the first day on which the assignment no longer held, NULL if it still does.
    """
    parts = {
        "registry": registry_assignment_history(raw_registry),
        "predicted": predicted_history(deliveries),
        "manual": manual_history(raw_annotations),
    }
    return reduce(
        DataFrame.unionByName, [df.withColumn("source", F.lit(name)).select(COLUMNS) for name, df in parts.items()]
    )
