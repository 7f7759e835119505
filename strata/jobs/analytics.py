"""Runnable reports and checks, each reading a data folder and returning one DataFrame.

Reports over the operational tables compute the tables they read as the refresh would:
reports on the assignment table alone plan the assignment steps only (``next_assignments``),
run reports that compare several tables run the whole refresh (writing all thirteen tables to
a fresh folder under the session's work folder) and read its output. Feed analytics read the
feeds directly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.core import DEFAULT_RUN_TS, next_assignments, run_refresh
from strata.plans import annotations as ann
from strata.plans import approx, learning
from strata.plans import predictions as pred
from strata.plans import annotation_context, durations, ods, periods, quality, recoding, registry, reliability, reports, stage
from strata.sources import catalog
from strata.sources.io import new_run_dir, write_and_read

# The date the point-in-time registry report looks at unless a caller passes another.
DEFAULT_AS_OF = date(2020, 6, 30)


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return catalog.read_feed(spark, data_dir, name)


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_assignments(spark, data_dir, DEFAULT_RUN_TS)


# ---------------------------------------------------------------- operational reports


def company_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company with its primary code from each source."""
    return reports.company_code_profile(_assignments(spark, data_dir))


def trusted_company_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code per company, from the source that proves most reliable, with its hit rate."""
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return recoding.trusted_codes(write_and_read(profile, f"{new_run_dir(spark, 'trusted-codes')}/profile"))


def _stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return write_and_read(profile, f"{new_run_dir(spark, 'likeliest-codes')}/profile")


def likeliest_company_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's likeliest code where every source may be wrong, with its probability."""
    return reliability.likeliest_codes(_stored_profile(spark, data_dir))


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each source names the right code, learned from where the sources agree."""
    return reliability.source_reliability(_stored_profile(spark, data_dir))


def source_agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often registry, classifier and annotators agree on a company's primary code."""
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return reports.source_agreement_summary(profile)


def conflicting_primary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose registry and annotators disagree, with the classifier's hint."""
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return reports.conflicting_primary_codes(profile)


def registry_to_manual_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry primary code, the annotators' most common primary code."""
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return reports.registry_to_manual_code_map(profile)


def sample_companies_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of profiled companies (seed 17)."""
    profile = reports.company_code_profile(_assignments(spark, data_dir))
    return reports.sample_companies(profile, fraction=0.01, seed=17)


def companies_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes ranked by how many companies hold them actively, per source."""
    return reports.companies_per_code(_assignments(spark, data_dir))


def division_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per two-digit division and source, with totals."""
    return reports.division_rollup(_assignments(spark, data_dir))


def code_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of codes held together by at least two companies."""
    return reports.code_cooccurrence_pairs(_assignments(spark, data_dir))


def assignment_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and inactive assignments per source and level."""
    return reports.assignment_level_distribution(_assignments(spark, data_dir))


def assignment_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one refresh changed in the assignment table, per key."""
    before = catalog.read_previous(spark, data_dir)["assignments"]
    return reports.assignment_change_log(before, _assignments(spark, data_dir))


def soft_delete_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, soft deletes and reactivations per operational table and source."""
    before = catalog.read_previous(spark, data_dir)
    run = run_refresh(spark, data_dir, label="soft-deletes")
    names = ("organizations", "branches", "descriptions", "assignments")
    return reports.soft_delete_summary({n: (before[n], run[n]) for n in names})


def orphan_assigned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active assigned codes missing from the staged code definitions."""
    definitions = stage.stage_definitions(
        _feed(spark, data_dir, "code_definitions"),
        catalog.read_previous(spark, data_dir)["stage_definitions"],
        DEFAULT_RUN_TS,
    )
    return reports.orphan_assigned_codes(_assignments(spark, data_dir), definitions)


def code_description_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active assignment with a readable description, English first."""
    previous = catalog.read_previous(spark, data_dir)
    definitions = stage.stage_definitions(
        _feed(spark, data_dir, "code_definitions"), previous["stage_definitions"], DEFAULT_RUN_TS
    )
    descriptions = ods.ods_descriptions(definitions, previous["descriptions"], DEFAULT_RUN_TS)
    return reports.code_description_lookup(_assignments(spark, data_dir), descriptions)


def descriptions_missing_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose active text exists in only one of the two languages."""
    from strata.jobs.core import ods_descriptions

    return reports.descriptions_missing_language(ods_descriptions(spark, data_dir))


# ---------------------------------------------------------------- registry analytics


def registry_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry state where a branch's main code changed."""
    return registry.registry_code_changes(_feed(spark, data_dir, "registry_mutations"))


def registry_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each branch's registry codes."""
    return registry.registry_code_history(_feed(spark, data_dir, "registry_mutations"))


def registry_state_as_of(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each branch's registry codes as they stood on a date."""
    return registry.registry_state_as_of(_feed(spark, data_dir, "registry_mutations"), as_of)


def registry_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches whose latest registry date carries more than one code set."""
    return registry.registry_tie_conflicts(_feed(spark, data_dir, "registry_mutations"))


def code_churn_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose branches changed main code three or more times."""
    return registry.code_churn_companies(_feed(spark, data_dir, "registry_mutations"))


def weekly_mutation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry mutations per year and week with a running yearly total."""
    return registry.weekly_mutation_volume(_feed(spark, data_dir, "registry_mutations"))


def late_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry mutations delivered more than four weeks after their week."""
    return registry.late_mutations(_feed(spark, data_dir, "registry_mutations"))


def branches_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's registry footprint and its rank by branch count."""
    footprint = registry.company_footprint(_feed(spark, data_dir, "registry_mutations"))
    return registry.rank_by_branches(write_and_read(footprint, f"{new_run_dir(spark, 'branches')}/footprint"))


def branch_code_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose branches carry different main codes in the stage registry."""
    raw = _feed(spark, data_dir, "registry_mutations")
    prev = catalog.read_previous(spark, data_dir)["stage_registry"]
    return registry.branch_code_divergence(stage.stage_registry(raw, prev))


def registry_branch_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch ids reported under two or more companies."""
    return registry.registry_branch_moves(_feed(spark, data_dir, "registry_mutations"))


def code_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division, the share of branches that still have their main code after so many weeks."""
    return durations.code_retention(_feed(spark, data_dir, "registry_mutations"))


# ---------------------------------------------------------------- prediction analytics


def predictor_version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, companies and confident rows per model version, and what staging takes."""
    return pred.predictor_version_coverage(_feed(spark, data_dir, "code_predictions"), DEFAULT_RUN_TS)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction probabilities in twenty buckets per model version."""
    return pred.probability_histogram(_feed(spark, data_dir, "code_predictions"))


def predicted_vs_manual_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model version's top code equals the annotators' primary code."""
    return pred.predicted_vs_manual_accuracy(
        _feed(spark, data_dir, "code_predictions"), _feed(spark, data_dir, "manual_annotations")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage against precision for staging thresholds 0.50 to 0.95."""
    return pred.threshold_sweep(
        _feed(spark, data_dir, "code_predictions"), _feed(spark, data_dir, "manual_annotations")
    )


def tune_threshold_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best staging threshold per model version."""
    return pred.tune_threshold_per_version(
        _feed(spark, data_dir, "code_predictions"), _feed(spark, data_dir, "manual_annotations")
    )


def predictor_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the top code changes between consecutive model versions."""
    return pred.predictor_version_drift(_feed(spark, data_dir, "code_predictions"))


def prediction_fallback_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose newest model has no confident prediction."""
    return pred.prediction_fallback_companies(_feed(spark, data_dir, "code_predictions"))


# ---------------------------------------------------------------- annotation analytics


def annotation_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of codes per annotation, with empty and lost pieces."""
    return ann.annotation_code_counts(_feed(spark, data_dir, "manual_annotations"))


def annotations_lost_to_empty_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies losing their annotation to an empty latest day."""
    return ann.annotations_lost_to_empty_latest(_feed(spark, data_dir, "manual_annotations"))


def manual_annotation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often annotators revise a company's primary code."""
    return ann.manual_annotation_revisions(_feed(spark, data_dir, "manual_annotations"))


def id_variants_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation ids matching a known id only after folding case or trimming."""
    return ann.id_variants_across_feeds(
        _feed(spark, data_dir, "manual_annotations"),
        _feed(spark, data_dir, "registry_mutations"),
        _feed(spark, data_dir, "code_predictions"),
    )


# ---------------------------------------------------------------- data quality


def _feeds_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _feed(spark, data_dir, name) for name in catalog.FEEDS}


def feed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each raw feed."""
    return quality.feed_duplicate_rows(_feeds_by_name(spark, data_dir))


def dedup_feed_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared key of the prediction and annotation feeds."""
    return quality.dedup_feed_by_key(
        _feed(spark, data_dir, "code_predictions"), _feed(spark, data_dir, "manual_annotations")
    )


def merge_source_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that would match more than one source row in each stage merge."""
    return quality.merge_source_duplicate_keys(_feeds_by_name(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in every input table and whether it is empty."""
    return quality.table_row_counts(
        {name: catalog.read_input(spark, data_dir, name) for name in catalog.INPUT_TABLES}
    )


def unknown_codes_in_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed codes the staged code definitions do not know."""
    prev = catalog.read_previous(spark, data_dir)["stage_definitions"]
    known = stage.stage_definitions(_feed(spark, data_dir, "code_definitions"), prev, DEFAULT_RUN_TS)
    return quality.unknown_codes_in_feeds(
        known,
        _feed(spark, data_dir, "registry_mutations"),
        _feed(spark, data_dir, "code_predictions"),
        _feed(spark, data_dir, "manual_annotations"),
    )


def definitions_dropped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the definition staging drops because valid rows repeat them."""
    return quality.definitions_dropped_codes(_feed(spark, data_dir, "code_definitions"))


def stage_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the two upserting stage merges would do, without running them."""
    prev = catalog.read_previous(spark, data_dir)
    return quality.stage_merge_preview(
        _feed(spark, data_dir, "code_definitions"),
        prev["stage_definitions"],
        _feed(spark, data_dir, "registry_mutations"),
        prev["stage_registry"],
        DEFAULT_RUN_TS,
    )


def definition_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose text or status the next definition upsert would change."""
    prev = catalog.read_previous(spark, data_dir)
    return quality.definition_text_changes(
        _feed(spark, data_dir, "code_definitions"), prev["stage_definitions"], DEFAULT_RUN_TS
    )


def _quarantine(spark: SparkSession, data_dir: str, feed: str, rules, label: str) -> DataFrame:
    """Tag rows, write clean rows to the raw table and failing rows to a quarantine table,
    and return both read back (clean rows with a NULL reason)."""
    tagged = quality.tag_rows(_feed(spark, data_dir, feed), rules)
    run_dir = new_run_dir(spark, label)
    columns = [c for c in tagged.columns if c != "reason"]
    clean = write_and_read(tagged.where(F.col("reason").isNull()).select(columns), f"{run_dir}/raw/{feed}")
    held = write_and_read(tagged.where(F.col("reason").isNotNull()), f"{run_dir}/quarantine/{feed}")
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(held)


def quarantine_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry mutations split into clean and quarantined rows with their first failed rule."""
    return _quarantine(spark, data_dir, "registry_mutations", quality.registry_rules(), "quarantine-registry")


def quarantine_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier rows split into clean and quarantined rows with their first failed rule."""
    return _quarantine(spark, data_dir, "code_predictions", quality.prediction_rules(), "quarantine-predictions")


def quarantine_annotation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows split into clean and quarantined rows with their first failed rule."""
    return _quarantine(spark, data_dir, "manual_annotations", quality.annotation_rules(), "quarantine-annotations")


# ---------------------------------------------------------------- approximate profiles


def approx_distinct_companies_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies the classifier suggests each code for."""
    return approx.approx_distinct_companies_per_code(_feed(spark, data_dir, "code_predictions"))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of probability per model version."""
    return approx.approx_probability_quantiles(_feed(spark, data_dir, "code_predictions"))


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most often suggested confident codes, with approximate counts."""
    return approx.approx_top_codes(_feed(spark, data_dir, "code_predictions"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, empty strings and estimated distinct values for every feed column."""
    return approx.approx_feed_profile(_feeds_by_name(spark, data_dir))


# ---------------------------------------------------------------- years and periods


def branch_flows_between_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many branches entered, stayed in or moved between divisions in each year."""
    return periods.branch_flows(_feed(spark, data_dir, "registry_mutations"))


def companies_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies in every run of years, answered from stored weekly summaries."""
    sketches = periods.weekly_company_sketches(_feed(spark, data_dir, "registry_mutations"))
    return periods.companies_by_years(write_and_read(sketches, f"{new_run_dir(spark, 'weekly-companies')}/sketches"))


# ---------------------------------------------------------------- learning


def calibrate_predictor_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, the isotonic map from stated probability to observed match rate."""
    return learning.calibrate_predictor_probabilities(
        _feed(spark, data_dir, "code_predictions"), _feed(spark, data_dir, "manual_annotations")
    )


def suggest_codes_for_unannotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested primary code for every company nobody annotated.

    The candidate features are written once and read back, so the model's training passes and
    the scoring pass read a compact table instead of recomputing the feature joins.
    """
    candidates = write_and_read(
        learning.candidate_features(
            _feed(spark, data_dir, "registry_mutations"),
            _feed(spark, data_dir, "code_predictions"),
            DEFAULT_RUN_TS,
        ),
        f"{new_run_dir(spark, 'suggest')}/candidates",
    )
    return learning.suggest_from_candidates(candidates, _feed(spark, data_dir, "manual_annotations"))


# ---------------------------------------------------------------- annotations in their time


def codes_known_at_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What registry and classifier said when a person annotated a company: tells corrections
    from confirmations. ``prediction_deliveries`` holds the classifier's results by delivery day."""
    return annotation_context.codes_known_at_annotation(
        _feed(spark, data_dir, "manual_annotations"),
        _feed(spark, data_dir, "registry_mutations"),
        catalog.read_input(spark, data_dir, "prediction_deliveries"),
    )
