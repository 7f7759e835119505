"""What registry and classifier said about a company at the moment a person annotated it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import epoch_millis_to_date, first_token
from strata.operators.transforms import filter_nonempty
from strata.plans import ods, stage

# Assignments carry the time of the run that made them, which nothing here looks at.
_ANY_RUN = datetime(2000, 1, 1, tzinfo=timezone.utc)


def codes_known_at_annotation(
    raw_annotations: DataFrame, raw_registry: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Each annotated primary code beside the codes both sources gave the company at that moment.

    A source's codes are those a first refresh would have assigned from the rows delivered by then:
    registry rows up to the moment itself, classifier results up to the day before. For this the
    staging and assignment steps run per company and moment instead of per company. A company's rows
    are read once per annotation of it, of which there are few, and reduced before they are shuffled.

    ``registry_primary`` and ``predicted_top`` are the source's first code (the least, if several
    are first), ``registry_level`` and ``predicted_level`` the level it gave the annotated code; NULL
    where there is none. Annotations without a company, moment or primary code are left out.
    """
    annotations = filter_nonempty(
        raw_annotations.select(
            "company_id", "last_modified_date", first_token("code_list").alias("code"),
            epoch_millis_to_date("last_modified_date").alias("day"),
        ).where("company_id is not null and day is not null"),
        "code",
    ).distinct()
    moments = annotations.select(
        F.col("company_id").alias("annotated"), F.timestamp_millis("last_modified_date").alias("annotated_at"), "day"
    ).distinct()
    company_then = F.struct(F.col("annotated").alias("company_id"), "annotated_at")

    registry = raw_registry.join(
        moments, (F.col("company_id") == F.col("annotated")) & (F.col("delivered_at") <= F.col("annotated_at"))
    ).withColumn("company_id", company_then)
    predictions = deliveries.join(
        moments, (F.col("dossier_id") == F.col("annotated")) & (F.col("delivered_on") < F.col("day"))
    ).withColumn("dossier_id", company_then)
    said = (
        ods.registry_assignments(stage.latest_registry(registry), _ANY_RUN)
        .unionByName(ods.predicted_assignments(stage.select_predictions(predictions, _ANY_RUN), _ANY_RUN))
        .select(F.col("company_id").alias("company_then"), "source", "level", F.col("code").alias("said"))
    )

    annotations = annotations.select("company_id", F.timestamp_millis("last_modified_date").alias("annotated_at"), "code")
    from_registry, from_classifier = F.col("source") == "registry", F.col("source") == "predicted"
    agrees = F.col("said") == F.col("code")
    return (
        annotations.join(said, F.struct("company_id", "annotated_at") == F.col("company_then"), "left")
        .groupBy("company_id", "annotated_at", "code")
        .agg(
            F.min(F.when(from_registry & (F.col("level") == "primary"), F.col("said"))).alias("registry_primary"),
            F.min(F.when(from_classifier & (F.col("level") == "1"), F.col("said"))).alias("predicted_top"),
            F.max(F.when(from_registry & agrees, F.col("level"))).alias("registry_level"),
            F.max(F.when(from_classifier & agrees, F.col("level"))).alias("predicted_level"),
        )
    )


CODES_KNOWN_AT_ANNOTATION_SQL = """
WITH a AS (
    SELECT DISTINCT company_id, last_modified_date AS ms, split_part(code_list, ';', 1) AS code
    FROM manual_annotations
    WHERE company_id IS NOT NULL AND last_modified_date IS NOT NULL AND split_part(code_list, ';', 1) <> ''
), moments AS (
    SELECT DISTINCT company_id, ms, epoch_ms(ms) AS at FROM a
), branches AS (
    SELECT m.company_id, m.ms, r.main_code, r.side_code_1, r.side_code_2,
        row_number() OVER (
            PARTITION BY m.company_id, m.ms, r.branch_id
            ORDER BY make_date(r.mutation_year, 1, 1) + (r.mutation_week - 1) * 7 DESC,
                r.main_code NULLS LAST, r.side_code_1 NULLS LAST, r.side_code_2 NULLS LAST) AS n
    FROM moments m JOIN registry_mutations r ON r.company_id = m.company_id AND epoch_ms(r.delivered_at) <= m.ms
    WHERE r.mutation_year IS NOT NULL AND r.mutation_week IS NOT NULL
), registry AS (
    SELECT company_id, ms, code, min(slot) AS slot
    FROM (SELECT company_id, ms, unnest([main_code, side_code_1, side_code_2]) AS code, unnest([1, 2, 3]) AS slot
          FROM branches WHERE n = 1)
    WHERE code IS NOT NULL GROUP BY ALL
), results AS (
    SELECT m.company_id, m.ms, p.predictor_id, p.sector_code AS code, max(p.probability) AS probability
    FROM moments m JOIN prediction_deliveries p ON p.dossier_id = m.company_id AND p.delivered_on < CAST(m.at AS DATE)
    WHERE p.probability >= 0.8 AND p.predictor_id IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT *, max(predictor_id) OVER (PARTITION BY company_id, ms) AS version FROM results
), predicted AS (
    SELECT company_id, ms, code, dense_rank() OVER (PARTITION BY company_id, ms ORDER BY probability DESC) AS place
    FROM newest WHERE predictor_id = version
)
SELECT a.company_id, epoch_ms(a.ms) AS annotated_at, a.code,
    (SELECT min(r.code) FROM registry r WHERE r.company_id = a.company_id AND r.ms = a.ms AND r.slot = 1) AS registry_primary,
    (SELECT min(p.code) FROM predicted p WHERE p.company_id = a.company_id AND p.ms = a.ms AND p.place = 1) AS predicted_top,
    (SELECT max(['primary', 'secondary', 'tertiary'][r.slot]) FROM registry r
     WHERE r.company_id = a.company_id AND r.ms = a.ms AND r.code = a.code) AS registry_level,
    (SELECT max(CAST(p.place AS VARCHAR)) FROM predicted p
     WHERE p.company_id = a.company_id AND p.ms = a.ms AND p.code = a.code) AS predicted_level
FROM a
"""
