"""Reference SQL for the layer jobs in ``strata.jobs.core``, for DuckDB.

Each constant restates one job in plain SQL over the input tables (registered as views under
their table names) at run time 2025-01-01 00:00:00 UTC. They are written independently of the
Spark plans -- windows and correlated subqueries where the jobs use partial aggregation and
marker joins -- so tests can compare the two. Timestamps are TIMESTAMPTZ.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
RUN_DATE = "DATE '2025-01-01'"

_DEFINITIONS = f"""
def_valid AS (
  SELECT code, trim(descr_short_nl, ' ') AS descr_short_nl,
         trim(descr_short_en, ' ') AS descr_short_en, status
  FROM code_definitions
  WHERE code IS NOT NULL AND status IS NOT NULL AND status <= 1),
def_clean AS (
  SELECT v.*, {RUN_DATE} AS modify_date FROM def_valid v
  WHERE v.code IN (SELECT code FROM def_valid GROUP BY code HAVING count(*) = 1)),
stage_definitions_next AS (
  SELECT * FROM def_clean
  UNION ALL
  SELECT p.code, p.descr_short_nl, p.descr_short_en, p.status, p.modify_date
  FROM prior_definition_state p WHERE p.code NOT IN (SELECT code FROM def_clean))"""

_REGISTRY_LATEST = """
reg_dated AS (
  SELECT *, make_date(mutation_year, 1, 1) + (mutation_week - 1) * 7 AS mutation_date
  FROM registry_mutations
  WHERE mutation_year IS NOT NULL AND mutation_week IS NOT NULL),
reg_latest AS (
  SELECT company_id, branch_id, main_code AS code_primary, side_code_1 AS code_secondary,
         side_code_2 AS code_tertiary, mutation_date AS modify_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY company_id, branch_id
          ORDER BY mutation_date DESC, main_code ASC NULLS LAST,
                   side_code_1 ASC NULLS LAST, side_code_2 ASC NULLS LAST) AS rn
        FROM reg_dated)
  WHERE rn = 1)"""

_REGISTRY = _REGISTRY_LATEST + """,
stage_registry_next AS (
  SELECT * FROM reg_latest
  UNION ALL
  SELECT p.company_id, p.branch_id, p.code_primary, p.code_secondary, p.code_tertiary,
         p.modify_date
  FROM prior_registry_state p
  WHERE NOT EXISTS (SELECT 1 FROM reg_latest s
                    WHERE s.company_id IS NOT DISTINCT FROM p.company_id
                      AND s.branch_id IS NOT DISTINCT FROM p.branch_id))"""

_PREDICTIONS = f"""
pred_conf AS (
  SELECT * FROM code_predictions WHERE probability >= 0.800000 AND predictor_id IS NOT NULL),
pred_newest AS (SELECT dossier_id, max(predictor_id) AS v FROM pred_conf GROUP BY dossier_id),
stage_predictions_next AS (
  SELECT c.dossier_id AS company_id, c.sector_code AS code, max(c.predictor_id) AS version,
         max(c.probability) AS probability, {RUN_DATE} AS modify_date
  FROM pred_conf c JOIN pred_newest n
    ON c.dossier_id IS NOT DISTINCT FROM n.dossier_id AND c.predictor_id = n.v
  GROUP BY c.dossier_id, c.sector_code)"""

_ANNOTATIONS = """
man_rows AS (
  SELECT company_id, last_modified_date AS ms, code_list,
         DATE '1970-01-01' + CAST(floor(last_modified_date / 86400000) AS INTEGER) AS day,
         string_split(code_list, ';') AS parts
  FROM manual_annotations WHERE last_modified_date IS NOT NULL),
man_latest AS (SELECT *, max(day) OVER (PARTITION BY company_id) AS max_day FROM man_rows),
stage_annotations_next AS (
  SELECT company_id, day AS last_modified_date, parts[1] AS code_primary,
         parts[2] AS code_secondary, parts[3] AS code_tertiary
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id
                                     ORDER BY ms DESC, code_list ASC) AS rn
        FROM man_latest WHERE day = max_day AND length(parts[1]) >= 1)
  WHERE rn = 1)"""

_LEVELS = "['primary', 'secondary', 'tertiary']"

_ASSIGN_SOURCES = f"""
reg_slots AS (
  SELECT code_primary AS code, company_id, 1 AS slot FROM stage_registry_next
  UNION ALL SELECT code_secondary, company_id, 2 FROM stage_registry_next
  UNION ALL SELECT code_tertiary, company_id, 3 FROM stage_registry_next),
reg_assign AS (
  SELECT code, company_id, CAST(NULL AS VARCHAR) AS branch_id, 'registry' AS source,
         {_LEVELS}[min(slot)] AS level, {RUN_TS} AS create_date
  FROM reg_slots WHERE code IS NOT NULL AND company_id IS NOT NULL
  GROUP BY code, company_id),
pred_assign AS (
  SELECT code, company_id, CAST(NULL AS VARCHAR) AS branch_id, 'predicted' AS source,
         CAST(dense_rank() OVER (PARTITION BY company_id ORDER BY probability DESC)
              AS VARCHAR) AS level,
         {RUN_TS} AS create_date
  FROM stage_predictions_next),
man_slots AS (
  SELECT code_primary AS code, company_id, last_modified_date, 1 AS slot
  FROM stage_annotations_next
  UNION ALL SELECT code_secondary, company_id, last_modified_date, 2 FROM stage_annotations_next
  UNION ALL SELECT code_tertiary, company_id, last_modified_date, 3 FROM stage_annotations_next),
man_assign AS (
  SELECT code, company_id, CAST(NULL AS VARCHAR) AS branch_id, 'manual' AS source,
         {_LEVELS}[min(slot)] AS level,
         CAST(max(last_modified_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS create_date
  FROM man_slots WHERE code IS NOT NULL GROUP BY code, company_id)"""


def assignment_merge(target: str, source: str, sources: list[str] | None) -> str:
    """SQL merging assignment rows ``source`` into table ``target`` by (code, company, source).

    Absent active rows are deactivated only when their source is in ``sources`` (all sources
    when ``None``); other rows pass through.
    """
    if sources is None:
        inside, outside = "TRUE", "FALSE"
    else:
        listed = ", ".join(f"'{s}'" for s in sources)
        inside, outside = f"source IN ({listed})", f"source NOT IN ({listed})"
    return f"""
  SELECT CASE WHEN s.m THEN s.code ELSE t.code END AS code,
         CASE WHEN s.m THEN s.company_id ELSE t.company_id END AS company_id,
         CASE WHEN s.m THEN s.branch_id ELSE t.branch_id END AS branch_id,
         CASE WHEN s.m THEN s.source ELSE t.source END AS source,
         CASE WHEN s.m THEN s.level ELSE t.level END AS level,
         CASE WHEN s.m THEN TRUE ELSE FALSE END AS active,
         CASE WHEN t.m THEN t.create_date ELSE s.create_date END AS create_date,
         CASE WHEN s.m THEN {RUN_TS} WHEN t.active THEN {RUN_TS} ELSE t.modify_date END
           AS modify_date
  FROM (SELECT *, TRUE AS m FROM {target} WHERE {inside}) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM {source}) s
    ON t.code IS NOT DISTINCT FROM s.code
   AND t.company_id IS NOT DISTINCT FROM s.company_id
   AND t.source IS NOT DISTINCT FROM s.source
  UNION ALL
  SELECT code, company_id, branch_id, source, level, active, create_date, modify_date
  FROM {target} WHERE {outside}"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


STAGE_DEFINITIONS_SQL = _with(_DEFINITIONS) + "\nSELECT * FROM stage_definitions_next"
STAGE_REGISTRY_SQL = _with(_REGISTRY) + "\nSELECT * FROM stage_registry_next"
STAGE_PREDICTIONS_SQL = _with(_PREDICTIONS) + "\nSELECT * FROM stage_predictions_next"
STAGE_MANUAL_SQL = _with(_ANNOTATIONS) + "\nSELECT * FROM stage_annotations_next"

_ORGANIZATIONS = f"""
org_src AS (SELECT company_id, max(modify_date) AS fs FROM stage_registry_next GROUP BY company_id),
organizations_next AS (
  SELECT CASE WHEN t.m THEN t.company_id ELSE s.company_id END AS company_id,
         CASE WHEN t.m AND s.m THEN t.active WHEN t.m THEN FALSE ELSE TRUE END AS active,
         CASE WHEN t.m THEN t.create_date
              ELSE CAST(s.fs AS TIMESTAMP) AT TIME ZONE 'UTC' END AS create_date,
         CASE WHEN t.m AND s.m THEN t.modify_date WHEN t.m AND t.active THEN {RUN_TS}
              WHEN t.m THEN t.modify_date ELSE {RUN_TS} END AS modify_date
  FROM (SELECT *, TRUE AS m FROM prior_organizations) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM org_src) s
    ON t.company_id IS NOT DISTINCT FROM s.company_id)"""

ODS_ORGANIZATIONS_SQL = _with(_REGISTRY, _ORGANIZATIONS) + "\nSELECT * FROM organizations_next"

_BRANCHES = f"""
branches_next AS (
  SELECT CASE WHEN t.m THEN t.branch_id ELSE s.branch_id END AS branch_id,
         CASE WHEN t.m THEN t.company_id ELSE s.company_id END AS company_id,
         CASE WHEN t.m AND s.m THEN t.active WHEN t.m THEN FALSE ELSE TRUE END AS active,
         CASE WHEN t.m THEN t.create_date
              ELSE CAST(s.modify_date AS TIMESTAMP) AT TIME ZONE 'UTC' END AS create_date,
         CASE WHEN t.m AND s.m THEN t.modify_date WHEN t.m AND t.active THEN {RUN_TS}
              WHEN t.m THEN t.modify_date ELSE {RUN_TS} END AS modify_date
  FROM (SELECT *, TRUE AS m FROM prior_branches) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM stage_registry_next) s
    ON t.company_id IS NOT DISTINCT FROM s.company_id
   AND t.branch_id IS NOT DISTINCT FROM s.branch_id)"""

ODS_BRANCHES_SQL = _with(_REGISTRY, _BRANCHES) + "\nSELECT * FROM branches_next"

_DESCRIPTIONS = f"""
desc_src AS (
  SELECT code, 0 AS language_id, descr_short_nl AS description FROM stage_definitions_next
  WHERE descr_short_nl IS NOT NULL
  UNION ALL
  SELECT code, 1, descr_short_en FROM stage_definitions_next WHERE descr_short_en IS NOT NULL),
descriptions_next AS (
  SELECT CASE WHEN s.m THEN s.code ELSE t.code END AS code,
         CASE WHEN s.m THEN s.language_id ELSE t.language_id END AS language_id,
         CASE WHEN s.m THEN s.description ELSE t.description END AS description,
         CASE WHEN s.m THEN TRUE ELSE FALSE END AS active,
         CASE WHEN t.m THEN t.create_date ELSE {RUN_TS} END AS create_date,
         CASE WHEN s.m THEN {RUN_TS} WHEN t.active THEN {RUN_TS} ELSE t.modify_date END
           AS modify_date
  FROM (SELECT *, TRUE AS m FROM prior_descriptions) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM desc_src) s
    ON t.code IS NOT DISTINCT FROM s.code AND t.language_id = s.language_id)"""

ODS_DESCRIPTIONS_SQL = _with(_DEFINITIONS, _DESCRIPTIONS) + "\nSELECT * FROM descriptions_next"

ASSIGN_REGISTRY_CODES_SQL = (
    _with(_REGISTRY, _PREDICTIONS, _ANNOTATIONS, _ASSIGN_SOURCES)
    + assignment_merge("prior_assignments", "reg_assign", ["registry"])
)
ASSIGN_PREDICTED_CODES_SQL = (
    _with(_REGISTRY, _PREDICTIONS, _ANNOTATIONS, _ASSIGN_SOURCES)
    + assignment_merge("prior_assignments", "pred_assign", ["predicted"])
)
ASSIGN_MANUAL_CODES_SQL = (
    _with(_REGISTRY, _PREDICTIONS, _ANNOTATIONS, _ASSIGN_SOURCES)
    + assignment_merge("prior_assignments", "man_assign", ["manual"])
)

# The refresh's assignment table: the three scoped merges one after another.
ASSIGNMENTS_NEXT_CTES = (
    _REGISTRY,
    _PREDICTIONS,
    _ANNOTATIONS,
    _DEFINITIONS,
    _ASSIGN_SOURCES,
    "after_registry AS (" + assignment_merge("prior_assignments", "reg_assign", ["registry"]) + ")",
    "after_predicted AS (" + assignment_merge("after_registry", "pred_assign", ["predicted"]) + ")",
    "assignments_next AS (" + assignment_merge("after_predicted", "man_assign", ["manual"]) + ")",
)
REFRESH_COMPANY_CODES_SQL = _with(*ASSIGNMENTS_NEXT_CTES) + "\nSELECT * FROM assignments_next"

ASSIGN_CODES_UNSCOPED_SQL = (
    _with(
        _REGISTRY,
        _PREDICTIONS,
        _ANNOTATIONS,
        _ASSIGN_SOURCES,
        "u1 AS (" + assignment_merge("prior_assignments", "reg_assign", None) + ")",
        "u2 AS (" + assignment_merge("u1", "pred_assign", None) + ")",
    )
    + assignment_merge("u2", "man_assign", None)
)

ORGANIZATIONS_ABSENT_FROM_FEED_SQL = f"""
WITH src AS (
  SELECT company_id,
         max(make_date(mutation_year, 1, 1) + (mutation_week - 1) * 7) AS fs
  FROM registry_mutations WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT CASE WHEN t.m THEN t.company_id ELSE s.company_id END AS company_id,
       CASE WHEN t.m AND s.m THEN t.active WHEN t.m THEN FALSE ELSE TRUE END AS active,
       CASE WHEN t.m THEN t.create_date
            ELSE CAST(s.fs AS TIMESTAMP) AT TIME ZONE 'UTC' END AS create_date,
       CASE WHEN t.m AND s.m THEN t.modify_date WHEN t.m AND t.active THEN {RUN_TS}
            WHEN t.m THEN t.modify_date ELSE {RUN_TS} END AS modify_date
FROM (SELECT *, TRUE AS m FROM prior_organizations) t
FULL OUTER JOIN (SELECT *, TRUE AS m FROM src) s ON t.company_id IS NOT DISTINCT FROM s.company_id"""

EXPORT_ACTIVE_ASSIGNMENTS_SQL = (
    _with(*ASSIGNMENTS_NEXT_CTES)
    + "\nSELECT code, company_id, level, create_date, modify_date, source"
    + " FROM assignments_next WHERE active"
)

# A first load: every previous table is empty, so the stage registry is the feed's latest rows
# and each assignment merge only inserts -- every row active, modified at the run time.
INITIAL_LOAD_COMPANY_CODES_SQL = (
    _with(
        _REGISTRY_LATEST,
        "stage_registry_next AS (SELECT * FROM reg_latest)",
        _PREDICTIONS,
        _ANNOTATIONS,
        _ASSIGN_SOURCES,
    )
    + f"""
SELECT code, company_id, branch_id, source, level, TRUE AS active, create_date,
       {RUN_TS} AS modify_date
FROM (SELECT * FROM reg_assign UNION ALL SELECT * FROM pred_assign
      UNION ALL SELECT * FROM man_assign)"""
)
