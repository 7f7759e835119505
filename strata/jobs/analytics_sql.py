"""Reference SQL for the reports and checks in ``strata.jobs.analytics``, for DuckDB.

Each constant restates one report in plain SQL over the input tables (registered as views under
their table names). Reports over the operational tables build on the refresh's reference SQL in
``strata.jobs.core_sql``. Reports whose result is not fixed (a sample, any row per key) have none.
"""

from __future__ import annotations

from strata.jobs.core_sql import (
    _ANNOTATIONS,
    _DEFINITIONS,
    _DESCRIPTIONS,
    _PREDICTIONS,
    _REGISTRY,
    ASSIGNMENTS_NEXT_CTES,
    RUN_TS,
    _with,
)

_MUTATION_DATE = "make_date(mutation_year, 1, 1) + (mutation_week - 1) * 7"
_DAY = "DATE '1970-01-01' + CAST(floor(last_modified_date / 86400000) AS INTEGER)"
_GRID = (
    "grid AS (SELECT CAST(t AS DECIMAL(3,2)) AS threshold FROM (VALUES (0.50), (0.55), (0.60),"
    " (0.65), (0.70), (0.75), (0.80), (0.85), (0.90), (0.95)) AS g(t))"
)

_PROFILE = """
profile AS (
  SELECT company_id,
         min(CASE WHEN source = 'registry' AND level = 'primary' THEN code END) AS registry_primary,
         min(CASE WHEN source = 'manual' AND level = 'primary' THEN code END) AS manual_primary,
         min(CASE WHEN source = 'predicted' AND level = '1' THEN code END) AS predicted_top,
         CAST(count(DISTINCT source) AS INTEGER) AS sources,
         CAST(count(DISTINCT code) AS INTEGER) AS codes
  FROM assignments_next
  WHERE active AND code IS NOT NULL AND company_id IS NOT NULL
  GROUP BY company_id)"""


def _after_refresh(*ctes: str) -> str:
    return _with(*ASSIGNMENTS_NEXT_CTES, *ctes)


COMPANY_CODE_PROFILE_SQL = _after_refresh(_PROFILE) + "\nSELECT * FROM profile"


TRUSTED_COMPANY_CODE_SQL = _after_refresh(_PROFILE) + """,
codes AS (
  SELECT company_id, NULLIF(registry_primary, '') AS r, NULLIF(predicted_top, '') AS p,
         NULLIF(manual_primary, '') AS m
  FROM profile),
cases AS (
  SELECT *, CASE WHEN r = p THEN 'agree' WHEN r IS NOT NULL AND p IS NOT NULL THEN 'disagree'
                 WHEN r IS NOT NULL THEN 'registry' WHEN p IS NOT NULL THEN 'predicted' END AS kind
  FROM codes WHERE coalesce(r, p, m) IS NOT NULL),
rates AS (
  SELECT kind, avg(CAST(r = m AS INTEGER)) AS r_rate, avg(CAST(p = m AS INTEGER)) AS p_rate
  FROM cases WHERE m IS NOT NULL GROUP BY kind)
SELECT company_id,
       CASE WHEN m IS NOT NULL THEN m WHEN kind = 'predicted' THEN p
            WHEN kind = 'disagree' AND p_rate > r_rate THEN p ELSE r END AS code,
       CASE WHEN m IS NOT NULL THEN 'manual' ELSE kind END AS basis,
       CASE WHEN m IS NOT NULL THEN 1.0 WHEN kind = 'predicted' THEN p_rate
            WHEN kind = 'disagree' THEN greatest(p_rate, r_rate) ELSE r_rate END AS confidence
FROM cases LEFT JOIN rates USING (kind)"""


def _outcome(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL AND {a} = {b} THEN 'agree' "
        f"WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 'differ' "
        f"WHEN {a} IS NOT NULL THEN 'only_first' WHEN {b} IS NOT NULL THEN 'only_second' END"
    )


SOURCE_AGREEMENT_SUMMARY_SQL = _after_refresh(_PROFILE) + f"""
SELECT pair, outcome, count(*) AS companies FROM (
  SELECT 'registry-manual' AS pair, {_outcome('registry_primary', 'manual_primary')} AS outcome
  FROM profile
  UNION ALL
  SELECT 'registry-predicted', {_outcome('registry_primary', 'predicted_top')} FROM profile
  UNION ALL
  SELECT 'manual-predicted', {_outcome('manual_primary', 'predicted_top')} FROM profile)
WHERE outcome IS NOT NULL GROUP BY pair, outcome"""

CONFLICTING_PRIMARY_CODES_SQL = _after_refresh(_PROFILE) + """
SELECT company_id, registry_primary, manual_primary, predicted_top,
       CASE WHEN predicted_top = registry_primary THEN 'registry'
            WHEN predicted_top = manual_primary THEN 'manual' END AS predicted_sides_with
FROM profile
WHERE registry_primary IS NOT NULL AND manual_primary IS NOT NULL
  AND registry_primary <> manual_primary"""

REGISTRY_TO_MANUAL_CODE_MAP_SQL = _after_refresh(_PROFILE) + """,
pairs AS (
  SELECT registry_primary, manual_primary, count(*) AS n FROM profile
  WHERE registry_primary IS NOT NULL AND manual_primary IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT registry_primary, CAST(sum(n) AS BIGINT) AS total FROM pairs GROUP BY 1),
best AS (SELECT *, row_number() OVER (PARTITION BY registry_primary
                                      ORDER BY n DESC, manual_primary) AS rn FROM pairs)
SELECT b.registry_primary AS registry_code, b.manual_primary AS manual_code, b.n AS support,
       t.total, b.n / t.total AS confidence
FROM best b JOIN tot t USING (registry_primary) WHERE rn = 1"""

COMPANIES_PER_CODE_SQL = _after_refresh() + """
SELECT source, code, count(DISTINCT company_id) AS companies,
       count(DISTINCT CASE WHEN level IN ('primary', '1') THEN company_id END)
         AS primary_companies,
       CAST(dense_rank() OVER (PARTITION BY source ORDER BY count(DISTINCT company_id) DESC)
            AS INTEGER) AS code_rank
FROM assignments_next WHERE active AND code IS NOT NULL GROUP BY source, code"""

DIVISION_ROLLUP_SQL = _after_refresh("""
a AS (SELECT source, substr(code, 1, 2) AS division, company_id FROM assignments_next
      WHERE active AND code IS NOT NULL AND company_id IS NOT NULL)""") + """
SELECT 'division' AS grain, source, division, count(DISTINCT company_id) AS companies,
       count(*) AS assignments FROM a GROUP BY source, division
UNION ALL
SELECT 'source', source, NULL, count(DISTINCT company_id), count(*) FROM a GROUP BY source
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT company_id), count(*) FROM a"""

CODE_COOCCURRENCE_PAIRS_SQL = _after_refresh("""
s AS (SELECT DISTINCT company_id, code FROM assignments_next
      WHERE active AND code IS NOT NULL AND company_id IS NOT NULL)""") + """
SELECT a.code AS code_a, b.code AS code_b, count(*) AS companies
FROM s a JOIN s b ON a.company_id = b.company_id AND a.code < b.code
GROUP BY 1, 2 HAVING count(*) >= 2"""

ASSIGNMENT_LEVEL_DISTRIBUTION_SQL = _after_refresh() + """
SELECT source, level, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE NOT active) AS inactive,
       count(DISTINCT CASE WHEN active THEN company_id END) AS companies
FROM assignments_next GROUP BY source, level"""

ASSIGNMENT_CHANGE_LOG_SQL = _after_refresh() + """
SELECT coalesce(a.code, b.code) AS code, coalesce(a.company_id, b.company_id) AS company_id,
       coalesce(a.source, b.source) AS source,
       CASE WHEN b.m IS NULL THEN 'inserted'
            WHEN b.active AND NOT coalesce(a.active, FALSE) THEN 'deactivated'
            WHEN NOT b.active AND a.active THEN 'reactivated'
            WHEN b.active AND b.level IS DISTINCT FROM a.level THEN 'level_changed'
            WHEN b.active THEN 'refreshed' ELSE 'unchanged' END AS change,
       b.level AS old_level, a.level AS new_level
FROM assignments_next a
FULL OUTER JOIN (SELECT *, TRUE AS m FROM prior_assignments) b
  ON a.code IS NOT DISTINCT FROM b.code AND a.company_id IS NOT DISTINCT FROM b.company_id
 AND a.source IS NOT DISTINCT FROM b.source"""


def _soft_deletes(name: str, after: str, before: str, keys: list[str], by_source: bool) -> str:
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    source = "a.source" if by_source else "CAST(NULL AS VARCHAR)"
    return f"""
SELECT '{name}' AS table_name, {source} AS source,
       count(*) FILTER (WHERE b.m IS NULL) AS inserted,
       count(*) FILTER (WHERE b.m AND b.active AND NOT a.active) AS deactivated,
       count(*) FILTER (WHERE b.m AND NOT b.active AND a.active) AS reactivated,
       count(*) FILTER (WHERE a.active) AS active_after,
       count(*) FILTER (WHERE NOT a.active) AS inactive_after
FROM {after} a LEFT JOIN (SELECT *, TRUE AS m FROM {before}) b ON {on}
GROUP BY 1, 2"""


# The refresh's assignment and description tables.
_ODS_NEXT = (*ASSIGNMENTS_NEXT_CTES, _DESCRIPTIONS)

SOFT_DELETE_SUMMARY_SQL = (
    _with(*_ODS_NEXT)
    + """,
org_src AS (SELECT company_id, max(modify_date) AS fs FROM stage_registry_next GROUP BY company_id),
organizations_next AS (
  SELECT CASE WHEN t.m THEN t.company_id ELSE s.company_id END AS company_id,
         CASE WHEN t.m AND s.m THEN t.active WHEN t.m THEN FALSE ELSE TRUE END AS active
  FROM (SELECT *, TRUE AS m FROM prior_organizations) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM org_src) s
    ON t.company_id IS NOT DISTINCT FROM s.company_id),
branches_next AS (
  SELECT CASE WHEN t.m THEN t.branch_id ELSE s.branch_id END AS branch_id,
         CASE WHEN t.m THEN t.company_id ELSE s.company_id END AS company_id,
         CASE WHEN t.m AND s.m THEN t.active WHEN t.m THEN FALSE ELSE TRUE END AS active
  FROM (SELECT *, TRUE AS m FROM prior_branches) t
  FULL OUTER JOIN (SELECT *, TRUE AS m FROM stage_registry_next) s
    ON t.company_id IS NOT DISTINCT FROM s.company_id
   AND t.branch_id IS NOT DISTINCT FROM s.branch_id)"""
    + _soft_deletes("organizations", "organizations_next", "prior_organizations", ["company_id"], False)
    + "\nUNION ALL"
    + _soft_deletes("branches", "branches_next", "prior_branches", ["company_id", "branch_id"], False)
    + "\nUNION ALL"
    + _soft_deletes("descriptions", "descriptions_next", "prior_descriptions", ["code", "language_id"], False)
    + "\nUNION ALL"
    + _soft_deletes("assignments", "assignments_next", "prior_assignments", ["code", "company_id", "source"], True)
)

ORPHAN_ASSIGNED_CODES_SQL = _after_refresh() + """
SELECT code, source, count(DISTINCT company_id) AS companies, count(*) AS rows
FROM assignments_next a
WHERE active AND code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_definitions_next d WHERE d.code = a.code)
GROUP BY code, source"""

CODE_DESCRIPTION_LOOKUP_SQL = _with(*_ODS_NEXT) + """,
t AS (SELECT code, max(CASE WHEN language_id = 1 THEN description END) AS en,
             max(CASE WHEN language_id = 0 THEN description END) AS nl
      FROM descriptions_next WHERE active AND length(description) >= 1 GROUP BY code)
SELECT a.code, a.company_id, a.source, a.level, coalesce(t.en, t.nl) AS description,
       CAST(CASE WHEN t.en IS NOT NULL THEN 1 WHEN t.nl IS NOT NULL THEN 0 END AS INTEGER)
         AS language_id
FROM assignments_next a LEFT JOIN t ON a.code = t.code WHERE a.active"""

DESCRIPTIONS_MISSING_LANGUAGE_SQL = _with(_DEFINITIONS, _DESCRIPTIONS) + """
SELECT code, CASE WHEN nl THEN 0 ELSE 1 END AS present_language,
       CASE WHEN nl THEN 1 ELSE 0 END AS missing_language
FROM (SELECT code, bool_or(language_id = 0) AS nl, bool_or(language_id = 1) AS en
      FROM descriptions_next WHERE active AND language_id IN (0, 1) GROUP BY code)
WHERE nl <> en"""

# ---------------------------------------------------------------- registry

_STATES = f"""
reg_states AS (
  SELECT company_id, branch_id, d AS state_date, main_code, side_code_1, side_code_2
  FROM (SELECT *, {_MUTATION_DATE} AS d,
               row_number() OVER (PARTITION BY company_id, branch_id, {_MUTATION_DATE}
                                  ORDER BY main_code NULLS LAST, side_code_1 NULLS LAST,
                                           side_code_2 NULLS LAST) AS rn
        FROM registry_mutations
        WHERE mutation_year IS NOT NULL AND mutation_week IS NOT NULL
          AND company_id IS NOT NULL AND branch_id IS NOT NULL)
  WHERE rn = 1)"""

_CHANGES = """
changes AS (
  SELECT company_id, branch_id, state_date AS change_date, prev AS previous_code,
         main_code AS new_code
  FROM (SELECT *, lag(main_code) OVER w AS prev, row_number() OVER w AS n FROM reg_states
        WINDOW w AS (PARTITION BY company_id, branch_id ORDER BY state_date))
  WHERE n > 1 AND prev IS DISTINCT FROM main_code)"""

REGISTRY_CODE_CHANGES_SQL = _with(_STATES, _CHANGES) + "\nSELECT * FROM changes"

_LEVEL_RANK = (
    "coalesce(list_position(['primary', 'secondary', 'tertiary'], level),"
    " TRY_CAST(level AS INTEGER), 2147483647)"
)

MIGRATE_EXPIRED_CODES_SQL = _after_refresh(_STATES, _CHANGES) + f""",
listed AS (SELECT code, min(status) AS s FROM code_definitions
           WHERE code IS NOT NULL AND status IS NOT NULL GROUP BY code),
moves AS (
  SELECT previous_code, new_code, count(*) AS branches
  FROM (SELECT DISTINCT company_id, branch_id, previous_code, new_code FROM changes)
  WHERE previous_code IN (SELECT code FROM listed WHERE s > 1)
    AND new_code IN (SELECT code FROM listed WHERE s <= 1)
  GROUP BY previous_code, new_code),
successors AS (
  SELECT * FROM moves
  QUALIFY row_number() OVER (PARTITION BY previous_code ORDER BY branches DESC, new_code) = 1),
a AS (
  SELECT t.*, {_LEVEL_RANK} AS rank, CASE WHEN active THEN new_code END AS successor
  FROM assignments_next t LEFT JOIN successors ON code = previous_code),
arrived AS (SELECT successor, company_id, source, min(rank) AS rank, arg_min(level, rank) AS level
            FROM a WHERE successor IS NOT NULL GROUP BY successor, company_id, source)
SELECT a.code, a.company_id, a.branch_id, a.source,
       CASE WHEN r.rank < a.rank OR (r.rank IS NOT NULL AND NOT a.active) THEN r.level
            ELSE a.level END AS level,
       CASE WHEN r.rank IS NOT NULL THEN TRUE WHEN a.successor IS NOT NULL THEN FALSE
            ELSE a.active END AS active,
       a.create_date,
       CASE WHEN r.rank IS NOT NULL OR a.successor IS NOT NULL THEN {RUN_TS}
            ELSE a.modify_date END AS modify_date
FROM a LEFT JOIN arrived r ON a.code = r.successor
  AND a.company_id IS NOT DISTINCT FROM r.company_id AND a.source IS NOT DISTINCT FROM r.source
UNION ALL
SELECT successor, company_id, NULL, source, level, TRUE, {RUN_TS}, {RUN_TS} FROM arrived r
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.code = r.successor
  AND a.company_id IS NOT DISTINCT FROM r.company_id AND a.source IS NOT DISTINCT FROM r.source)"""

REGISTRY_CODE_HISTORY_SQL = _with(_STATES) + """,
s AS (SELECT *, lag(main_code) OVER w AS pm, lag(side_code_1) OVER w AS p1,
             lag(side_code_2) OVER w AS p2, row_number() OVER w AS n
      FROM reg_states WINDOW w AS (PARTITION BY company_id, branch_id ORDER BY state_date)),
starts AS (SELECT * FROM s WHERE n = 1 OR pm IS DISTINCT FROM main_code
           OR p1 IS DISTINCT FROM side_code_1 OR p2 IS DISTINCT FROM side_code_2),
iv AS (SELECT company_id, branch_id, state_date AS valid_from,
              lead(state_date) OVER (PARTITION BY company_id, branch_id ORDER BY state_date)
                AS valid_to,
              main_code AS code_primary, side_code_1 AS code_secondary,
              side_code_2 AS code_tertiary
       FROM starts)
SELECT *, valid_to IS NULL AS is_current FROM iv"""

REGISTRY_STATE_AS_OF_SQL = _with(_STATES) + """
SELECT company_id, branch_id, state_date, main_code AS code_primary,
       side_code_1 AS code_secondary, side_code_2 AS code_tertiary
FROM (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                   ORDER BY state_date DESC) AS rn
      FROM reg_states WHERE state_date <= DATE '2020-06-30')
WHERE rn = 1"""

REGISTRY_TIE_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT company_id, branch_id, {_MUTATION_DATE} AS md,
                  main_code, side_code_1, side_code_2
           FROM registry_mutations
           WHERE mutation_year IS NOT NULL AND mutation_week IS NOT NULL),
l AS (SELECT *, max(md) OVER (PARTITION BY company_id, branch_id) AS mx FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                   ORDER BY main_code NULLS LAST, side_code_1 NULLS LAST,
                                            side_code_2 NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY company_id, branch_id) AS cands
      FROM l WHERE md = mx)
SELECT company_id, branch_id, md AS latest_date, cands AS candidates,
       main_code AS kept_main_code
FROM c WHERE rn = 1 AND cands >= 2"""

CODE_CHURN_COMPANIES_SQL = _with(_STATES, _CHANGES) + """
SELECT company_id, count(*) AS changes, count(DISTINCT branch_id) AS branches_changed,
       min(change_date) AS first_change, max(change_date) AS last_change
FROM changes GROUP BY company_id HAVING count(*) >= 3"""

WEEKLY_MUTATION_VOLUME_SQL = """
SELECT mutation_year, mutation_week, count(*) AS rows, count(DISTINCT branch_id) AS branches,
       count(DISTINCT company_id) AS companies,
       CAST(sum(count(*)) OVER (PARTITION BY mutation_year ORDER BY mutation_week
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_rows
FROM registry_mutations
WHERE mutation_year IS NOT NULL AND mutation_week IS NOT NULL
GROUP BY mutation_year, mutation_week"""

LATE_MUTATIONS_SQL = f"""
SELECT company_id, branch_id, mutation_date, delivered_at, lag_days, main_code
FROM (SELECT *, {_MUTATION_DATE} AS mutation_date,
             CAST(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)
                  - ({_MUTATION_DATE}) AS INTEGER) AS lag_days
      FROM registry_mutations
      WHERE mutation_year IS NOT NULL AND mutation_week IS NOT NULL)
WHERE lag_days > 28"""

BRANCHES_PER_COMPANY_SQL = f"""
WITH p AS (
  SELECT company_id, count(DISTINCT branch_id) AS branches, count(*) AS mutations,
         min({_MUTATION_DATE}) AS first_date, max({_MUTATION_DATE}) AS last_date
  FROM registry_mutations WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT *, CAST(dense_rank() OVER (ORDER BY branches DESC) AS INTEGER) AS branch_rank FROM p"""

BRANCH_CODE_DIVERGENCE_SQL = _with(_REGISTRY) + """,
pc AS (SELECT company_id, code_primary, count(*) AS n FROM stage_registry_next
       WHERE company_id IS NOT NULL AND branch_id IS NOT NULL AND code_primary IS NOT NULL
       GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY company_id) AS branches,
             count(*) OVER (PARTITION BY company_id) AS dc,
             row_number() OVER (PARTITION BY company_id ORDER BY n DESC, code_primary) AS rn
      FROM pc)
SELECT company_id, CAST(branches AS BIGINT) AS branches, CAST(dc AS BIGINT) AS distinct_codes,
       code_primary AS top_code, n / branches AS top_share
FROM r WHERE rn = 1 AND dc >= 2"""

# ---------------------------------------------------------------- predictions

PREDICTOR_VERSION_COVERAGE_SQL = _with(_PREDICTIONS) + """,
base AS (
  SELECT predictor_id, count(*) AS rows, count(DISTINCT dossier_id) AS companies,
         count(*) FILTER (WHERE probability >= 0.800000) AS confident_rows,
         count(*) FILTER (WHERE probability = 0.800000) AS at_threshold_rows
  FROM code_predictions WHERE predictor_id IS NOT NULL GROUP BY 1),
used AS (SELECT version, count(DISTINCT company_id) AS cu FROM stage_predictions_next GROUP BY 1)
SELECT b.*, coalesce(u.cu, 0) AS companies_used
FROM base b LEFT JOIN used u ON b.predictor_id = u.version"""

PROBABILITY_HISTOGRAM_SQL = """
SELECT predictor_id, CAST(b AS INTEGER) AS bucket, CAST(b / 20 AS DECIMAL(3,2)) AS lower_bound,
       count(*) AS rows
FROM (SELECT predictor_id, least(floor(probability * 20), 19) AS b FROM code_predictions
      WHERE predictor_id IS NOT NULL AND probability BETWEEN 0 AND 1)
GROUP BY predictor_id, b"""

_RANKED = """
sc AS (SELECT dossier_id, predictor_id, sector_code, max(probability) AS best
       FROM code_predictions
       WHERE dossier_id IS NOT NULL AND predictor_id IS NOT NULL AND sector_code IS NOT NULL
       GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY dossier_id, predictor_id
                                    ORDER BY best DESC NULLS LAST, sector_code) AS pos
       FROM sc),
tops AS (SELECT dossier_id, predictor_id, sector_code AS top_code FROM rk WHERE pos = 1)"""

PREDICTED_VS_MANUAL_ACCURACY_SQL = _with(_ANNOTATIONS, _RANKED) + """,
truth AS (SELECT company_id, code_primary AS truth FROM stage_annotations_next),
per AS (SELECT r.dossier_id, r.predictor_id,
               max(CASE WHEN pos = 1 THEN sector_code END) AS top_code,
               bool_or(pos <= 3 AND sector_code = t.truth) AS in3, t.truth
        FROM rk r JOIN truth t ON r.dossier_id = t.company_id
        GROUP BY r.dossier_id, r.predictor_id, t.truth),
versions AS (SELECT DISTINCT predictor_id FROM code_predictions WHERE predictor_id IS NOT NULL)
SELECT v.predictor_id, count(p.dossier_id) AS evaluated,
       count(*) FILTER (WHERE p.top_code = p.truth) AS hits,
       count(*) FILTER (WHERE p.in3) AS in_top3,
       CASE WHEN count(p.dossier_id) > 0
            THEN count(*) FILTER (WHERE p.top_code = p.truth) / count(p.dossier_id) END
         AS accuracy
FROM versions v LEFT JOIN per p USING (predictor_id) GROUP BY v.predictor_id"""

THRESHOLD_SWEEP_SQL = _with(_ANNOTATIONS, _GRID) + """,
red AS (SELECT dossier_id, predictor_id, sector_code, max(probability) AS best
        FROM code_predictions WHERE predictor_id IS NOT NULL AND probability IS NOT NULL
        GROUP BY 1, 2, 3),
st AS (SELECT g.threshold, r.* FROM grid g JOIN red r ON r.best >= g.threshold),
nw AS (SELECT *, max(predictor_id) OVER (PARTITION BY threshold, dossier_id) AS mx FROM st),
staged AS (SELECT * FROM nw WHERE predictor_id = mx),
truth AS (SELECT company_id, code_primary AS truth FROM stage_annotations_next),
pc AS (SELECT s.threshold, s.dossier_id, bool_or(t.company_id IS NOT NULL) AS has_truth,
              bool_or(s.sector_code = t.truth) AS hit
       FROM staged s LEFT JOIN truth t ON s.dossier_id = t.company_id GROUP BY 1, 2),
agg AS (SELECT g.threshold, count(pc.dossier_id) AS companies,
               count(*) FILTER (WHERE pc.dossier_id IS NOT NULL AND pc.has_truth) AS with_truth,
               count(*) FILTER (WHERE pc.dossier_id IS NOT NULL AND pc.hit) AS hits
        FROM grid g LEFT JOIN pc USING (threshold) GROUP BY g.threshold)
SELECT *, CASE WHEN with_truth > 0 THEN hits / with_truth END AS precision FROM agg"""

TUNE_THRESHOLD_PER_VERSION_SQL = _with(_ANNOTATIONS, _GRID) + """,
labels AS (SELECT company_id, code_primary AS truth FROM stage_annotations_next
           WHERE company_id IS NOT NULL),
lrows AS (SELECT p.*, l.truth FROM code_predictions p JOIN labels l ON p.dossier_id = l.company_id
          WHERE p.predictor_id IS NOT NULL),
scored AS (SELECT predictor_id, count(DISTINCT dossier_id) AS scored FROM lrows GROUP BY 1),
pairs AS (SELECT predictor_id, dossier_id, sector_code, max(probability) AS best,
                 bool_or(sector_code = truth) AS tp
          FROM lrows WHERE sector_code IS NOT NULL AND probability IS NOT NULL GROUP BY 1, 2, 3),
versions AS (SELECT DISTINCT predictor_id FROM code_predictions WHERE predictor_id IS NOT NULL),
per_t AS (
  SELECT v.predictor_id, g.threshold, coalesce(s.scored, 0) AS scored,
         (SELECT count(*) FROM pairs p WHERE p.predictor_id = v.predictor_id
            AND p.best >= g.threshold) AS pairs,
         (SELECT count(*) FROM pairs p WHERE p.predictor_id = v.predictor_id
            AND p.best >= g.threshold AND p.tp) AS tp
  FROM versions v CROSS JOIN grid g LEFT JOIN scored s ON s.predictor_id = v.predictor_id),
m AS (SELECT *, CASE WHEN pairs > 0 THEN tp / pairs ELSE 0.0 END AS precision,
             CASE WHEN scored > 0 THEN tp / scored ELSE 0.0 END AS recall FROM per_t),
f AS (SELECT *, CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM m)
SELECT predictor_id, threshold AS best_threshold, precision, recall, f1
FROM (SELECT *, row_number() OVER (PARTITION BY predictor_id
                                   ORDER BY f1 DESC, threshold DESC) AS rn FROM f)
WHERE rn = 1"""

PREDICTOR_VERSION_DRIFT_SQL = _with(_RANKED) + """,
vs AS (SELECT predictor_id AS v, lead(predictor_id) OVER (ORDER BY predictor_id) AS w
       FROM (SELECT DISTINCT predictor_id FROM code_predictions WHERE predictor_id IS NOT NULL)),
steps AS (SELECT * FROM vs WHERE w IS NOT NULL),
b AS (SELECT s.v, s.w, a.top_code AS ta, c.top_code AS tc
      FROM steps s JOIN tops a ON a.predictor_id = s.v
      JOIN tops c ON c.predictor_id = s.w AND c.dossier_id = a.dossier_id)
SELECT s.v AS from_version, s.w AS to_version, count(b.v) AS "both",
       count(*) FILTER (WHERE b.ta <> b.tc) AS changed,
       CASE WHEN count(b.v) > 0 THEN count(*) FILTER (WHERE b.ta <> b.tc) / count(b.v) END
         AS change_rate
FROM steps s LEFT JOIN b ON s.v = b.v AND s.w = b.w GROUP BY s.v, s.w"""

PREDICTION_FALLBACK_COMPANIES_SQL = """
SELECT dossier_id AS company_id, newest_version, used_version,
       CASE WHEN used_version IS NOT NULL THEN 'fallback' ELSE 'dropped' END AS outcome
FROM (SELECT dossier_id, max(predictor_id) AS newest_version,
             max(CASE WHEN probability >= 0.800000 THEN predictor_id END) AS used_version
      FROM code_predictions WHERE dossier_id IS NOT NULL GROUP BY 1)
WHERE used_version IS NULL OR used_version < newest_version"""

# ---------------------------------------------------------------- annotations

ANNOTATION_CODE_COUNTS_SQL = """
SELECT CAST(len(parts) AS INTEGER) AS tokens, count(*) AS annotations,
       CAST(sum(len(list_filter(parts, lambda x: x = ''))) AS BIGINT) AS empty_tokens,
       CAST(sum(greatest(len(parts) - 3, 0)) AS BIGINT) AS lost_tokens
FROM (SELECT string_split(code_list, ';') AS parts FROM manual_annotations
      WHERE code_list IS NOT NULL)
GROUP BY 1"""

_ANN_DAYS = f"""
ad AS (SELECT company_id, last_modified_date AS ms, code_list, {_DAY} AS day,
              string_split(code_list, ';')[1] AS p
       FROM manual_annotations
       WHERE company_id IS NOT NULL AND last_modified_date IS NOT NULL)"""

ANNOTATIONS_LOST_TO_EMPTY_LATEST_SQL = _with(_ANN_DAYS) + """
SELECT company_id, latest_day, previous_day
FROM (SELECT company_id, max(day) AS latest_day,
             max(day) FILTER (WHERE length(p) >= 1) AS previous_day
      FROM ad GROUP BY 1)
WHERE previous_day < latest_day"""

MANUAL_ANNOTATION_REVISIONS_SQL = _with(_ANN_DAYS) + """,
d AS (SELECT company_id, day, p
      FROM (SELECT *, row_number() OVER (PARTITION BY company_id, day
                                         ORDER BY ms DESC, code_list) AS rn
            FROM ad WHERE length(p) >= 1)
      WHERE rn = 1),
f AS (SELECT *, CASE WHEN lag(p) OVER (PARTITION BY company_id ORDER BY day) <> p
                     THEN 1 ELSE 0 END AS ch FROM d)
SELECT company_id, count(*) AS days, CAST(sum(ch) AS BIGINT) AS revisions,
       min(day) AS first_day, max(day) AS last_day
FROM f GROUP BY company_id HAVING count(*) >= 2"""

ID_VARIANTS_ACROSS_FEEDS_SQL = r"""
WITH known AS (SELECT company_id AS k FROM registry_mutations WHERE company_id IS NOT NULL
               UNION SELECT dossier_id FROM code_predictions WHERE dossier_id IS NOT NULL),
ann AS (SELECT company_id, count(*) AS rows FROM manual_annotations
        WHERE company_id IS NOT NULL GROUP BY 1),
unk AS (SELECT * FROM ann WHERE company_id NOT IN (SELECT k FROM known))
SELECT u.company_id AS annotation_id, k.k AS known_id, u.rows
FROM unk u JOIN known k
  ON lower(regexp_replace(u.company_id, '^\s+|\s+$', '', 'g')) = k.k"""

# ---------------------------------------------------------------- quality

_FEED_COLUMNS = {
    "code_definitions": "code, descr_short_nl, descr_short_en, status",
    "registry_mutations": (
        "mutation_year, mutation_week, company_id, branch_id, main_code, side_code_1,"
        " side_code_2, delivered_at"
    ),
    "code_predictions": "dossier_id, sector_code, probability, predictor_id",
    "manual_annotations": "company_id, last_modified_date, code_list",
}

FEED_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       count(*) AS distinct_rows, count(*) FILTER (WHERE n >= 2) AS repeated_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols})"""
    for t, cols in _FEED_COLUMNS.items()
)

_MERGE_KEYS = {
    "code_definitions": ["code"],
    "registry_mutations": ["company_id", "branch_id"],
    "code_predictions": ["dossier_id", "sector_code"],
    "manual_annotations": ["company_id"],
}

MERGE_SOURCE_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, concat_ws('|', {', '.join(f"coalesce({k}, '')" for k in keys)})
         AS key_text, count(*) AS rows
FROM {t} GROUP BY {', '.join(keys)} HAVING count(*) >= 2"""
    for t, keys in _MERGE_KEYS.items()
)

_INPUT_TABLES = (
    "code_definitions",
    "registry_mutations",
    "code_predictions",
    "manual_annotations",
    "prior_definition_state",
    "prior_registry_state",
    "prior_organizations",
    "prior_branches",
    "prior_assignments",
    "prior_descriptions",
)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {t}"
    for t in _INPUT_TABLES
)

UNKNOWN_CODES_IN_FEEDS_SQL = _with(_DEFINITIONS) + """,
codes AS (
  SELECT 'registry_mutations' AS feed, company_id,
         unnest([main_code, side_code_1, side_code_2]) AS code FROM registry_mutations
  UNION ALL
  SELECT 'code_predictions', dossier_id, sector_code FROM code_predictions
  UNION ALL
  SELECT 'manual_annotations', company_id, unnest(string_split(code_list, ';'))
  FROM manual_annotations)
SELECT feed, code, count(*) AS occurrences, count(DISTINCT company_id) AS companies
FROM codes
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM stage_definitions_next)
GROUP BY feed, code"""

DEFINITIONS_DROPPED_CODES_SQL = """
WITH v AS (SELECT * FROM code_definitions
           WHERE code IS NOT NULL AND status IS NOT NULL AND status <= 1),
pv AS (SELECT code, count(*) AS valid_rows FROM v GROUP BY code HAVING count(*) >= 2),
dt AS (SELECT code, count(*) AS distinct_texts
       FROM (SELECT DISTINCT code, trim(descr_short_nl, ' ') AS nl,
                             trim(descr_short_en, ' ') AS en FROM v)
       GROUP BY code),
pa AS (SELECT code, count(*) AS all_rows FROM code_definitions WHERE code IS NOT NULL
       GROUP BY code)
SELECT pv.code, pv.valid_rows, dt.distinct_texts, pa.all_rows
FROM pv JOIN dt USING (code) JOIN pa USING (code)"""

STAGE_MERGE_PREVIEW_SQL = _with(_DEFINITIONS, _REGISTRY) + """
SELECT 'definitions' AS table_name, count(*) FILTER (WHERE s.m) AS source_rows,
       count(*) FILTER (WHERE s.m AND t.m IS NULL) AS inserts,
       count(*) FILTER (WHERE s.m AND t.m) AS updates,
       count(*) FILTER (WHERE s.m AND t.m AND (
         s.descr_short_nl IS DISTINCT FROM t.descr_short_nl
         OR s.descr_short_en IS DISTINCT FROM t.descr_short_en
         OR s.status IS DISTINCT FROM t.status
         OR s.modify_date IS DISTINCT FROM t.modify_date)) AS changed,
       count(*) FILTER (WHERE t.m AND s.m IS NULL) AS untouched
FROM (SELECT *, TRUE AS m FROM prior_definition_state) t
FULL OUTER JOIN (SELECT *, TRUE AS m FROM def_clean) s ON t.code = s.code
UNION ALL
SELECT 'registry', count(*) FILTER (WHERE s.m),
       count(*) FILTER (WHERE s.m AND t.m IS NULL),
       count(*) FILTER (WHERE s.m AND t.m),
       count(*) FILTER (WHERE s.m AND t.m AND (
         s.code_primary IS DISTINCT FROM t.code_primary
         OR s.code_secondary IS DISTINCT FROM t.code_secondary
         OR s.code_tertiary IS DISTINCT FROM t.code_tertiary
         OR s.modify_date IS DISTINCT FROM t.modify_date)),
       count(*) FILTER (WHERE t.m AND s.m IS NULL)
FROM (SELECT *, TRUE AS m FROM prior_registry_state) t
FULL OUTER JOIN (SELECT *, TRUE AS m FROM reg_latest) s
  ON t.company_id IS NOT DISTINCT FROM s.company_id
 AND t.branch_id IS NOT DISTINCT FROM s.branch_id"""


def _bad_code(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{2,6}}'))"


QUARANTINE_REGISTRY_ROWS_SQL = f"""
SELECT *, CASE
  WHEN company_id IS NULL THEN 'null_company'
  WHEN branch_id IS NULL THEN 'null_branch'
  WHEN mutation_year IS NULL OR mutation_year NOT BETWEEN 1900 AND 2100 THEN 'bad_year'
  WHEN mutation_week IS NULL OR mutation_week NOT BETWEEN 1 AND 53 THEN 'bad_week'
  WHEN main_code IS NULL OR main_code = '' THEN 'no_main_code'
  WHEN {_bad_code('main_code')} OR {_bad_code('side_code_1')} OR {_bad_code('side_code_2')}
    THEN 'bad_code'
  END AS reason
FROM registry_mutations"""

QUARANTINE_PREDICTION_ROWS_SQL = """
SELECT *, CASE
  WHEN dossier_id IS NULL THEN 'null_company'
  WHEN dossier_id = repeat('0', 40) THEN 'placeholder_company'
  WHEN sector_code IS NULL THEN 'null_code'
  WHEN NOT regexp_full_match(sector_code, '[0-9]{2,6}') THEN 'bad_code'
  WHEN predictor_id IS NULL THEN 'null_version'
  WHEN predictor_id < 1 THEN 'bad_version'
  WHEN probability IS NULL THEN 'null_probability'
  WHEN probability < 0 OR probability > 1 THEN 'bad_probability'
  END AS reason
FROM code_predictions"""

QUARANTINE_ANNOTATION_ROWS_SQL = """
SELECT *, CASE
  WHEN company_id IS NULL THEN 'null_company'
  WHEN NOT regexp_full_match(company_id, '[0-9a-f]{40}') THEN 'bad_company'
  WHEN last_modified_date IS NULL THEN 'null_time'
  WHEN last_modified_date < 946684800000 OR last_modified_date > 1924991999999 THEN 'bad_time'
  WHEN code_list IS NULL OR code_list = '' THEN 'empty_codes'
  WHEN len(list_filter(string_split(code_list, ';'),
                       lambda x: NOT regexp_full_match(x, '[0-9]{2,6}'))) > 0 THEN 'bad_codes'
  END AS reason
FROM manual_annotations"""

DEFINITION_TEXT_CHANGES_SQL = _with(_DEFINITIONS) + """
SELECT o.code, o.descr_short_nl AS old_descr_short_nl, n.descr_short_nl AS new_descr_short_nl,
       o.descr_short_en AS old_descr_short_en, n.descr_short_en AS new_descr_short_en,
       o.status AS old_status, n.status AS new_status
FROM prior_definition_state o JOIN def_clean n ON o.code = n.code
WHERE o.descr_short_nl IS DISTINCT FROM n.descr_short_nl
   OR o.descr_short_en IS DISTINCT FROM n.descr_short_en
   OR o.status IS DISTINCT FROM n.status"""

REGISTRY_BRANCH_MOVES_SQL = f"""
SELECT branch_id, count(DISTINCT company_id) AS companies, count(*) AS rows,
       min({_MUTATION_DATE}) AS first_date, max({_MUTATION_DATE}) AS last_date
FROM registry_mutations
WHERE branch_id IS NOT NULL AND company_id IS NOT NULL
  AND mutation_year IS NOT NULL AND mutation_week IS NOT NULL
GROUP BY branch_id HAVING count(DISTINCT company_id) >= 2"""
