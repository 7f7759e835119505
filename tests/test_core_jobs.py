"""The layer jobs against reference SQL, on regular and on deliberately dirty tables."""

from __future__ import annotations

import pytest

from strata.jobs import analytics_sql, core, core_sql
from tests.support import assert_same

CASES = [
    (core.stage_definitions, core_sql.STAGE_DEFINITIONS_SQL),
    (core.stage_registry, core_sql.STAGE_REGISTRY_SQL),
    (core.stage_predictions, core_sql.STAGE_PREDICTIONS_SQL),
    (core.stage_manual, core_sql.STAGE_MANUAL_SQL),
    (core.ods_organizations, core_sql.ODS_ORGANIZATIONS_SQL),
    (core.ods_branches, core_sql.ODS_BRANCHES_SQL),
    (core.ods_descriptions, core_sql.ODS_DESCRIPTIONS_SQL),
    (core.assign_registry_codes, core_sql.ASSIGN_REGISTRY_CODES_SQL),
    (core.assign_predicted_codes, core_sql.ASSIGN_PREDICTED_CODES_SQL),
    (core.assign_manual_codes, core_sql.ASSIGN_MANUAL_CODES_SQL),
    (core.refresh_company_codes, core_sql.REFRESH_COMPANY_CODES_SQL),
    (core.assign_codes_unscoped, core_sql.ASSIGN_CODES_UNSCOPED_SQL),
    (core.organizations_absent_from_feed, core_sql.ORGANIZATIONS_ABSENT_FROM_FEED_SQL),
    (core.migrate_expired_codes, analytics_sql.MIGRATE_EXPIRED_CODES_SQL),
    (core.initial_load_company_codes, core_sql.INITIAL_LOAD_COMPANY_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


def test_next_assignments_equal_the_refresh(spark, odd_dir):
    """Reports compute the assignment table without landing the other layers; it must be the
    table the full refresh writes."""
    from tests.support import spark_rows

    lean = core.next_assignments(spark, odd_dir)
    full = core.refresh_company_codes(spark, odd_dir)
    assert lean.columns == full.columns
    assert spark_rows(lean) == spark_rows(full)
