"""Every cleaning job and mart equals its plain SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from campusflow.plans import marts_sql
from campusflow.plans import queries as q
from tests.oracle import assert_matches_sql

CASES = {
    "dedup_keep_first": marts_sql.DEDUP_KEEP_FIRST_SQL,
    "fill_defaults": marts_sql.FILL_DEFAULTS_SQL,
    "clean_students": marts_sql.CLEAN_STUDENTS_SQL,
    "clean_instructors": marts_sql.CLEAN_INSTRUCTORS_SQL,
    "clean_courses": marts_sql.CLEAN_COURSES_SQL,
    "clean_enrollments": marts_sql.CLEAN_ENROLLMENTS_SQL,
    "clean_activity": marts_sql.CLEAN_ACTIVITY_SQL,
    "clean_payments": marts_sql.CLEAN_PAYMENTS_SQL,
    "perf_instructor_performance_nofanout": marts_sql.PERF_INSTRUCTOR_PERFORMANCE_NOFANOUT_SQL,
    "perf_student_dashboard_nofanout": marts_sql.PERF_STUDENT_DASHBOARD_NOFANOUT_SQL,
    "report_dashboard_table_nofanout": marts_sql.REPORT_DASHBOARD_TABLE_NOFANOUT_SQL,
    "students_per_country": marts_sql.STUDENTS_PER_COUNTRY_SQL,
    "yearly_student_enrollments": marts_sql.YEARLY_STUDENT_ENROLLMENTS_SQL,
    "top_course_per_year": marts_sql.TOP_COURSE_PER_YEAR_SQL,
    "revenue_by_currency": marts_sql.REVENUE_BY_CURRENCY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_query_equals_sql(spark, request, name, which):
    raw_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(q, name)(spark, raw_dir), CASES[name], raw_dir)
