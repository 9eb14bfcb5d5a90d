"""Data-quality views equal their SQL statements; sketches stay within their error bounds."""

from __future__ import annotations

import math

import pytest

from campusflow.operators import quality_sql
from campusflow.plans import queries as q
from tests.oracle import assert_matches_sql, duck_rows

CASES = {
    "raw_input_profile": quality_sql.RAW_INPUT_PROFILE_SQL,
    "duplicate_key_conflicts": quality_sql.DUPLICATE_KEY_CONFLICTS_SQL,
    "orphan_references": quality_sql.ORPHAN_REFERENCES_SQL,
    "null_key_quarantine": quality_sql.NULL_KEY_QUARANTINE_SQL,
    "payment_status_variants": quality_sql.PAYMENT_STATUS_VARIANTS_SQL,
    "missing_input_files": quality_sql.MISSING_INPUT_FILES_SQL,
    "csv_ingest_manifest": quality_sql.CSV_INGEST_MANIFEST_SQL,
    "late_activity_by_load": quality_sql.LATE_ACTIVITY_BY_LOAD_SQL,
    "course_coenrollment_components": quality_sql.COURSE_COENROLLMENT_COMPONENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_quality_equals_sql(spark, request, name, which):
    raw_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(q, name)(spark, raw_dir), CASES[name], raw_dir)


EXACT_ACTIVITY = """
WITH a AS (SELECT * FROM activity_raw WHERE activity_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY batch_id, src_file, src_line) = 1)
"""


def test_distinct_students_per_course_within_5_percent(spark, small_dir):
    got = {r[0]: r[1] for r in q.approx_distinct_students_per_course(spark, small_dir).collect()}
    _, exact = duck_rows(
        EXACT_ACTIVITY + "SELECT course_id, COUNT(DISTINCT student_id) FROM a "
        "WHERE course_id IS NOT NULL GROUP BY 1",
        small_dir,
    )
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_daily_active_students_within_5_percent(spark, small_dir):
    got = {r[0]: r[1] for r in q.approx_daily_active_students(spark, small_dir).collect()}
    _, exact = duck_rows(
        EXACT_ACTIVITY + "SELECT CAST(activity_ts AT TIME ZONE 'UTC' AS DATE), COUNT(DISTINCT student_id) "
        "FROM a WHERE activity_ts IS NOT NULL GROUP BY 1",
        small_dir,
    )
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_progress_quantiles_ranks(spark, small_dir):
    rows = q.approx_progress_quantiles(spark, small_dir).collect()
    _, values = duck_rows(
        "SELECT course_id, list(coalesce(progress_percent, 0) ORDER BY coalesce(progress_percent, 0)) "
        "FROM (SELECT * FROM enrollments_raw WHERE enrollment_id IS NOT NULL QUALIFY row_number() "
        "OVER (PARTITION BY enrollment_id ORDER BY batch_id, src_file, src_line) = 1) "
        "WHERE course_id IS NOT NULL GROUP BY 1",
        small_dir,
    )
    by_course = dict(values)
    assert {r.course_id for r in rows} == set(by_course)
    for r in rows:
        vals = by_course[r.course_id]
        n = len(vals)
        assert r.enrollments == n
        tol = max(0.01 * n, 1)
        for qv, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r.course_id, qv)


def test_top_courses_by_activity_bounds(spark, small_dir):
    got = {r[0]: r[1] for r in q.approx_top_courses_by_activity(spark, small_dir).collect()}
    _, exact = duck_rows(
        EXACT_ACTIVITY + "SELECT course_id, COUNT(*) FROM a WHERE course_id IS NOT NULL GROUP BY 1",
        small_dir,
    )
    total = sum(n for _, n in exact)
    counts = dict(exact)
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.02 * counts[c]


def _components_brute_force(courses, edges):
    parent = {c: c for c in courses}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_student = {}
    for s, c in edges:
        by_student.setdefault(s, []).append(c)
    for cs in by_student.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {c: find(c) for c in courses}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_components_equal_union_find(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    from campusflow.plans.silver import Silver

    s = Silver.from_raw(spark, raw_dir)
    courses = [r[0] for r in s.courses.select("course_id").collect()]
    students = {r[0] for r in s.students.select("student_id").collect()}
    edges = [
        (r[0], r[1])
        for r in s.enrollments.select("student_id", "course_id").collect()
        if r[0] in students and r[1] in set(courses)
    ]
    want = _components_brute_force(courses, edges)
    got = {r[0]: r[1] for r in q.course_coenrollment_components(spark, raw_dir).collect()}
    assert got == want


def test_components_on_built_chain(spark):
    # A chain of courses 1-2-3 linked by two students, plus an isolated course 9.
    from campusflow.operators.graph import component_labels

    nodes = spark.createDataFrame([(1,), (2,), (3,), (9,)], "course_id long")
    edges = spark.createDataFrame([(10, 3), (10, 2), (11, 2), (11, 1)], "student_id long, course_id long")
    got = {r[0]: r[1] for r in component_labels(nodes, edges, "course_id", "student_id").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 9}
