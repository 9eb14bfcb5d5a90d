"""Completion risk and course recommendations on built rows with a known structure."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np

from campusflow.entities import ACTIVITY, COURSES, ENROLLMENTS, INSTRUCTORS, PAYMENTS, STUDENTS
from campusflow.ml import recommend
from campusflow.ml.completion import area_on_test_rows, enrollment_features
from campusflow.plans import queries
from campusflow.plans.silver import Silver


def _silver(spark, students, courses, enrollments, activity, payments) -> Silver:
    return Silver.from_frames(
        {
            "students": spark.createDataFrame(students, STUDENTS.schema),
            "instructors": spark.createDataFrame([], INSTRUCTORS.schema),
            "courses": spark.createDataFrame(courses, COURSES.schema),
            "enrollments": spark.createDataFrame(enrollments, ENROLLMENTS.schema),
            "activity": spark.createDataFrame(activity, ACTIVITY.schema),
            "payments": spark.createDataFrame(payments, PAYMENTS.schema),
        }
    )


def _course(c):
    return (c, f"Course {c}", 1, "General", "Beginner", 1.0, Decimal("0.00"), None)


COMPLETIONS = "enrollment_id long, completed_at timestamp, batch_id int, src_file string, src_line long"


def test_risk_model_knows_only_what_came_before(spark):
    # Built rows: student 1 is active before and long after enrolling, student 2 only on the day itself.
    def at(day, hour=12):
        return datetime(2023, 5, day, hour, tzinfo=timezone.utc)

    enrollments = [(10, 1, 1, date(2023, 5, 10), "active", 0.0), (20, 2, 1, date(2023, 5, 10), "completed", 100.0),
                   (30, None, 1, date(2024, 11, 1), "active", 0.0), (40, 1, 1, None, "active", 0.0)]
    activity = [(1, 1, 9, Decimal("5.00"), 80.0, 0.0, at(9, 23), at(9)), (2, 1, 9, Decimal("5.00"), 60.0, 0.0, at(1), at(1)),
                (3, 1, 1, Decimal("99.00"), 10.0, 0.0, at(10, 0), at(10)), (4, 2, 1, Decimal("99.00"), 10.0, 0.0, at(10, 0), at(10))]
    payments = [(1, 1, 1, Decimal("7.00"), "USD", "completed", at(10, 0), at(10)), (2, 1, 1, Decimal("7.00"), "USD", "failed", at(2), at(2))]
    done = [(10, datetime(2023, 8, 7, 23, tzinfo=timezone.utc), 1, "a", 2), (10, None, 1, "a", 3), (20, datetime(2023, 8, 8, tzinfo=timezone.utc), 1, "a", 4)]
    silver = _silver(spark, [(1, "A", 20, "F", "IN", "free")], [_course(1)], enrollments, activity, payments)
    rows = {r.enrollment_id: r for r in enrollment_features(silver, spark.createDataFrame(done, COMPLETIONS)).collect()}
    assert {i: (r.split, r.completed) for i, r in rows.items()} == {10: ("train", True), 20: ("train", False), 30: ("open", None)}
    known = rows[10]
    assert [round(math.expm1(known[f"activities_{span}"])) for span in (7, 28, 91, "ever")] == [1, 2, 2, 2]
    assert (round(math.expm1(known.payments_ever)), round(math.expm1(known.paid_ever)), known.avg_quiz) == (1, 7, 70.0)
    assert rows[20].activities_ever == rows[30].activities_ever == 0


def test_risk_model_ranks_the_unseen_enrollments(spark, small_dir):
    scored = queries.completion_risk_model(spark, small_dir)
    assert scored.columns == ["enrollment_id", "split", "completed", "probability"]
    assert scored.where("probability NOT BETWEEN 0 AND 1 OR probability IS NULL").count() == 0
    assert area_on_test_rows(scored) >= 0.58


def test_recommendations_are_unseen_and_complete(spark):
    n_courses = 60
    courses = [_course(c) for c in range(n_courses)]
    students = [(s, f"s{s}", 20, "F", "IN", "free") for s in range(30)]
    enrollments, eid = [], 0
    for s in range(1, 30):
        for c in {(2 * s + j) % n_courses for j in range(3)}:
            eid += 1
            enrollments.append((eid, s, c, None, "active", 10.0))
    # Student 0 has seen all but four courses, the longest history by far.
    for c in range(n_courses - 4):
        eid += 1
        enrollments.append((eid, 0, c, None, "completed", 100.0))
    silver = _silver(spark, students, courses, enrollments, [], [])
    recs = recommend.course_recommendations(silver, k=5).collect()
    seen = {(e[1], e[2]) for e in enrollments}
    assert all((r.student_id, r.course_id) not in seen for r in recs)
    per_student = {}
    for r in recs:
        per_student.setdefault(r.student_id, []).append(r.rank)
    assert sorted(per_student[0]) == [1, 2, 3, 4]
    assert all(sorted(v) == [1, 2, 3, 4, 5] for s, v in per_student.items() if s != 0)
    assert set(per_student) == set(range(30))


def test_best_unseen_courses_equal_a_full_ranking():
    draw = np.random.default_rng(7)
    students = draw.normal(size=(9, 4)).astype("float32")
    courses = draw.normal(size=(5000, 4)).astype("float32")
    courses[3000] = courses[17]  # a tie, which goes to the lower course
    courses = courses[np.argsort(-np.linalg.norm(courses, axis=1))]
    ids = draw.permutation(5000).astype("int32")
    scores = students @ courses.T
    favourites = np.argsort(-scores, axis=1)[:, :3]
    row, at = np.repeat(np.arange(9), 3), favourites.ravel()
    scores[row, at] = -np.inf
    found = recommend.best_unseen(students, courses, ids, row, at, 5)
    expected = np.stack([ids[np.lexsort((ids, -s))[:5]] for s in scores])
    assert (found[2].reshape(9, 5) == expected).all()
    assert found[0].tolist() == np.repeat(np.arange(9), 5).tolist() and found[3].tolist() == list(range(5)) * 9


def test_recommendations_list_no_student_course_pairs(spark, tiny_dir):
    plan = queries.course_recommendations(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
