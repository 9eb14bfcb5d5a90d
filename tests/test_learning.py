"""Learning reports against their SQL, and the laws that they keep."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from campusflow.operators.median import exact_median
from campusflow.plans import learning_sql as sql
from campusflow.plans import queries as q
from tests.oracle import assert_matches_sql

REPORTS = {
    "student_history": sql.STUDENT_HISTORY_SQL,
    "next_course_transitions": sql.NEXT_COURSE_TRANSITIONS_SQL,
    "course_time_to_completion": sql.COURSE_TIME_TO_COMPLETION_SQL,
    "student_cohort_retention": sql.STUDENT_COHORT_RETENTION_SQL,
    "course_completion_rates": sql.COURSE_COMPLETION_RATES_SQL,
    "course_learning_gain": sql.COURSE_LEARNING_GAIN_SQL,
    "instructor_rating_vs_revenue": sql.INSTRUCTOR_RATING_VS_REVENUE_SQL,
    "payment_enrollment_reconciliation": sql.PAYMENT_ENROLLMENT_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name", list(REPORTS))
def test_report_equals_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(q, name)(spark, folder), REPORTS[name], folder)


def test_periods_of_a_student_join_up(spark, tiny_dir):
    periods = {}
    for r in q.student_history(spark, tiny_dir).orderBy("student_id", "valid_from").collect():
        periods.setdefault(r.student_id, []).append((r.valid_from, r.valid_to))
    for spans in periods.values():
        assert [end for _, end in spans] == [start for start, _ in spans[1:]] + [None]


def test_shares_of_a_course_add_up_to_one(spark, tiny_dir):
    sums = q.next_course_transitions(spark, tiny_dir).groupBy("from_course_id").agg(F.sum("share").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0


def test_median_equals_a_plain_one(spark):
    rng = random.Random(1)
    groups = {"one": [5], "ties": [7] * 9 + [8] * 9, "wide": [rng.randrange(10**13) for _ in range(1001)], "even": [-86_400_000_001, 3, 4, 10**12]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = {r.g: r["median"] for r in exact_median(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert found == {g: statistics.median(values) for g, values in groups.items()}
