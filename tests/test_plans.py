"""Physical plans: no Python UDFs, pushed-down filters, pruned scans, pre-aggregated facts."""

from __future__ import annotations

import re

import pytest

from campusflow.plans import queries as q
from campusflow.plans.marts import MARTS


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("key", sorted(MARTS))
def test_marts_run_without_python(spark, tiny_dir, key):
    plan = _plan(q.mart(spark, tiny_dir, key))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_the_needed_columns(spark, tiny_dir):
    # From raw rows the status filter must wait for the first-arrival choice; the
    # scan still reads only the columns the mart uses.
    text = _formatted(q.report_revenue_by_country(spark, tiny_dir))
    scans = [b for b in text.split("\n\n") if "Scan parquet" in b and "payments_raw" in b]
    assert scans and any("ReadSchema: struct<payment_id:bigint,student_id:bigint,amount" in s for s in scans)
    assert all("description" not in s for s in scans)


def test_status_filter_is_pushed_when_reading_stored_silver(spark, tiny_dir, scratch_dir):
    from campusflow.plans.silver import Silver

    path = f"{scratch_dir}/payments"
    q.clean_payments(spark, tiny_dir).write.parquet(path)
    stored = {"payments": spark.read.parquet(path), "students": q.clean_students(spark, tiny_dir)}
    s = Silver(lambda e: stored[e.name])
    text = _formatted(MARTS["report_revenue_by_country"].frame(s))
    assert "EqualTo(status,completed)" in text


def test_keep_first_reduces_before_the_shuffle(spark, tiny_dir):
    text = _formatted(q.clean_activity(spark, tiny_dir))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_student_dashboard_aggregates_facts_before_joining(spark, tiny_dir):
    plan = _plan(q.perf_student_dashboard(spark, tiny_dir))
    # Each fact side of a join is an aggregate, so no two fact tables meet row by row.
    joins = re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", plan)
    assert len(joins) == 3
    assert plan.count("HashAggregate") >= 6


def test_activity_report_folds_numbers_and_does_not_sort_for_its_students(spark, tiny_dir):
    text = _formatted(q.report_student_activity_summary(spark, tiny_dir))
    keys = re.findall(r"HashAggregate\nInput[^\n]*\nKeys \[\d+\]: \[([^\]]*)\]", text)
    assert keys and not any("name" in k or "course_title" in k for k in keys)
    assert "ShuffledHashJoin" in text
