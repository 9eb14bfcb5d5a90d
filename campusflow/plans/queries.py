"""Ready-to-run jobs over a landing folder of raw tables.

Each function takes a SparkSession and the folder holding ``<entity>_raw.parquet``
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campusflow.entities import (
    ACTIVITY,
    COURSES,
    ENROLLMENTS,
    ENTITIES,
    INSTRUCTORS,
    PAYMENTS,
    STUDENTS,
)
from campusflow.operators import approx, graph, quality
from campusflow.operators.clean import clean, fill_raw
from campusflow.operators.dedup import keep_first
from campusflow.plans import learning, revenue
from campusflow.plans.marts import MARTS
from campusflow.plans.silver import Silver
from campusflow.sources.raw import read_raw, read_table

Job = Callable[[SparkSession, str], DataFrame]


# ---------------------------------------------------------------------------------------------
# cleaning
# ---------------------------------------------------------------------------------------------


def dedup_keep_first(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First raw payment row per payment_id in arrival order, whole and unchanged.

    Rows with a null payment_id form one group of their own.
    """
    return keep_first(read_raw(spark, raw_dir, PAYMENTS), [PAYMENTS.key])


def fill_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw student row with missing tokens and nulls replaced by the column defaults."""
    return fill_raw(read_raw(spark, raw_dir, STUDENTS), STUDENTS)


def clean_students(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, STUDENTS), STUDENTS)


def clean_instructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, INSTRUCTORS), INSTRUCTORS)


def clean_courses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, COURSES), COURSES)


def clean_enrollments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, ENROLLMENTS), ENROLLMENTS)


def clean_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, ACTIVITY), ACTIVITY)


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean(read_raw(spark, raw_dir, PAYMENTS), PAYMENTS)


# ---------------------------------------------------------------------------------------------
# gold marts computed straight from the raw tables
# ---------------------------------------------------------------------------------------------


def mart(spark: SparkSession, raw_dir: str, key: str) -> DataFrame:
    """Any mart by key, over silver computed from ``raw_dir``, in the mart's sort order."""
    return MARTS[key].frame(Silver.from_raw(spark, raw_dir))


def _mart_job(key: str) -> Job:
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return mart(spark, raw_dir, key)

    job.__name__ = key
    job.__qualname__ = key
    job.__doc__ = f"The {key} mart over silver computed from the raw tables."
    return job


core_student_payment_summary = _mart_job("core_student_payment_summary")
core_student_activity_summary = _mart_job("core_student_activity_summary")
core_student_dashboard = _mart_job("core_student_dashboard")
perf_payments_per_course = _mart_job("perf_payments_per_course")
perf_enrollments_per_course = _mart_job("perf_enrollments_per_course")
perf_student_activity_summary = _mart_job("perf_student_activity_summary")
perf_instructor_performance = _mart_job("perf_instructor_performance")
perf_student_dashboard = _mart_job("perf_student_dashboard")
perf_top5_courses_by_revenue = _mart_job("perf_top5_courses_by_revenue")
perf_age_distribution = _mart_job("perf_age_distribution")
report_enrollments_per_course = _mart_job("report_enrollments_per_course")
report_revenue_per_course = _mart_job("report_revenue_per_course")
report_enrollments_per_instructor = _mart_job("report_enrollments_per_instructor")
report_dashboard_table = _mart_job("report_dashboard_table")
report_student_activity_summary = _mart_job("report_student_activity_summary")
report_top_courses = _mart_job("report_top_courses")
report_revenue_by_country = _mart_job("report_revenue_by_country")
report_yearly_enrollments = _mart_job("report_yearly_enrollments")
report_top_instructors = _mart_job("report_top_instructors")
report_course_difficulty_distribution = _mart_job("report_course_difficulty_distribution")
perf_instructor_performance_nofanout = _mart_job("perf_instructor_performance_nofanout")
perf_student_dashboard_nofanout = _mart_job("perf_student_dashboard_nofanout")
report_dashboard_table_nofanout = _mart_job("report_dashboard_table_nofanout")
students_per_country = _mart_job("students_per_country")
yearly_student_enrollments = _mart_job("yearly_student_enrollments")
top_course_per_year = _mart_job("top_course_per_year")
revenue_by_currency = _mart_job("revenue_by_currency")


# ---------------------------------------------------------------------------------------------
# data quality
# ---------------------------------------------------------------------------------------------


def _raws(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {e.name: read_raw(spark, raw_dir, e) for e in ENTITIES}


def raw_input_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw entity table: rows, null keys, distinct and repeated keys, exact repeats."""
    return quality.raw_input_profile(_raws(spark, raw_dir))


def duplicate_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys delivered with differing contents, and the arrival of the version silver keeps."""
    return quality.duplicate_key_conflicts(_raws(spark, raw_dir))


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reference column of silver, rows pointing to no parent and rows with no reference."""
    return quality.orphan_references(Silver.from_raw(spark, raw_dir))


def null_key_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw lines whose key is blank, one row per distinct line."""
    return quality.null_key_quarantine(_raws(spark, raw_dir))


def payment_status_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored payment statuses with amounts, and whether each counts as completed."""
    return quality.payment_status_variants(Silver.from_raw(spark, raw_dir).payments)


def missing_input_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Announced files that never arrived and delivered files never announced."""
    return quality.missing_input_files(read_table(spark, raw_dir, "ingest_files"), _raws(spark, raw_dir))


def late_activity_by_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weekly load, activity rows and the share landing too late for the hourly report."""
    return quality.late_activity_by_load(read_raw(spark, raw_dir, ACTIVITY))


def csv_ingest_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per announced landing file: loaded with its row count, or skipped when it never arrived."""
    manifest = read_table(spark, raw_dir, "ingest_files")
    return quality.ingest_status(manifest, quality.delivered_files(_raws(spark, raw_dir)))


# ---------------------------------------------------------------------------------------------
# sketches and graph
# ---------------------------------------------------------------------------------------------


def approx_distinct_students_per_course(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct students per course in silver activity."""
    return approx.distinct_per_group(Silver.from_raw(spark, raw_dir).activity, "course_id", "student_id")


def approx_daily_active_students(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct active students per UTC day."""
    return approx.daily_distinct(Silver.from_raw(spark, raw_dir).activity, "activity_ts", "student_id")


def approx_progress_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per course, the enrollment count and approximate median and 90th percentile of progress."""
    return approx.quantiles_per_group(
        Silver.from_raw(spark, raw_dir).enrollments, "course_id", "progress_percent"
    )


def approx_top_courses_by_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Courses holding at least 1% of silver activity rows, with their row counts."""
    return approx.heavy_hitters(Silver.from_raw(spark, raw_dir).activity, "course_id", 0.01)


def course_coenrollment_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per silver course, the smallest course_id of the component linked by shared students."""
    return graph.course_components(Silver.from_raw(spark, raw_dir))


# ---------------------------------------------------------------------------------------------
# learning
# ---------------------------------------------------------------------------------------------


def completion_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every dated silver enrollment with its probability of being completed within 90 days."""
    from campusflow.ml.completion import completion_risk

    return completion_risk(Silver.from_raw(spark, raw_dir), read_table(spark, raw_dir, "completions_raw"))


def course_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five unseen courses per student, ranked by implicit-feedback ALS preference."""
    from campusflow.ml.recommend import course_recommendations as recommend

    return recommend(Silver.from_raw(spark, raw_dir))


# ---------------------------------------------------------------------------------------------
# learning paths
# ---------------------------------------------------------------------------------------------


def student_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.student_history(read_raw(spark, raw_dir, STUDENTS))


def next_course_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.next_course_transitions(Silver.from_raw(spark, raw_dir))


def course_time_to_completion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.course_time_to_completion(Silver.from_raw(spark, raw_dir), read_table(spark, raw_dir, "completions_raw"))


def student_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.student_cohort_retention(Silver.from_raw(spark, raw_dir))


def course_completion_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.course_completion_rates(Silver.from_raw(spark, raw_dir))


def course_learning_gain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.course_learning_gain(read_raw(spark, raw_dir, ACTIVITY), Silver.from_raw(spark, raw_dir).courses)


# ---------------------------------------------------------------------------------------------
# payments beside enrollments
# ---------------------------------------------------------------------------------------------


def instructor_rating_vs_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.instructor_rating_vs_revenue(Silver.from_raw(spark, raw_dir))


def payment_enrollment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.payment_enrollment_reconciliation(Silver.from_raw(spark, raw_dir))
