"""Reports on how students move through courses: history, transitions, retention and completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.entities import STUDENTS
from campusflow.functions.missing import null_missing_tokens
from campusflow.functions.time import utc_date
from campusflow.operators.dedup import keep_first
from campusflow.operators.fill import fill_defaults
from campusflow.operators.median import exact_median
from campusflow.plans.silver import Silver

DAY_MICROS = 86_400_000_000


def student_history(raw: DataFrame) -> DataFrame:
    """Every version of each student's attributes with the loads from and to which it was valid.

    Silver keeps a student's first delivery only. Here the last row of a load is the
    student's state in it, and a state that repeats the one before adds no row. The latest
    version has no ``valid_to``.
    """
    attributes = [c for c in STUDENTS.columns if c != STUDENTS.key]
    filled = fill_defaults(null_missing_tokens(raw.where(F.col(STUDENTS.key).isNotNull()), STUDENTS.text_columns), STUDENTS.defaults)
    loads = filled.groupBy(STUDENTS.key, "batch_id").agg(
        F.max(F.struct("src_file", "src_line", *attributes)).alias("last")
    )
    by_load = Window.partitionBy(STUDENTS.key).orderBy("batch_id")
    states = loads.select(STUDENTS.key, "batch_id", F.struct(*[f"last.{c}" for c in attributes]).alias("state"))
    changed = states.withColumn("before", F.lag("state").over(by_load)).where("NOT (state <=> before)")
    return changed.select(
        STUDENTS.key, "state.*", F.col("batch_id").alias("valid_from"), F.lead("batch_id").over(by_load).alias("valid_to")
    )


def next_course_transitions(silver: Silver) -> DataFrame:
    """How many students take one course right after another, and its share of all that leave the first.

    A student's courses are put in order month by month, and each month is then linked to
    the student's next one, so the busiest student is spread over many tasks.
    """
    taken = (
        silver.enrollments.dropna(subset=["student_id", "course_id", "enrollment_date"])
        .groupBy("student_id", "course_id").agg(F.min(F.struct("enrollment_date", "enrollment_id")).alias("at"))
        .withColumn("month", F.trunc("at.enrollment_date", "month"))
    )
    months = taken.groupBy("student_id", "month").agg(F.min_by("course_id", "at").alias("first"))
    onward = months.select("student_id", "month", F.lead("first").over(Window.partitionBy("student_id").orderBy("month")).alias("later"))
    in_month = F.lead("course_id").over(Window.partitionBy("student_id", "month").orderBy("at"))
    steps = taken.withColumn("next", in_month).join(onward, ["student_id", "month"]).select(
        F.col("course_id").alias("from_course_id"), F.coalesce("next", "later").alias("to_course_id")
    )
    pairs = steps.where("to_course_id IS NOT NULL").groupBy("from_course_id", "to_course_id").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = pairs.groupBy("from_course_id").agg(F.sum("transitions").alias("leaving"))
    return pairs.join(leaving, "from_course_id").select(
        "from_course_id", "to_course_id", "transitions", (F.col("transitions") / F.col("leaving")).alias("share")
    )


def first_completions(completions: DataFrame) -> DataFrame:
    """``(enrollment_id, completed_at)`` as first delivered for each enrollment."""
    return keep_first(completions.where("enrollment_id IS NOT NULL"), ["enrollment_id"]).select("enrollment_id", "completed_at")


def course_time_to_completion(silver: Silver, completions: DataFrame) -> DataFrame:
    """Number of completions per course with the mean and median days since enrollment."""
    started = F.unix_date("enrollment_date") * F.lit(DAY_MICROS)
    took = (
        silver.enrollments.join(first_completions(completions), "enrollment_id")
        .select("course_id", (F.unix_micros("completed_at") - started).alias("micros"))
        .where("micros >= 0")
    )
    totals = took.groupBy("course_id").agg(F.count(F.lit(1)).alias("completions"), (F.avg("micros") / DAY_MICROS).alias("avg_days"))
    medians = exact_median(took.where("course_id IS NOT NULL"), "course_id", "micros")
    return silver.courses.select("course_id", "course_title").join(totals, "course_id").join(medians, "course_id").select(
        "course_id", "course_title", "completions", "avg_days", (F.col("median") / DAY_MICROS).alias("median_days")
    )


def student_cohort_retention(silver: Silver) -> DataFrame:
    """Share of each month's new students who are active in each later month.

    Activity is reduced to one row per student and month before it is joined or counted.
    """
    cohorts = (
        silver.enrollments.dropna(subset=["student_id", "enrollment_date"])
        .groupBy("student_id").agg(F.trunc(F.min("enrollment_date"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_students"))
    active = (
        silver.activity.dropna(subset=["student_id", "activity_ts"])
        .select("student_id", F.trunc(utc_date(F.col("activity_ts")), "month").alias("activity_month")).distinct()
    )
    later = active.join(cohorts, "student_id").where("activity_month > cohort_month")
    counts = later.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_students"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "cohort_students", "active_students",
        (F.col("active_students") / F.col("cohort_students")).alias("retention"),
    )


def course_completion_rates(silver: Silver) -> DataFrame:
    """Enrollments, completed share and mean progress per course, and per difficulty level without a course."""
    facts = silver.enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "completed").alias("done"), F.sum("progress_percent").alias("progress")
    )
    known = facts.join(silver.courses.select("course_id", "course_title", "difficulty_level"), "course_id")
    course = [F.col("course_id"), F.col("course_title"), F.col("difficulty_level")]
    n = F.sum("n")
    return known.groupingSets([course, course[2:]], *course).agg(
        n.alias("enrollments"), (F.sum("done") / n).alias("completed_share"), (F.sum("progress") / n).alias("avg_progress")
    )


def course_learning_gain(activity: DataFrame, courses: DataFrame) -> DataFrame:
    """How quiz scores change between a learner's first and last scored activity, per course.

    ``activity`` is the raw table, since silver fills missing scores with 0. A learner has
    at least two scored activities in the course, and each learner counts once.
    """
    first = keep_first(activity.where("activity_id IS NOT NULL"), ["activity_id"])
    scored = first.dropna(subset=["student_id", "course_id", "activity_ts", "quiz_score"])
    when = F.struct("activity_ts", "activity_id")
    learners = scored.groupBy("course_id", "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("quiz_score", when).alias("first"), F.max_by("quiz_score", when).alias("last")
    ).where("n >= 2")
    gains = learners.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("learners"), F.avg("first").alias("avg_first_score"), F.avg("last").alias("avg_last_score"),
        F.avg((F.col("last") > F.col("first")).cast("double")).alias("improved_share"),
    )
    return courses.select("course_id", "course_title").join(gains, "course_id")
