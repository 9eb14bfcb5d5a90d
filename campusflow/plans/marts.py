"""Gold marts: reporting tables over the silver layer, in three families.

* ``core``   – per-student payment and activity summaries and their dashboard,
  stored once and left as they are on later runs.
* ``perf``   – course, student and instructor performance, fully refreshed on every run.
* ``report`` – platform reports, stored once and left as they are on later runs.

Every fact table is aggregated to its join key *before* it meets a dimension, so a
key holding a large share of the rows (a heavy student, a flagship course) is folded
by partial aggregation on the map side, and dimension joins see one row per key.

Three marts (``perf_instructor_performance``, ``perf_student_dashboard`` and
``report_dashboard_table``) reproduce the platform's established figures, whose
sums repeat each fact once per row of the other facts joined beside it. They are
computed from the closed form of that repetition (a per-key sum times per-key row
counts) instead of materialising the multiplied join. A ``_nofanout`` variant of
each counts every payment or activity row once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import utc_year
from campusflow.operators.dedup import keep_first
from campusflow.plans.silver import Silver

TOTAL = "decimal(28,2)"


def _m(count: Column) -> Column:
    """max(count, 1), with a missing count read as 0: a join side with no rows still yields one."""
    return F.greatest(F.coalesce(count, F.lit(0)), F.lit(1))


def _completed(payments: DataFrame) -> DataFrame:
    """Payments whose status is exactly 'completed' (case and spaces matter, NULL is not)."""
    return payments.filter(F.col("status") == "completed")


def _sum_money(c: str | Column) -> Column:
    return F.sum(c).cast(TOTAL)


# ---------------------------------------------------------------------------------------------
# core family
# ---------------------------------------------------------------------------------------------


def student_payment_summary(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return s.payments.groupBy("student_id").agg(
        _sum_money("amount").alias("total_paid"),
        F.count("course_id").alias("courses_enrolled"),
    )


def student_activity_summary_core(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return s.activity.groupBy("student_id").agg(
        F.avg("quiz_score").alias("avg_quiz"),
        F.avg("assignment_score").alias("avg_assignment"),
        _sum_money("video_watched_min").alias("total_video_minutes"),
    )


def student_dashboard_core(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Silver students beside the two stored summaries (computed here when not given)."""
    gold = gold or {}
    pay = gold.get("student_payment_summary")
    act = gold.get("student_activity_summary")
    pay = student_payment_summary(s) if pay is None else pay
    act = student_activity_summary_core(s) if act is None else act
    return (
        s.students.select("student_id")
        .join(pay, "student_id", "left")
        .join(act, "student_id", "left")
        .select(
            "student_id",
            "total_paid",
            "courses_enrolled",
            "avg_quiz",
            "avg_assignment",
            "total_video_minutes",
        )
    )


# ---------------------------------------------------------------------------------------------
# perf family
# ---------------------------------------------------------------------------------------------


def payments_per_course(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    per_course = s.payments.groupBy("course_id").agg(
        _sum_money("amount").alias("total_revenue"),
        F.countDistinct("student_id").alias("total_students"),
    )
    return s.courses.select("course_id", "course_title").join(per_course, "course_id")


def enrollments_per_course_perf(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    per_course = s.enrollments.groupBy("course_id").agg(
        F.count("enrollment_id").alias("total_enrollments"),
        F.avg("progress_percent").alias("avg_progress"),
    )
    return s.courses.select("course_id", "course_title").join(per_course, "course_id")


def student_activity_summary_perf(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    per_student = s.activity.groupBy("student_id").agg(
        _sum_money("video_watched_min").alias("total_video_minutes"),
        F.avg("quiz_score").alias("avg_quiz_score"),
        F.avg("assignment_score").alias("avg_assignment_score"),
    )
    return (
        s.students.select("student_id", F.col("name").alias("student_name"))
        .join(per_student, "student_id")
    )


def _instructor_performance(s: Silver, fanout: bool) -> DataFrame:
    """Per instructor with courses: distinct enrolled students and course revenue.

    Both branches start from the same two frames, used with the same columns: the
    taught courses with the instructor's name, and enrollments folded per (course,
    student). Spark then shares their exchanges instead of computing them twice.
    """
    teaching = s.courses.select("course_id", "instructor_id").join(
        s.instructors.select("instructor_id", F.col("name").alias("instructor_name")), "instructor_id"
    )
    pairs = s.enrollments.groupBy("course_id", "student_id").agg(F.count(F.lit(1)).alias("n"))
    revenue_per_course = s.payments.groupBy("course_id").agg(F.sum("amount").alias("amount_sum"))
    per_course = teaching.join(revenue_per_course, "course_id", "left")
    if fanout:
        enrolled = pairs.groupBy("course_id").agg(F.sum("n").alias("n_enroll"))
        per_course = per_course.join(enrolled, "course_id", "left")
        term = F.col("amount_sum") * _m(F.col("n_enroll"))
    else:
        term = F.col("amount_sum")
    keys = ["instructor_id", "instructor_name"]
    revenue = per_course.groupBy(*keys).agg(_sum_money(term).alias("total_revenue"))
    students = (
        pairs.filter(F.col("student_id").isNotNull() & (F.col("n") > 0))
        .join(teaching, "course_id")
        .groupBy(*keys)
        .agg(F.countDistinct("student_id").alias("total_students"))
    )
    return revenue.join(students, keys, "left").select(
        "instructor_id",
        "instructor_name",
        F.coalesce(F.col("total_students"), F.lit(0)).cast("bigint").alias("total_students"),
        "total_revenue",
    )


def instructor_performance(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return _instructor_performance(s, fanout=True)


def instructor_performance_nofanout(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return _instructor_performance(s, fanout=False)


def _student_dashboard_perf(s: Silver, fanout: bool) -> DataFrame:
    pay = s.payments.groupBy("student_id").agg(
        F.sum("amount").alias("paid_sum"), F.count(F.lit(1)).alias("n_pay")
    )
    enr = s.enrollments.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_enroll"),
        F.countDistinct("course_id").alias("courses_enrolled"),
    )
    act = s.activity.groupBy("student_id").agg(
        F.sum("video_watched_min").alias("minutes_sum"),
        F.avg("quiz_score").alias("avg_quiz_score"),
        F.avg("assignment_score").alias("avg_assignment_score"),
        F.count(F.lit(1)).alias("n_act"),
    )
    paid = F.col("paid_sum")
    minutes = F.col("minutes_sum")
    if fanout:
        paid = paid * _m(F.col("n_enroll")) * _m(F.col("n_act"))
        minutes = minutes * _m(F.col("n_pay")) * _m(F.col("n_enroll"))
    return (
        s.students.select("student_id", F.col("name").alias("student_name"))
        .join(pay, "student_id", "left")
        .join(enr, "student_id", "left")
        .join(act, "student_id", "left")
        .select(
            "student_id",
            "student_name",
            paid.cast(TOTAL).alias("total_paid"),
            F.coalesce(F.col("courses_enrolled"), F.lit(0)).cast("bigint").alias("courses_enrolled"),
            "avg_quiz_score",
            "avg_assignment_score",
            minutes.cast(TOTAL).alias("total_video_minutes"),
        )
    )


def student_dashboard_perf(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return _student_dashboard_perf(s, fanout=True)


def student_dashboard_perf_nofanout(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return _student_dashboard_perf(s, fanout=False)


def top5_courses_by_revenue(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    per_course = s.payments.groupBy("course_id").agg(_sum_money("amount").alias("total_revenue"))
    return s.courses.select("course_id", "course_title").join(per_course, "course_id")


def age_band(age: Column) -> Column:
    """'0-18', '19-25', '26-40' with inclusive bounds; every other age, negatives included, '40+'."""
    return (
        F.when(age.between(0, 18), "0-18")
        .when(age.between(19, 25), "19-25")
        .when(age.between(26, 40), "26-40")
        .otherwise("40+")
    )


def age_distribution(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return (
        s.students.groupBy(age_band(F.col("age")).alias("age_group"))
        .agg(F.count(F.lit(1)).alias("total_students"))
    )


# ---------------------------------------------------------------------------------------------
# report family
# ---------------------------------------------------------------------------------------------


def _enrollment_rows_per_course(s: Silver) -> DataFrame:
    return s.enrollments.groupBy("course_id").agg(F.count("enrollment_id").alias("n_enroll"))


def enrollments_per_course_report(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return (
        s.courses.select("course_id", "course_title")
        .join(_enrollment_rows_per_course(s), "course_id", "left")
        .groupBy("course_title")
        .agg(F.coalesce(F.sum("n_enroll"), F.lit(0)).cast("bigint").alias("total_enrollments"))
    )


def revenue_per_course(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    per_course = _completed(s.payments).groupBy("course_id").agg(F.sum("amount").alias("amount_sum"))
    return (
        s.courses.select("course_id", "course_title")
        .join(per_course, "course_id")
        .groupBy("course_title")
        .agg(_sum_money("amount_sum").alias("total_revenue"))
    )


def enrollments_per_instructor(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    per_instructor = (
        s.courses.select("course_id", "instructor_id")
        .join(_enrollment_rows_per_course(s), "course_id", "left")
        .groupBy("instructor_id")
        .agg(F.sum("n_enroll").alias("n_enroll"))
    )
    return (
        s.instructors.select("instructor_id", "name", "expertise_area")
        .join(per_instructor, "instructor_id", "left")
        .groupBy(F.col("name").alias("instructor_name"), "expertise_area")
        .agg(F.coalesce(F.sum("n_enroll"), F.lit(0)).cast("bigint").alias("total_enrollments"))
    )


def _dashboard_table(s: Silver, fanout: bool) -> DataFrame:
    """One summary row from a single per-course pass over enrollments of known students.

    Each course id with such enrollments yields one row carrying its enrollment count,
    whether it is a silver course, whether its instructor is a silver instructor and its
    payment sum; one global aggregate folds those rows. The student count is a second
    one-row aggregate, stacked with ``unionByName`` and folded (no cross join).
    """
    known = s.enrollments.join(s.students.select("student_id"), "student_id", "left_semi")
    per_course = known.groupBy("course_id").agg(F.count(F.lit(1)).alias("k"))
    courses = s.courses.select("course_id", "instructor_id", F.lit(True).alias("is_course"))
    instructors = s.instructors.select("instructor_id", F.lit(True).alias("is_instructor"))
    amounts = s.payments.groupBy("course_id").agg(F.sum("amount").alias("s"))
    rows = (
        per_course.join(courses, "course_id", "left")
        .join(instructors, "instructor_id", "left")
        .join(amounts, "course_id", "left")
    )
    term = F.col("s") * F.col("k") if fanout else F.col("s")
    facts = rows.agg(
        F.countDistinct(F.when(F.col("is_instructor"), F.col("instructor_id"))).alias("total_instructors"),
        F.count(F.when(F.col("is_course"), 1)).alias("total_courses"),
        F.sum("k").alias("total_enrollments"),
        _sum_money(term).alias("total_revenue"),
    )
    people = s.students.agg(F.count(F.lit(1)).alias("total_students"))
    return people.unionByName(facts, allowMissingColumns=True).agg(
        F.coalesce(F.max("total_students"), F.lit(0)).cast("bigint").alias("total_students"),
        F.coalesce(F.max("total_instructors"), F.lit(0)).cast("bigint").alias("total_instructors"),
        F.coalesce(F.max("total_courses"), F.lit(0)).cast("bigint").alias("total_courses"),
        F.coalesce(F.max("total_enrollments"), F.lit(0)).cast("bigint").alias("total_enrollments"),
        F.max("total_revenue").cast(TOTAL).alias("total_revenue"),
    )


def dashboard_table(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return _dashboard_table(s, fanout=True)


def dashboard_table_nofanout(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return _dashboard_table(s, fanout=False)


def student_activity_summary_report(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Minutes and mean scores per student and course title.

    Courses that share a title stand under the lowest of their ids while the facts are
    folded, so a task holds numbers only. Names and titles join the finished rows.
    """
    same_title = Window.partitionBy("course_title")
    courses = s.courses.select("course_id", "course_title", F.min("course_id").over(same_title).alias("title_id"))
    per_title = (
        s.activity.join(courses.select("course_id", "title_id"), "course_id")
        .groupBy("student_id", "title_id")
        .agg(
            _sum_money("video_watched_min").alias("total_minutes_watched"),
            F.avg("quiz_score").alias("avg_quiz_score"),
            F.avg("assignment_score").alias("avg_assignment_score"),
        )
    )
    # Only the students of a partition are held for the join; the facts stream past them unsorted.
    students = s.students.select("student_id", F.col("name").alias("student_name")).hint("shuffle_hash")
    titles = courses.filter(F.col("course_id") == F.col("title_id")).select("title_id", "course_title")
    return per_title.join(students, "student_id").join(titles, "title_id").select(
        "student_id", "student_name", "course_title", "total_minutes_watched", "avg_quiz_score", "avg_assignment_score"
    )


def top_courses(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return (
        s.courses.select("course_id", "course_title")
        .join(_enrollment_rows_per_course(s), "course_id")
        .select("course_id", "course_title", F.col("n_enroll").alias("total_enrollments"))
    )


def revenue_by_country(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    per_student = _completed(s.payments).groupBy("student_id").agg(F.sum("amount").alias("amount_sum"))
    return (
        s.students.select("student_id", "country")
        .join(per_student, "student_id")
        .groupBy("country")
        .agg(_sum_money("amount_sum").alias("total_revenue"))
    )


def yearly_enrollments(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return s.enrollments.groupBy(F.year("enrollment_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_enrollments")
    )


def top_instructors(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    per_course = _completed(s.payments).groupBy("course_id").agg(F.sum("amount").alias("amount_sum"))
    per_instructor = (
        s.courses.select("course_id", "instructor_id")
        .join(per_course, "course_id")
        .groupBy("instructor_id")
        .agg(F.sum("amount_sum").alias("amount_sum"))
    )
    return s.instructors.select("instructor_id", F.col("name").alias("instructor_name")).join(
        per_instructor, "instructor_id"
    ).select("instructor_id", "instructor_name", F.col("amount_sum").cast(TOTAL).alias("total_revenue"))


def course_difficulty_distribution(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return s.courses.groupBy("difficulty_level").agg(F.count(F.lit(1)).alias("total_courses"))


# ---------------------------------------------------------------------------------------------
# further platform reports (named in the dashboard export list)
# ---------------------------------------------------------------------------------------------


def students_per_country(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return s.students.groupBy("country").agg(F.count(F.lit(1)).alias("total_students"))


def yearly_student_enrollments(
    s: Silver, gold: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    return s.enrollments.groupBy(F.year("enrollment_date").alias("year")).agg(
        F.countDistinct("student_id").alias("total_students")
    )


def top_course_per_year(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per enrollment year, the known course with the most enrollments that year.

    Ties go to the lower course_id. total_revenue is the course's payment amount (any
    status) paid in that year. The per-year pick is ``row_number() == 1``, which Spark
    pre-reduces on the map side, so a year is never gathered whole into one task.
    """
    per_year = (
        s.enrollments.filter(F.col("enrollment_date").isNotNull())
        .groupBy(F.year("enrollment_date").alias("year"), "course_id")
        .agg(F.count(F.lit(1)).alias("total_enrollments"))
        .join(s.courses.select("course_id", "course_title"), "course_id")
    )
    leaders = keep_first(
        per_year.withColumn("_neg", -F.col("total_enrollments")), ["year"], ["_neg", "course_id"]
    ).drop("_neg")
    paid = (
        s.payments.filter(F.col("paid_at").isNotNull())
        .groupBy(utc_year(F.col("paid_at")).alias("year"), "course_id")
        .agg(F.sum("amount").alias("paid"))
    )
    return leaders.join(paid, ["year", "course_id"], "left").select(
        "year",
        "course_id",
        "course_title",
        "total_enrollments",
        F.coalesce(F.col("paid"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
    )


def revenue_by_currency(s: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Completed-payment revenue per currency code as stored.

    The revenue marts add amounts of all currencies together; this breakdown shows
    what those totals are made of (codes kept as delivered, so 'usd' and 'USD' differ).
    """
    return _completed(s.payments).groupBy("currency").agg(
        F.count(F.lit(1)).alias("payments"),
        _sum_money("amount").alias("total_revenue"),
        F.countDistinct("student_id").alias("paying_students"),
    )


# ---------------------------------------------------------------------------------------------
# registry
# ---------------------------------------------------------------------------------------------

Builder = Callable[[Silver, Mapping[str, DataFrame] | None], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A stored gold table: its family, table name, builder, sort order and row limit."""

    key: str
    family: str
    table: str
    build: Builder
    order: tuple[Callable[[], Column], ...] = field(default=())
    limit: int | None = None
    depends: tuple[str, ...] = ()

    def frame(self, silver: Silver, gold: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """The mart's rows in its sort order (the top rows only, when it has a limit)."""
        df = self.build(silver, gold)
        return self.sort(df)

    def sort(self, df: DataFrame) -> DataFrame:
        if self.order:
            df = df.orderBy(*[o() for o in self.order])
        if self.limit is not None:
            df = df.limit(self.limit)
        return df


def _desc(c: str) -> Callable[[], Column]:
    return lambda: F.col(c).desc_nulls_first()


def _asc(c: str) -> Callable[[], Column]:
    return lambda: F.col(c).asc_nulls_last()


CORE = (
    Mart("core_student_payment_summary", "core", "student_payment_summary", student_payment_summary),
    Mart(
        "core_student_activity_summary", "core", "student_activity_summary",
        student_activity_summary_core,
    ),
    Mart(
        "core_student_dashboard", "core", "student_dashboard", student_dashboard_core,
        depends=("student_payment_summary", "student_activity_summary"),
    ),
)

PERF = (
    Mart(
        "perf_payments_per_course", "perf", "payments_per_course", payments_per_course,
        (_desc("total_revenue"), _asc("course_id")),
    ),
    Mart(
        "perf_enrollments_per_course", "perf", "enrollments_per_course",
        enrollments_per_course_perf, (_desc("total_enrollments"), _asc("course_id")),
    ),
    Mart(
        "perf_student_activity_summary", "perf", "student_activity_summary",
        student_activity_summary_perf, (_desc("total_video_minutes"), _asc("student_id")),
    ),
    Mart(
        "perf_instructor_performance", "perf", "instructor_performance", instructor_performance,
        (_desc("total_revenue"), _asc("instructor_id")),
    ),
    Mart(
        "perf_student_dashboard", "perf", "student_dashboard", student_dashboard_perf,
        (_asc("student_id"),),
    ),
    Mart(
        "perf_top5_courses_by_revenue", "perf", "top5_courses_by_revenue",
        top5_courses_by_revenue, (_desc("total_revenue"), _asc("course_id")), limit=5,
    ),
    Mart(
        "perf_age_distribution", "perf", "age_distribution", age_distribution,
        (_asc("age_group"),),
    ),
)

REPORT = (
    Mart(
        "report_enrollments_per_course", "report", "enrollments_per_course",
        enrollments_per_course_report, (_desc("total_enrollments"), _asc("course_title")),
    ),
    Mart(
        "report_revenue_per_course", "report", "revenue_per_course", revenue_per_course,
        (_desc("total_revenue"), _asc("course_title")),
    ),
    Mart(
        "report_enrollments_per_instructor", "report", "enrollments_per_instructor",
        enrollments_per_instructor,
        (_desc("total_enrollments"), _asc("instructor_name"), _asc("expertise_area")),
    ),
    Mart("report_dashboard_table", "report", "dashboard_table", dashboard_table),
    Mart(
        "report_student_activity_summary", "report", "student_activity_summary",
        student_activity_summary_report, (_asc("student_id"), _asc("course_title")),
    ),
    Mart(
        "report_top_courses", "report", "top_courses", top_courses,
        (_desc("total_enrollments"), _asc("course_id")), limit=5,
    ),
    Mart(
        "report_revenue_by_country", "report", "revenue_by_country", revenue_by_country,
        (_desc("total_revenue"), _asc("country")),
    ),
    Mart(
        "report_yearly_enrollments", "report", "yearly_enrollments", yearly_enrollments,
        (_asc("year"),),
    ),
    Mart(
        "report_top_instructors", "report", "top_instructors", top_instructors,
        (_desc("total_revenue"), _asc("instructor_id")), limit=5,
    ),
    Mart(
        "report_course_difficulty_distribution", "report", "course_difficulty_distribution",
        course_difficulty_distribution, (_desc("total_courses"), _asc("difficulty_level")),
    ),
)

# Marts outside the three stored families: counted-once variants and further reports.
EXTRA = (
    Mart(
        "perf_instructor_performance_nofanout", "extra", "instructor_performance_nofanout",
        instructor_performance_nofanout, (_desc("total_revenue"), _asc("instructor_id")),
    ),
    Mart(
        "perf_student_dashboard_nofanout", "extra", "student_dashboard_nofanout",
        student_dashboard_perf_nofanout, (_asc("student_id"),),
    ),
    Mart(
        "report_dashboard_table_nofanout", "extra", "dashboard_table_nofanout",
        dashboard_table_nofanout,
    ),
    Mart(
        "students_per_country", "extra", "students_per_country", students_per_country,
        (_desc("total_students"), _asc("country")),
    ),
    Mart(
        "yearly_student_enrollments", "extra", "yearly_student_enrollments",
        yearly_student_enrollments, (_asc("year"),),
    ),
    Mart(
        "top_course_per_year", "extra", "top_course_per_year", top_course_per_year,
        (_asc("year"),),
    ),
    Mart(
        "revenue_by_currency", "extra", "revenue_by_currency", revenue_by_currency,
        (_desc("total_revenue"), _asc("currency")),
    ),
)

FAMILIES: dict[str, tuple[Mart, ...]] = {"core": CORE, "perf": PERF, "report": REPORT}
MARTS: dict[str, Mart] = {m.key: m for m in CORE + PERF + REPORT + EXTRA}
