"""Plain SQL statements of the silver tables and gold marts, for cross-checking in DuckDB.

Each statement reads the raw tables registered as views under their own names
(``students_raw`` ...). They spell out the marts in their literal form, joins before
aggregation, so the fan-out sums are checked against the closed forms that
:mod:`campusflow.plans.marts` computes.
"""

from __future__ import annotations

from campusflow.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _txt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _first(table: str, key: str) -> str:
    return (
        f"FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id, src_file, src_line) = 1"
    )


SILVER_STUDENTS_SQL = f"""
SELECT student_id,
       coalesce({_txt('name')}, 'Unknown') AS name,
       coalesce(age, 0) AS age,
       coalesce({_txt('gender')}, 'Unknown') AS gender,
       coalesce({_txt('country')}, 'Unknown') AS country,
       coalesce({_txt('subscription_type')}, 'free') AS subscription_type
{_first('students_raw', 'student_id')}
"""

SILVER_INSTRUCTORS_SQL = f"""
SELECT instructor_id,
       coalesce({_txt('name')}, 'Unknown') AS name,
       coalesce({_txt('expertise_area')}, 'General') AS expertise_area,
       coalesce(rating, 0) AS rating
{_first('instructors_raw', 'instructor_id')}
"""

SILVER_COURSES_SQL = f"""
SELECT course_id,
       {_txt('course_title')} AS course_title,
       instructor_id,
       coalesce({_txt('category')}, 'General') AS category,
       coalesce({_txt('difficulty_level')}, 'Beginner') AS difficulty_level,
       coalesce(duration_hours, 0) AS duration_hours,
       coalesce(price, CAST(0 AS DECIMAL(18,2))) AS price,
       {_txt('description')} AS description
{_first('courses_raw', 'course_id')}
"""

SILVER_ENROLLMENTS_SQL = f"""
SELECT enrollment_id, student_id, course_id, enrollment_date,
       coalesce({_txt('status')}, 'active') AS status,
       coalesce(progress_percent, 0) AS progress_percent
{_first('enrollments_raw', 'enrollment_id')}
"""

SILVER_ACTIVITY_SQL = f"""
SELECT activity_id, student_id, course_id,
       coalesce(video_watched_min, CAST(0 AS DECIMAL(18,2))) AS video_watched_min,
       coalesce(quiz_score, 0) AS quiz_score,
       coalesce(assignment_score, 0) AS assignment_score,
       activity_ts, ingested_at
{_first('activity_raw', 'activity_id')}
"""

SILVER_PAYMENTS_SQL = f"""
SELECT payment_id, student_id, course_id,
       coalesce(amount, CAST(0 AS DECIMAL(18,2))) AS amount,
       coalesce({_txt('currency')}, 'USD') AS currency,
       {_txt('status')} AS status,
       paid_at, ingested_at
{_first('payments_raw', 'payment_id')}
"""

SILVER_SQL = {
    "students": SILVER_STUDENTS_SQL,
    "instructors": SILVER_INSTRUCTORS_SQL,
    "courses": SILVER_COURSES_SQL,
    "enrollments": SILVER_ENROLLMENTS_SQL,
    "activity": SILVER_ACTIVITY_SQL,
    "payments": SILVER_PAYMENTS_SQL,
}

WITH_SILVER = "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in SILVER_SQL.items())

DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM payments_raw
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY batch_id, src_file, src_line) = 1
"""

FILL_DEFAULTS_SQL = f"""
SELECT student_id,
       coalesce({_txt('name')}, 'Unknown') AS name,
       coalesce(age, 0) AS age,
       coalesce({_txt('gender')}, 'Unknown') AS gender,
       coalesce({_txt('country')}, 'Unknown') AS country,
       coalesce({_txt('subscription_type')}, 'free') AS subscription_type,
       batch_id, src_file, src_line
FROM students_raw
"""


PERF_INSTRUCTOR_PERFORMANCE_NOFANOUT_SQL = f"""{WITH_SILVER},
st AS (SELECT c.instructor_id, COUNT(DISTINCT e.student_id) AS total_students
       FROM courses c LEFT JOIN enrollments e ON c.course_id = e.course_id GROUP BY c.instructor_id),
rv AS (SELECT c.instructor_id, SUM(p.amount) AS total_revenue
       FROM courses c JOIN payments p ON c.course_id = p.course_id GROUP BY c.instructor_id)
SELECT i.instructor_id, i.name AS instructor_name, st.total_students,
       CAST(rv.total_revenue AS DECIMAL(28,2)) AS total_revenue
FROM instructors i JOIN st ON i.instructor_id = st.instructor_id
LEFT JOIN rv ON i.instructor_id = rv.instructor_id
ORDER BY total_revenue DESC NULLS FIRST, i.instructor_id
"""


PERF_STUDENT_DASHBOARD_NOFANOUT_SQL = f"""{WITH_SILVER},
p AS (SELECT student_id, SUM(amount) AS total_paid FROM payments GROUP BY student_id),
e AS (SELECT student_id, COUNT(DISTINCT course_id) AS courses_enrolled FROM enrollments GROUP BY student_id),
a AS (SELECT student_id, AVG(quiz_score) AS avg_quiz_score, AVG(assignment_score) AS avg_assignment_score,
             SUM(video_watched_min) AS total_video_minutes FROM activity GROUP BY student_id)
SELECT s.student_id, s.name AS student_name, CAST(p.total_paid AS DECIMAL(28,2)) AS total_paid,
       coalesce(e.courses_enrolled, 0) AS courses_enrolled, a.avg_quiz_score, a.avg_assignment_score,
       CAST(a.total_video_minutes AS DECIMAL(28,2)) AS total_video_minutes
FROM students s
LEFT JOIN p ON s.student_id = p.student_id
LEFT JOIN e ON s.student_id = e.student_id
LEFT JOIN a ON s.student_id = a.student_id
"""


REPORT_DASHBOARD_TABLE_NOFANOUT_SQL = f"""{WITH_SILVER},
k AS (SELECT e.* FROM enrollments e WHERE e.student_id IN (SELECT student_id FROM students))
SELECT (SELECT COUNT(*) FROM students) AS total_students,
       (SELECT COUNT(DISTINCT i.instructor_id) FROM k JOIN courses c ON k.course_id = c.course_id
          JOIN instructors i ON c.instructor_id = i.instructor_id) AS total_instructors,
       (SELECT COUNT(DISTINCT c.course_id) FROM k JOIN courses c ON k.course_id = c.course_id) AS total_courses,
       (SELECT COUNT(DISTINCT enrollment_id) FROM k) AS total_enrollments,
       (SELECT CAST(SUM(p.amount) AS DECIMAL(28,2)) FROM payments p
          WHERE p.course_id IN (SELECT course_id FROM k)) AS total_revenue
"""


STUDENTS_PER_COUNTRY_SQL = f"""{WITH_SILVER}
SELECT country, COUNT(*) AS total_students FROM students GROUP BY country
ORDER BY total_students DESC, country
"""

YEARLY_STUDENT_ENROLLMENTS_SQL = f"""{WITH_SILVER}
SELECT CAST(EXTRACT(YEAR FROM enrollment_date) AS INTEGER) AS year,
       COUNT(DISTINCT student_id) AS total_students
FROM enrollments GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOP_COURSE_PER_YEAR_SQL = f"""{WITH_SILVER},
per_year AS (
  SELECT CAST(EXTRACT(YEAR FROM e.enrollment_date) AS INTEGER) AS year, e.course_id, c.course_title,
         COUNT(*) AS total_enrollments
  FROM enrollments e JOIN courses c ON e.course_id = c.course_id
  WHERE e.enrollment_date IS NOT NULL
  GROUP BY 1, 2, 3),
leader AS (
  SELECT * FROM per_year
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_enrollments DESC, course_id) = 1),
paid AS (
  SELECT CAST(EXTRACT(YEAR FROM paid_at) AS INTEGER) AS year, course_id, SUM(amount) AS paid
  FROM payments WHERE paid_at IS NOT NULL GROUP BY 1, 2)
SELECT l.year, l.course_id, l.course_title, l.total_enrollments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS total_revenue
FROM leader l LEFT JOIN paid p ON l.year = p.year AND l.course_id = p.course_id
ORDER BY l.year
"""


REVENUE_BY_CURRENCY_SQL = f"""{WITH_SILVER}
SELECT currency, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_revenue,
       COUNT(DISTINCT student_id) AS paying_students
FROM payments WHERE status = 'completed' GROUP BY currency
ORDER BY total_revenue DESC, currency
"""


def _clean_sql(entity: str) -> str:
    return f"{WITH_SILVER}\nSELECT * FROM {entity}\n"


CLEAN_STUDENTS_SQL = _clean_sql("students")
CLEAN_INSTRUCTORS_SQL = _clean_sql("instructors")
CLEAN_COURSES_SQL = _clean_sql("courses")
CLEAN_ENROLLMENTS_SQL = _clean_sql("enrollments")
CLEAN_ACTIVITY_SQL = _clean_sql("activity")
CLEAN_PAYMENTS_SQL = _clean_sql("payments")
