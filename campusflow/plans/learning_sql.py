"""DuckDB statements over the raw tables that the learning reports must equal."""

from __future__ import annotations

from campusflow.functions.missing import MISSING_TOKENS
from campusflow.plans.marts_sql import WITH_SILVER

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _filled(column: str, default: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} IN ({_TOKENS}) THEN '{default}' ELSE {column} END AS {column}"


STUDENT_HISTORY_SQL = f"""
WITH filled AS (
  SELECT student_id, {_filled('name', 'Unknown')}, COALESCE(age, 0) AS age, {_filled('gender', 'Unknown')},
         {_filled('country', 'Unknown')}, {_filled('subscription_type', 'free')}, batch_id, src_file, src_line
  FROM students_raw WHERE student_id IS NOT NULL
), states AS (
  SELECT *, (name, age, gender, country, subscription_type) AS state FROM filled
  QUALIFY row_number() OVER (PARTITION BY student_id, batch_id ORDER BY src_file DESC, src_line DESC) = 1
), changed AS (
  SELECT * FROM states QUALIFY lag(state) OVER (PARTITION BY student_id ORDER BY batch_id) IS DISTINCT FROM state
)
SELECT student_id, name, age, gender, country, subscription_type, batch_id AS valid_from,
       lead(batch_id) OVER (PARTITION BY student_id ORDER BY batch_id) AS valid_to
FROM changed
"""

NEXT_COURSE_TRANSITIONS_SQL = f"""{WITH_SILVER}, firsts AS (
  SELECT student_id, course_id, enrollment_date, enrollment_id FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND enrollment_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY enrollment_date, enrollment_id) = 1
), steps AS (
  SELECT course_id AS f, lead(course_id) OVER (PARTITION BY student_id ORDER BY enrollment_date, enrollment_id) AS t FROM firsts
)
SELECT f AS from_course_id, t AS to_course_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY f) AS share
FROM steps WHERE t IS NOT NULL GROUP BY f, t
"""

COURSE_TIME_TO_COMPLETION_SQL = f"""{WITH_SILVER}, done AS (
  SELECT enrollment_id, completed_at FROM completions_raw WHERE enrollment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY batch_id, src_file, src_line) = 1
), took AS (
  SELECT course_id, (epoch_us(completed_at) - epoch_us(CAST(enrollment_date AS TIMESTAMP))) / 86400e6 AS days
  FROM done JOIN enrollments USING (enrollment_id)
)
SELECT course_id, course_title, count(*) AS completions, avg(days) AS avg_days, median(days) AS median_days
FROM took JOIN courses USING (course_id) WHERE days >= 0 GROUP BY course_id, course_title
"""

STUDENT_COHORT_RETENTION_SQL = f"""{WITH_SILVER}, cohorts AS (
  SELECT student_id, CAST(date_trunc('month', min(enrollment_date)) AS DATE) AS cohort_month FROM enrollments
  WHERE student_id IS NOT NULL AND enrollment_date IS NOT NULL GROUP BY student_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_students FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_trunc('month', activity_ts) AS DATE) AS activity_month, any_value(cohort_students) AS cohort_students,
       count(DISTINCT student_id) AS active_students, count(DISTINCT student_id) / any_value(cohort_students) AS retention
FROM activity JOIN cohorts USING (student_id) JOIN sizes USING (cohort_month)
WHERE CAST(date_trunc('month', activity_ts) AS DATE) > cohort_month GROUP BY 1, 2
"""

COURSE_COMPLETION_RATES_SQL = f"""{WITH_SILVER}
SELECT course_id, course_title, difficulty_level, count(*) AS enrollments,
       avg(CAST(status = 'completed' AS INT)) AS completed_share, avg(progress_percent) AS avg_progress
FROM enrollments JOIN courses USING (course_id)
GROUP BY GROUPING SETS ((course_id, course_title, difficulty_level), (difficulty_level))
"""

COURSE_LEARNING_GAIN_SQL = f"""{WITH_SILVER}, scored AS (
  SELECT * FROM (
    SELECT * FROM activity_raw WHERE activity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY batch_id, src_file, src_line) = 1
  ) WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND activity_ts IS NOT NULL AND quiz_score IS NOT NULL
), ordered AS (
  SELECT course_id, student_id, quiz_score, count(*) OVER learner AS n,
         row_number() OVER (learner ORDER BY activity_ts, activity_id) AS place
  FROM scored WINDOW learner AS (PARTITION BY course_id, student_id)
), learners AS (
  SELECT course_id, student_id, max(quiz_score) FILTER (place = 1) AS a, max(quiz_score) FILTER (place = n) AS b
  FROM ordered WHERE n >= 2 GROUP BY ALL
)
SELECT course_id, course_title, count(*) AS learners, avg(a) AS avg_first_score, avg(b) AS avg_last_score,
       avg(CASE WHEN b > a THEN 1.0 ELSE 0.0 END) AS improved_share
FROM courses JOIN learners USING (course_id) GROUP BY ALL
"""

INSTRUCTOR_RATING_VS_REVENUE_SQL = f"""{WITH_SILVER}, taught AS (
  SELECT CAST(floor(i.rating) AS INT) AS rating_band, i.instructor_id, c.course_id,
         (SELECT count(*) FROM enrollments e WHERE e.course_id = c.course_id) AS n,
         (SELECT sum(amount) FROM payments p WHERE p.course_id = c.course_id AND p.status = 'completed') AS paid
  FROM instructors i LEFT JOIN courses c USING (instructor_id)
)
SELECT rating_band, count(DISTINCT instructor_id) AS instructors, count(course_id) AS courses,
       CAST(sum(n) AS BIGINT) AS enrollments, CAST(sum(paid) AS DECIMAL(28,2)) AS completed_revenue
FROM taught GROUP BY rating_band
"""

PAYMENT_ENROLLMENT_RECONCILIATION_SQL = f"""{WITH_SILVER}, enrolled AS (
  SELECT student_id, course_id, count(*) AS n FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL
), paid AS (
  SELECT student_id, course_id, count(*) AS n, sum(amount) AS amount FROM payments
  WHERE status = 'completed' AND student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL
)
SELECT student_id, course_id, 'paid_not_enrolled' AS problem, CAST(0 AS BIGINT) AS enrollments, n AS payments,
       CAST(amount AS DECIMAL(28,2)) AS paid_amount
FROM paid ANTI JOIN enrolled USING (student_id, course_id)
UNION ALL
SELECT student_id, course_id, 'enrolled_not_paid', n, 0, 0.00
FROM enrolled ANTI JOIN paid USING (student_id, course_id)
WHERE course_id IN (SELECT course_id FROM courses WHERE price > 0)
"""
