"""Every mart over a small hand-checked landing set with the usual delivery faults.

The rows cover a sparse first delivery of a key, the 'NA' token in a country code,
quoted commas, age band edges, shared titles and names, references to unknown keys,
parents without children, a missing date, status case and join fan-out. The expected
rows were worked out by hand from the mart definitions.
"""

from __future__ import annotations

import csv
import io
from decimal import Decimal

import pytest

from campusflow.entities import ENTITIES
from campusflow.operators.conform import conform_to_schema
from campusflow.plans.marts import MARTS
from campusflow.plans.silver import Silver
from campusflow.operators.clean import clean

RAW = {
    "students": """student_id,name,age,gender,country,subscription_type
1,Ana,18,F,IN,premium
2,,,,,
2,Ben,30,M,US,premium
3,Cy,40,M,NA,free
4,Di,41,F,US,free
5,Ed,19,M,IN,free
""",
    "instructors": """instructor_id,name,expertise_area,rating
10,Kim,Data,4.5
11,Kim,Data,
12,Lee,,3.0
13,Max,Art,4.0
""",
    "courses": '''course_id,course_title,instructor_id,category,difficulty_level,duration_hours,price
100,SQL,10,Data,Advanced,10,50
101,SQL,11,,,,
102,"Art, ""Intro""",12,Art,Beginner,5,20
103,Go,99,Code,Advanced,8,30
''',
    "enrollments": """enrollment_id,student_id,course_id,enrollment_date,status,progress_percent
1000,1,100,2023-12-31,completed,100
1001,2,100,2024-01-01,,
1002,1,101,2024-06-01,active,40
1003,9,100,2024-07-01,active,20
1004,3,103,,active,10
""",
    "activity": """activity_id,student_id,course_id,video_watched_min,quiz_score,assignment_score
1,1,100,30,80,90
2,1,101,10,,70
3,2,100,,60,
4,9,100,5,50,50
""",
    "payments": """payment_id,student_id,course_id,amount,currency,status
1,1,100,50,USD,completed
1,1,100,999,USD,completed
2,2,100,40,,failed
3,1,101,25,EUR,completed
4,3,103,30,USD,completed
5,4,103,,USD,Completed
6,9,100,7,USD,completed
""",
}

N = None
D = Decimal
EXPECTED = {
    "core_student_payment_summary": [(1, D(75), 2), (2, D(40), 1), (3, D(30), 1), (4, D(0), 1), (9, D(7), 1)],
    "core_student_activity_summary": [(1, 40.0, 80.0, D(40)), (2, 60.0, 0.0, D(0)), (9, 50.0, 50.0, D(5))],
    "core_student_dashboard": [
        (1, D(75), 2, 40.0, 80.0, D(40)),
        (2, D(40), 1, 60.0, 0.0, D(0)),
        (3, D(30), 1, N, N, N),
        (4, D(0), 1, N, N, N),
        (5, N, N, N, N, N),
    ],
    "perf_payments_per_course": [(100, "SQL", D(97), 3), (103, "Go", D(30), 2), (101, "SQL", D(25), 1)],
    "perf_enrollments_per_course": [(100, "SQL", 3, 40.0), (101, "SQL", 1, 40.0), (103, "Go", 1, 10.0)],
    "perf_student_activity_summary": [(1, "Ana", D(40), 40.0, 80.0), (2, "Unknown", D(0), 60.0, 0.0)],
    "perf_instructor_performance": [(12, "Lee", 0, N), (10, "Kim", 3, D(291)), (11, "Kim", 1, D(25))],
    "perf_student_dashboard": [
        (1, "Ana", D(300), 2, 40.0, 80.0, D(160)),
        (2, "Unknown", D(40), 1, 60.0, 0.0, D(0)),
        (3, "Cy", D(30), 1, N, N, N),
        (4, "Di", D(0), 0, N, N, N),
        (5, "Ed", N, 0, N, N, N),
    ],
    "perf_top5_courses_by_revenue": [(100, "SQL", D(97)), (103, "Go", D(30)), (101, "SQL", D(25))],
    "perf_age_distribution": [("0-18", 2), ("19-25", 1), ("26-40", 1), ("40+", 1)],
    "report_enrollments_per_course": [("SQL", 4), ("Go", 1), ('Art, "Intro"', 0)],
    "report_revenue_per_course": [("SQL", D(82)), ("Go", D(30))],
    "report_enrollments_per_instructor": [("Kim", "Data", 4), ("Lee", "General", 0), ("Max", "Art", 0)],
    "report_dashboard_table": [(5, 2, 3, 4, D(249))],
    "report_student_activity_summary": [(1, "Ana", "SQL", D(40), 40.0, 80.0), (2, "Unknown", "SQL", D(0), 60.0, 0.0)],
    "report_top_courses": [(100, "SQL", 3), (101, "SQL", 1), (103, "Go", 1)],
    "report_revenue_by_country": [("IN", D(75)), ("Unknown", D(30))],
    "report_yearly_enrollments": [(2023, 1), (2024, 3), (N, 1)],
    "report_top_instructors": [(10, "Kim", D(57)), (11, "Kim", D(25))],
    "report_course_difficulty_distribution": [("Advanced", 2), ("Beginner", 2)],
    # Each payment and activity row counted once.
    "perf_instructor_performance_nofanout": [(12, "Lee", 0, N), (10, "Kim", 3, D(97)), (11, "Kim", 1, D(25))],
    "perf_student_dashboard_nofanout": [
        (1, "Ana", D(75), 2, 40.0, 80.0, D(40)),
        (2, "Unknown", D(40), 1, 60.0, 0.0, D(0)),
        (3, "Cy", D(30), 1, N, N, N),
        (4, "Di", D(0), 0, N, N, N),
        (5, "Ed", N, 0, N, N, N),
    ],
    "report_dashboard_table_nofanout": [(5, 2, 3, 4, D(152))],
}

# Marts whose stored order is part of what they report (ties and nulls included).
ORDERED = {
    "perf_payments_per_course",
    "perf_enrollments_per_course",
    "perf_student_activity_summary",
    "perf_instructor_performance",
    "perf_top5_courses_by_revenue",
    "perf_age_distribution",
    "report_enrollments_per_course",
    "report_revenue_per_course",
    "report_enrollments_per_instructor",
    "report_top_courses",
    "report_revenue_by_country",
    "report_yearly_enrollments",
    "report_top_instructors",
    "report_course_difficulty_distribution",
}


def raw_frames(spark, batch_id: int = 20230102) -> dict:
    """The fixture as raw landing tables: every cell as text, then typed like the raw tables."""
    frames = {}
    for e in ENTITIES:
        reader = csv.reader(io.StringIO(RAW[e.name]))
        header = next(reader)
        rows = [
            [v for v in r] + [str(batch_id), f"landing/{e.name}/fixture.csv", str(i + 2)]
            for i, r in enumerate(reader)
        ]
        cols = header + ["batch_id", "src_file", "src_line"]
        text = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
        text = text.replace("", None)
        frames[e.name] = conform_to_schema(text, e.raw_schema, strict=False)
    return frames


@pytest.fixture(scope="module")
def silver(spark):
    raws = raw_frames(spark)
    frames = {name: clean(df, next(e for e in ENTITIES if e.name == name)).cache() for name, df in raws.items()}
    return Silver.from_frames(frames)


def test_silver_counts_and_first_rows(silver):
    counts = {e.name: silver.table(e).count() for e in ENTITIES}
    assert counts == {
        "students": 5, "instructors": 4, "courses": 4, "enrollments": 5, "activity": 4, "payments": 6,
    }
    s2 = silver.students.filter("student_id = 2").collect()[0]
    assert tuple(s2) == (2, "Unknown", 0, "Unknown", "Unknown", "free")
    assert silver.students.filter("student_id = 3").collect()[0].country == "Unknown"
    assert silver.payments.filter("payment_id = 1").collect()[0].amount == Decimal("50.00")


def _norm(rows):
    return [tuple(float(v) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_mart_rows(silver, key):
    got = [tuple(r) for r in MARTS[key].frame(silver).collect()]
    want = EXPECTED[key]
    if key in ORDERED:
        assert _norm(got) == _norm(want)
    else:
        assert sorted(_norm(got), key=repr) == sorted(_norm(want), key=repr)


def test_dashboard_without_students_is_one_zero_row(spark, silver):
    frames = {e.name: silver.table(e) for e in ENTITIES}
    frames["students"] = frames["students"].limit(0)
    empty = Silver.from_frames(frames)
    assert [tuple(r) for r in MARTS["report_dashboard_table"].frame(empty).collect()] == [(0, 0, 0, 0, None)]
