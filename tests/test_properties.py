"""Laws of the cleaning and fan-out rules, checked on generated rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campusflow.entities import STUDENTS
from campusflow.functions.missing import MISSING_TOKENS
from campusflow.operators.clean import clean, fill_raw
from campusflow.operators.dedup import keep_first
from campusflow.plans.marts import MARTS
from campusflow.plans.silver import Silver

# Made-up text cells: missing tokens, case and space variants, commas and accents.
TEXT = st.one_of(st.none(), st.sampled_from(list(MISSING_TOKENS[:6]) + ["IN", " IN", "in", "Ünï", "a,b"]))

raw_students = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        TEXT,
        st.one_of(st.none(), st.integers(-1, 150)),
        TEXT,
        TEXT,
        TEXT,
        st.integers(20230102, 20230110),
        st.sampled_from(["f/a.csv", "f/b.csv"]),
        st.integers(2, 40),
    ),
    min_size=1,
    max_size=30,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _dedupe_lines(rows):
    """Rows equal in (src_file, src_line) are copies: keep one version per line."""
    by_line = {}
    for r in rows:
        by_line.setdefault((r[7], r[8]), r)
    return list(by_line.values())


@SETTINGS
@given(rows=raw_students, parts=st.integers(1, 5))
def test_keep_first_does_not_depend_on_partitioning(spark, rows, parts):
    rows = _dedupe_lines(rows)
    df = spark.createDataFrame(rows, STUDENTS.raw_schema)
    a = sorted(map(tuple, keep_first(df, ["student_id"]).collect()), key=repr)
    b = sorted(map(tuple, keep_first(df.repartition(parts).sortWithinPartitions("name"), ["student_id"]).collect()), key=repr)
    assert a == b
    want = {}
    for r in sorted(rows, key=lambda r: (r[6], r[7], r[8])):
        want.setdefault(r[0], r)
    assert a == sorted(want.values(), key=repr)


@SETTINGS
@given(rows=raw_students)
def test_fill_is_idempotent_and_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, STUDENTS.raw_schema)
    once = fill_raw(df, STUDENTS)
    twice = fill_raw(once, STUDENTS)
    assert once.count() == len(rows)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert clean(df, STUDENTS).filter("student_id IS NULL").count() == 0


facts = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(-5, 20)), max_size=12)


@SETTINGS
@given(pays=facts, enrolls=facts, acts=facts)
def test_fanout_closed_form_equals_the_literal_join(spark, pays, enrolls, acts):
    from campusflow.entities import ACTIVITY, COURSES, ENROLLMENTS, INSTRUCTORS, PAYMENTS

    students = [(s, f"s{s}", 20, "F", "IN", "free") for s in (1, 2, 3)]
    payments = [(i, s, c, Decimal(a), "USD", "completed", None, None) for i, (s, c, a) in enumerate(pays)]
    enrollments = [(i, s, c, None, "active", 1.0) for i, (s, c, _) in enumerate(enrolls)]
    activity = [(i, s, c, Decimal(a), 1.0, 2.0, None, None) for i, (s, c, a) in enumerate(acts)]
    silver = Silver.from_frames(
        {
            "students": spark.createDataFrame(students, STUDENTS.schema),
            "instructors": spark.createDataFrame([], INSTRUCTORS.schema),
            "courses": spark.createDataFrame([], COURSES.schema),
            "payments": spark.createDataFrame(payments, PAYMENTS.schema),
            "enrollments": spark.createDataFrame(enrollments, ENROLLMENTS.schema),
            "activity": spark.createDataFrame(activity, ACTIVITY.schema),
        }
    )
    got = {r.student_id: (r.total_paid, r.total_video_minutes) for r in MARTS["perf_student_dashboard"].frame(silver).collect()}
    by = defaultdict(lambda: ([], [], []))
    for s, _, a in pays:
        by[s][0].append(a)
    for s, _, _ in enrolls:
        by[s][1].append(1)
    for s, _, a in acts:
        by[s][2].append(a)
    for s in (1, 2, 3):
        p, e, a = by[s]
        # The literal left join repeats each row once per row of the other two sides.
        joined = [(x, y) for x in (p or [None]) for _ in (e or [None]) for y in (a or [None])]
        paid = sum(x for x, _ in joined if x is not None) if p else None
        minutes = sum(y for _, y in joined if y is not None) if a else None
        assert got[s] == (None if paid is None else Decimal(paid), None if minutes is None else Decimal(minutes))
