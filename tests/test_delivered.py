"""Loading a folder of delivered CSV files, and runs in which some tables fail."""

from __future__ import annotations

import os
import uuid

import pytest

from campusflow.entities import COURSES
from campusflow.operators.clean import clean
from campusflow.plans import layers
from campusflow.sources.csv import MissingInputError
from campusflow.sources.delivered import delivered_records
from campusflow.sources.warehouse import TableMissingError, Warehouse

# Made-up deliveries: two column orders, a quoted line break, missing columns and deliberately bad records.
FILES = {
    "courses/2023-01-02/courses_raw_000.csv": (
        "course_id,course_title,instructor_id,category,difficulty_level,duration_hours,price,description\n"
        '1,"Art, ""Intro""",7,Arts,Beginner,2.5,10.00,"two\nlines"\n'
        "2,Too,many,fields,in,this,record,of,ten,cells\n"
        "3, Maths ,8,NA,Advanced,3,0,\n"
        "4,Bad price,8,Arts,Advanced,3,ten,\n"
        "5,Short\n"
    ),
    "courses/2023-01-09/courses_raw_000.csv": (
        "price,description,course_title,category,instructor_id,course_id,difficulty_level,duration_hours\r\n"
        "5.00,later,Resent,Arts,7,1,Beginner,2\r\n"
        "6.00,,New,Arts,7.0,6,Beginner,2\r\n"
    ),
    "courses/2023-01-16/courses_raw_001.csv": "course_title,course_id\nNarrow,9\nNo key,\n",
    "students/2023-01-02/students_raw_000.csv": "student_id,name,age,gender,country,subscription_type\n1,Żoë,20,F,IN,free\n",
}


@pytest.fixture()
def landing(scratch_dir) -> str:
    root = os.path.join(scratch_dir, "landing")
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as file:
            file.write(content)
    return root


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"d{uuid.uuid4().hex[:6]}_")


def test_good_records_load_and_bad_ones_are_set_aside(spark, wh, landing):
    with pytest.raises(MissingInputError):
        layers.bronze_load_delivered(spark, wh, landing, strict=True)
    assert not wh.exists("bronze", "courses_raw")
    status = {r.table_name: (r.status, r.rows) for r in layers.bronze_load_delivered(spark, wh, landing).collect()}
    assert status["courses_raw"] == ("loaded", 6) and status["payments_raw"] == ("skipped", None)

    bad = {(r.src_file, r.src_record, r.src_line): r for r in wh.read("rejects", "courses").collect()}
    first = "landing/courses/2023-01-02/courses_raw_000.csv"
    assert set(bad) == {(first, 2, 4), (first, 4, 6), (first, 5, 7)}
    assert bad[first, 4, 6].reason == "unreadable: price" and "Too,many" in bad[first, 2, 4].record_text

    courses = {r.course_id: r for r in clean(wh.read("bronze", "courses_raw"), COURSES).collect()}
    assert sorted(courses) == [1, 3, 6, 9]
    assert (courses[1].course_title, courses[1].description, courses[1].instructor_id) == ('Art, "Intro"', "two\nlines", 7)
    assert (courses[3].course_title, courses[3].category, courses[6].instructor_id) == (" Maths ", "General", 7)
    layers.silver_load(spark, wh)
    origins = {(r.entity, r.key_id): (r.batch_id, r.src_file, r.record) for r in layers.silver_origins(wh).collect()}
    assert origins["courses", 1] == (20230102, first, 1) and origins["courses", 3] == (20230102, first, 3)
    assert origins["students", 1][0] == 20230102 and wh.read("silver", "students").first().name == "Żoë"


def test_records_are_typed_before_their_only_shuffle(spark, landing):
    plan = delivered_records(spark, landing, COURSES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert "try_cast" not in plan[: plan.index("Exchange hashpartitioning")].lower()


def test_a_run_names_the_cause_of_every_missing_table(spark, wh, landing):
    with pytest.raises(layers.StageFailedError, match="silver.payments was not built"):
        layers.run_layers(spark, wh, layers.csv_load(spark, wh, landing), ["core"])
    report = {(r.layer, r.table_name): r for r in wh.read("run", "report").collect()}
    assert report["silver", "students"].rows == 1 and report["silver", "students"].cause is None
    assert report["bronze", "payments_raw"].cause == "no input was delivered"
    assert "bronze.payments_raw" in report["silver", "payments"].cause
    assert "payments" in report["core", "student_payment_summary"].cause
    with pytest.raises(TableMissingError):
        wh.read("gold_core", "student_payment_summary")
