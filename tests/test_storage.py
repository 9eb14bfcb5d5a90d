"""Table store, loads and connectors on small rows built here, odd ones included."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.entities import PAYMENTS, STUDENTS
from campusflow.operators.conform import UnknownColumnError, conform_to_schema
from campusflow.operators.incremental import insert_if_absent, insert_new_rows
from campusflow.sources import csv as csvio
from campusflow.sources.warehouse import TableMissingError, Warehouse


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"t{uuid.uuid4().hex[:6]}_")


def _students(spark, rows):
    return spark.createDataFrame(rows, STUDENTS.schema)


def test_replace_swaps_whole_table_and_keeps_old_readers(spark, wh):
    wh.replace(spark.range(5).toDF("id"), "gold_perf", "t")
    old = wh.read("gold_perf", "t")
    wh.replace(spark.range(2).toDF("id"), "gold_perf", "t")
    assert wh.read("gold_perf", "t").count() == 2
    assert old.count() == 5
    assert spark.table(wh.name("gold_perf", "t")).count() == 2


def test_failed_replace_leaves_previous_table_readable(spark, wh):
    wh.replace(spark.range(3).toDF("id"), "gold_perf", "t")
    bad = spark.range(3).select(F.raise_error(F.lit("made up failure")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        wh.replace(bad, "gold_perf", "t")
    assert sorted(r.id for r in wh.read("gold_perf", "t").collect()) == [0, 1, 2]


def test_replace_changes_schema(spark, wh):
    wh.replace(spark.range(2).toDF("id"), "bronze", "t")
    wh.replace(spark.createDataFrame([("a",)], "s string"), "bronze", "t")
    assert wh.read("bronze", "t").columns == ["s"]
    assert spark.table(wh.name("bronze", "t")).columns == ["s"]


def test_append_keeps_repeats_and_create_if_absent_is_stale(spark, wh):
    wh.replace(spark.createDataFrame([(1,), (1,)], "k int"), "bronze", "t")
    wh.append(spark.createDataFrame([(1,), (2,)], "k int"), "bronze", "t")
    assert sorted(r.k for r in wh.read("bronze", "t").collect()) == [1, 1, 1, 2]
    assert wh.create_if_absent(spark.createDataFrame([(7,)], "k int"), "gold_core", "x") is True
    assert wh.create_if_absent(spark.createDataFrame([(8,)], "k int"), "gold_core", "x") is False
    assert [r.k for r in wh.read("gold_core", "x").collect()] == [7]


def test_tables_are_found_again_by_a_new_store(spark, wh):
    wh.replace(spark.range(4).toDF("id"), "silver", "t")
    again = Warehouse(spark, wh.root, prefix=wh.prefix + "again_")
    assert again.read("silver", "t").count() == 4
    with pytest.raises(TableMissingError):
        again.read("silver", "missing")


def test_insert_if_absent_never_updates_and_rejects_null_keys(spark, wh):
    target = _students(spark, [(1, "Ana", 20, "F", "IN", "free")])
    insert_if_absent(wh, target, "silver", "students", ["student_id"], STUDENTS.schema)
    source = _students(
        spark,
        [(1, "Changed", 99, "M", "US", "premium"), (2, "Ben", 30, "M", " IN", "basic"), (None, "x", 1, "F", "IN", "free")],
    )
    inserted, total = insert_if_absent(wh, source, "silver", "students", ["student_id"], STUDENTS.schema)
    assert (inserted, total) == (1, 2)
    rows = {r.student_id: r for r in wh.read("silver", "students").collect()}
    assert rows[1].name == "Ana" and rows[2].country == " IN"
    assert insert_if_absent(wh, source, "silver", "students", ["student_id"], STUDENTS.schema) == (0, 2)


def test_insert_new_rows_returns_what_it_added(spark, wh):
    insert_if_absent(wh, _students(spark, [(1, "A", 1, "F", "X", "free")]), "silver", "s", ["student_id"], STUDENTS.schema)
    added = insert_new_rows(
        wh, _students(spark, [(1, "B", 2, "F", "X", "free"), (3, "C", 3, "M", "Y", "free")]),
        "silver", "s", ["student_id"], STUDENTS.schema,
    )
    assert [r.student_id for r in added.collect()] == [3]
    assert wh.read("silver", "s").count() == 2


def test_conform_binds_by_name_rounds_and_rejects_unknown(spark):
    text = spark.createDataFrame([("25.0", "x", "7")], "amount string, currency string, payment_id string")
    out = conform_to_schema(text, PAYMENTS.schema, strict=True).collect()[0]
    assert out.payment_id == 7 and out.amount == Decimal("25.00") and out.ingested_at is None
    rounding = spark.createDataFrame([("2.5",)], "payment_id string")
    assert conform_to_schema(rounding, PAYMENTS.schema).collect()[0].payment_id == 3
    with pytest.raises(UnknownColumnError):
        conform_to_schema(spark.createDataFrame([(1,)], "mystery int"), PAYMENTS.schema)


# Made-up cells for the test: quotes, commas, line breaks, other scripts and tokens.
ODD_TEXT = [
    (1, 'Art, "Intro"', "line one\nline two", " padded "),
    (2, "Ünïcødé 日本語", "", "NA"),
    (3, None, "plain", "n/a"),
    (4, "a,b", '"quoted"', "N/A "),
]


def test_csv_round_trip_keeps_text_and_nulls_tokens(spark, scratch_dir):
    df = spark.createDataFrame(ODD_TEXT, "id long, title string, body string, tag string")
    folder = os.path.join(scratch_dir, "csv")
    csvio.write_csv_folder(df.repartition(3), folder)
    back = csvio.read_csv(spark, folder, df.schema)
    got = {r.id: tuple(r) for r in back.collect()}
    assert got[1] == (1, 'Art, "Intro"', "line one\nline two", " padded ")
    assert got[2] == (2, "Ünïcødé 日本語", None, None)
    assert got[3] == (3, None, "plain", None)
    assert got[4] == (4, "a,b", '"quoted"', "N/A ")


def test_csv_file_export_dialect(spark, scratch_dir):
    df = spark.createDataFrame(
        [("plain", Decimal("-1.50")), ('q"t', Decimal("2.00")), ("a,b", None), (None, Decimal("3.25"))],
        "country string, total decimal(28,2)",
    )
    out = os.path.join(scratch_dir, "out")
    csvio.write_csv_file(df, out, "r.csv", [F.col("total").desc_nulls_first()])
    with open(os.path.join(out, "r.csv"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == ["country,total", '"a,b",', ",3.25", '"q""t",2.00', "plain,-1.50"]
    csvio.write_csv_file(df.limit(1), out, "r.csv")
    with open(os.path.join(out, "r.csv"), encoding="utf-8") as fh:
        assert len(fh.read().splitlines()) == 2
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["r.csv"]


def test_csv_file_is_joined_from_sorted_stretches(spark, scratch_dir):
    out = os.path.join(scratch_dir, "stretches")
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), F.lit("two\nlines").alias("a,b")).repartition(6)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small stretches would be merged into one
    try:
        csvio.write_csv_file(rows, out, "r.csv", [F.col("id").desc()])
        csvio.write_csv_file(rows.limit(0), out, "none.csv", [F.col("id").desc()])
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    with open(os.path.join(out, "r.csv"), encoding="utf-8", newline="") as fh:
        assert fh.read() == 'id,"a,b"\n' + "".join(f'{i},"two\nlines"\n' for i in range(4999, -1, -1))
    with open(os.path.join(out, "none.csv"), encoding="utf-8") as fh:
        assert fh.read() == 'id,"a,b"\n'


def test_announced_csv_files_are_read_once_and_missing_ones_reported(spark, scratch_dir):
    from campusflow.entities import COURSES
    from campusflow.sources.landing import read_announced_csv

    root = os.path.join(scratch_dir, "drop")
    day = os.path.join(root, "landing", "courses", "2023-01-02")
    os.makedirs(day)
    with open(os.path.join(day, "courses_raw_000.csv"), "w", encoding="utf-8") as fh:
        fh.write('course_id,course_title,price\n1,"Art, ""Intro""",9.99\n2,NA,\n')
    manifest = spark.createDataFrame(
        [("landing/courses/2023-01-02/courses_raw_000.csv", "courses"),
         ("landing/courses/2023-01-09/courses_raw_000.csv", "courses")],
        "file_path string, entity string",
    )
    rows, report = read_announced_csv(spark, manifest, root, "courses", COURSES.schema)
    assert sorted((r.course_id, r.course_title, r.price) for r in rows.collect()) == [
        (1, 'Art, "Intro"', Decimal("9.99")), (2, None, None)]
    assert {r.file_path[-22:]: (r.status, r.rows) for r in report.collect()} == {
        "01-02/courses_raw_000.csv"[-22:]: ("loaded", 2), "01-09/courses_raw_000.csv"[-22:]: ("skipped", 0)}
    with pytest.raises(Exception, match="never arrived"):
        read_announced_csv(spark, manifest, root, "courses", COURSES.schema, on_missing="error")


def test_ingest_status_reports_skips_and_fails_in_error_mode(spark):
    from campusflow.operators.quality import ingest_status
    from campusflow.sources.csv import MissingInputError

    manifest = spark.createDataFrame(
        [("a.csv", "students", 1), ("b.csv", "students", 1)], "file_path string, entity string, batch_id int"
    )
    delivered = spark.createDataFrame([("a.csv", 3), ("c.csv", 2)], "file_path string, rows bigint")
    got = {r.file_path: (r.status, r.rows) for r in ingest_status(manifest, delivered).collect()}
    assert got == {"a.csv": ("loaded", 3), "b.csv": ("skipped", 0)}
    with pytest.raises(MissingInputError):
        ingest_status(manifest, delivered, on_missing="error")
