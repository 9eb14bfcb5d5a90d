"""Layer jobs over the hand-checked fixture written as a landing folder of Parquet tables."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.entities import ENROLLMENTS, ENTITIES, PAYMENTS, STUDENTS
from campusflow.plans import layers
from campusflow.plans.marts import MARTS
from campusflow.plans.silver import Silver
from campusflow.sources.csv import MissingInputError
from campusflow.sources.warehouse import Warehouse
from campusflow.streaming import loads
from tests.test_golden import EXPECTED, raw_frames


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"l{uuid.uuid4().hex[:6]}_")


@pytest.fixture()
def landing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    for name, df in raw_frames(spark).items():
        df.write.parquet(os.path.join(folder, f"{name}_raw.parquet"))
    return folder


def _status(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_bronze_skips_a_missing_input_and_strict_writes_nothing(spark, wh, landing):
    inputs = layers.entity_inputs(landing)
    inputs["courses"] = os.path.join(landing, "absent.parquet")
    with pytest.raises(MissingInputError):
        layers.bronze_load(spark, wh, inputs, strict=True)
    assert not any(wh.exists("bronze", e.raw_table) for e in ENTITIES)
    got = _status(layers.bronze_load(spark, wh, inputs))
    assert got["courses_raw"] == ("skipped", None)
    assert got["students_raw"] == ("loaded", 6) and got["payments_raw"] == ("loaded", 7)


def test_silver_rerun_inserts_nothing_and_never_updates(spark, wh, landing):
    layers.bronze_load(spark, wh, layers.entity_inputs(landing))
    first = _status(layers.silver_load(spark, wh))
    assert first["students"] == (5, 5) and first["payments"] == (6, 6)
    again = _status(layers.silver_load(spark, wh))
    assert all(v[0] == 0 for v in again.values())
    later = spark.createDataFrame(
        [(1, "Changed", 50, "M", "US", "basic", 20230109, "landing/students/2.csv", 2),
         (6, "Fay", 22, "F", "GB", "trial", 20230109, "landing/students/2.csv", 3)],
        STUDENTS.raw_schema,
    )
    got = _status(layers.silver_load(spark, wh, {"students": later}))
    assert got["students"] == (1, 6)
    names = {r.student_id: r.name for r in wh.read("silver", "students").collect()}
    assert names[1] == "Ana" and names[6] == "Fay"
    quarantined = wh.read("quarantine", "students_null_keys").count()
    assert quarantined == 0


def test_silver_load_sorts_rows_by_key_once(spark, wh, landing, monkeypatch):
    plans = {}
    replace = Warehouse.replace

    def noted(self, df, layer, table):
        plans[layer, table] = df._jdf.queryExecution().optimizedPlan().toString()
        replace(self, df, layer, table)

    monkeypatch.setattr(Warehouse, "replace", noted)
    layers.bronze_load(spark, wh, layers.entity_inputs(landing))
    layers.silver_load(spark, wh)
    assert {e.name: plans["silver", e.name].count("Window [") for e in ENTITIES} == {e.name: 1 for e in ENTITIES}


def test_keys_that_are_equal_once_typed_enter_silver_once(spark, wh, landing):
    raw = spark.read.parquet(layers.entity_inputs(landing)["students"]).filter("student_id = 1").limit(1)
    text = raw.withColumn("student_id", F.explode(F.array(F.lit("7"), F.lit("07"))))
    assert _status(layers.silver_load(spark, wh, {"students": text}))["students"] == (1, 1)


def test_gold_families_store_once_or_refresh(spark, wh, landing):
    layers.bronze_load(spark, wh, layers.entity_inputs(landing))
    layers.silver_load(spark, wh)
    core = _status(layers.build_family(spark, wh, "core"))
    assert core["student_dashboard"] == ("created", 5)
    assert set(_status(layers.build_family(spark, wh, "core")).values()) == {("exists", 5), ("exists", 3)}
    perf = _status(layers.build_family(spark, wh, "perf"))
    assert perf["top5_courses_by_revenue"] == ("replaced", 3)
    extra = spark.createDataFrame([(7, 1, 100, Decimal("10.00"), "USD", "completed", None, None)], PAYMENTS.schema)
    layers.silver_load(spark, wh, {"payments": extra.withColumns(
        {"batch_id": F.lit(20230109), "src_file": F.lit("p2.csv"), "src_line": F.lit(2).cast("bigint")})})
    layers.build_family(spark, wh, "core")
    layers.build_family(spark, wh, "perf")
    stale = {r.student_id: r.total_paid for r in wh.read("gold_core", "student_payment_summary").collect()}
    fresh = {r.course_id: r.total_revenue for r in wh.read("gold_perf", "payments_per_course").collect()}
    assert stale[1] == 75 and fresh[100] == 107


def test_a_failing_mart_is_reported_and_the_rest_build(spark, wh, landing):
    frames = raw_frames(spark)
    good = Silver.from_frames({n: layers.clean(df, next(e for e in ENTITIES if e.name == n)) for n, df in frames.items()})

    def broken(e):
        if e.name == "instructors":
            raise RuntimeError("made up: instructors table unavailable")
        return good.table(e)

    got = _status(layers.build_family(spark, wh, "report", Silver(broken)))
    assert got["enrollments_per_instructor"] == ("failed", None)
    assert got["top_instructors"] == ("failed", None)
    assert got["revenue_by_country"] == ("created", 2)


def test_export_skips_empty_and_missing_and_keeps_old_files(spark, wh, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    os.makedirs(out)
    with open(os.path.join(out, "empty_probe.csv"), "w") as fh:
        fh.write("old\n")
    wh.replace(spark.createDataFrame([("IN", 5)], "country string, total_revenue int"), "gold_report", "revenue_by_country")
    wh.replace(spark.createDataFrame([], "country string, n int"), "gold_report", "empty_probe")
    got = _status(layers.export_tables(
        spark, wh, [("revenue_by_country", "report"), ("empty_probe", "report"), ("nope", "report"), ("x", None)], out))
    assert got == {
        "revenue_by_country": ("exported", 1), "empty_probe": ("empty", 0), "nope": ("failed", None),
        "x": ("failed", None),
    }
    with open(os.path.join(out, "empty_probe.csv")) as fh:
        assert fh.read() == "old\n"


def _two_loads(spark):
    """The fixture's students as two weekly loads; the second re-sends student 1 changed."""
    first = raw_frames(spark, 20230102)["students"]
    second = raw_frames(spark, 20230109)["students"].filter("student_id IN (1, 4)").withColumn(
        "name", F.lit("Resent")
    ).unionByName(
        raw_frames(spark, 20230109)["students"].filter("student_id = 5").withColumn("student_id", F.lit(7).cast("bigint"))
    )
    return first.unionByName(second)


def test_replay_applies_batches_in_order_and_resumes(spark, wh):
    raws = {"students": _two_loads(spark)}
    log = layers.replay_loads(spark, wh, raws, max_batches=1)
    assert {(r.batch_id, r.inserted) for r in log.collect()} == {(20230102, 5)}
    # A stop during the second batch: staged, only partly appended, not logged.
    layers.stage_loads(wh, raws["students"], STUDENTS)
    log = layers.replay_loads(spark, wh, raws)
    assert {(r.batch_id, r.inserted) for r in log.collect()} == {(20230102, 5), (20230109, 1)}
    silver = {r.student_id: r.name for r in wh.read("silver", "students").collect()}
    assert sorted(silver) == [1, 2, 3, 4, 5, 7] and silver[1] == "Ana"
    assert layers.replay_loads(spark, wh, raws).count() == 2


def test_stream_restart_keeps_first_arrivals_and_counts(spark, wh, scratch_dir):
    folder = os.path.join(scratch_dir, "landing_stream")
    checkpoint = os.path.join(scratch_dir, "ckpt")
    rows = raw_frames(spark, 20230102)["enrollments"]
    later = raw_frames(spark, 20230109)["enrollments"].filter("enrollment_id IN (1000, 1004)").withColumn(
        "status", F.lit("dropped")
    )
    for part in (rows, later):
        part.coalesce(1).write.mode("append").parquet(folder)
        q = loads.start_silver_stream(
            wh, loads.read_landing_stream(spark, folder, ENROLLMENTS), ENROLLMENTS, checkpoint,
            [loads.weekly_counts_updater(ENROLLMENTS)],
        )
        q.awaitTermination()
    silver = {r.enrollment_id: r.status for r in loads.stream_silver(wh, ENROLLMENTS).collect()}
    assert len(silver) == 5 and silver[1000] == "completed"
    counts = [tuple(r) for r in loads.weekly_counts(wh, ENROLLMENTS).orderBy("batch_id").collect()]
    assert counts == [(20230102, 5, 5), (20230109, 0, 5)]


def test_expected_marts_still_hold_after_a_full_run(spark, wh, landing):
    dashboard = layers.etl_all(spark, wh, layers.entity_inputs(landing))
    want = sorted(EXPECTED["core_student_dashboard"], key=repr)
    got = sorted([tuple(float(v) if isinstance(v, float) else v for v in r) for r in dashboard.collect()], key=repr)
    assert got == want
    assert MARTS["core_student_dashboard"].table == "student_dashboard"


def test_bronze_from_announced_csv_files(spark, wh, scratch_dir):
    from campusflow.sources.csv import write_csv_folder

    root = os.path.join(scratch_dir, "drop")
    frames = raw_frames(spark)
    announced = []
    for name, df in frames.items():
        rel = f"landing/{name}/2023-01-02"
        write_csv_folder(df.coalesce(1), os.path.join(root, rel))
        part = next(f for f in os.listdir(os.path.join(root, rel)) if f.startswith("part-"))
        announced.append((f"{rel}/{part}", name, 20230102))
    announced.append(("landing/payments/2023-01-09/payments_raw_000.csv", "payments", 20230109))
    manifest = spark.createDataFrame(announced, "file_path string, entity string, batch_id int")
    with pytest.raises(MissingInputError):
        layers.bronze_load_csv(spark, wh, manifest, root, strict=True)
    assert not wh.exists("bronze", "students_raw")
    status = {(r.entity, r.status): r.rows for r in layers.bronze_load_csv(spark, wh, manifest, root).collect()}
    assert status[("students", "loaded")] == 6 and status[("payments", "skipped")] == 0
    assert wh.read("bronze", "courses_raw").filter("course_id = 102").collect()[0].course_title == 'Art, "Intro"'
    got = _status(layers.silver_load(spark, wh))
    assert got["students"] == (5, 5) and got["payments"] == (6, 6)


def test_hourly_windows_final_once_and_late_rows_aside(spark, wh, scratch_dir):
    from datetime import datetime

    from campusflow.entities import ACTIVITY

    def row(aid, course, minutes, ts, landed, batch, line):
        # Made-up activity rows for the test.
        return (aid, 1, course, Decimal(minutes), 50.0, 50.0, datetime.fromisoformat(ts),
                datetime.fromisoformat(landed), batch, f"landing/activity/{batch}.csv", line)

    loads_rows = [
        [row(1, 1, "5.00", "2023-01-01 10:15:00", "2023-01-02 03:00:00", 20230102, 2),
         row(2, 1, "3.00", "2023-01-01 10:45:00", "2023-01-02 03:00:00", 20230102, 3),
         row(3, 1, "9.00", "2022-12-01 09:00:00", "2023-01-02 03:00:00", 20230102, 4)],
        [row(4, 1, "2.00", "2023-01-01 10:20:00", "2023-01-16 03:00:00", 20230116, 2),
         row(5, 2, "7.00", "2023-01-15 08:10:00", "2023-01-16 03:00:00", 20230116, 3)],
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        folder = os.path.join(scratch_dir, "landing_activity")
        checkpoint = os.path.join(scratch_dir, "ckpt_activity")
        updater = loads.hourly_minutes_updater(ACTIVITY)
        for rows in loads_rows:
            spark.createDataFrame(rows, ACTIVITY.raw_schema).coalesce(1).write.mode("append").parquet(folder)
            q = loads.start_silver_stream(wh, loads.read_landing_stream(spark, folder, ACTIVITY), ACTIVITY,
                                          checkpoint, [updater])
            q.awaitTermination()
        final = [(r.course_id, r.window_start.isoformat(), r.events, r.total_minutes)
                 for r in wh.read("gold_stream", "hourly_minutes_final").collect()]
        every = {(r.course_id, r.window_start.isoformat()): (r.events, r.total_minutes)
                 for r in loads.hourly_minutes(wh).collect()}
        late = sorted(r.activity_id for r in wh.read("gold_stream", "late_activity").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert final == [(1, "2023-01-01T10:00:00", 2, Decimal("8.00"))]
    assert every == {(1, "2023-01-01T10:00:00"): (2, Decimal("8.00")), (2, "2023-01-15T08:00:00"): (1, Decimal("7.00"))}
    assert late == [3, 4]
