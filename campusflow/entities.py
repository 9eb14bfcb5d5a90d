"""The six entities of the learning platform: keys, silver schemas and fill rules.

Every raw table carries the silver columns plus three landing columns that record
where a row arrived from. Arrival order is (batch_id, src_file, src_line).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

LANDING_COLUMNS = ("batch_id", "src_file", "src_line")
ARRIVAL_ORDER = LANDING_COLUMNS

MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Entity:
    """Key, typed silver schema and null defaults of one entity."""

    name: str
    key: str
    schema: T.StructType
    text_columns: tuple[str, ...]
    defaults: dict[str, object] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("batch_id", T.IntegerType()),
                T.StructField("src_file", T.StringType()),
                T.StructField("src_line", T.LongType()),
            ]
        )


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENTS = Entity(
    name="students",
    key="student_id",
    schema=_schema(
        ("student_id", T.LongType()),
        ("name", T.StringType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("country", T.StringType()),
        ("subscription_type", T.StringType()),
    ),
    text_columns=("name", "gender", "country", "subscription_type"),
    defaults={
        "name": "Unknown",
        "age": 0,
        "gender": "Unknown",
        "country": "Unknown",
        "subscription_type": "free",
    },
)

INSTRUCTORS = Entity(
    name="instructors",
    key="instructor_id",
    schema=_schema(
        ("instructor_id", T.LongType()),
        ("name", T.StringType()),
        ("expertise_area", T.StringType()),
        ("rating", T.DoubleType()),
    ),
    text_columns=("name", "expertise_area"),
    defaults={"name": "Unknown", "expertise_area": "General", "rating": 0.0},
)

COURSES = Entity(
    name="courses",
    key="course_id",
    schema=_schema(
        ("course_id", T.LongType()),
        ("course_title", T.StringType()),
        ("instructor_id", T.LongType()),
        ("category", T.StringType()),
        ("difficulty_level", T.StringType()),
        ("duration_hours", T.DoubleType()),
        ("price", MONEY),
        ("description", T.StringType()),
    ),
    text_columns=("course_title", "category", "difficulty_level", "description"),
    defaults={
        "category": "General",
        "difficulty_level": "Beginner",
        "duration_hours": 0.0,
        "price": Decimal("0.00"),
    },
    references={"instructor_id": "instructors"},
)

ENROLLMENTS = Entity(
    name="enrollments",
    key="enrollment_id",
    schema=_schema(
        ("enrollment_id", T.LongType()),
        ("student_id", T.LongType()),
        ("course_id", T.LongType()),
        ("enrollment_date", T.DateType()),
        ("status", T.StringType()),
        ("progress_percent", T.DoubleType()),
    ),
    text_columns=("status",),
    defaults={"status": "active", "progress_percent": 0.0},
    references={"student_id": "students", "course_id": "courses"},
)

ACTIVITY = Entity(
    name="activity",
    key="activity_id",
    schema=_schema(
        ("activity_id", T.LongType()),
        ("student_id", T.LongType()),
        ("course_id", T.LongType()),
        ("video_watched_min", MONEY),
        ("quiz_score", T.DoubleType()),
        ("assignment_score", T.DoubleType()),
        ("activity_ts", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
    ),
    text_columns=(),
    defaults={
        "video_watched_min": Decimal("0.00"),
        "quiz_score": 0.0,
        "assignment_score": 0.0,
    },
    references={"student_id": "students", "course_id": "courses"},
)

PAYMENTS = Entity(
    name="payments",
    key="payment_id",
    schema=_schema(
        ("payment_id", T.LongType()),
        ("student_id", T.LongType()),
        ("course_id", T.LongType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
        ("status", T.StringType()),
        ("paid_at", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
    ),
    text_columns=("currency", "status"),
    defaults={"amount": Decimal("0.00"), "currency": "USD"},
    references={"student_id": "students", "course_id": "courses"},
)

# Parents come before children, the order in which silver is loaded.
ENTITIES: tuple[Entity, ...] = (STUDENTS, INSTRUCTORS, COURSES, ENROLLMENTS, ACTIVITY, PAYMENTS)
BY_NAME: dict[str, Entity] = {e.name: e for e in ENTITIES}


def entity(name: str) -> Entity:
    """Look an entity up by its name (``students``) or raw table name (``students_raw``)."""
    return BY_NAME[name.removesuffix("_raw")]
