"""Reports on payments beside enrollments: revenue by instructor rating, and pairs that do not match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.plans.silver import Silver

MONEY_SUM = "decimal(28,2)"


def instructor_rating_vs_revenue(silver: Silver) -> DataFrame:
    """Instructors, courses, enrollments and completed revenue per whole rating; band 0 has no rating.

    Facts are added up per course before they meet, so none is counted twice.
    """
    enrolled = silver.enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    paid = silver.payments.where("status = 'completed'").groupBy("course_id").agg(F.sum("amount").alias("revenue"))
    taught = (
        silver.courses.where("instructor_id IS NOT NULL").select("course_id", "instructor_id")
        .join(enrolled, "course_id", "left").join(paid, "course_id", "left")
        .groupBy("instructor_id")
        .agg(F.count(F.lit(1)).alias("courses"), F.sum("enrollments").alias("enrollments"), F.sum("revenue").alias("revenue"))
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return (
        silver.instructors.select("instructor_id", F.floor("rating").cast("int").alias("rating_band"))
        .join(taught, "instructor_id", "left").groupBy("rating_band")
        .agg(
            F.count(F.lit(1)).alias("instructors"), total("courses"), total("enrollments"),
            F.sum("revenue").cast(MONEY_SUM).alias("completed_revenue"),
        )
    )


def payment_enrollment_reconciliation(silver: Silver) -> DataFrame:
    """Students who paid for a course without an enrollment, or enrolled in a priced one without paying.

    Enrollments and payments of a student and course are added up in one shuffle.
    """
    pair = ["student_id", "course_id"]
    enrolled = silver.enrollments.select(*pair, F.lit(1).alias("enrolled"), F.lit(0).alias("paid"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    paid = silver.payments.where("status = 'completed'").select(*pair, F.lit(0).alias("enrolled"), F.lit(1).alias("paid"), "amount")
    pairs = enrolled.unionByName(paid).dropna(subset=pair).groupBy(*pair).agg(
        F.sum("enrolled").alias("enrollments"), F.sum("paid").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
    )
    priced = silver.courses.where("price > 0").select("course_id", F.lit(True).alias("priced"))
    problem = F.when(F.col("enrollments") == 0, "paid_not_enrolled").when(F.col("priced"), "enrolled_not_paid")
    return (
        pairs.where("enrollments = 0 OR payments = 0").join(priced, "course_id", "left")
        .select(*pair, problem.alias("problem"), "enrollments", "payments", "paid_amount").where("problem IS NOT NULL")
    )
