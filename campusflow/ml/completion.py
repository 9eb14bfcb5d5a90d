"""Completion risk: how likely a new enrollment is completed within 90 days.

Every enrollment is judged as of 00:00 UTC on its date, by what was known then: the
student's attributes, and their activity and payments before that moment. Status and
progress are recorded later and restate the outcome, so they are no features.

Events are first added up per student and day. Running windows over those days then serve
all of a student's enrollments at once, so even the busiest student is a few years of days
and never a join of all their events with all their enrollments.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date
from campusflow.plans.learning import DAY_MICROS, first_completions
from campusflow.session import ensure_checkpoint_dir

_log = logging.getLogger(__name__)

TEST_FROM, OPEN_FROM = "2024-01-01", "2024-10-01"
WITHIN_DAYS = 90
RECENT_DAYS = (7, 28, 91)
EVENTS = ("activities", "minutes", "payments", "paid")
COUNTS = [f"{e}_{span}" for e in EVENTS for span in (*RECENT_DAYS, "ever")]
NUMERIC = [*COUNTS, "days_idle", "avg_quiz", "age"]


def _daily_events(silver) -> DataFrame:
    """Activity and payments per student and UTC day."""
    activity = silver.activity.dropna(subset=["student_id", "activity_ts"]).groupBy(
        "student_id", F.unix_date(utc_date(F.col("activity_ts"))).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("activities"), F.sum("video_watched_min").cast("double").alias("minutes"), F.sum("quiz_score").alias("quiz"),
    )
    payments = silver.payments.dropna(subset=["student_id", "paid_at"]).groupBy(
        "student_id", F.unix_date(utc_date(F.col("paid_at"))).alias("day")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum(F.greatest("amount", F.lit(0))).cast("double").alias("paid"))
    return activity.unionByName(payments, allowMissingColumns=True)


def known_before(silver, starts: DataFrame) -> DataFrame:
    """What was known of each student before each day of ``starts`` (``student_id``, ``day``)."""
    asked = starts.distinct().withColumn("asked", F.lit(True))
    days = _daily_events(silver).unionByName(asked, allowMissingColumns=True)
    by_day = Window.partitionBy("student_id").orderBy("day")
    spans = {span: by_day.rangeBetween(-span, -1) for span in RECENT_DAYS}
    spans["ever"] = ever = by_day.rangeBetween(Window.unboundedPreceding, -1)
    sums = {f"{e}_{name}": F.log1p(F.coalesce(F.sum(e).over(span), F.lit(0))) for e in EVENTS for name, span in spans.items()}
    last_active = F.max(F.when(F.col("activities") > 0, F.col("day"))).over(ever)
    known = days.select(
        "student_id", "day", "asked", *[column.alias(name) for name, column in sums.items()],
        F.log1p(F.coalesce(F.col("day") - last_active, F.lit(365))).alias("days_idle"),
        F.coalesce(F.sum("quiz").over(ever) / F.sum("activities").over(ever), F.lit(0)).alias("avg_quiz"),
    )
    return known.where("asked").drop("asked")


def enrollment_features(silver, completions: DataFrame) -> DataFrame:
    """One row per dated enrollment: its split, outcome (null while open) and features."""
    day = F.unix_date("enrollment_date")
    dated = silver.enrollments.where("enrollment_date IS NOT NULL").select("enrollment_id", "student_id", "enrollment_date", day.alias("day"))
    took = F.unix_micros("completed_at") - F.col("day") * F.lit(DAY_MICROS)
    done = F.coalesce((took >= 0) & (took < WITHIN_DAYS * DAY_MICROS), F.lit(False))
    split = F.when(F.col("enrollment_date") < TEST_FROM, "train").when(F.col("enrollment_date") < OPEN_FROM, "test").otherwise("open")
    plan, gender = (F.lower(F.trim(F.col(c))).alias(c) for c in ("subscription_type", "gender"))
    people = silver.students.select("student_id", F.when(F.col("age").between(1, 110), F.col("age")).otherwise(30).alias("age"), plan, gender)
    rows = (
        dated.join(first_completions(completions), "enrollment_id", "left")
        .join(known_before(silver, dated.select("student_id", "day").where("student_id IS NOT NULL")), ["student_id", "day"], "left")
        .join(people, "student_id", "left")
    )
    known = rows.fillna(0, NUMERIC).fillna("unknown", ["subscription_type", "gender"])
    return known.select(
        "enrollment_id", split.alias("split"), F.when(F.col("enrollment_date") < OPEN_FROM, done).alias("completed"),
        "subscription_type", "gender", *[F.col(c).cast("double").alias(c) for c in NUMERIC],
    )


def risk_pipeline() -> Pipeline:
    texts = ["subscription_type", "gender"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=texts, outputCols=[f"{c}_index" for c in texts], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_index" for c in texts], outputCols=[f"{c}_vector" for c in texts], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vector" for c in texts]], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.02, probabilityCol="chances"),
        ]
    )


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Learn from the train rows alone."""
    return risk_pipeline().fit(features.where("split = 'train'").withColumn("label", F.col("completed").cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per enrollment: its split, whether it was completed in time, and the probability given beforehand."""
    probability = vector_to_array(F.col("chances"))[1].alias("probability")
    return model.transform(features).select("enrollment_id", "split", "completed", probability)


def area_on_test_rows(scored: DataFrame) -> float:
    """Area under the ROC curve over the test rows."""
    tested = scored.where("split = 'test'").select(F.col("completed").cast("double").alias("label"), "probability")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(tested)


def completion_risk(silver, completions: DataFrame) -> DataFrame:
    """Fit on enrollments before 2024, log the accuracy on those up to September and score all."""
    ensure_checkpoint_dir(completions.sparkSession)
    features = enrollment_features(silver, completions).checkpoint()
    scored = score(fit_risk_model(features), features)
    _log.info("completion risk: area under the ROC curve on test rows %.3f", area_on_test_rows(scored))
    return scored
