"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

Days and quantiles use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna),
which aggregate partially on the map side; the state per group is a few kilobytes however
many rows the group holds. Counts per course are exact where that is no dearer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct non-null ``value`` per group, counted exactly in two steps.

    With very many groups of few values each, distinct pairs take less room than a sketch
    per group, and the pairs of a large group are spread over all tasks.
    """
    pairs = df.filter(F.col(group).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(value).cast("double").alias("students_est"))


def daily_distinct(df: DataFrame, ts: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct ``value`` per UTC calendar day of ``ts``."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(utc_date(F.col(ts)).alias("day"))
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias("students_est"))
    )


def quantiles_per_group(
    df: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("enrollments"), q.alias("q"))
        .select(group, "enrollments", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_hitters(df: DataFrame, group: str, share: float) -> DataFrame:
    """Groups holding at least ``share`` of the rows with a non-null ``group``, with their counts.

    The per-group count is exact: a grouped count is one partial aggregation per map
    task, and its result has one row per group, so it is no dearer than a sketch here.
    The total is a single scalar, summed from the same counts.
    """
    counts = df.filter(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(share)).select(
        group, F.col("n").cast("double").alias("rows_est")
    )
