"""Exact medians of groups of any size, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Widths of the bins that narrow the search, for values in microseconds: a day, a second and one value.
TIME_WIDTHS = (86_400_000_000, 1_000_000, 1)


def exact_median(values: DataFrame, group: str, value: str, widths: Sequence[int] = TIME_WIDTHS) -> DataFrame:
    """``(group, median)`` of a whole-number column; the mean of the two middle values if they differ.

    The values are counted in wide bins first, and only the bin that holds the middle is
    counted again in narrower ones, down to single values. A task therefore meets a group's
    bins of one width and never its rows. The last width must be 1.
    """
    sizes = values.groupBy(group).agg(F.count(value).alias("size")).where("size > 0")
    halves = F.array(F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1)
    wanted = sizes.select(group, F.posexplode(halves).alias("which", "rank"), F.lit(0).cast("long").alias("bin"))
    wider = None
    for width in widths:
        rows = values.where(F.col(value).isNotNull()).select(group, F.floor(F.col(value) / width).alias("inner") if width > 1 else F.col(value).alias("inner"), F.col(value).alias("value"))
        if wider is not None:
            rows = rows.withColumn("bin", F.floor(F.col("value") / wider)).join(wanted.select(group, "bin").distinct(), [group, "bin"])
        else:
            rows = rows.withColumn("bin", F.lit(0).cast("long"))
        counts = rows.groupBy(group, "bin", "inner").agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy(group, "bin").orderBy("inner"))
        found = wanted.join(counts.withColumn("upto", upto), [group, "bin"]).where("rank <= upto AND rank > upto - n")
        wanted = found.select(group, "which", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("inner").alias("bin"))
        wider = width
    return wanted.groupBy(group).agg(F.avg("bin").alias("median"))
