"""Keep the first row per key in arrival order.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map task
sends at most one row per key. A key that holds a large share of the input (or the
group of null keys) is cut down on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.entities import ARRIVAL_ORDER

_RANK = "__arrival_rank"


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """One whole row per key combination: the first in ``order``.

    Null keys are equal to each other, so all rows with a null key form one group.
    The arrival columns never hold nulls and rows equal in them are copies, so the
    choice is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def first_arrival(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Per key, the arrival columns of its first row (a narrow form of :func:`keep_first`)."""
    return keep_first(df.select(*keys, *order), keys, order)
