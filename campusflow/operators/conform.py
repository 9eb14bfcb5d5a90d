"""Bind a frame's columns by name to a target schema and cast them to its types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class UnknownColumnError(ValueError):
    """The input has a column that the target schema does not declare."""


def cast_to(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast with database-style rounding into integers.

    Spark truncates fractional values cast to an integer type and, in ANSI mode,
    rejects text such as ``'25.0'``; going through a wide decimal and rounding
    accepts both and rounds half away from zero. Malformed values still fail.
    """
    if source == target:
        return column
    if isinstance(target, _INTEGRAL) and not isinstance(source, _INTEGRAL):
        return F.round(column.cast(T.DecimalType(38, 6))).cast(target)
    return column.cast(target)


def conform_to_schema(df: DataFrame, target: T.StructType, strict: bool = True) -> DataFrame:
    """Columns of ``target`` in its order, taken from ``df`` by name and cast.

    A target column the input lacks becomes NULL. With ``strict`` an input column
    that the target does not declare raises :class:`UnknownColumnError`.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in have if c not in target.fieldNames()]
    if strict and unknown:
        raise UnknownColumnError(f"columns not in the target schema: {unknown}")
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(cast_to(F.col(f.name), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
