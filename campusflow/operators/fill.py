"""Per-column null defaults, cast to each column's own type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant per column; names the frame lacks are ignored.

    Each default is cast to the column's type, so a decimal money column keeps its
    precision and an integer column is not widened.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {
        c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items() if c in types
    }
    return df.withColumns(fills) if fills else df
