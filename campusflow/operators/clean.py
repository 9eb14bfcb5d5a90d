"""Raw entity rows to silver rows: drop null keys, keep the first arrival, null tokens, fill.

The order matters: a sparse first delivery of a key wins over a complete later one
and is then filled with defaults, so a correction sent later never reaches silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.entities import LANDING_COLUMNS, Entity
from campusflow.functions.missing import null_missing_tokens
from campusflow.operators.conform import conform_to_schema
from campusflow.operators.dedup import keep_first
from campusflow.operators.fill import fill_defaults


def clean(raw: DataFrame, entity: Entity) -> DataFrame:
    """The typed silver rows of ``entity``: one per non-null key.

    Casting comes after the first-row choice, so a discarded duplicate with a bad
    value cannot fail the load.
    """
    keyed = raw.filter(F.col(entity.key).isNotNull())
    first = keep_first(keyed, [entity.key]).drop(*LANDING_COLUMNS)
    typed = conform_to_schema(first, entity.schema, strict=False)
    return fill_defaults(null_missing_tokens(typed, entity.text_columns), entity.defaults)


def fill_raw(raw: DataFrame, entity: Entity) -> DataFrame:
    """Every raw row, nothing dropped or merged, with tokens nulled and defaults filled.

    The key and landing columns are never filled.
    """
    defaults = {c: v for c, v in entity.defaults.items() if c != entity.key}
    return fill_defaults(null_missing_tokens(raw, entity.text_columns), defaults)


def null_key_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Raw lines that cannot enter silver because their key is blank, one per line."""
    return (
        raw.filter(F.col(entity.key).isNull())
        .select(F.lit(entity.name).alias("entity"), *LANDING_COLUMNS)
        .dropDuplicates(["src_file", "src_line"])
    )
