"""Missing-value tokens in delivered text cells.

The landing files are written by spreadsheet and database exports, so a blank cell
may arrive as any of the usual "not available" spellings. A cell counts as missing
only when it equals one of these tokens exactly: case and surrounding spaces are
kept, so ``' NA'`` or ``'na'`` are real values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The exact cell texts that read as missing (the default NA spellings of common CSV readers).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(column: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The column with missing-token cells turned into NULL; other text is untouched."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def null_missing_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Apply :func:`null_if_missing` to each named column that the frame has."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    toks = list(tokens)
    return df.withColumns({c: null_if_missing(c, toks) for c in present})
