"""Record identity: an injective text key over typed key columns.

Typed values are rendered as text (so 100000 and 100000.0 agree once typed), a
backslash or the separator inside a value is escaped, and NULL is written as
an escape sequence no value can produce. Two tuples therefore share a key
exactly when they are equal column by column, NULL matching NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

SEPARATOR = "|"
NULL_TOKEN = "\\N"


def value_text(df: DataFrame, name: str) -> Column:
    """A column's value as text: equal values, and only these, have equal texts; NULL stays NULL."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        # -0.0 equals 0.0 as a value, so it must give the same text.
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def _part(df: DataFrame, name: str) -> Column:
    escaped = F.regexp_replace(value_text(df, name), r"([\\|])", r"\\$1")
    return F.coalesce(escaped, F.lit(NULL_TOKEN))


def snapshot_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """The key expression for ``columns`` of ``df``; never NULL."""
    if not columns:
        raise ValueError("a snapshot key needs at least one column")
    return F.concat_ws(SEPARATOR, *[_part(df, c) for c in columns])
