"""What counts as a missing value, as column expressions.

A value is missing when it is NULL, or NaN in a float or double column. Strings,
even empty ones, are never missing: they are values like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (FloatType, DoubleType))


def is_missing(column: str | Column, dtype: DataType) -> Column:
    """True where the value is NULL, or NaN for a floating column; never NULL itself."""
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True where any of ``columns`` (all by default) holds a missing value."""
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    if not names:
        return F.lit(False)
    conds = [is_missing(F.col(n), fields[n]) for n in names]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def nan_to_null(column: str | Column, dtype: DataType) -> Column:
    """NaN becomes NULL in a floating column, so that counts skip it."""
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def canonical_zero(column: str | Column, dtype: DataType) -> Column:
    """Map -0.0 to 0.0 (they compare equal) so hashing and state keys agree with equality."""
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(dtype):
        return F.when(c == F.lit(0).cast(dtype), F.lit(0).cast(dtype)).otherwise(c)
    return c
