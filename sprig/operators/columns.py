"""Projections: keep, drop and rename columns; encode class names as codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns``, in the given order, with their types and values."""
    return df.select(*[F.col(c) for c in columns])


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove ``columns``; a name that is not in the table changes nothing."""
    return df.drop(*columns)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename exactly ``old`` to ``new`` in place; order, types and values are kept."""
    return df.withColumnsRenamed({old: new})


def code_expression(column: str | Column, codes: Mapping[str, int]) -> Column:
    """``CASE WHEN col = name THEN code ... END`` built from ``codes``.

    Matching is exact, whole-string equality: no trimming, case folding or
    normalisation. Any other value, and NULL, gives NULL. The codes are fixed by
    the mapping, so they do not depend on which names occur in the data.
    """
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for name, code in codes.items():
        cond = c == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(None).cast("int")
    return expr.cast("int")


def encode_label(
    df: DataFrame, column: str, codes: Mapping[str, int], output: str
) -> DataFrame:
    """Append ``output``, the fixed integer code of ``column`` (NULL when unmapped)."""
    return df.withColumn(output, code_expression(column, codes))
