"""Row cleaning: drop incomplete rows, whole-row distinct, and the counts of both.

Whole-row distinct is a hash aggregate on all columns: Spark aggregates each
input partition first (so a row repeated millions of times is reduced to one row
per task before the shuffle) and only then shuffles by the row's hash. NULL
groups with NULL, all NaNs group together and -0.0 groups with 0.0, because
Spark normalises floating grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprig.functions.missing import any_missing


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (and no NaN in float columns) among ``columns`` (all by default)."""
    return df.where(~any_missing(df, columns))


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct (or distinct on ``columns``, keeping one full row per group)."""
    if columns is None:
        return df.dropDuplicates()
    return df.dropDuplicates(list(columns))


def first_occurrence(
    df: DataFrame, value_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """One row per distinct ``value_columns``, tagged with the smallest ``order_columns``.

    Used to give each distinct row a stable key: the position of its first copy.
    The minimum is algebraic, so it is pre-aggregated per partition before the
    shuffle and hot groups cost no more than cold ones.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_columns])).alias("_first")
    out = df.groupBy(*[F.col(c) for c in value_columns]).agg(first)
    return out.select(
        *[F.col(c) for c in value_columns],
        *[F.col(f"_first.{c}").alias(c) for c in order_columns],
    )


def cleaning_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows raw, after whole-row distinct, and distinct rows also complete, in one pass.

    A single aggregate per distinct row (with its repeat count) feeds all three
    counts, so the table is scanned and shuffled once.
    """
    cols = list(columns) if columns is not None else df.columns
    projected = df.select(*cols)
    per_row = projected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    complete = ~any_missing(projected, cols)
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count(F.lit(1)).cast("bigint").alias("rows_distinct"),
        F.count_if(complete).cast("bigint").alias("rows_complete"),
    )
