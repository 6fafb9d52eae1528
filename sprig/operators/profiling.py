"""Table profiles: counts, missing values, distinct values, class balance.

Each profile is one aggregate over the table that yields one value per column,
then turned into one row per column with ``inline`` (no join and no second scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sprig.functions.missing import canonical_zero, is_missing, nan_to_null


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: every row counts, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _present(name: str, dtype: DataType) -> Column:
    """The value with NaN turned to NULL and -0.0 to 0.0, so distinct counts skip NaN."""
    return canonical_zero(nan_to_null(F.col(name), dtype), dtype)


def _per_column(df: DataFrame, fields: list[Column]) -> DataFrame:
    return df.agg(F.array(*fields).alias("_cols")).select(F.inline("_cols"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, Spark type name, missing count, any missing.

    Missing means NULL, or NaN in a float or double column.
    """
    fields = [
        F.struct(
            F.lit(i + 1).cast("int").alias("col_no"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_if(is_missing(F.col(f.name), f.dataType)).cast("bigint").alias("n_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _per_column(df, fields).withColumn("has_missing", F.col("n_missing") > 0)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, NULL and NaN excluded, -0.0 equal to 0.0."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else df.columns
    fields = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.count_distinct(_present(n, types[n])).cast("bigint").alias("n_distinct"),
        )
        for n in names
    ]
    return _per_column(df, fields)


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct values per column (NULL and NaN excluded).

    Each value is reduced to a 64-bit hash (after -0.0 becomes 0.0) and fed to a
    DataSketches HLL sketch with 2^``lg_config_k`` buckets: about 0.8% relative
    standard error at the default, so a 5% error is six deviations away. A sketch
    is one compact binary buffer per column and per task; sketches merge, so the
    estimate does not depend on row order, partitioning or repeats, and no row is
    shuffled.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else df.columns
    fields = []
    for n in names:
        value = _present(n, types[n])
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        sketch = F.hll_sketch_agg(hashed, lg_config_k)
        fields.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_distinct"),
            )
        )
    return _per_column(df, fields)


def column_profile(df: DataFrame) -> DataFrame:
    """Quick profile per column: position, name, type, distinct count and whether any is missing."""
    fields = [
        F.struct(
            F.lit(i + 1).cast("int").alias("col_no"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_distinct(_present(f.name, f.dataType)).cast("bigint").alias("n_distinct"),
            (F.count_if(is_missing(F.col(f.name), f.dataType)) > 0).alias("has_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _per_column(df, fields)


def contingency_counts(df: DataFrame, first: str, second: str) -> DataFrame:
    """Rows per occurring (first, second) pair, in long form; NULL is a group of its own."""
    return df.groupBy(first, second).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def label_distribution(df: DataFrame, label: str, id_column: str) -> DataFrame:
    """Per label value (NULL included): rows, distinct ids, and the share of distinct ids.

    An aggregate on (label, id) with its row count feeds both results: it is
    pre-aggregated in each task, so a hot label value or a hot id costs no more
    than any other, and the distinct counts need no row-multiplying expansion.
    The table-wide distinct count is a scalar subquery over the same aggregate
    (planned as its own job, reading only the two columns).
    """
    per_pair = df.groupBy(label, id_column).agg(F.count(F.lit(1)).alias("_n"))
    per_label = per_pair.groupBy(label).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(id_column).cast("bigint").alias("n_applications"),
    )
    total_ids = per_pair.agg(F.count_distinct(id_column).cast("double")).scalar()
    return per_label.select(
        label,
        "n_rows",
        "n_applications",
        F.try_divide(F.col("n_applications").cast("double"), total_ids).alias("share"),
    )
