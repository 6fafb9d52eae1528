"""Running totals over ordered values, for distributions and ranks of any size.

A window over all values of a column would put them into one task. Here values are
dealt into ranges, each range is summed up in a task of its own, and the totals of the
ranges before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprig.sources.tables import stored


def running_totals(counts: DataFrame, groups: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<name>_before``, the total of each of ``sums`` over smaller values of the group, and ``<name>_total``.

    ``counts`` has one row per group and value; neither may be NULL.
    """
    dealt = counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt, "value-ranges")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    per_range = dealt.groupBy("_range", *groups).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    offsets = per_range.select(
        "_range", *groups,
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in sums],
        *[F.sum(f"_{c}").over(whole).alias(f"{c}_total") for c in sums],
    )
    smaller = Window.partitionBy("_range", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(offsets, ["_range", *groups]).select(
        *counts.columns,
        *[(F.coalesce(F.sum(c).over(smaller), F.lit(0)) + F.col(f"_{c}_offset")).alias(f"{c}_before") for c in sums],
        *[f"{c}_total" for c in sums],
    )
