"""Global sorts with positions, and top-k previews.

A position over a global order cannot come from ``row_number()`` over a window
without a partition: Spark would move every row into one task. Instead the rows
are range-partitioned and sorted in parallel (``orderBy``), each row takes its
index within its sorted partition, and a tiny table of partition sizes (one row
per partition, so its size is bounded by the partition count) turns indexes into
global positions. The sorted rows are checkpointed once, so the sizes and the
positions come from the same materialised partitions, and a lost executor
recomputes from the checkpoint rather than re-sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprig.workspace import ensure_checkpoint_dir


def sort_with_position(
    df: DataFrame, order: Sequence[Column], position: str = "row_no"
) -> DataFrame:
    """All rows in ``order`` with a 1-based, gap-free ``position`` column first."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # A unique last key lets the range partitioner split even a key held by a
    # large share of all rows; such copies are interchangeable in the order.
    sorted_rows = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn(
        position, (F.col("_offset") + index_in_partition + 1).cast("bigint")
    )
    return numbered.select(position, *df.columns)


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, position: str = "place"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``position``.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of at
    most k rows per partition, so no full sort or shuffle of the table happens.
    The order must break every tie for the positions to be reproducible.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        position, *df.columns
    )
