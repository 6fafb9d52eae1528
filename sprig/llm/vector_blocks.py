"""Meet a set of query vectors with all vectors, block by block.

Both sides are cut into blocks of bounded size by a hash of the id, and each pair
of a query block and a row block is one task's work. No side is broadcast or
collected, and each pair returns its best few rows per query only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096

BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(ok, F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in the order of the ids."""
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat[order]


def best_by_blocks(
    vectors: DataFrame, is_query: Column, k: int, search: BlockSearch, score_type: str, descending: bool
) -> DataFrame:
    """The ``k`` best rows for each query among all rows but those with its own id.

    ``vectors`` has ``vec_id`` and ``vector``. ``search(query_ids, queries, ids, rows)``
    returns query positions, row positions and scores of a block's best rows; only
    vectors of equal length meet.
    """
    sizes = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    row_blocks = -(-max(sizes.rows, 1) // BLOCK_ROWS)
    query_blocks = -(-max(sizes.queries, 1) // BLOCK_ROWS)
    keyed = vectors.withColumn("size", F.size("vector"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    queries = keyed.where(is_query).withColumn("query_block", own(query_blocks)).withColumn("row_block", every(row_blocks))
    rows = keyed.withColumn("row_block", own(row_blocks)).withColumn("query_block", every(query_blocks))
    keys = ["size", "query_block", "row_block"]

    def meet(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(queries) and len(rows):
            query_ids, q = _matrix(queries)
            ids, x = _matrix(rows)
            at, row, score = search(query_ids, q, ids, x)
            found = [query_ids[at], ids[row], score]
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({
            "query_id": pa.array(found[0], pa.int64()),
            "vec_id": pa.array(found[1], pa.int64()),
            "score": pa.array(found[2], kind),
        })

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        meet, f"query_id long, vec_id long, score {score_type}"
    )
    score = F.col("score").desc() if descending else F.col("score")
    best = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def first_k(ids: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest ``keys``, ties by smaller id."""
    if len(keys) > k:
        near = np.flatnonzero(keys <= np.partition(keys, k - 1)[k - 1])
    else:
        near = np.arange(len(keys))
    return near[np.lexsort((ids[near], keys[near]))[:k]]
