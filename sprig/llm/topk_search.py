"""Exact top-k search by inner product, over vectors stored dimension by dimension.

Within a block the components lie in columns. Scores grow by a few dimensions at a
time; after each step the dimensions not yet seen can change a score by at most the
product of the lengths of what remains of both vectors, so rows that can no longer
reach the k best are dropped and only the others are read on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.vector_blocks import best_by_blocks, finite, first_k
from sprig.sources.tables import read_table

STEP = 16
EXACT_DOUBLE = 2.0**53


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Per step, the length of each vector's part from that step's first dimension on."""
    squares = np.add.reduceat(columns * columns, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def branch_and_bound(k: int):
    """A block search for the ``k`` largest inner products of integer vectors."""

    def search(query_ids, queries, ids, rows):
        at, found, scores = [], [], []
        size = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
        exact = size < EXACT_DOUBLE  # then sums of products are whole doubles
        if exact:
            order = np.argsort(-(rows.astype(float) ** 2).sum(0))  # heavy dimensions first
            columns, wanted = rows.T[order].astype(float), queries.T[order].astype(float)
            rest_rows, rest_queries = _remaining(columns), _remaining(wanted)
            first = wanted[:STEP].T @ columns[:STEP]
        for i, query_id in enumerate(query_ids):
            alive = np.flatnonzero(ids != query_id)
            if exact:
                score = first[i, alive]
                for step in range(1, len(rest_rows)):
                    slack = rest_rows[step, alive] * rest_queries[step, i] * (1 + 1e-9) + 1e-6
                    if len(alive) > k:
                        lowest = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                        keep = score + slack >= lowest
                        alive, score = alive[keep], score[keep]
                    part = slice(step * STEP, (step + 1) * STEP)
                    score = score + wanted[part, i] @ columns[part][:, alive]
                score = np.rint(score).astype(np.int64)
            else:
                score = rows[alive] @ queries[i]
            best = first_k(ids[alive], -score, k)
            at.append(np.full(len(best), i))
            found.append(alive[best])
            scores.append(score[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For each query row the ``k`` rows with the largest integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are first turned
    into ``floor(scale * x)``; products must fit into 64 bits. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Vectors that are null or empty, or hold null or non-finite components, take no
    part, nor do rows without an id. A query never finds rows with its own id; an id
    that occurs in several rows is found once for each. Vectors of different lengths
    are not compared. An empty table gives an empty result; other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    usable = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    whole_vectors = usable.select("vec_id", whole.alias("vector"))
    return best_by_blocks(whole_vectors, is_query, k, branch_and_bound(k), "long", descending=True)


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows for every hundredth vector, among all rows."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
