"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a long string of bits (the signs of its products with
random directions) and keeps the strings sorted, so that the vectors sharing the
first bits with a query lie side by side. A query descends in every tree to its
longest match, then all trees ascend together, one bit at a time, until the
matching ranges hold enough candidates; those are compared exactly.

The rows are cut into blocks of bounded size, each with its own forest, and every
query visits all blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.vector_blocks import best_by_blocks, finite, first_k
from sprig.sources.tables import read_table

TREES = 48
BITS = 24
CANDIDATE_SHARE = 1.2
SEED = 20


def hash_strings(vectors: np.ndarray, centre: np.ndarray, trees: int, bits: int, seed: int) -> np.ndarray:
    """One string of ``bits`` bits per tree and vector, first bit highest."""
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
    signs = ((vectors - centre) @ directions > 0).reshape(len(vectors), trees, bits)
    return (signs @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).T


def forest_search(k: int, trees: int = TREES, bits: int = BITS, share: float = CANDIDATE_SHARE, seed: int = SEED):
    """A block search for the ``k`` nearest rows by Euclidean distance.

    The trees stop ascending once their ranges hold ``share`` times the block's rows,
    counting a row once for each tree that offers it, and at least ``2 * k``.
    """

    def search(query_ids, queries, ids, rows):
        rows, queries = rows.astype(float), queries.astype(float)
        centre = rows.mean(0)
        strings = hash_strings(rows, centre, trees, bits, seed)
        asked = hash_strings(queries, centre, trees, bits, seed)
        order = np.argsort(strings, axis=1, kind="stable")
        wanted = max(share * len(rows), 2 * k + 1)

        low = np.zeros((trees, len(queries)), np.int64)
        high = np.full((trees, len(queries)), len(rows))
        open_ = np.ones(len(queries), bool)
        for depth in range(bits, 0, -1):  # ascend from whole strings to shorter prefixes
            shift = bits - depth
            offered = np.zeros(len(queries), np.int64)
            ranges = []
            for t in range(trees):
                prefixes = strings[t, order[t]] >> shift
                mine = asked[t] >> shift
                ranges.append((np.searchsorted(prefixes, mine), np.searchsorted(prefixes, mine, side="right")))
                offered += ranges[-1][1] - ranges[-1][0]
            done = open_ & (offered >= wanted)
            for t, (a, b) in enumerate(ranges):
                low[t, done], high[t, done] = a[done], b[done]
            open_ &= ~done
            if not open_.any():
                break

        at, found, scores = [], [], []
        for i, query_id in enumerate(query_ids):
            offered = np.zeros(len(rows), bool)
            for t in range(trees):
                offered[order[t, low[t, i] : high[t, i]]] = True
            offered &= ids != query_id
            if offered.sum() < k:  # up to the roots
                offered = ids != query_id
            near = np.flatnonzero(offered)
            distance = np.sqrt(((rows[near] - queries[i]) ** 2).sum(1))
            best = first_k(ids[near], distance, k)
            at.append(np.full(len(best), i))
            found.append(near[best])
            scores.append(distance[best])
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, **forest) -> DataFrame:
    """For each query row about the ``k`` nearest rows by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance in double precision; ties go to the smaller
    ``vec_id``. ``forest`` sets the options of :func:`forest_search`; a larger
    ``share`` finds more of the true neighbours and takes longer.

    Vectors that are null, empty or zero, or hold null or non-finite components, take
    no part, nor do rows without an id. A query never finds rows with its own id; an
    id that occurs in several rows is found once for each. Vectors of different
    lengths are not compared. An empty table gives an empty result; other columns are
    ignored.
    """
    usable = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    usable = usable.where(F.exists("embedding", lambda x: x != 0))
    return best_by_blocks(
        usable.select("vec_id", F.col("embedding").alias("vector")), is_query, k,
        forest_search(k, **forest), "double", descending=False,
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows for every hundredth vector, among all rows."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
