"""Vector searches against a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprig.llm import vector_blocks
from sprig.llm.neighbour_forest import nearest_neighbours
from sprig.llm.topk_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score int"


def _vectors(n: int, size: int = 24) -> np.ndarray:
    rows = np.random.default_rng(8).normal(0, 1, (n, size)).astype(np.float32)
    rows[n // 2 : n // 2 + 30] = rows[n // 2]  # ties
    return rows


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)


def _frame(spark, rows: np.ndarray):
    odd = [(-1, None, 0), (-2, [], 0), (-3, [1.0, None], 0), (-100, [float("nan")] * 24, 0), (None, [1.0] * 24, 0), (-200, [1.0] * 3, 0)]
    data = [(i, r.tolist(), 0) for i, r in enumerate(rows)] + odd
    return spark.createDataFrame(data, SCHEMA).repartition(4)


def test_inner_products_are_exact(spark, small_blocks):
    rows = _vectors(500)
    whole = np.floor(1024 * rows.astype(float)).astype(np.int64)
    got = exact_top_k(_frame(spark, rows), F.col("vec_id") % 50 == 0, k=7).collect()
    expected = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:7]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_forest_finds_most_true_neighbours(spark, small_blocks):
    rows = _vectors(600)
    got = nearest_neighbours(_frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    hits = 0
    for q in range(0, 600, 20):
        distance = np.sqrt(((rows.astype(float) - rows[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        hits += sum((q, int(i)) in found for i in best)
        assert all(abs(found[q, i] - distance[i]) < 1e-12 for a, i in found if a == q)
    assert hits >= 0.9 * 300


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (5, [0.0, 0.0], 1), (7, [2.0, 0.0], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 7, 1.0)]
    assert exact_top_k(rows, F.col("vec_id") == 0).count() == 2
    assert exact_top_k(rows.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(rows, F.col("vec_id") == 99).count() == 0
