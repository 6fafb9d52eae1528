"""Ranked documents equal a plain count of terms, over made-up texts and the small tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from sprig.llm import ranked_search
from sprig.llm.ranked_search import rank_documents

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted: dict[int, set[str]] = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    n, out = len(counts), []
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for ts in wanted.values() for t in ts}
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // total
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def _rows(ranked) -> list[tuple]:
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in ranked.collect())


@pytest.mark.parametrize("pairs_per_pass", [2_000_000, 40])
def test_equals_a_plain_count(spark, monkeypatch, pairs_per_pass):
    monkeypatch.setattr(ranked_search, "PAIRS_PER_PASS", pairs_per_pass)
    random = np.random.default_rng(8)
    words = [f"{a}{i}" for i in range(60) for a in ("w", "É", "Zz")]
    chance = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(random.choice(words, random.integers(1, 60), p=chance / chance.sum()))) for i in range(3000)]
    docs += [(3001, None), (3002, ""), (3003, "-- !"), (3004, "w1 " * 200_000), *docs[:5], (3005, "w1,W1;w1\nw1"), (3006, docs[7][1])]
    queries = [(i, " ".join(random.choice(words, 12))) for i in range(15)]
    queries += [(20, None), (21, "unknown"), (22, "w1"), (3, "w7 W8"), (23, "...")]
    table = spark.createDataFrame([(*d, 1) for d in docs] + [(None, "w1", 1)], "doc_id int, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, "x") for q in queries] + [(None, "w1", "x")], "item_id int, text string, doc_id string")
    assert _rows(rank_documents(table, asked, k=10)) == _plain_ranking(docs, queries, 10)


def test_ranges_that_cannot_win_are_skipped():
    ids = np.arange(ranked_search.RANGE * 64)
    gains = np.where(ids < ranked_search.RANGE, 100, 1)
    block, best = ranked_search.Block(ids, ids, np.zeros(len(ids), int), gains, 1), ranked_search.Best(10)
    seen = []
    add = best.add
    best.add = lambda scores, found: (seen.append(len(found)), add(scores, found))
    block.search(np.array([0]), best)
    assert len(seen) == 1 and best.ids.tolist() == list(range(10))


def test_empty_tables(spark):
    docs, asked = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0


def test_small_tables(spark, sf_small):
    docs, asked = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "benchmark"))
    plain = _plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in asked.collect()], 50)
    assert _rows(rank_documents(docs, asked)) == plain
