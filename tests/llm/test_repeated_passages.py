"""Removed passages against a count of all strings of the given length."""

from __future__ import annotations

from collections import Counter

import numpy as np

from sprig.llm.repeated_passages import remove_repeated_passages


def _expected(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[s : s + length] for d in data for s in range(len(d) - length + 1))
    rows = []
    for d in data:
        covered = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if count[d[s : s + length]] > 1:
                covered[s : s + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(int), [0]])))
        kept = bytes(b for b, c in zip(d, covered) if not c)
        rows.append((len(d), list(zip(edges[::2].tolist(), edges[1::2].tolist())), kept))
    return rows


def test_removed_bytes_equal_those_of_all_strings(spark):
    # Made-up texts: shared passages of many lengths at many places, runs and odd ones.
    random = np.random.default_rng(2)
    letters = list("abcdefgh é\n")
    shared = ["".join(random.choice(letters, n)) for n in (30, 38, 40, 41, 45, 60, 90, 200)]
    texts: list[str | None] = [None, "", "a", "ab" * 70, "a" * 39, "a" * 41, "b" * 40, "abc" * 30]
    for _ in range(60):
        parts = [shared[random.integers(len(shared))][random.integers(0, 9) :] for _ in range(random.integers(0, 4))]
        filler = ["".join(random.choice(letters, random.integers(0, 70))) for _ in range(len(parts) + 1)]
        texts.append("".join(a + b for a, b in zip(filler, [*parts, ""])))
    texts.append(texts[-1])
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, length=40).collect()}
    for i, (size, removed, kept) in enumerate(_expected(texts, 40)):
        assert (got[i].n_bytes, [tuple(s) for s in got[i].removed], bytes(got[i].kept)) == (size, removed, kept), i


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "long enough to go " * 20)] * 2 + [(2, "short")], "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(1, 0), (1, 0), (2, 5)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
