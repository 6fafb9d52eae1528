"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pytest

from sprig.operators.components import connected_components
from sprig.llm import similar_texts
from sprig.llm.similar_texts import Bands, drop_near_copies, parity_map, signatures, similar_groups


def _texts() -> list[tuple[int, str | None]]:
    """Made-up texts: families of near copies with more and more changed words, and odd ones."""
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int, str | None]] = []
    for size in (6, 12, 30, 90, 200):
        base = list(random.choice(words, size))
        for changes in (0, 0, 1, 1, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for at in random.integers(0, size, changes):
                copy[at] = random.choice(words)
            rows.append((len(rows) + 10, " ".join(copy)))
    odd = [None, "", " \n", "one", "ONE", "one two", "É a b", "é a b", "x" * 5000]
    return rows + [(i + 500, t) for i, t in enumerate(odd)]


def _expected(rows, words: int, share: Fraction) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^ \t-\r]+", text or "")]
        grams = [tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, bool(found)))]
        sets[i] = set(grams)
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            union = sets[i] | sets[j]
            if i < j and union and len(sets[i] & sets[j]) >= share * len(union):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words, share", [(3, 0.9), (5, 0.8)])
def test_groups_equal_those_of_all_pairs(spark, words, share):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, words, share).collect()}
    assert got == _expected(rows, words, Fraction(str(share)))


def test_linked_sets_share_a_signature():
    random = np.random.default_rng(1)
    masks = [random.random(1 << similar_texts.SLOT_BITS) < share for share in (0.1, 0.5, 0.9, 1)]
    for share in (Fraction("0.9"), Fraction("0.8")):
        bands = Bands(share)
        for _ in range(300):
            a = np.unique(random.integers(0, 2**63, random.integers(5, 400), dtype=np.uint64))
            drop = random.integers(0, int((1 - share) * len(a)) + 1)
            b = np.sort(random.permutation(a)[drop:])
            assert len(b) >= share * len(a)
            if drop:
                assert np.intersect1d(signatures(a, bands), signatures(b, bands)).size
                frequent = masks[random.integers(0, len(masks))]
                assert np.intersect1d(signatures(a, bands, frequent), signatures(b, bands, frequent)).size


def test_frequent_shingles_are_found_in_all_texts(spark):
    random = np.random.default_rng(5)  # made-up texts, every tenth with the same licence
    texts = [" ".join(f"w{random.integers(0, 10**6)}" for _ in range(20)) for _ in range(200)]
    rows = [(i, f"{t} free to use and share" if i % 10 == 0 else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string").repartition(3)
    marked = np.flatnonzero(np.unpackbits(similar_texts.frequent_slots(docs, 5)))
    assert len(marked) == 1


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, None), (6, ""), (None, "a b c d e f"), (7, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 2), (False, 5), (False, 6), (False, 7), (True, 0)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_different_texts_that_share_an_id_are_judged_alone(spark):
    a, b, c = "a b c d e f", "g h i j k l", "m n o p q r"  # made-up texts with nothing in common
    rows = [(3, a), (5, a), (5, b), (6, b), (7, c), (7, a), (7, c), (8, None), (8, c)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [tuple(r) for r in drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == [(3, a), (5, b), (7, c), (8, None)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, 49)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 49: 49, 50: 49}


def test_large_clusters_are_taken_apart_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 150)
    monkeypatch.setattr(similar_texts, "BLOCK_MAPS", 7)
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, 5, 0.8).collect()}
    assert got == _expected(rows, 5, Fraction("0.8"))


def test_maps_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(6)
    for _ in range(200):
        a, b = (np.unique(random.integers(0, 300, 150, dtype=np.uint64)) for _ in range(2))
        bits = int(np.bitwise_count(parity_map(a, 256) ^ parity_map(b, 256)).sum())
        assert bits <= len(np.setxor1d(a, b))


def test_chance_meetings_tie_no_clusters(spark):
    random = np.random.default_rng(8)  # made-up texts; each shares a few phrases with others, one has a near copy
    phrases = [" ".join(f"p{i}w{j}" for j in range(5)) for i in range(60)]
    texts = []
    for i in range(240):
        own = [f"t{i}w{j}" for j in range(150)]
        for at in (20, 60, 100):
            own[at : at + 5] = phrases[random.integers(len(phrases))].split()
        texts.append(" ".join(own))
    rows = [*enumerate(texts), (900, texts[7] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    nothing = np.zeros((1 << similar_texts.SLOT_BITS) // 8, np.uint8)
    signed = similar_texts._signed_sets(docs, 5, Fraction("0.8"), nothing).cache()
    nodes = {r.doc_id: r.node for r in signed.collect()}
    edges = {frozenset((r.a, r.b)) for r in similar_texts._candidates(signed, signed).collect()}
    assert edges == {frozenset((nodes[7], nodes[900]))}
    signed.unpersist()


def test_linked_sets_share_more_signatures_than_they_drop():
    random = np.random.default_rng(2)
    masks = [random.random(1 << similar_texts.SLOT_BITS) < share for share in (0, 0.1, 0.5, 0.9, 1)]
    for share in (Fraction("0.9"), Fraction("0.8")):
        bands = Bands(share)
        for _ in range(300):
            a = np.unique(random.integers(0, 2**63, random.integers(5, 400), dtype=np.uint64))
            drop = random.integers(0, int((1 - share) * len(a)) + 1)
            b = np.sort(random.permutation(a)[drop:])
            if drop:
                frequent = masks[random.integers(0, len(masks))]
                (of_a, spared_a), (of_b, spared_b) = (similar_texts.spared_signatures(s, bands, frequent) for s in (a, b))
                common = np.bincount(np.intersect1d(of_a, of_b) & (similar_texts.KINDS - 1), minlength=similar_texts.KINDS)
                assert (common > np.maximum(spared_a, spared_b)).any()
