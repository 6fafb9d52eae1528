"""Packing: every token is placed once, without gaps, and few places stay empty."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from sprig.llm.packing import pack_documents, plan_places
from sprig.llm.tokens import WordTokens, read_tokenizer

# Made-up texts with odd characters, control strings and white space.
ODD_TEXTS = ["", " ", "\n", "a\tb", "it's DON'T stop.", "é. x́, İ Σ ΑΣ. ﬁ x²", "<|endoftext|> a", "a<|endoftext|>.", "1.5, (ok)!"]


def test_cached_ids_equal_the_tokenizers():
    definition = read_tokenizer()
    plain, cached = Tokenizer.from_str(definition), WordTokens(definition)
    for text in [*ODD_TEXTS, " ".join(ODD_TEXTS)]:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cached.ids(text), "<u4").tolist() == expected, text


@pytest.mark.parametrize("capacity, mean, n", [(2048, 300, 5000), (10, 3, 500), (7, 2, 3), (2048, 2000, 300), (5, 1, 0)])
def test_plan_places_every_piece_without_gaps(capacity, mean, n):
    lengths = np.clip(np.random.default_rng(n).exponential(mean, n).astype(int), 1, capacity)
    places = plan_places(np.bincount(lengths, minlength=capacity + 1), capacity)
    ends: dict[int, int] = {}
    found = []
    for length in np.unique(lengths):
        bins, offsets = places.of(np.full((lengths == length).sum(), length), np.arange((lengths == length).sum()))
        found += [(b, o, length) for b, o in zip(bins.tolist(), offsets.tolist())]
    for b, offset, length in sorted(found):
        assert offset == ends.get(b, 0)
        ends[b] = offset + length
        assert ends[b] <= capacity
    assert len(ends) == places.bins
    assert places.bins <= np.ceil(lengths.sum() / capacity) * 1.35 + 1


def test_documents_come_back_whole(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None, "word " * 50])] + [(0, "", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    packed = pack_documents(docs, capacity=16).collect()
    plain = Tokenizer.from_str(read_tokenizer())
    for doc_id, text, _ in rows[: len(ODD_TEXTS) + 2]:
        if doc_id == 0:
            continue
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [16 * k for k in range(len(pieces))]
    assert len([r for r in packed if r.doc_id == 0]) == 2 and len([r for r in packed if r.doc_id is None]) == 1
    assert pack_documents(docs.limit(0), capacity=16).count() == 0
