"""Token ids equal those of the reference library, and decode to the text."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sprig.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decode_ids, encode_texts, parse_ranks, piece_model, read_ranks

ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n a\n", "\t x", "it's we'll I'D", "x  y", "\x1c \x1d", "\x85 z", "　 中文 字",
    "naïve Łódź 日本語テキスト", "١٢٣ ½ Ⅷ 12345678901234567890", "<|endoftext|> </s> <s>", "▁▁ ▁x", "🙂🙂 👩‍👩‍👧 é", "\0\0 \0", "!!!???... ...", "a" * 3000, " " * 3000, "ab1!" * 700,
    "word " * 500 + "\n" * 50 + " end",
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})


@pytest.fixture(scope="module")
def coder():
    return BytePairs(read_ranks())


def _same(coder, library, text: str) -> None:
    ids = np.frombuffer(coder.ids(text), np.int32)
    assert ids.tolist() == library.encode_ordinary(text), repr(text[:80])
    assert coder.text_bytes(ids) == text.encode()


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(coder, library, text):
    _same(coder, library, text)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text(" \n\tab'.s1é中", max_size=30))
def test_any_text(coder, library, text):
    _same(coder, library, text)


def test_every_character(coder, library):
    for low in range(0, 0x110000, 64):
        _same(coder, library, " ".join(f"a{chr(c)} {chr(c)}b" for c in range(low, low + 64) if not 0xD800 <= c < 0xE000))


def test_a_small_vocabulary_merges_by_rank():
    from sentencepiece import SentencePieceProcessor

    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 259}  # 258 is not used
    model = SentencePieceProcessor(model_proto=piece_model(ranks))
    assert model.encode("abcab") == [259, 257] and model.encode("aab") == [97, 257]


def test_columns_and_odd_rows(spark):
    definition = read_ranks()
    rows = [(1, "it is", "old"), (2, None, "old"), (3, "", "old"), (1, "it is", "old")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    encoded = encode_texts(docs, definition)
    assert encoded.columns == ["doc_id", "text", "ids"]
    got = [(r.doc_id, bytes(r.decoded), len(r.ids)) for r in decode_ids(encoded, definition).collect()]
    assert sorted(got) == [(1, b"it is", 2), (1, b"it is", 2), (2, b"", 0), (3, b"", 0)]
    assert encode_texts(docs.limit(0), definition).count() == 0


def test_documents_equal_the_reference_library(spark, coder, library, sf_small):
    for row in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect():
        _same(coder, library, row.text or "")
