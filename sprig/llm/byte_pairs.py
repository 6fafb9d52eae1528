"""Byte-level BPE token ids of texts, and the bytes back from the ids.

The vocabulary is a list of byte strings with their ranks: of two neighbours that
together are in it, those with the lowest rank merge first. A sentencepiece BPE model
merges by the highest score. So a model with the same pieces, scored by their negative
ranks, merges alike; it is written here straight from the vocabulary, nothing is
trained. Its pieces are text, so each byte is written as a printable character of its
own, and texts are mapped the same way, without any normalisation.

Texts are first split by a pattern, and merges never cross its matches.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.tokens import byte_characters
from sprig.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Splits a text before merging: contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 400_000
LONGEST_CACHED = 64
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BEFORE_FIRST_SPACE = re.compile(r"(?<!\s)(?= )")


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file (a base64 token and its rank per line), by default from the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def parse_ranks(definition: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in definition.splitlines() if line)}


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    characters, model = byte_characters(), ModelProto()
    tokens = {rank: token for token, rank in ranks.items()}
    for rank in range(max(tokens) + 1):
        if rank in tokens:
            model.pieces.add(piece="".join(map(characters.get, tokens[rank])), score=-rank)
        else:  # ids have no gaps in such a model
            model.pieces.add(piece=f"<unused {rank}>", type=ModelProto.SentencePiece.UNUSED)
    model.pieces.add(piece="<unknown>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class BytePairs:
    """Encodes and decodes with one vocabulary; remembers the ids of frequent parts."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self._ranks = parse_ranks(definition)
        self._pieces = SentencePieceProcessor(model_proto=piece_model(self._ranks))
        self._characters = byte_characters()
        self._split = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, bytes] = {}
        self._bytes = np.full(max(self._ranks.values()) + 1, b"", object)
        back = {character: byte for byte, character in self._characters.items()}
        for rank in self._ranks.values():
            self._bytes[rank] = bytes(map(back.get, self._pieces.id_to_piece(rank)))

    def _encoded(self, part: str) -> bytes:
        ids: list[int] = []
        for token in self._split.findall(part):
            data = token.encode()
            rank = self._ranks.get(data)  # a token as a whole needs no merging
            ids += self._pieces.encode(data.decode("latin-1").translate(self._characters)) if rank is None else [rank]
        return np.array(ids, np.int32).tobytes()

    def ids(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers.

        No match of the pattern goes on over a space that follows another character than
        white space, so the text is cut there, and the parts are looked up.
        """
        if _SPACE_AFTER_SPACE.search(text):
            first, *parts = _BEFORE_FIRST_SPACE.split(text)
            parts = [part[1:] for part in parts]
        else:
            first, *parts = text.split(" ")
        known = self._known
        found = [*map(known.get, parts)]
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            part = parts[at]
            found[at] = ids = known.get(part) or self._encoded(f" {part}")
            if len(known) < CACHED_PARTS and len(part) <= LONGEST_CACHED:
                known[part] = ids
        return self._encoded(first) + b"".join(found)

    def text_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self._bytes[ids])


_loaded: dict[int, BytePairs] = {}


def byte_pairs(definition: bytes) -> BytePairs:
    """The coder for this vocabulary, kept between the tasks of a Python worker."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(definition)
    return _loaded[key]


def encode_texts(docs: DataFrame, definition: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add each whole text's token ids as ``ids_column`` (an array of int; replaced if there).

    Null and empty texts have no ids. Strings that look like special tokens are ordinary
    text. All rows and other columns stay as they are. A text and its ids must fit into
    one task's memory.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_pairs(definition)
        for texts in batches:
            ids = [coder.ids(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn(ids_column, encode(F.col(text_column)))


def decode_ids(docs: DataFrame, definition: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for as ``bytes_column`` (replaced if there).

    Null and empty arrays give no bytes. Ids outside the vocabulary fail.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_pairs(definition)
        for ids in batches:
            yield pa.array([coder.text_bytes(i.values.to_numpy()) if i.is_valid else b"" for i in ids], pa.binary())

    return docs.withColumn(bytes_column, decode(F.col(ids_column)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, both given by their checksums."""
    definition = read_ranks()
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), definition).select("doc_id", "ids")
    return decode_ids(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
