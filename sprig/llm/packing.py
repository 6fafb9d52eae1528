"""Pack documents into training sequences of a fixed length with few left-over tokens.

Only the number of pieces of each length matters for a packing, so it is planned
on that histogram, which has at most ``capacity`` entries whatever the size of the
corpus, and then applied to all pieces in parallel:

1. tokenize, cut documents longer than a sequence, and number the pieces of each
   length within each task;
2. plan: pieces above a third of the capacity fit at most twice into a sequence and
   are matched greedily, the longest first, each with the longest partner that
   fits; shorter pieces then go, longest first, where they leave the smallest gap;
3. look up each piece's place by its length and its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.tokens import read_tokenizer, word_tokens
from sprig.sources.tables import read_table, stored

END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
BROADCAST_ROWS = 1_000_000

_PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


@dataclass(frozen=True)
class Places:
    """Where the pieces go: entry i places pieces of ``length[i]`` numbered from ``first_nth[i]`` on,
    ``per_bin[i]`` into each sequence from ``first_bin[i]`` on, starting at ``offset[i]``."""

    length: np.ndarray
    first_nth: np.ndarray
    per_bin: np.ndarray
    first_bin: np.ndarray
    offset: np.ndarray
    bins: int

    def of(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the ``nth`` piece of each ``length``."""
        keys = np.rec.fromarrays([self.length, self.first_nth])
        at = np.empty(len(length), np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(keys["f0"], [value, value + 1])
            mine = length == value
            at[mine] = low + np.searchsorted(self.first_nth[low:high], nth[mine], side="right") - 1
        beyond = nth - self.first_nth[at]
        return self.first_bin[at] + beyond // self.per_bin[at], self.offset[at] + beyond % self.per_bin[at] * length


def plan_places(counts: np.ndarray, capacity: int) -> Places:
    """Plan a packing of ``counts[n]`` pieces of each length ``n`` up to ``capacity``."""
    left = np.array(counts, np.int64)
    placed = np.zeros_like(left)
    gaps: dict[int, list[tuple[int, int]]] = {}
    rows: list[tuple[int, int, int, int, int]] = []
    bins = 0

    def place(length: int, per_bin: int, first_bin: int, n_bins: int, offset: int) -> None:
        rows.append((length, placed[length], per_bin, first_bin, offset))
        placed[length] += per_bin * n_bins
        left[length] -= per_bin * n_bins

    def leave(gap: int, first_bin: int, n_bins: int) -> None:
        if gap and n_bins:
            gaps.setdefault(gap, []).append((first_bin, n_bins))

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fitting = np.flatnonzero(left[third + 1 : min(length, capacity - length) + 1])
            partner = third + 1 + int(fitting[-1]) if len(fitting) else 0
            if partner == length and left[length] == 1:
                partner = third + 1 + int(fitting[-2]) if len(fitting) > 1 else 0
            if partner == length:
                n = int(left[length]) // 2
                place(length, 2, bins, n, 0)
            elif partner:
                n = int(min(left[length], left[partner]))
                place(length, 1, bins, n, 0)
                place(partner, 1, bins, n, length)
            else:
                n = int(left[length])
                place(length, 1, bins, n, 0)
            leave(capacity - length - partner, bins, n)
            bins += n
    for length in range(third, 0, -1):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                n = -(-int(left[length]) // (capacity // length))
                leave(capacity, bins, n)
                bins += n
                continue
            first_bin, n_bins = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            per_bin = min(gap // length, int(left[length]))
            n = min(n_bins, int(left[length]) // per_bin)
            place(length, per_bin, first_bin, n, capacity - gap)
            leave(gap - per_bin * length, first_bin, n)
            leave(gap, first_bin + n, n_bins - n)
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Places(*table.T, bins=bins)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ids and an end mark, cut into pieces of at most ``capacity`` ids.

    ``nth`` numbers the pieces of equal length within their ``task``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end, width = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    n = len(part) // 4
                    rows.append((doc_id, k, at // 4, n, part, task, seen[n]))
                    seen[n] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids", "task", "nth"],
            )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(pieces, _PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (the token ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there, without gaps).

    A null or empty text is a document of the end mark alone. Rows that repeat are
    packed as often as they occur, a null id stays null, an empty table gives an
    empty result, and columns other than the two named are ignored.
    """
    definition = tokenizer or read_tokenizer()
    pieces = stored(token_pieces(docs, definition, capacity, id_column, text_column), "token-pieces")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    places = plan_places(counts, capacity)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if by_task.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    at = place("length", F.col("nth") + F.col("before")).alias("at")
    return pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", at
    ).select("doc_id", "piece", "start", "length", "ids", "at.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences, each piece's ids given by their checksum."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
