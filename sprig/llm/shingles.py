"""Sets of word shingles, hashed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_CHUNK_BYTES = 1 << 18  # shingling needs about 50 times this much memory
PART_ROWS = 500
_U = np.uint64
_BYTE = np.random.default_rng(61).integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a one-to-one mapping)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _place_weights(longest: int) -> np.ndarray:
    """Odd weights for the places in a word, the same whatever the longest word."""
    return mixed(np.arange(1, longest + 1, dtype=_U)) | _U(1)


def in_parts(batch: pa.RecordBatch, rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The batch, some rows at a time.

    What is made of a text can be larger than the text. A task that hands it on part by
    part never holds it for the whole batch, nor does the executor that receives it.
    """
    for low in range(0, len(batch), rows):
        yield batch.slice(low, rows)


def text_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as UTF-8 bytes, some at a time: first position, bytes, and where each text starts and ends.

    Null texts are empty. A chunk holds about ``chunk_bytes``, more only for one long text.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append(text.as_buffer() if text.is_valid else b"")
        size += len(parts[-1])
        if size >= chunk_bytes or i == len(texts) - 1:
            data = np.frombuffer(b"".join(parts), np.uint8)
            yield first, data, np.cumsum([0, *map(len, parts)])
            first, parts, size = i + 1, [], 0


def word_hashes(data: np.ndarray, edges: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text.

    Words are runs of anything but the bytes that ``between`` marks, which are ASCII white
    space unless others are given; case is ignored for A-Z.
    """
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = edges[(edges > 0) & (edges < len(data))]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, _U), np.zeros(len(edges), np.int64)
    kept = np.flatnonzero(inside)
    first = np.searchsorted(kept, starts)
    lengths = np.diff(first, append=len(kept))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    values = np.add.reduceat(_BYTE[data[kept]] * _place_weights(int(lengths.max()))[place], first)
    return mixed(values + lengths.astype(_U)), np.searchsorted(starts, edges)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles of ``words`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle of all of them, an empty one has none.
    """
    factors = mixed(np.arange(1, words + 1, dtype=_U)) | _U(1)
    for _, data, edges in text_bytes(texts, SHINGLE_CHUNK_BYTES):
        hashes, before = word_hashes(data, edges)
        whole = np.zeros(max(len(hashes) - words + 1, 0), _U)
        for j in range(words):
            whole += hashes[j : j + len(whole)] * factors[j]
        whole = mixed(whole)
        for low, high in zip(before[:-1], before[1:]):
            if high - low >= words:
                yield np.unique(whole[low : high - words + 1])
            elif high > low:
                yield mixed((hashes[low:high] * factors[: high - low]).sum(keepdims=True) + _U(high - low))
            else:
                yield np.empty(0, _U)
