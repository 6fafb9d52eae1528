"""Remove passages that occur more than once, byte for byte, wherever they start.

Every string of ``length`` bytes that occurs at two places is removed at both. To find
them without sorting all suffixes of the corpus, texts are cut into phrases by their
content alone:

* Each window of ``length`` bytes has a trigger, its place with the smallest rolling
  hash. Windows that follow each other mostly share it; a phrase is what such a run of
  windows covers. Equal windows have equal triggers, so each window lies in one phrase,
  whatever surrounds it.
* Phrases that occur twice are removed whole, without a look at their windows. In
  repetitive text those are most of what repeats, and few different phrases remain.
* Different phrases can share windows only if they agree on half a window before or
  after the trigger. Only for those few, the windows themselves are compared.

Phrases, halves and windows are compared by 64-bit hashes, grouped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.shingles import mixed, text_bytes
from sprig.sources.tables import read_table, stored

LENGTH = 200
GRAM = 8
BROADCAST_ROWS = 500_000
BROADCAST_VALUES = 8_000_000
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 5)
_INVERSE = _U(pow(int(_BASE), -1, 2**64))
_BYTE = mixed(np.arange(1, 257, dtype=_U))
REPEATED, LEFT, RIGHT = 0, 1, 2


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, _U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_tables.get(name, ())) < n:
        _tables[name] = _powers(base, max(n, 1 << 21))
    return _tables[name]


@dataclass
class Phrases:
    """Phrases of some texts, in order: each has windows starting from ``first`` to ``last``."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    sums: np.ndarray
    length: int

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``."""
        value = (self.sums[end] - self.sums[start]) * _table("inverse", _INVERSE, len(self.sums))[start]
        return mixed(value + (end - start).astype(_U))


def parse(data: np.ndarray, edges: np.ndarray, length: int) -> Phrases:
    """Cut texts, which lie in ``data`` between ``edges``, into phrases."""
    n = len(data)
    sums = np.zeros(n + 1, _U)
    np.cumsum(_BYTE[data] * _table("power", _BASE, n + 1)[:n], out=sums[1:])
    width = length - GRAM + 1  # grams in a window
    if n < length:
        none = np.empty(0, np.int64)
        return Phrases(none, none, none, none, sums, length)
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    gram = np.zeros(n, _U)
    for i in range(GRAM):
        gram |= padded[i : i + n].astype(_U) << _U(8 * i)
    order = (mixed(gram) & _U(0xFFFFFFFF00000000)) | np.arange(n, dtype=_U)
    blocks = np.full(-(-n // width) * width, ~_U(0))
    blocks[:n] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    trigger = (np.minimum(back[:starts], ahead[width - 1 : width - 1 + starts]) & _U(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:starts]
    whole = np.arange(starts) + length <= edges[1:][text]
    valid = np.flatnonzero(whole)
    new = np.ones(len(valid), bool)
    new[1:] = (trigger[valid[1:]] != trigger[valid[:-1]]) | (text[valid[1:]] != text[valid[:-1]])
    at = np.flatnonzero(new)
    first = valid[at]
    last = valid[np.append(at[1:], len(valid)) - 1] if len(at) else first
    return Phrases(text[first], first, last, trigger[first], sums, length)


def _halves(p: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of half a window before and after each trigger; 0 where no window of the phrase holds it."""
    half = p.length // 2
    left, right = np.zeros(len(p.first), _U), np.zeros(len(p.first), _U)
    has = p.trigger - p.first >= half
    left[has] = p.hashes(p.trigger[has] - half, p.trigger[has])
    has = p.trigger - p.last < half
    right[has] = p.hashes(p.trigger[has], p.trigger[has] + half)
    return left, right


def _window_starts(p: Phrases, i: int, left: bool, right: bool) -> np.ndarray:
    """Starts of the phrase's windows that hold the half before or after the trigger."""
    starts = np.arange(p.first[i], p.last[i] + 1)
    before = p.trigger[i] - starts >= p.length // 2
    return starts[(before & left) | (~before & right)]


_FOUND = "key long, value long, row long, at int"


def _combined(key: np.ndarray, value: np.ndarray, row: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Settle keys that already have two values in this batch; only two of them go on as witnesses.

    Settled rows have no value, witnesses no row. So a key sends at most two rows on,
    however often the batch has it.
    """
    order = np.lexsort((value, key))
    key, value, row, at = key[order], value[order], row[order], at[order]
    begins = np.flatnonzero(np.diff(key, prepend=key[:1] ^ 1)) if len(key) else np.empty(0, np.int64)
    ends = np.append(begins[1:], len(key)) - 1 if len(begins) else begins
    several = value[begins] != value[ends]
    settled = np.repeat(several, ends - begins + 1)
    witness = np.concatenate([begins[several], ends[several]])
    n, w = len(key), len(witness)
    keys = np.where(settled, mixed(row.view(_U) + at.astype(_U)).view(np.int64), key)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([keys, key[witness]])),
            pa.array(np.concatenate([value, value[witness]]), mask=np.concatenate([settled, np.zeros(w, bool)])),
            pa.array(np.concatenate([row, np.zeros(w, np.int64)]), mask=np.arange(n + w) >= n),
            pa.array(np.concatenate([at, np.zeros(w, at.dtype)]).astype(np.int32)),
        ],
        ["key", "value", "row", "at"],
    )


def _shared(found: DataFrame) -> DataFrame:
    """``row`` and ``at`` of all keys that have more than one value."""
    key = Window.partitionBy("key")
    spread = found.select("*", F.min("value").over(key).alias("low"), F.max("value").over(key).alias("high"))
    return spread.where("row is not null and (value is null or low < high)").select("row", "at")


def _phrase_keys(length: int):
    """Per phrase: its hash, and the hashes of its halves, each with what may differ between equal keys."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _U(TaskContext.get().partitionId()) << _U(40)
        for batch in batches:
            rows = batch["row"].to_numpy()
            parts = []
            for first, data, edges in text_bytes(batch["text"]):
                p = parse(data, edges, length)
                number = np.arange(len(p.text)) - np.searchsorted(p.text, p.text)
                parts.append((p.hashes(p.first, p.last + length), *_halves(p), rows[first + p.text], number))
            if not parts:
                continue
            phrase, left, right, row, number = map(np.concatenate, zip(*parts))
            each = count + np.arange(len(phrase), dtype=_U)  # counts compress better than hashes
            count += _U(len(phrase))
            _, once = np.unique(phrase, return_index=True)  # equal phrases have equal halves
            has_left, has_right = once[left[once] != 0], once[right[once] != 0]
            key = np.concatenate([phrase, left[has_left] + _U(LEFT), right[has_right] + _U(RIGHT)])
            value = np.concatenate([each, phrase[has_left], phrase[has_right]])
            who = np.concatenate([np.arange(len(phrase)), has_left, has_right])
            kind = np.repeat([REPEATED, LEFT, RIGHT], [len(phrase), len(has_left), len(has_right)])
            yield _combined(key.view(np.int64), value.view(np.int64), row[who], 3 * number[who] + kind)

    return keys


def _marks(p: Phrases, flags: list[np.ndarray]) -> np.ndarray:
    """Which phrases are repeated, share their left half, and share their right half."""
    marks = np.zeros((len(p.first), 3), bool)
    begins = np.searchsorted(p.text, np.arange(len(flags)))
    for begin, at in zip(begins, flags):
        marks[begin + at // 3, at % 3] = True
    return marks


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [v.values.to_numpy() if v.is_valid else np.empty(0, np.int32) for v in column]


def _window_keys(length: int):
    """The windows that different phrases may share: their hash, and their start within the text."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, flags = batch["row"].to_numpy(), _lists(batch["flags"])
            for first, data, edges in text_bytes(batch["text"]):
                p = parse(data, edges, length)
                marks = _marks(p, flags[first : first + len(edges) - 1])
                some = np.flatnonzero(marks[:, LEFT] | marks[:, RIGHT])
                starts = [_window_starts(p, i, marks[i, LEFT], marks[i, RIGHT]) for i in some]
                of = np.repeat(some, [len(s) for s in starts])
                start = np.concatenate([*starts, np.empty(0, np.int64)]).astype(np.int64)
                row = rows[first + p.text[of]]
                at = start - edges[p.text[of]]
                value = count + np.arange(len(row))
                count += len(row)
                yield _combined(p.hashes(start, start + length).view(np.int64), value, row, at)

    return keys


def _runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    change = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
    return change[::2], change[1::2]


def _cut(length: int):
    """Remove what is marked: whole phrases by number, other passages by their first and last window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, windows = _lists(batch["flags"]), _lists(batch["windows"])
            for first, data, edges in text_bytes(batch["text"]):
                texts = len(edges) - 1
                change = np.zeros(len(data) + 1, np.int32)
                if any(len(f) for f in flags[first : first + texts]):
                    p = parse(data, edges, length)
                    whole = _marks(p, flags[first : first + texts])[:, REPEATED]
                    np.add.at(change, p.first[whole], 1)
                    np.add.at(change, p.last[whole] + length, -1)
                for begin, spans in zip(edges, windows[first : first + texts]):
                    np.add.at(change, begin + spans[::2], 1)
                    np.add.at(change, begin + spans[1::2] + length, -1)
                covered = np.cumsum(change)[:-1] > 0
                spans, kept = [], []
                for low, high in zip(edges[:-1], edges[1:]):
                    begins, ends = _runs(covered[low:high])
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(begins, ends)])
                    kept.append(data[low:high][~covered[low:high]].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first : first + texts], pa.array(np.diff(edges)), pa.array(spans, kind),
                     pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    return cut


def _beside(texts: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """Join per-text lists to the texts; the lists travel to the texts while they are small."""
    size = lists.agg(F.count("*").alias("rows"), F.sum(F.size(column)).alias("entries")).first()
    if size.rows <= BROADCAST_ROWS and (size.entries or 0) <= BROADCAST_VALUES:
        lists = F.broadcast(lists)
    return texts.join(lists, "row", how)


def remove_repeated_passages(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are UTF-8 bytes; both occurrences go, also within one text and where they
    overlap; strings never reach across texts. Returns ``doc_id``, ``n_bytes``,
    ``removed`` (start and end of each removed run, in bytes) and ``kept`` (the other
    bytes; a cut may fall inside a character).

    Null texts are empty. Texts shorter than ``length`` stay whole. Repeated rows are
    copies of each other and lose what they share, that is everything if they are long
    enough. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text).withColumn(
        "row", F.xxhash64("doc_id", "text")
    )
    phrases = texts.select("row", "text").mapInArrow(_phrase_keys(length), _FOUND)
    flags = stored(_shared(phrases).groupBy("row").agg(F.collect_set("at").alias("flags")), "phrase-flags")

    partly = flags.where(F.exists("flags", lambda f: f % 3 != REPEATED))
    open_texts = _beside(texts, partly, "flags", "inner")
    windows = open_texts.select("row", "text", "flags").mapInArrow(_window_keys(length), _FOUND)
    # windows that start less than a window apart cover all bytes between them
    near = _shared(windows).groupBy("row", F.floor(F.col("at") / length)).agg(
        F.array(F.min("at"), F.max("at")).alias("ends")
    )
    ends = stored(near.groupBy("row").agg(F.flatten(F.collect_list("ends")).alias("windows")), "shared-windows")

    marked = _beside(_beside(texts, flags, "flags", "left"), ends, "windows", "left")
    return marked.select("doc_id", "text", "flags", "windows").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as counts and a checksum."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
