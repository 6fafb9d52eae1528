"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up what each word says by itself. Toxicity often lies in what
stands together, such as an insult and the mention of a group. A factorization machine
gives every term a weight and a short vector, and adds the product of the vectors for
each pair of terms in a text, so it learns pairs it has rarely seen.

Terms are the distinct words of a text and their first letters, which catch inflected
forms, hashed into a fixed number of slots. The model holds the terms that occur clearly
more or less often in toxic texts, and besides them the most frequent ones, whatever they
say by themselves: two terms can each be harmless and toxic together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.sources.tables import read_table

SLOTS = 1 << 20
STEMS = (4, 5)
MAX_TRAINING_TEXTS = 20_000
MAX_TERMS = 20_000
MAX_FREQUENT_TERMS = 2_000
COMMON_SHARE = 0.25
LEAST_EVIDENCE = 10.0
SLICE_TERMS = 200_000
THRESHOLD = 0.3
CACHED_WORDS = 300_000
_WORD = re.compile(r"\w+")


def term_slots(word: str) -> tuple[int, ...]:
    """Slots of a lower-case word and of its first letters."""
    stems = [f"{word[:n]}\0{n}" for n in STEMS if len(word) > n]
    return tuple(zlib.crc32(t.encode("utf-8", "replace")) % SLOTS for t in (word, *stems))


@dataclass(frozen=True)
class TermModel:
    """Bias, and for each chosen slot its weight and its vector."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probabilities for texts whose chosen terms (positions in ``slots``) lie end to end."""
        values = np.column_stack([self.weights, self.vectors]).astype(np.float32)
        found = [_outputs(self.bias, values[part], at)[0] for _, part, at in _slices(terms, ends)]
        return _probability(np.concatenate([*found, np.empty(0)]))


def _slices(terms: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Texts in groups of about ``SLICE_TERMS`` terms: which texts, their terms, and where each text ends in these."""
    first = 0
    while first < len(ends):
        start = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + SLICE_TERMS, "right")))
        yield slice(first, last), terms[start : ends[last - 1]], ends[first:last] - start
        first = last


def _outputs(bias: float, rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of texts from their terms' weights and vectors, and each text's sums of these."""
    sizes = np.diff(ends, prepend=0)
    full = sizes > 0
    sums, squares = np.zeros((len(ends), rows.shape[1]), np.float32), np.zeros(len(ends), np.float32)
    if len(rows):
        starts = (ends - sizes)[full]
        sums[full] = np.add.reduceat(rows, starts, axis=0)
        squares[full] = np.add.reduceat((rows[:, 1:] ** 2).sum(1), starts)
    return bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, sums


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _chosen_terms(terms: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slots whose share of toxic texts differs clearly from the average, and frequent ones.

    The first by a likelihood-ratio test. A slot in more than ``COMMON_SHARE`` of the texts
    needs that test: what stands next to everything makes no telling pair.
    """
    with_toxic, total = np.zeros(SLOTS), np.zeros(SLOTS)
    for texts, part, at in _slices(terms, ends):
        total += np.bincount(part, minlength=SLOTS)
        with_toxic += np.bincount(part[np.repeat(toxic[texts], np.diff(at, prepend=0))], minlength=SLOTS)
    share = toxic.mean() if len(toxic) else 0.0
    seen = np.flatnonzero(total > 2)
    a, n = with_toxic[seen], total[seen]
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * (
            np.where(a > 0, a * np.log(a / (n * share)), 0)
            + np.where(n > a, (n - a) * np.log((n - a) / (n * (1 - share))), 0)
        )
    clear = np.flatnonzero(evidence >= LEAST_EVIDENCE)
    best = clear[np.argsort(-evidence[clear], kind="stable")[:MAX_TERMS]]
    rare = np.flatnonzero(n <= COMMON_SHARE * len(toxic))
    frequent = rare[np.argsort(-n[rare], kind="stable")[:MAX_FREQUENT_TERMS]]
    return np.union1d(seen[best], seen[frequent])


def fit_terms(
    terms: np.ndarray, ends: np.ndarray, toxic: np.ndarray,
    factors: int = 6, steps: int = 1000, batch: int = 256, penalty: float = 1e-4, seed: int = 3,
) -> TermModel:
    """Fit the model by gradient descent on batches of texts.

    The distinct slots of all texts lie end to end in ``terms``; the i-th text's end at
    ``ends[i]``. Batches go through the texts in the order given, again and again.
    """
    toxic = np.asarray(toxic) > 0
    slots = _chosen_terms(terms, ends, toxic)
    parts, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    position = np.full(SLOTS, -1, np.int32)
    position[slots] = np.arange(len(slots))
    for _, part, at in _slices(terms, ends):
        found = position[part]
        sizes.append(np.diff(np.concatenate([[0], np.cumsum(found >= 0)])[at], prepend=0))
        parts.append(found[found >= 0])
    terms, ends = np.concatenate(parts), np.cumsum(np.concatenate(sizes))
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    values = np.random.default_rng(seed).normal(0, 0.05, (len(slots) + 1, factors + 1)).astype(np.float32)
    values[:, 0] = 0
    values[-1] = 0  # the last row's weight is the bias
    values[-1, 0] = np.log(rate / (1 - rate))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    first = 0
    for step in range(1, steps + 1) if len(slots) else ():
        last = min(first + batch, len(ends))
        start = int(ends[first - 1]) if first else 0
        part, at = terms[start : ends[last - 1]], ends[first:last] - start
        rows = values[part]
        outputs, sums = _outputs(values[-1, 0], rows, at)
        error = ((_probability(outputs) - toxic[first:last]) / (last - first)).astype(np.float32)
        lengths = np.diff(at, prepend=0)
        slope = np.repeat(sums * error[:, None], lengths, axis=0) - rows * np.repeat(error, lengths)[:, None]
        slope[:, 0] = np.repeat(error, lengths)
        gradient = penalty * values
        gradient[-1] = 0
        gradient[-1, 0] = error.sum()
        for j in range(factors + 1):
            gradient[:-1, j] += np.bincount(part, slope[:, j], len(slots))
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        rate = 0.03 * min(1.0, 2 * (1 - step / steps))
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        first = last if last < len(ends) else 0
    return TermModel(float(values[-1, 0]), slots, values[:-1, 0].copy(), values[:-1, 1:].copy())


def _text_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [
            sorted({s for w in set(_WORD.findall((t.as_py() or "").lower())) for s in term_slots(w)})
            for t in batch["text"]
        ]
        slots = pa.array(slots, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([slots, batch["toxic"], batch["place"]], ["slots", "toxic", "place"])


def train_toxicity(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, seed: int = 3) -> TermModel:
    """Fit the model to labelled texts: ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    At most about ``max_texts`` rows, chosen by a hash of the text, are used; copies of
    a text count once. Without any toxic or any other text the model gives every text
    the same score.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    total = usable.count()
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    sample = usable.where(place < int(1_000_000 * min(1.0, max_texts / max(total, 1))))
    once = sample.groupBy("text").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    keyed = once.withColumn("place", F.xxhash64("text", F.lit(seed + 1)))
    rows = keyed.mapInArrow(_text_slots, "slots array<int>, toxic int, place long").toArrow().sort_by("place")
    slots = rows["slots"].combine_chunks()
    ends = np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return fit_terms(slots.flatten().to_numpy(), ends, rows["toxic"].to_numpy(), seed=seed)


def score_toxicity(docs: DataFrame, model: TermModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic, as ``score_column`` (replaced if there).

    Null and empty texts have no terms and get the model's base rate. All rows and other
    columns stay as they are.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        position = {int(s): i for i, s in enumerate(model.slots)}
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            terms, ends = [], []
            for text in texts:
                found: set[int] = set()
                for word in set(_WORD.findall(text.lower())) if text else ():
                    at = known.get(word)
                    if at is None:
                        at = tuple(position[s] for s in term_slots(word) if s in position)
                        if len(known) < CACHED_WORDS:
                            known[word] = at
                    if at:
                        found.update(at)
                terms.extend(sorted(found))
                ends.append(len(terms))
            yield pd.Series(model.scores(np.array(terms, np.int64), np.array(ends, np.int64)))

    return docs.withColumn(score_column, score(F.col(text_column)))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and toxicity labels of the documents that models may learn from."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
