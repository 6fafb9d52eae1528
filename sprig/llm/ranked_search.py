"""Rank all documents for many queries by how often they hold the queries' rarer terms.

Documents are searched where they lie: each task holds some of them, keeps the best
found for every query, and a last step merges these. Within a task, a query's terms
have lists of documents, few of them long:

1. term at a time, the short lists are added up into one list of partial scores;
2. document at a time, that list and the long ones are gone through together, in ranges
   of documents. Each list has a bound for every range. Ranges whose bounds together
   cannot reach the best scores found so far are skipped.

Scores are exact whole numbers, so the result does not depend on how documents are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.shingles import text_bytes, word_hashes
from sprig.sources.tables import read_table, stored

PAIRS_PER_PASS = 2_000_000
BLOCK_DOCUMENTS = 8192
RANGE = 128
RANGES_AT_ONCE = 8
LONG_SHARE = 1 / 8
# Characters between terms: all of ASCII but digits and letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Queries:
    """Queries as lists of terms, which are places in the sorted ``vocabulary`` of term hashes."""

    ids: np.ndarray
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text the hashes of its terms, repeats included."""
    for _, data, edges in text_bytes(texts):
        hashes, before = word_hashes(data, edges, _BETWEEN)
        yield from (hashes[a:b].view(np.int64) for a, b in zip(before[:-1], before[1:]))


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: ``item_id`` and ``term``, a hash."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([np.unique(t) for t in _terms(batch["text"])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["item_id"], terms], ["item_id", "terms"])

    found = queries.mapInArrow(distinct, "item_id long, terms array<long>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def _gathered(pairs: DataFrame) -> Queries:
    """Bring one pass's queries together."""
    rows = pairs.toArrow().sort_by([("item_id", "ascending"), ("term", "ascending")])
    ids, terms = rows["item_id"].to_numpy(), rows["term"].to_numpy()
    vocabulary = np.unique(terms)
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return Queries(ids[starts], np.split(np.searchsorted(vocabulary, terms), starts[1:]), vocabulary)


def document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms and which of ``vocabulary`` it has how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for found in _terms(batch["text"]):
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known, times = np.unique(at[vocabulary[at] == found], return_counts=True)
                sizes.append(len(found))
                ends.append(ends[-1] + len(known))
                terms.append(known)
                counts.append(times)
            lists = (
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*v, np.empty(0, int)]), pa.int32()))
                for v in (terms, counts)
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"]
            )

    return docs.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Best:
    """The best documents found for one query."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort([ids, -scores])[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Documents of one task with their terms' lists, each entry with what it adds to a score."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_vocabulary: int):
        self.ids = ids
        order = np.lexsort([docs, terms])
        self.docs, self.gains = docs[order], gains[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_vocabulary + 1))
        self.ranges = -(-len(ids) // RANGE)
        self.partial = np.zeros(self.ranges * RANGE, np.int64)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _spread(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A long list as one gain per document, and its bound for each range."""
        if term not in self.long:
            gains = np.zeros(self.ranges * RANGE, np.int64)
            part = slice(self.starts[term], self.starts[term + 1])
            gains[self.docs[part]] = self.gains[part]
            gains = gains.reshape(-1, RANGE)
            self.long[term] = gains, gains.max(1)
        return self.long[term]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the block's documents that are among the best for a query with these terms."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        is_long = sizes > LONG_SHARE * len(self.ids)
        short = [slice(self.starts[t], self.starts[t + 1]) for t in terms[~is_long & (sizes > 0)]]
        touched = np.concatenate([*(self.docs[s] for s in short), np.empty(0, np.int64)])
        np.add.at(self.partial, touched, np.concatenate([*(self.gains[s] for s in short), np.empty(0, np.int64)]))
        lists = [self._spread(t) for t in terms[is_long]]
        partial = self.partial.reshape(-1, RANGE)
        lists.append((partial, partial.max(1)))
        bounds = np.sum([bound for _, bound in lists], axis=0)
        at = 0
        while len(ahead := at + np.flatnonzero(bounds[at:] >= best.least)[:RANGES_AT_ONCE]):
            scores = np.sum([gains[ahead] for gains, _ in lists], axis=0).ravel()
            docs = (ahead[:, None] * RANGE + np.arange(RANGE)).ravel()
            reached = scores >= best.least  # at least 1, which places beyond the last document never have
            best.add(scores[reached], self.ids[docs[reached]])
            at = int(ahead[-1]) + 1
        self.partial[touched] = 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches as tables of ``BLOCK_DOCUMENTS`` rows, the last one smaller."""
    waiting, rows = [], 0
    for batch in batches:
        for first in range(0, len(batch), BLOCK_DOCUMENTS):
            part = batch.slice(first, BLOCK_DOCUMENTS)
            if rows + len(part) > BLOCK_DOCUMENTS:
                yield pa.Table.from_batches(waiting)
                waiting, rows = [], 0
            waiting.append(part)
            rows += len(part)
    if rows:
        yield pa.Table.from_batches(waiting)


def _search(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, total_terms: int, k: int) -> DataFrame:
    """The best documents of every task for each query."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        for table in _blocks(batches):
            terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
            docs = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy(zero_copy_only=False))
            terms, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * table["n_terms"].to_numpy() * documents // total_terms
            gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[docs]))
            block = Block(table["doc_id"].to_numpy(), docs, terms, gains, len(queries.vocabulary))
            for wanted, so_far in zip(queries.terms, best):
                block.search(wanted, so_far)
        sizes = [len(b.ids) for b in best]
        columns = [np.repeat(queries.ids, sizes), *(np.concatenate([*(getattr(b, c) for b in best)]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(found, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters, digits and anything outside ASCII; case
    is ignored for A-Z. A term counts the more, the fewer documents hold it and the more
    often it occurs in a document, less so in a long one. Only documents with a score above
    0 are ranked; equal scores go by ``doc_id``.

    Null and empty texts have no terms, and a query without terms finds nothing. Queries
    that share an id are one query with all their terms. Rows of ``docs`` that repeat are
    documents of their own. Rows without an id are left out on both sides. Queries are
    dealt into passes of bounded size, so any number of them will do.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    pairs = stored(query_terms(asked), "query-terms")
    passes = max(1, -(-pairs.count() // PAIRS_PER_PASS))
    ranked = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        wanted = _gathered(pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number))
        if not len(wanted.ids):
            continue
        counted = stored(document_terms(texts, wanted.vocabulary), "document-terms")
        documents, total_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not documents:
            continue
        holding = np.zeros(len(wanted.vocabulary), np.int64)
        spread = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per query term
        holding[spread["term"].to_numpy()] = spread["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        ranked = ranked.unionByName(_search(counted, wanted, weights, documents, total_terms, k))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
