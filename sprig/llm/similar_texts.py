"""Groups of texts whose sets of word shingles are nearly equal, found exactly.

Two sets are linked if their common shingles make up at least a given share of all
of theirs. The share bounds how many shingles can be in one set only. So if the
shingle domain is cut into enough parts, linked sets must agree on some of the parts
as a whole, and a hash of those parts is a signature that both have:

1. sets of similar size share a band; in each band the bound, hence the number of
   parts and the subsets of parts to hash, is fixed (see :func:`signatures`);
2. shingles that very many texts have, such as those of a licence, are left out of the
   parts: linked sets still differ in no more shingles, and unlike ones rarely meet;
3. linked sets share many signatures, unlike ones at most a few by chance. So each set
   can do without some of its signatures, and those that most texts have are dropped
   (see :func:`_candidates`); otherwise chance would tie more and more texts of a
   growing corpus together;
4. texts that still share a signature are candidates; candidates form clusters;
5. large clusters are taken apart by short bit maps, whose distance never exceeds that
   of the sets;
6. within a cluster, sets are compared exactly, in blocks of bounded size;
7. links between texts give the final groups.

Equal sets count as one from the start, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.columns import free_name
from sprig.operators.components import connected_components
from sprig.llm.shingles import in_parts, mixed, shingle_sets
from sprig.sources.tables import read_table, stored

BLOCK_SHINGLES = 200_000
BLOCK_MAPS = 8_000
BROADCAST_ROWS = 1_000_000
SLOT_BITS = 22
FREQUENT_SHARE = 0.0003
KINDS = 4
_SMALL = 6
_U = np.uint64


class Bands:
    """Size bands, and how the domain is cut for each, for one similarity threshold."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.ends = [0]  # band i holds the sizes above ends[i] up to ends[i + 1]

    def _grow(self, size: int) -> None:
        while self.ends[-1] < size:
            self.ends.append(max(self.ends[-1] + 1, int(self.ends[-1] / self.threshold**2)))

    def differences(self, band: int) -> int:
        """Most shingles that can be in one only of two linked sets up to the band's largest size."""
        return int(2 * self.ends[band + 1] * (1 - self.threshold) / (1 + self.threshold))

    def of(self, size: int) -> list[int]:
        """The bands in which a set of this size can meet a linked one at least as large."""
        self._grow(int(size / self.threshold) + 1)
        own = int(np.searchsorted(self.ends, size)) - 1
        above = int(size / self.threshold) > self.ends[own + 1]
        return [own, own + 1] if above else [own]


@lru_cache(maxsize=4096)
def _subsets(differences: int) -> tuple[int, np.ndarray, int]:
    """Number of parts, the parts that make up each signature, and how many signatures can be spared.

    With few differences, all pairs of parts; as three parts have no difference, three
    pairs agree. With more, every part by itself; there are a third more parts than it
    takes for one without a difference.
    """
    if differences <= _SMALL:
        parts = differences + 3
        return parts, np.array(list(combinations(range(parts), 2))), 2
    spare = 2 + (differences + 1) // 3
    parts = differences + 1 + spare
    return parts, np.arange(parts)[:, None], spare


def _parts(shingles: np.ndarray, differences: int, salt: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the subsets of parts, which of them are empty, and how many can be spared."""
    parts, subsets, spare = _subsets(differences)
    edges = (np.arange(parts + 1, dtype=float) / parts * 2.0**64)[1:-1].astype(_U)
    at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mixed(shingles))])
    content = mixed(sums[at[1:]] - sums[at[:-1]] + np.arange(parts, dtype=_U))
    weights = np.arange(1, 2 * subsets.shape[1], 2, dtype=_U)
    return mixed((content[subsets] * weights).sum(1) + _U(salt)), np.diff(at)[subsets].sum(1) == 0, spare


def _slots(shingles: np.ndarray) -> np.ndarray:
    """The slot in which each shingle's occurrences are counted."""
    return (mixed(shingles) >> _U(64 - SLOT_BITS)).astype(np.int64)


def spared_signatures(
    shingles: np.ndarray, bands: Bands, frequent: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of a sorted set, and how many can be dropped of each kind.

    ``frequent`` marks the slots whose shingles do not count. Parts without any shingle are
    alike in texts that have nothing in common, so they make no signature. That loses no
    link as long as one of the two sets has no more of them than can be spared: then the
    sets agree in a part that holds something. A set with more of them has further
    signatures, in which all shingles count, and empty parts too if there are many.

    The last two bits of a signature are its kind: by band, and by which shingles count.
    Linked sets that differ share more signatures of some kind than either can drop.
    """
    rare = shingles if frequent is None else shingles[~frequent[_slots(shingles)]]
    found, spared = [np.empty(0, _U)], np.zeros(KINDS, np.int32)

    def add(counted: np.ndarray, differences: int, salt: int, with_empty: bool) -> bool:
        hashes, empty, spare = _parts(counted, differences, salt)
        many = int(empty.sum()) > spare
        kept = hashes if many and with_empty else hashes[~empty]
        found.append(kept & ~_U(KINDS - 1) | _U(salt % KINDS))
        spared[salt % KINDS] = max(0, spare - int(empty.sum()))
        return many

    for band in bands.of(len(shingles)):
        differences = bands.differences(band)
        if differences and add(rare, differences, 2 * band, False):  # without differences, only equal sets are linked
            add(shingles, differences, 2 * band + 1, True)
    return np.concatenate(found).view(np.int64), spared


def signatures(shingles: np.ndarray, bands: Bands, frequent: np.ndarray | None = None) -> np.ndarray:
    """The hashes of :func:`spared_signatures`; linked sets that differ have one in common."""
    return spared_signatures(shingles, bands, frequent)[0]


def frequent_slots(docs: DataFrame, words: int) -> np.ndarray:
    """Which slots hold shingles of at least about ``FREQUENT_SHARE`` of the texts, as packed bits.

    Every text is counted. A task reports the slots that are frequent in its own texts,
    which a slot that is frequent overall must be somewhere.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(1 << SLOT_BITS, np.int32), 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"], words):
                np.add.at(counts, _slots(shingles), 1)
            texts += len(batch)
        often = np.flatnonzero(counts >= max(2, FREQUENT_SHARE / 2 * texts))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *often], pa.int32()), pa.array([texts, *counts[often]], pa.int64())], ["slot", "n"]
        )

    totals = docs.select("text").mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    totals = stored(totals, "slot-counts")
    texts = totals.where("slot = -1").agg(F.max("n")).first()[0] or 0
    least = max(2.0, FREQUENT_SHARE * texts)
    found = totals.where((F.col("slot") >= 0) & (F.col("n") >= least)).select("slot").toArrow()  # at most all slots
    marked = np.zeros(1 << SLOT_BITS, bool)
    marked[found["slot"].to_numpy()] = True
    return np.packbits(marked)


def set_hash(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True) + _U(len(shingles))).view(np.int64)[0])


def _signed_sets(docs: DataFrame, words: int, threshold: Fraction, frequent: np.ndarray) -> DataFrame:
    """Per text: a hash of its set, the set's size, its signatures and how many it can spare of each kind.

    Columns besides ``text`` stay. Of equal sets within a batch, only the first has both.
    """

    keys = [c for c in docs.columns if c != "text"]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, left_out = Bands(threshold), np.unpackbits(frequent).view(bool)
        nothing = np.empty(0, np.int64), np.empty(0, np.int32)

        def lists(values: list[np.ndarray]) -> pa.Array:
            ends = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([values[0][:0], *values])))

        for batch in batches:
            seen = set()
            for part in in_parts(batch):
                sizes, nodes, found = [], [], []
                for shingles in shingle_sets(part["text"], words):
                    node = set_hash(shingles)
                    new = len(shingles) > 0 and node not in seen
                    seen.add(node)
                    sizes.append(len(shingles))
                    nodes.append(node)
                    found.append(spared_signatures(shingles, bands, left_out) if new else nothing)
                yield pa.RecordBatch.from_arrays(
                    [*(part[k] for k in keys), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     lists([s for s, _ in found]), lists([n for _, n in found])],
                    [*keys, "n_shingles", "node", "signatures", "spared"],
                )

    found = "n_shingles long, node long, signatures array<long>, spared array<int>"
    return docs.mapInArrow(signed, ", ".join([*(f"{k} long" for k in keys), found]))


def _candidates(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that tie sets together which may be linked.

    Signatures are ordered by how many sets have them, and each set drops as many of its
    most common ones as it can spare. Of the signatures that two linked sets share, the
    rarest comes before more shared ones than either set drops, so both keep it. Sets
    without near copies share too few signatures, by chance, to keep one. ``sets`` are the
    same sets; their signatures are not read.
    """
    alike = Window.partitionBy("signature")
    rows = signed.select(F.explode("signatures").alias("signature"), "node")
    once = rows.withColumn("before", F.lag("node").over(alike.orderBy("node"))).where("before is null or before != node")
    shared = once.select("signature", "node", F.count("*").over(alike).alias("sets")).where("sets > 1")
    spared = sets.where(F.size("spared") > 0).select("node", "spared").distinct()
    kind = F.col("signature").bitwiseAND(KINDS - 1).cast("int")
    commonest = Window.partitionBy("node", "kind").orderBy(F.desc("sets"), "signature")
    placed = shared.join(spared, "node").withColumn("kind", kind).withColumn("place", F.row_number().over(commonest))
    kept = placed.where(F.col("place") > F.get("spared", "kind")).select("signature", "node")
    return kept.select(F.col("node").alias("a"), F.min("node").over(alike).alias("b")).where("a != b")


def linked_roots(nodes: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set the smallest node that links within these sets lead to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        dense = np.zeros((len(sets), width), np.float32)
        dense[owner[a:b], column[a:b] - low] = 1
        common += dense @ dense.T
    union = sizes[:, None] + sizes[None] - common
    linked = common * float(threshold.denominator) >= union * float(threshold.numerator)
    return _least_reached(nodes, linked)


def _least_reached(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each node the smallest one that the links lead to."""
    np.fill_diagonal(linked, True)
    roots = np.argsort(np.argsort(nodes, kind="stable"), kind="stable")
    by_rank = np.sort(nodes)
    while True:
        lower = np.array([roots[row].min() for row in linked])
        if (lower == roots).all():
            return by_rank[roots]
        roots = lower


def parity_map(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Per bit, whether an odd number of shingles falls on it, as 64-bit words.

    A shingle that only one of two sets has changes one bit, so the maps differ in no
    more bits than the sets in shingles.
    """
    count = np.bincount((mixed(shingles) % _U(bits)).astype(np.int64), minlength=bits)
    return np.packbits(count.astype(np.uint8) & 1).view(np.uint64)


def _maybe_linked(sizes: np.ndarray, maps: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Pairs whose maps differ in no more bits than linked sets may in shingles."""
    share = float((1 - threshold) / (1 + threshold))
    near = np.empty((len(sizes), len(sizes)), bool)
    for low in range(0, len(sizes), 256):
        distance = np.zeros((min(256, len(sizes) - low), len(sizes)), np.int32)
        for word in maps.T:
            distance += np.bitwise_count(word[low : low + 256, None] ^ word)
        near[low : low + 256] = distance <= (sizes[low : low + 256, None] + sizes) * share + 1e-6
    return near


def _split_clusters(docs: DataFrame, members: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Edges ``a``, ``b`` that hold the texts together which may be linked, within each cluster and size band."""
    schema = "cluster long, blocks int, band int, node long, size int, map binary"

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(threshold)
        for batch in (part for whole in batches for part in in_parts(whole)):
            rows = []
            keys = zip(*(batch[c].to_pylist() for c in ("cluster", "blocks", "node")))
            for (cluster, blocks, node), shingles in zip(keys, shingle_sets(batch["text"], words)):
                if set_hash(shingles) == node:
                    for band in bands.of(len(shingles)):
                        bits = 64 * (bands.ends[band + 1] // 32 + 1)
                        rows.append((cluster, blocks, band, node, len(shingles), parity_map(shingles, bits).tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["cluster", "blocks", "band", "node", "size", "map"]
            )

    def compared(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        maps = np.frombuffer(b"".join(group["map"].to_pylist()), np.uint64).reshape(len(nodes), -1)
        roots = _least_reached(nodes, _maybe_linked(group["size"].to_numpy().astype(float), maps, threshold))
        other = roots != nodes
        return pa.table({"a": nodes[other], "b": roots[other]})

    maps = docs.join(members, "doc_id").select("cluster", "blocks", "node", "text").mapInArrow(mapped, schema)
    return _block_pairs(maps, "cluster", "band").applyInArrow(compared, "a long, b long")


def _block_pairs(rows: DataFrame, *keys: str) -> GroupedData:
    """Deal each group's rows into its number of blocks, and give every pair of blocks a group of its own."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    pairs = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    return pairs.drop("own", "other", "blocks").groupBy(*keys, "i", "j")


def _links(docs: DataFrame, members: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each cluster, enough to connect what is linked.

    A cluster with many shingles is cut into blocks, and each pair of blocks is compared.
    """
    schema = "node long, cluster long, blocks int, shingles array<long>"

    def reshingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole)):
            sets = list(shingle_sets(batch["text"], words))
            same = np.array([set_hash(s) == n for s, n in zip(sets, batch["node"].to_pylist())], bool)
            batch = batch.filter(pa.array(same))  # another text of a repeated id is not this member
            sets = [s.view(np.int64) for s, ok in zip(sets, same) if ok]
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate([*sets, np.empty(0, np.int64)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["cluster"], batch["blocks"], lists], ["node", "cluster", "blocks", "shingles"]
            )

    def compared(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        sets = [s.values.to_numpy() for s in group["shingles"]]
        roots = linked_roots(nodes, sets, threshold)
        other = roots != nodes
        return pa.table({"a": nodes[other], "b": roots[other]})

    sets = docs.join(members, "doc_id").select("node", "cluster", "blocks", "text").mapInArrow(reshingled, schema)
    return _block_pairs(sets, "cluster").applyInArrow(compared, "a long, b long")


def _sized(clusters: DataFrame, examples: DataFrame) -> DataFrame:
    """Members of each cluster, with the cluster's number of texts and of shingles."""
    members = clusters.withColumnRenamed("root", "cluster").join(examples, "node")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("size"))
    return stored(members.join(sizes, "cluster"), "clustered")


def _near(members: DataFrame, blocks: Column) -> DataFrame:
    """What the texts are joined with; it travels to the texts while it is small."""
    keys = members.select("doc_id", "node", "cluster", blocks)
    return F.broadcast(keys) if members.count() <= BROADCAST_ROWS else keys


def _grouped(texts: DataFrame, words: int, share: Fraction) -> DataFrame:
    """The ``root`` of each text's group, null for texts without words, and ``n_shingles``.

    ``texts`` has ``doc_id`` and ``text``; other columns, all of them long, stay.
    """
    keys = [c for c in texts.columns if c != "text"]
    with_signatures = _signed_sets(texts, words, share, frequent_slots(texts, words))
    signed = stored(with_signatures.drop("signatures"), "signed-sets")  # signatures take more room than the texts
    texts = texts.select("doc_id", "text")

    clusters = connected_components(_candidates(with_signatures, signed))
    examples = signed.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    members = _sized(clusters, examples)
    large = F.col("size") > BLOCK_SHINGLES
    maps = F.ceil(F.col("texts") / BLOCK_MAPS).cast("int").alias("blocks")
    parts = connected_components(_split_clusters(texts, _near(members.where(large), maps), words, share))
    small = members.where(~large).select("node", F.col("cluster").alias("root"))
    members = _sized(small.unionByName(parts), examples)
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks")
    groups = connected_components(_links(texts, _near(members, blocks), words, share))

    placed = signed.select(*keys, "n_shingles", "node").join(groups, "node", "left").select(
        *keys, "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root"),
    )
    return stored(placed, "grouped-texts")


def similar_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Put every document into its group of near copies.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to. Two documents are linked if at least ``threshold`` of their distinct
    ``words``-word shingles are common to both; case is ignored for A-Z.

    A text with fewer words counts as one shingle. Null, empty and blank texts have none
    and stay alone. Rows that repeat an id keep their own row each; rows with a null id
    are left out. An empty table gives an empty result; other columns are ignored.
    Shingles and sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    placed = _grouped(texts.where(F.col("doc_id").isNotNull()), words, Fraction(str(threshold)))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document, the one with the smallest ``doc_id``, of each group of near copies.

    See :func:`similar_groups`. Different texts that share a ``doc_id`` are documents of
    their own; of rows that repeat both one stays. Documents without an id or without
    words all stay.
    """
    hashed = free_name(docs, "_text_hash")
    row = ["doc_id", hashed]
    docs = docs.withColumn(hashed, F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), hashed, "text")
    placed = _grouped(texts.where(F.col("doc_id").isNotNull()), words, Fraction(str(threshold)))
    first = placed.where("root is not null").groupBy("root").agg(F.min(F.struct(*row)).alias("first"))
    copies = placed.join(first, "root").where(F.struct(*row) != F.col("first"))
    extra = stored(copies.select(*row).distinct(), "extra-copies")
    kept = docs.join(F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra, row, "left_anti")
    repeated = placed.groupBy(*row).count().where("count > 1").select(*row)
    if not repeated.isEmpty():
        single = kept.join(repeated, row, "left_anti")
        kept = single.unionByName(kept.join(repeated, row, "left_semi").dropDuplicates(row))
    return kept.drop(hashed)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, threshold=0.9)
