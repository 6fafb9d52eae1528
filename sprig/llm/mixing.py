"""Mix sources to target weights by repeating documents a random number of times.

A source that should fill more of the mix than it holds has its documents repeated,
one that should fill less has some left out. Each document's count is drawn from a
Poisson distribution whose mean is the source's repetition rate, so expected sizes
meet the targets exactly. The draw inverts the distribution at a hash of the
document's id (of its text where it has none): no document depends on another, and a task that runs again draws the
same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.columns import free_name
from sprig.sources.tables import read_table

BROADCAST_SOURCES = 100_000


def unit_interval(hashed: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.pmod(hashed, F.lit(2**53)) / F.lit(float(2**53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities for the counts 0, 1, 2, ... up to far beyond the mean.

    Terms are summed as logarithms, so large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(
        (-rate).alias("log_term"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps")
    )

    def add(state: Column, n: Column) -> Column:
        log_term = state["log_term"] + F.ln(rate) - F.ln(n.cast("double"))
        total = state["total"] + F.exp(log_term)
        steps = F.concat(state["steps"], F.array(total))
        return F.struct(log_term.alias("log_term"), total.alias("total"), steps.alias("steps"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(rate > 0, drawn).otherwise(F.array(F.lit(1.0).cast("double")))


def repetition_rates(
    sizes: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5
) -> DataFrame:
    """Mean repetitions for each source so that the mix has its target shares and today's total size.

    ``sizes`` has ``source`` and ``size``. ``weights`` gives the shares (any positive
    scale; a source not named gets none). Without them a source's share is its size to
    the ``power``: 1 leaves the mix as it is, 0 makes all sources equal.
    """
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(float(power)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(named[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    weighed = sizes.where(F.col("size") > 0).withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = float(total["size"] or 0) / total["weight"] if total["weight"] else 0.0
    return weighed.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    power: float = 0.5,
    seed: int = 7,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    copy_column: str = "copy",
) -> DataFrame:
    """Repeat or leave out documents so that sources fill their target shares of the text.

    Returns the input's columns and ``copy_column`` (from 1; an input column of that
    name is replaced), in a random order over all partitions. Sizes are counted in
    characters.

    Documents with a null source form a source of their own (never one named in
    ``weights``). A source without any text has no share to fill; its documents are
    kept once. Rows that share an id are drawn alike; rows without an id are told apart
    by their text. An empty table stays empty.
    """
    sized = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_column), F.lit(0))).cast("double").alias("size")
    )
    key, steps, count, place = (free_name(docs, n) for n in ("_mix_source", "_mix_steps", "_mix_count", "_mix_place"))
    rates = repetition_rates(sized, weights, power)
    drawn_by = rates.select(F.struct("source").alias(key), poisson_steps(F.col("rate")).alias(steps))
    if drawn_by.count() <= BROADCAST_SOURCES:
        drawn_by = F.broadcast(drawn_by)

    def hashed(salt: int, *more: Column) -> Column:
        named = F.xxhash64(F.lit(salt), F.col(id_column), *more)
        return F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(salt), F.col(text_column), *more)).otherwise(named)

    drawn = F.size(F.filter(steps, lambda step: step <= unit_interval(hashed(seed))))
    joined = docs.withColumn(key, F.struct(F.col(source_column).alias("source"))).join(drawn_by, key, "left")
    counted = joined.withColumn(count, F.when(F.col(steps).isNull(), 1).otherwise(drawn))
    repeated = counted.where(F.col(count) > 0).withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col(count))))
    columns = [c for c in docs.columns if c != copy_column]
    shuffled = repeated.select(*columns, copy_column, hashed(seed + 1, F.col(copy_column)).alias(place))
    return shuffled.repartition(place).sortWithinPartitions(place).drop(place)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed so that each fills a share in proportion to the root of its size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
