"""Flower specimens without given groups: dense clusters, and the likeliest class where none is recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.operators.clustering import log_density_terms
from sprig.operators.components import connected_components
from sprig.plans.flowers import FEATURES, SPECIES_CODES, complete, repaired_species, samples
from sprig.sources.tables import stored

NEAR_CM = 0.45
LEAST_NEAR = 5
LEAST_NEAR_SHARE = 0.005


def _near_pairs(points: DataFrame, near: float) -> DataFrame:
    """Points closer than ``near``, themselves included: ``a``, ``b`` and the specimens at ``b``.

    Points are joined by grid cells as wide as ``near``, each with the cells around it. The
    side with the cells around has 81 rows a point, far more than its estimated size, so it
    must not be gathered in one place: both sides are sorted by cell and merged.
    """
    def cell(*steps: int) -> Column:
        return F.array(*[(F.floor(F.col(c) / near) + step).cast("int") for c, step in zip(FEATURES, steps)])

    around = [(i, j, k, m) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) for m in (-1, 0, 1)]
    left = points.select(F.col("point").alias("a"), F.array(*FEATURES).alias("x"), F.explode(F.array(*[cell(*s) for s in around])).alias("cell"))
    right = points.select(F.col("point").alias("b"), "n", F.array(*FEATURES).alias("y"), cell(0, 0, 0, 0).alias("cell"))
    distance = sum((F.get("x", i) - F.get("y", i)) ** 2 for i in range(len(FEATURES)))
    return left.hint("merge").join(right, "cell").where(distance < near**2).select("a", "b", "n")


def density_clusters(
    df: DataFrame, near: float = NEAR_CM, least: int = LEAST_NEAR, least_share: float = LEAST_NEAR_SHARE
) -> DataFrame:
    """``sample_id``, ``cluster`` and ``is_dense`` of every complete specimen.

    A specimen is dense if enough specimens are near it. Dense ones that are near each
    other, directly or by way of others, form a cluster; others join the first cluster of
    which a dense specimen is near, or none. Clusters are numbered by their dense specimens,
    most first. Specimens with equal measurements count as one point from the start, so the
    pairs grow with the different measurements, not with the specimens.
    """
    rows = complete(df).select("sample_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    points = stored(rows.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"), F.min("sample_id").alias("point")), "points")
    total = points.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = stored(_near_pairs(points, near), "near-points")
    dense = pairs.groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("around")).where(
        (F.col("around") >= least) & (F.col("around") >= least_share * total)
    ).select("point")
    # All points of a cell half as wide are near each other, so one of them stands for its dense ones.
    half = near / 2 * (1 - 1e-9)
    within = Window.partitionBy(*[F.floor(F.col(c) / half) for c in FEATURES])
    dense = stored(dense.join(points, "point").select("point", "n", F.min("point").over(within).alias("head")), "dense-points")
    to_dense = pairs.select("a", "b").join(dense.select(F.col("point").alias("b"), F.col("head").alias("head_b")), "b")
    ends = to_dense.join(dense.select(F.col("point").alias("a"), F.col("head").alias("head_a")), "a")
    edges = ends.select(F.col("head_a").alias("a"), F.col("head_b").alias("b")).distinct()
    roots = connected_components(edges).withColumnRenamed("node", "head")
    members = dense.join(roots, "head", "left").withColumn("root", F.coalesce("root", "head"))
    sizes = members.groupBy("root").agg(F.sum("n").alias("n"), F.min("point").alias("first"))
    # Each cluster needs its share of all specimens near one of them, so there are few.
    numbered = sizes.select("root", (F.row_number().over(Window.orderBy(F.desc("n"), "first")) - 1).alias("cluster"))
    clusters = members.join(numbered, "root").select(F.col("point").alias("b"), "cluster")
    joined = to_dense.join(clusters, "b").groupBy(F.col("a").alias("point")).agg(
        F.min("cluster").alias("near_cluster"), F.max(F.when(F.col("a") == F.col("b"), F.col("cluster"))).alias("own")
    )
    placed = points.join(joined, "point", "left").select(
        *FEATURES, F.coalesce("own", "near_cluster").cast("int").alias("cluster"), F.col("own").isNotNull().alias("is_dense")
    )
    return rows.join(placed, FEATURES).select("sample_id", "cluster", "is_dense")


def flower_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of specimens where measurements lie densely, however many there are."""
    return density_clusters(samples(spark, tables_dir))


def recovered_species(df: DataFrame) -> DataFrame:
    """The likeliest class of each complete specimen whose recorded species is unusable.

    Each class is the normal distribution of its known specimens, weighted by its share of
    them. One pass gives their means and covariances; logarithms keep tiny densities apart.
    """
    marked = complete(df).select("sample_id", *[F.col(c).cast("double").alias(c) for c in FEATURES], repaired_species(F.col("species")).alias("known"))
    sums = [F.count(F.lit(1)), *[F.avg(c) for c in FEATURES], *[F.covar_pop(a, b) for a in FEATURES for b in FEATURES]]
    found = {row[0]: row[1:] for row in marked.where("known is not null").groupBy("known").agg(*sums).collect()}  # one row per class
    names = [name for name in sorted(SPECIES_CODES, key=SPECIES_CODES.get) if name in found]
    if not names:
        raise ValueError("no specimen has a usable species to learn from")
    total, width = sum(found[name][0] for name in names), len(FEATURES)
    terms = log_density_terms(
        FEATURES, [found[n][0] / total for n in names], [found[n][1 : width + 1] for n in names], [found[n][width + 1 :] for n in names]
    )
    weights = marked.where("known is null").select("sample_id", F.array(*terms).alias("weights"))
    best = F.array_max("weights")
    at = (F.array_position("weights", best) - 1).cast("int")
    scale = F.aggregate("weights", F.lit(0.0), lambda total, w: total + F.exp(w - best))
    return weights.select(
        "sample_id", F.get(F.array(*map(F.lit, names)), at).alias("species"),
        F.get(F.array(*[F.lit(SPECIES_CODES[n]) for n in names]), at).alias("species_code"), (1 / scale).alias("probability"),
    )


def flower_species_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes for the specimens that the clean table would otherwise lose."""
    return recovered_species(samples(spark, tables_dir))
