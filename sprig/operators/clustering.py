"""Clustering on MLlib: k-means and Gaussian mixtures, with stable cluster numbering.

Cluster ids from a fit are arbitrary. The helpers here renumber them by a rule
on the data (ascending mean of chosen columns), so results do not depend on the
engine's numbering. Only model-sized values (k centres, k means, k covariance
matrices) reach the Spark driver; assignments and probabilities stay columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.operators.features import assembler

_settling = Lock()
_settled: set[str] = set()


def kmeans(k: int = 3, seed: int = 1, features: str = "features", max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    """Euclidean k-means with a parallel k-means++ start."""
    return KMeans(k=k, seed=seed, featuresCol=features, maxIter=max_iter, tol=tol, initMode="k-means||")


def gaussian_mixture(k: int = 3, seed: int = 1, features: str = "features", max_iter: int = 100, tol: float = 0.01) -> GaussianMixture:
    """Full-covariance Gaussian mixture fitted by EM; stops when the log-likelihood gains less than ``tol``."""
    return GaussianMixture(k=k, seed=seed, featuresCol=features, maxIter=max_iter, tol=tol)


def _settle_linear_algebra(spark: SparkSession) -> None:
    """Use the eigenvalue routine of mixture fits once, in one task, before many tasks use it.

    The Java routine works out the machine's precision on first use, in variables that
    all threads of a process share. Tasks that use it first at the same time can get a
    wrong precision, and then fail to converge or never end. On a cluster this settles
    one executor only; there, install a native linear-algebra library.
    """
    application = spark.sparkContext.applicationId
    with _settling:
        if application in _settled:
            return
        points = [(float(i), float(i * i % 7)) for i in range(8)]
        rows = assembler(["a", "b"], "v").transform(spark.createDataFrame(points, "a double, b double").coalesce(1))
        gaussian_mixture(k=2, features="v", max_iter=1).fit(rows)
        _settled.add(application)


def _mapping_expression(column: str, mapping: dict[int, int]) -> Column:
    expr = None
    for old, new in mapping.items():
        cond = F.col(column) == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.cast("int")


def order_by_means(df: DataFrame, cluster: str, order_columns: Sequence[str]) -> list[int]:
    """Cluster ids sorted by ascending mean of ``order_columns`` over their rows.

    One aggregate with one row per cluster; ties on every mean fall back to the id.
    """
    means = (
        df.groupBy(cluster)
        .agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(order_columns)])
        .collect()
    )
    ranked = sorted(means, key=lambda r: tuple(r[f"_m{i}"] for i in range(len(order_columns))) + (r[cluster],))
    return [int(r[cluster]) for r in ranked]


@dataclass
class KMeansFit:
    model: KMeansModel
    assigned: DataFrame  # input rows with ``cluster`` renumbered
    order: list[int]  # order[new_id] = model's id


def fit_kmeans(
    df: DataFrame,
    feature_columns: Sequence[str],
    order_columns: Sequence[str],
    k: int = 3,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    features: str | None = None,
) -> KMeansFit:
    """Fit k-means on ``feature_columns`` (or an existing vector ``features``) and renumber clusters."""
    if features is None:
        data = assembler(feature_columns, "_km_features").transform(df)
        features = "_km_features"
    else:
        data = df
    model = kmeans(k, seed, features, max_iter, tol).setPredictionCol("_km_id").fit(data)
    scored = model.transform(data)
    order = order_by_means(scored, "_km_id", order_columns)
    mapping = {old: new for new, old in enumerate(order)}
    assigned = scored.withColumn("cluster", _mapping_expression("_km_id", mapping)).drop("_km_id")
    if features == "_km_features":
        assigned = assigned.drop("_km_features")
    return KMeansFit(model, assigned, order)


def centres_in_order(fit: KMeansFit) -> list[list[float]]:
    centres = fit.model.clusterCenters()
    return [centres[old].tolist() for old in fit.order]


def squared_distance_to(centres: list[list[float]], feature_columns: Sequence[str], cluster: str) -> Column:
    """Squared Euclidean distance from a row to the centre of its own cluster."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    mine = F.get(table, F.col(cluster))
    terms = [(F.col(c).cast("double") - F.get(mine, i)) ** 2 for i, c in enumerate(feature_columns)]
    return sum(terms[1:], terms[0])


@dataclass
class MixtureFit:
    model: GaussianMixtureModel
    order: list[int]  # order[new_id] = model's id
    weights: list[float]
    means: list[list[float]]
    covariances: list[list[float]]  # row-major
    log_likelihood: float


def log_density_terms(
    feature_columns: Sequence[str], weights, means, covariances
) -> list[Column]:
    """Per component, log(weight) + log N(x | mean, covariance) as a column expression."""
    d = len(feature_columns)
    x = [F.col(c).cast("double") for c in feature_columns]
    out = []
    for w, mu, cov in zip(weights, means, covariances):
        sigma = np.asarray(cov, dtype=float).reshape(d, d)
        sign, logdet = np.linalg.slogdet(sigma)
        prec = np.linalg.inv(sigma)
        diff = [x[i] - F.lit(float(mu[i])) for i in range(d)]
        quad = None
        for i in range(d):
            for j in range(d):
                t = diff[i] * diff[j] * F.lit(float(prec[i, j]))
                quad = t if quad is None else quad + t
        const = math.log(w) - 0.5 * (d * math.log(2 * math.pi) + logdet)
        out.append(F.lit(const) - F.lit(0.5) * quad)
    return out


def mixture_log_likelihood(
    df: DataFrame, feature_columns: Sequence[str], weights, means, covariances
) -> float:
    """Total natural-log likelihood of the rows under the mixture, in one aggregate pass."""
    terms = log_density_terms(feature_columns, weights, means, covariances)
    top = F.greatest(*terms) if len(terms) > 1 else terms[0]
    lse = top + F.log(sum((F.exp(t - top) for t in terms[1:]), F.exp(terms[0] - top)))
    return float(df.agg(F.sum(lse)).first()[0])


def fit_mixture(
    df: DataFrame,
    feature_columns: Sequence[str],
    order_column: str,
    k: int = 3,
    seed: int = 1,
    max_iter: int = 100,
    tol: float = 0.01,
) -> tuple[MixtureFit, DataFrame]:
    """Fit a Gaussian mixture, renumber components by probability-weighted mean of ``order_column``.

    Returns the fit and the input rows with ``component`` (likeliest, lower id on
    ties) and ``probability`` (array of posteriors in component order).
    """
    _settle_linear_algebra(df.sparkSession)
    data = assembler(feature_columns, "_gm_features").transform(df)
    model = (
        gaussian_mixture(k, seed, "_gm_features", max_iter, tol)
        .setProbabilityCol("_gm_prob")
        .setPredictionCol("_gm_pred")
        .fit(data)
    )
    scored = model.transform(data).withColumn("_gm_p", vector_to_array("_gm_prob", "float64"))
    x = F.col(order_column).cast("double")
    sums = scored.agg(
        *[F.sum(F.get("_gm_p", i) * x).alias(f"_s{i}") for i in range(k)],
        *[F.sum(F.get("_gm_p", i)).alias(f"_w{i}") for i in range(k)],
    ).first()
    weighted_means = [
        (sums[f"_s{i}"] / sums[f"_w{i}"]) if sums[f"_w{i}"] else math.inf for i in range(k)
    ]
    order = sorted(range(k), key=lambda i: (weighted_means[i], i))
    probs = F.array(*[F.get("_gm_p", old) for old in order])
    out = (
        scored.withColumn("probability", probs)
        .withColumn("component", (F.array_position("probability", F.array_max("probability")) - 1).cast("int"))
        .drop("_gm_features", "_gm_prob", "_gm_pred", "_gm_p")
    )
    gaussians = model.gaussians
    weights = [float(model.weights[old]) for old in order]
    means = [gaussians[old].mean.toArray().tolist() for old in order]
    covs = [gaussians[old].cov.toArray().reshape(-1).tolist() for old in order]
    ll = mixture_log_likelihood(df, feature_columns, weights, means, covs)
    return MixtureFit(model, order, weights, means, covs, ll), out
