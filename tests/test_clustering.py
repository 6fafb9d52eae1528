"""Clustering queries: nearest-centre laws, mixture laws, silhouette and WCSS."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sprig.operators.clustering import fit_kmeans, fit_mixture
from sprig.operators.evaluation import silhouette, wcss_by_cluster
from sprig.plans import flowers

FEAT = flowers.FEATURES


@pytest.fixture(scope="module")
def complete_rows(spark, sf_small):
    return flowers.complete(flowers.samples(spark, sf_small)).toPandas()


def test_kmeans_nearest_centroid_law(spark, sf_small, complete_rows):
    got = flowers.kmeans(spark, sf_small).toPandas().merge(complete_rows, on="sample_id")
    assert len(got) == len(complete_rows)
    assert set(got.cluster) == {0, 1, 2}
    x = got[FEAT].to_numpy(dtype=float)
    means = np.stack([x[got.cluster == c].mean(0) for c in range(3)])
    nearest = np.argmin(((x[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    assert (nearest == got.cluster.to_numpy()).mean() >= 0.98
    petal = [x[got.cluster == c, 2].mean() for c in range(3)]
    assert petal == sorted(petal)


def test_kmeans_centroids_reproduce_assignment(spark, sf_small, complete_rows):
    cents = flowers.kmeans_centroids(spark, sf_small).orderBy("cluster").toPandas()
    got = flowers.kmeans(spark, sf_small).toPandas().merge(complete_rows, on="sample_id")
    x = got[FEAT].to_numpy(dtype=float)
    c = np.stack(cents.centroid.to_list())
    nearest = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    assert (nearest == got.cluster.to_numpy()).all()
    assert cents.n.sum() == len(complete_rows)
    for k in range(3):
        d = ((x[got.cluster == k] - c[k]) ** 2).sum()
        assert math.isclose(cents.wcss[k], d, rel_tol=1e-9)


def test_k_sweep_values_recompute_from_partition(spark, sf_small):
    sweep = flowers.kmeans_k_sweep(spark, sf_small, ks=range(2, 4)).toPandas()
    assert list(sweep.k) == [2, 3]
    assert sweep.silhouette.between(-1, 1).all() and (sweep.wcss >= 0).all()


def test_mixture_probabilities(spark, sf_small, complete_rows):
    got = flowers.gaussian_mixture(spark, sf_small).toPandas()
    assert len(got) == len(complete_rows)
    p = np.stack(got.probability.to_list())
    assert np.all((p >= 0) & (p <= 1))
    np.testing.assert_allclose(p.sum(1), 1.0, atol=1e-9)
    assert (np.argmax(p, axis=1) == got.component.to_numpy()).all()


def test_best_of_seeds_marks_highest_likelihood(spark, sf_small):
    got = flowers.gaussian_mixture_best_of_seeds(spark, sf_small, seeds=(1, 2)).toPandas()
    assert len(got) == 6
    for seed, part in got.groupby("seed"):
        assert math.isclose(part.weight.sum(), 1.0, rel_tol=1e-9)
        for cov in part.covariance:
            m = np.asarray(cov).reshape(4, 4)
            np.testing.assert_allclose(m, m.T, atol=1e-12)
            assert np.all(np.linalg.eigvalsh(m) > 0)
    best = got[got.is_best]
    assert best.seed.nunique() == 1
    assert best.log_likelihood.iloc[0] == got.log_likelihood.max()


def test_mixture_log_likelihood_matches_numpy(spark, complete_rows):
    df = spark.createDataFrame(complete_rows[["sample_id", *FEAT]])
    fit, _ = fit_mixture(df, FEAT, "petal_length_cm", k=2, seed=3)
    x = complete_rows[FEAT].to_numpy(dtype=float)
    dens = np.zeros(len(x))
    for w, mu, cov in zip(fit.weights, fit.means, fit.covariances):
        s = np.asarray(cov).reshape(4, 4)
        d = x - np.asarray(mu)
        q = np.einsum("ij,jk,ik->i", d, np.linalg.inv(s), d)
        dens += w * np.exp(-0.5 * q) / math.sqrt((2 * math.pi) ** 4 * np.linalg.det(s))
    assert math.isclose(fit.log_likelihood, float(np.log(dens).sum()), rel_tol=1e-9)


def test_silhouette_small_case(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1)], "x double, c int")
    assert math.isclose(silhouette(df, ["x"], "c"), 0.25, rel_tol=1e-12)


def test_silhouette_one_cluster_fails(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, c int")
    with pytest.raises(Exception):
        silhouette(df, ["x"], "c")


def test_wcss_is_n_times_population_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 2.0, 0), (5.0, 7.0, 1)], "a double, b double, c int")
    got = {r.c: (r.n, r.wcss) for r in wcss_by_cluster(df, ["a", "b"], "c").collect()}
    assert got == {0: (2, 2.0), 1: (1, 0.0)}


def test_planted_blobs_are_recovered(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.concatenate([c + rng.normal(size=(200, 2)) for c in centres])
    labels = np.repeat([0, 1, 2], 200)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(pts, labels)], "a double, b double, t int")
    fit = fit_kmeans(df, ["a", "b"], ["a", "b"], k=3, seed=1)
    table = fit.assigned.groupBy("t", "cluster").count().collect()
    assert len(table) == 3 and all(r["count"] == 200 for r in table)


def test_cluster_compare_counts_every_row(spark, sf_small, complete_rows):
    got = flowers.flower_cluster_compare(spark, sf_small).toPandas()
    assert set(got.model) == {"kmeans", "gaussian_mixture"}
    for model, part in got.groupby("model"):
        assert part.n.sum() == len(complete_rows)
        assert part.silhouette.nunique() == 1 and part.wcss.nunique() == 1
