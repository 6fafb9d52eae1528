"""Noise statistics, repeatability, dense clusters, class recovery and the robust fit, recomputed plainly."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sprig.plans import airfoil, airfoil_noise, flower_classes, flowers, housing
from sprig.operators.features import assembler


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _measurements(spark, folder: str) -> pd.DataFrame:
    rows = airfoil.csv_scan(spark, folder).toPandas()
    return rows.dropna(subset=airfoil.MEASUREMENTS)


def test_noise_levels_are_exceeded_by_their_shares(spark, folder):
    rows = _measurements(spark, folder)
    rows["rig"] = rows.file_name.map(lambda f: f.rpartition("/")[0])
    rows = rows.drop_duplicates(["rig", *airfoil.MEASUREMENTS])
    got = airfoil_noise.airfoil_noise_levels(spark, folder).toPandas().set_index(["rig", "frequency_hz"])
    groups = rows.groupby(["rig", "frequency_hz"]).sound_db
    assert len(got) == len(groups)
    for key, values in groups:
        row, n = got.loc[key], len(values)
        assert row.n == n and row.l90 <= row.l50 <= row.l10
        for share, level in ((0.9, row.l90), (0.5, row.l50), (0.1, row.l10)):
            assert np.float32(level) in set(values)
            assert (values > level).sum() <= (share + 0.01) * n and (values >= level).sum() >= (share - 0.01) * n


def test_levels_are_compared_with_the_latest_earlier_file(spark, folder):
    lines = pd.read_parquet(f"{folder}/noise_lines.parquet")
    uploaded = lines.groupby("file_name").uploaded_at.min()
    rows = _measurements(spark, folder)
    rows["at"] = rows.file_name.map(uploaded)
    own = rows.sort_values(["at", "file_name"]).drop_duplicates(airfoil.MEASUREMENTS)
    levels = own.astype({"sound_db": float}).groupby(["at", "file_name", *airfoil_noise.CONDITION], as_index=False).sound_db.mean()
    levels = levels.sort_values(["at", "file_name"])
    levels["change"] = levels.sound_db - levels.groupby(airfoil_noise.CONDITION).sound_db.shift()
    expected = levels.groupby("file_name").change.agg(["size", "count", "mean", lambda c: c.abs().mean()]).reindex(uploaded.index)
    got = airfoil_noise.airfoil_repeatability(spark, folder).toPandas().set_index("file_name").loc[uploaded.index]
    np.testing.assert_allclose(got[["n_conditions", "n_compared"]], expected[["size", "count"]].fillna(0))
    np.testing.assert_allclose(got[["mean_change", "mean_abs_change"]].astype(float), expected.iloc[:, 2:].astype(float), atol=1e-9)


def test_dense_clusters_equal_a_search_of_all_pairs(spark, folder):
    rows = flowers.complete(flowers.samples(spark, folder)).toPandas().sort_values("sample_id").reset_index(drop=True)
    x, ids = rows[flowers.FEATURES].to_numpy(float), rows.sample_id.to_numpy()
    near = ((x[:, None] - x[None]) ** 2).sum(2) < 0.45**2
    dense = near.sum(1) >= max(5, 0.005 * len(x))
    root = np.arange(len(x))
    while True:
        lower = np.array([root[near[i] & dense].min() if dense[i] else i for i in range(len(x))])
        if (lower == root).all():
            break
        root = lower
    found = sorted({r for r in root[dense]}, key=lambda r: (-(root[dense] == r).sum(), ids[root == r].min()))
    number = {r: i for i, r in enumerate(found)}
    expected = {
        int(ids[i]): (min((number[r] for r in root[near[i] & dense]), default=None) if not dense[i] else number[root[i]], bool(dense[i]))
        for i in range(len(x))
    }
    got = flower_classes.flower_density_clusters(spark, folder).collect()
    assert {r.sample_id: (r.cluster, r.is_dense) for r in got} == expected and len(got) == len(x)


def test_recovered_classes_follow_the_normal_distributions(spark, folder):
    rows = flowers.complete(flowers.samples(spark, folder))
    rows = rows.withColumn("known", flowers.repaired_species(F.col("species"))).toPandas()
    known, unnamed = rows[rows.known.notna()], rows[rows.known.isna()]
    x = unnamed[flowers.FEATURES].to_numpy(float)
    logs = []
    for name in flowers.SPECIES_CODES:
        own = known[known.known == name][flowers.FEATURES].to_numpy(float)
        spread, off = np.cov(own.T, bias=True), x - own.mean(0)
        logs.append(np.log(len(own) / len(known)) - (np.linalg.slogdet(spread)[1] + (off @ np.linalg.inv(spread) * off).sum(1)) / 2)
    logs = np.array(logs)
    shares = np.exp(logs - logs.max(0))
    got = flower_classes.flower_species_recovery(spark, folder).toPandas().set_index("sample_id").loc[unnamed.sample_id]
    assert (got.species_code.to_numpy() == logs.argmax(0)).all()
    assert (got.species.map(flowers.SPECIES_CODES) == got.species_code).all()
    np.testing.assert_allclose(got.probability, (shares / shares.sum(0)).max(0), rtol=1e-6)


def test_robust_fit_is_a_minimum_and_ignores_how_far_off_odd_values_are(spark, folder):
    tracts = housing.tracts(spark, folder)
    got = housing.robust_regression(tracts).toPandas().set_index("tract_id").sort_index()
    usable = tracts.dropDuplicates().where("median_value is not null and not isnan(median_value)")
    data = assembler(housing.IMPUTED).transform(housing.impute_all(usable)).toPandas().set_index("tract_id").sort_index()
    x = np.column_stack([np.ones(len(data)), np.stack([v.toArray() for v in data.features])])
    y, fitted = data.median_value.to_numpy(float), got.prediction.to_numpy()
    assert (data.index == got.index).all()
    error = y - fitted
    scale = np.median((got.weight * np.abs(error) / 1.35)[got.weight < 1])
    z = error / scale
    # At the minimum the slopes by every coefficient and by the scale vanish.
    slope = np.clip(z, -1.35, 1.35)
    np.testing.assert_allclose((x * slope[:, None]).mean(0) / np.abs(x).mean(0), 0, atol=2e-4)
    assert np.mean(np.where(np.abs(z) <= 1.35, z**2, 1.35**2)) == pytest.approx(1, abs=1e-3)
    np.testing.assert_allclose(got.weight, np.minimum(1, 1.35 / np.abs(z)), rtol=1e-6)


def test_cells_around_each_point_are_not_gathered_in_one_place(spark):
    rows = [(i, 1, 5.0 + i / 10, 3.0, 1.5, 0.2) for i in range(9)]  # made-up measurements
    points = spark.createDataFrame(rows, ["point", "n", *flower_classes.FEATURES])
    pairs = flower_classes._near_pairs(points, 0.45)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b) for r in pairs.collect()} == {(a, b) for a in range(9) for b in range(9) if abs(a - b) <= 4}
