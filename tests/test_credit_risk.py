"""Drift, calibration and risk groups of loan applications against plain recomputation."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sprig.operators.distribution import running_totals
from sprig.plans import credit_risk
from sprig.plans.credit import FEATURES
from tests.reference_math import salted_hash


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _applications(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/credit_applications.parquet").drop_duplicates("application_id")


def test_running_totals_equal_a_cumulative_sum(spark):
    random = np.random.default_rng(2)
    rows = pd.DataFrame({"g": random.integers(0, 3, 3000), "v": random.normal(size=3000), "n": random.integers(1, 9, 3000)})
    got = running_totals(spark.createDataFrame(rows), ["g"], "v", ["n"]).toPandas().sort_values(["g", "v"])
    sums = rows.sort_values(["g", "v"]).groupby("g").n
    assert (got.n_before.to_numpy() == (sums.cumsum() - rows.sort_values(["g", "v"]).n).to_numpy()).all()
    assert (got.n_total.to_numpy() == sums.transform("sum").to_numpy()).all()


def test_drift_is_the_largest_gap_between_distributions(spark, folder):
    table = _applications(folder)
    learned = table[table.defaulted.notna() & table[FEATURES].notna().all(axis=1)]
    got = credit_risk.credit_feature_drift(spark, folder).toPandas().set_index(["month_start", "feature"])
    months = table.groupby(table.applied_at.dt.strftime("%Y-%m-01"))
    assert len(got) == len(months) * len(FEATURES)
    for month, rows in months:
        for feature in FEATURES:
            row = got.loc[(pd.Timestamp(month).date(), feature)]
            new, old = np.sort(rows[feature].dropna()), np.sort(learned[feature])
            at = np.concatenate([new, old])
            gaps = np.abs(np.searchsorted(new, at, "right") / max(len(new), 1) - np.searchsorted(old, at, "right") / len(old))
            assert (row.n_applications, row.n_missing) == (len(rows), rows[feature].isna().sum())
            assert row.distance == pytest.approx(gaps.max(), abs=1e-12) if len(new) else pd.isna(row.distance)


def _pooled(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``y``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for value, w in zip(y, weight):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def test_calibration_is_the_best_rising_curve_on_rows_not_learned_from(spark, folder):
    table = _applications(folder).set_index("application_id")
    got = credit_risk.credit_calibrated_scoring(spark, folder).toPandas().set_index("application_id")
    assert sorted(got.index) == sorted(table.index)
    incomplete = table[FEATURES].isna().any(axis=1)
    assert (got.loc[table.index].isna().all(axis=1) == incomplete).all()
    held = [salted_hash("split42:", str(i)) % 100 >= 70 for i in table.index]
    test = table[held & table.defaulted.notna() & ~incomplete]
    points = pd.DataFrame({"p": got.probability[test.index], "y": test.defaulted.astype(float)}).groupby("p").y.agg(["mean", "size"])
    curve = _pooled(points["mean"].to_numpy(), points["size"].to_numpy())
    scored = got.dropna()
    np.testing.assert_allclose(scored.calibrated, np.interp(scored.probability, points.index, curve), atol=1e-9)
    assert got.calibrated[test.index].mean() == pytest.approx(test.defaulted.mean())


def test_groups_are_all_common_sets_of_traits(spark, folder):
    table = _applications(folder)
    table = table[table.defaulted.notna()]
    traits = {"region": "region=" + table.region}
    typed = table.employment.map(lambda e: re.sub(r"[\s-]+", "-", re.sub(r"^\s+|\s+$", "", e).lower()) if e is not None else "")
    traits["employment"] = typed.map(lambda e: f"employment={e}" if e else None)
    for feature in FEATURES:
        values = table[feature].astype(float)
        ordered = np.sort(values.dropna())
        quarter = 1 + (4 * np.searchsorted(ordered, values.fillna(0), "left")) // len(ordered)
        traits[feature] = pd.Series(quarter, table.index).map(lambda q, f=feature: f"{f}={q}").where(values.notna(), None)
    counts: dict[tuple, list[int]] = {}
    for row, bad in zip(zip(*traits.values()), table.defaulted):
        held = sorted(t for t in row if isinstance(t, str))
        for size in range(1, len(held) + 1):
            for group in combinations(held, size):
                count = counts.setdefault(group, [0, 0])
                count[0] += 1
                count[1] += int(bad)
    expected = {g: tuple(c) for g, c in counts.items() if c[0] >= 0.01 * len(table)}
    got = credit_risk.credit_risk_groups(spark, folder).collect()
    assert {tuple(r.traits): (r.n_applications, r.n_defaults) for r in got} == expected and len(got) == len(expected)
    rate = table.defaulted.mean()
    assert all(r.lift == pytest.approx(r.n_defaults / r.n_applications / rate) for r in got)


def test_empty_tables(spark, sf_small):
    none = spark.read.parquet(f"{sf_small}/credit_applications.parquet").limit(0)
    assert credit_risk.feature_drift(none).count() == credit_risk.risk_groups(none).count() == 0
