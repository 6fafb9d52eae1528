"""Regression queries against numpy references and their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprig.operators.features import impute_mean, is_train
from sprig.operators.features import scaler, assembler
from sprig.plans import airfoil, housing
from tests.reference_math import elastic_net, least_squares, salted_hash

AF = airfoil.FEATURES


@pytest.fixture(scope="module")
def airfoil_rows(spark, sf_small):
    rows = airfoil.clean_rows(airfoil.csv_scan(spark, sf_small), with_key=True).toPandas()
    rows["train"] = [salted_hash("split42:", f"{f}#{n}") % 100 < 70 for f, n in zip(rows.file_name, rows.line_no)]
    return rows


def _xy(frame):
    return frame[AF].to_numpy(dtype=float), frame[airfoil.LABEL].to_numpy(dtype=float)


def test_linear_regression_matches_least_squares(spark, sf_small, airfoil_rows):
    b, beta = least_squares(*_xy(airfoil_rows))
    got = airfoil.linear_regression(spark, sf_small).toPandas()
    x = got[AF].to_numpy(dtype=float)
    assert len(got) == len(airfoil_rows)
    np.testing.assert_allclose(got.prediction.to_numpy(), b + x @ beta, rtol=1e-7, atol=1e-6)
    resid = got[airfoil.LABEL].to_numpy(dtype=float) - got.prediction.to_numpy()
    assert abs(resid.sum()) < 1e-4 * len(resid)


def test_model_coefficients_rebuild_predictions(spark, sf_small, airfoil_rows):
    x, y = _xy(airfoil_rows)
    b, beta = least_squares(x, y)
    coefs = {r.term: r for r in airfoil.model_coefficients(spark, sf_small).collect()}
    assert coefs["intercept"].term_no == 0 and coefs["intercept"].coefficient == coefs["intercept"].coefficient_scaled
    assert math.isclose(coefs["intercept"].coefficient, b, rel_tol=1e-7)
    for j, name in enumerate(AF):
        assert coefs[name].term_no == j + 1
        assert math.isclose(coefs[name].coefficient, beta[j], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(coefs[name].coefficient_scaled, beta[j] * x[:, j].std(ddof=1), rel_tol=1e-6, abs_tol=1e-9)


def test_staged_fit_uses_training_rows_only(spark, sf_small, airfoil_rows):
    train = airfoil_rows[airfoil_rows.train]
    x, y = _xy(train)
    b, beta = least_squares(x, y)
    stages = {r.term_no: r for r in airfoil.staged_fit(spark, sf_small).collect()}
    assert stages[0].feature == "intercept" and stages[0].scale_std is None
    assert math.isclose(stages[0].coefficient, b, rel_tol=1e-7)
    for j, name in enumerate(AF):
        s = x[:, j].std(ddof=1)
        assert stages[j + 1].feature == name
        assert math.isclose(stages[j + 1].scale_std, s, rel_tol=1e-9)
        assert math.isclose(stages[j + 1].coefficient, beta[j], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(stages[j + 1].coefficient_scaled, beta[j] * s, rel_tol=1e-6, abs_tol=1e-9)


def test_saved_model_scores_held_out_rows(spark, sf_small, airfoil_rows):
    train, test = airfoil_rows[airfoil_rows.train], airfoil_rows[~airfoil_rows.train]
    b, beta = least_squares(*_xy(train))
    got = airfoil.saved_model_predict(spark, sf_small).toPandas()
    assert len(got) == len(test)
    x = got[AF].to_numpy(dtype=float)
    np.testing.assert_allclose(got.prediction.to_numpy(), b + x @ beta, rtol=1e-7, atol=1e-6)


def test_clean_fit_score_reports_held_out_errors(spark, sf_small, airfoil_rows):
    train, test = airfoil_rows[airfoil_rows.train], airfoil_rows[~airfoil_rows.train]
    b, beta = least_squares(*_xy(train))
    x, y = _xy(test)
    e = y - (b + x @ beta)
    r = airfoil.clean_fit_score(spark, sf_small).first()
    audit = airfoil.cleaning_audit(spark, sf_small).first()
    assert (r.rows_raw, r.rows_distinct, r.rows_complete) == (audit.rows_raw, audit.rows_distinct, audit.rows_complete)
    assert r.rows_train + r.rows_test == r.rows_complete == len(airfoil_rows)
    assert math.isclose(r.mse, float(np.mean(e * e)), rel_tol=1e-6)
    assert math.isclose(r.rmse * r.rmse, r.mse, rel_tol=1e-12)
    assert math.isclose(r.mae, float(np.mean(np.abs(e))), rel_tol=1e-6)
    assert math.isclose(r.r2, 1 - np.mean(e * e) / np.var(y), rel_tol=1e-6)


def test_regression_metrics_formulas(spark, sf_small):
    pred = airfoil.linear_regression(spark, sf_small).toPandas()
    y, p = pred[airfoil.LABEL].to_numpy(dtype=float), pred.prediction.to_numpy()
    e = y - p
    r = airfoil.regression_errors(spark, sf_small).first()
    assert r.n == len(y)
    assert math.isclose(r.mse, float(np.mean(e * e)), rel_tol=1e-9)
    assert math.isclose(r.mae, float(np.mean(np.abs(e))), rel_tol=1e-9)
    assert math.isclose(r.r2, float(1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2)), rel_tol=1e-9)


# ---------------------------------------------------------------- housing


@pytest.fixture(scope="module")
def housing_imputed(spark, sf_small):
    imputed = housing.impute_mean(spark, sf_small).toPandas()
    return imputed[imputed.median_value.notna()]


def test_elastic_net_grid_matches_reference_solver(spark, sf_small, housing_imputed):
    x = housing_imputed[housing.IMPUTED].to_numpy(dtype=float)
    y = housing_imputed.median_value.to_numpy(dtype=float)
    got = housing.elastic_net_regression(spark, sf_small).toPandas()
    assert len(got) == 9 * 14
    for (lam, alpha), part in got.groupby(["reg_param", "elastic_net_param"]):
        b, beta = elastic_net(x, y, lam, alpha)
        coef = dict(zip(part.term, part.coefficient))
        assert math.isclose(coef["intercept"], b, rel_tol=1e-4, abs_tol=1e-6), (lam, alpha)
        for j, name in enumerate(housing.FEATURES):
            assert math.isclose(coef[name], beta[j], rel_tol=1e-4, abs_tol=1e-6), (lam, alpha, name)


def _fold_reference(table):
    labelled = table[table.median_value.notna()].copy()
    keys = labelled.tract_id.astype(str)
    labelled["train"] = [salted_hash("split42:", k) % 100 < 50 for k in keys]
    labelled["fold"] = [salted_hash("fold42:", k) % 3 for k in keys]
    return labelled[labelled.train]


def _impute(frame, means):
    out = frame[housing.FEATURES].astype(float).copy()
    for c in housing.FEATURES:
        fill = math.trunc(means[c]) if c in ("river_flag", "highway_index") else float(np.float32(means[c]))
        out[c] = out[c].fillna(fill)
    return out.to_numpy(dtype=float)


def test_cross_validation_matches_fold_by_fold_reference(spark, sf_small):
    table = housing.tracts(spark, sf_small).toPandas()
    train = _fold_reference(table)
    got = housing.cv_fold_scores(spark, sf_small).toPandas()
    best = housing.grid_search_cv(spark, sf_small).toPandas()
    assert len(got) == 27 and best.is_best.sum() == 1
    for _, r in got.iterrows():
        fit, held = train[train.fold != r.fold], train[train.fold == r.fold]
        assert (r.n_fit, r.n_eval) == (len(fit), len(held))
        means = {c: fit[c].astype(float).mean() for c in housing.FEATURES}
        b, beta = elastic_net(_impute(fit, means), fit.median_value.to_numpy(dtype=float), r.reg_param, r.elastic_net_param)
        pred = b + _impute(held, means) @ beta
        rmse = float(np.sqrt(np.mean((held.median_value.to_numpy(dtype=float) - pred) ** 2)))
        assert math.isclose(r.rmse, rmse, rel_tol=1e-5), (r.reg_param, r.elastic_net_param, r.fold)
    means = got.groupby(["reg_param", "elastic_net_param"]).rmse.mean()
    best_row = best[best.is_best].iloc[0]
    assert math.isclose(means[(best_row.reg_param, best_row.elastic_net_param)], means.min(), rel_tol=1e-9)


def test_batch_predict_keeps_every_row(spark, sf_small):
    got = housing.batch_predict(spark, sf_small).toPandas()
    assert len(got) == housing.tracts(spark, sf_small).count()
    lab = got[got.median_value.notna()]
    assert abs((lab.median_value - lab.prediction).sum()) < 1e-6 * len(lab) * 10
    assert got.groupby("tract_id").prediction.nunique().max() == 1


def test_tree_regression_laws(spark, sf_small):
    got = housing.tree_regression(spark, sf_small).toPandas()
    assert got.prediction.nunique() <= 32
    for p, part in got.groupby("prediction"):
        assert math.isclose(part.median_value.astype(float).mean(), p, rel_tol=1e-6)
    assert got.prediction.between(got.median_value.min() - 1e-6, got.median_value.max() + 1e-6).all()
    mse = float(((got.median_value - got.prediction) ** 2).mean())
    assert mse <= float(got.median_value.astype(float).var(ddof=0)) + 1e-9


def test_split_is_stable_under_repartition(spark, sf_small):
    df = housing.tracts(spark, sf_small)
    a = {r.tract_id: r.is_train for r in housing.train_test_split(spark, sf_small).collect()}
    b = {r.tract_id: r.f for r in df.repartition(7).select("tract_id", is_train("tract_id").alias("f")).collect()}
    assert a == b
    assert all(v == (salted_hash("split42:", str(k)) % 100 < 70) for k, v in a.items())


def test_impute_int_column_truncates_and_all_null_fails(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (0, float("nan")), (None, 3.0)], "i int, f float")
    out, _ = impute_mean(df, ["i", "f"])
    rows = out.collect()
    assert [r.i_imp for r in rows] == [1, 1, 0, 0]  # mean 0.67 truncated to 0
    assert [r.f_imp for r in rows] == [1.0, 2.0, 2.0, 3.0]
    empty = spark.createDataFrame([(None,), (None,)], "f double")
    with pytest.raises(Exception):
        impute_mean(empty, ["f"])[0].collect()


def test_scaler_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    vec = assembler(["a", "b"], "v").transform(df)
    out = scaler("v", "s").fit(vec).transform(vec).select(F.col("s")).collect()
    assert [list(r.s) for r in out] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_residuals_by_district_match_batch_predictions(spark, sf_small):
    preds = housing.batch_predict(spark, sf_small).toPandas()
    districts = housing.tracts(spark, sf_small).select("tract_id", "district").dropDuplicates().toPandas()
    frame = preds.merge(districts, on="tract_id")
    frame = frame[frame.median_value.notna()]
    frame["e"] = frame.median_value.astype(float) - frame.prediction
    got = {r.district: r for r in housing.housing_residuals_by_district(spark, sf_small).collect()}
    assert sum(r.n for r in got.values()) == len(frame)
    for d, part in frame.groupby("district"):
        assert math.isclose(got[d].mean_residual, part.e.mean(), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[d].rmse, float(np.sqrt((part.e ** 2).mean())), rel_tol=1e-6)
