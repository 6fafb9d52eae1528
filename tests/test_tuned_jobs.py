"""Values of the tuned and clustering jobs, recomputed from their rows with numpy."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sprig.operators import regression as R
from sprig.operators.features import assembler
from sprig.plans import airfoil, credit, flowers, housing
from tests.reference_math import elastic_net, least_squares, logistic, salted_hash

GRIDS = {"linear": {"regParam": [0.01, 5.0], "elasticNetParam": [0.5]}, "boosted": {"maxDepth": [2], "maxIter": [3, 8]}}


def _impute(frame: pd.DataFrame, means: pd.Series) -> np.ndarray:
    """Features with gaps filled by the means, in each column's own type."""
    fill = {c: math.trunc(means[c]) if c in ("river_flag", "highway_index") else float(np.float32(means[c])) for c in housing.FEATURES}
    return frame[housing.FEATURES].astype(float).fillna(fill).to_numpy()


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_tuned_linear_row_and_its_scores(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    path = f"{folder}/housing_tracts.parquet"
    table = spark.read.parquet(path).toPandas()
    rows = table[table.median_value.notna()]
    keys = rows.tract_id.astype(str)
    train = rows[[salted_hash("split42:", k) % 100 < 50 for k in keys]]
    test = rows.drop(train.index)
    fold = np.array([salted_hash("fold42:", str(k)) % 3 for k in train.tract_id])

    def fit(part: pd.DataFrame, penalty: float):
        means = part[housing.FEATURES].astype(float).mean()
        b, beta = elastic_net(_impute(part, means), part.median_value.to_numpy(float), penalty, 0.5)
        return lambda frame: b + _impute(frame, means) @ beta

    def rmse(frame: pd.DataFrame, predict) -> float:
        return float(np.sqrt(((frame.median_value.to_numpy(float) - predict(frame)) ** 2).mean()))

    means = [np.mean([rmse(train[fold == k], fit(train[fold != k], p)) for k in range(3)]) for p in (0.01, 5.0)]
    best = fit(train, (0.01, 5.0)[int(np.argmin(means))])
    got = housing.tuned_regression_job(spark, path, f"{scratch}/model", GRIDS, ("linear",)).first()
    y, error = test.median_value.to_numpy(float), test.median_value.to_numpy(float) - best(test)
    assert (got.n_train, got.n_test, got.n_unlabelled) == (len(train), len(test), len(table) - len(rows))
    np.testing.assert_allclose(
        [got.rmse, got.mae, got.r2],
        [rmse(test, best), np.abs(error).mean(), 1 - (error**2).sum() / ((y - y.mean()) ** 2).sum()], rtol=1e-4,
    )
    scores = housing.batch_scoring_job(spark, path, f"{scratch}/model", f"{scratch}/scores").toPandas()
    tracts = table.drop_duplicates("tract_id").set_index("tract_id").loc[scores.tract_id]
    assert len(scores) == table.tract_id.nunique()
    np.testing.assert_allclose(scores.prediction, best(tracts), rtol=1e-4, atol=1e-3)


def test_scores_lie_in_one_file_per_small_district(spark, sf_small, scratch):
    spread = f"{scratch}/tracts"
    spark.read.parquet(f"{sf_small}/housing_tracts.parquet").repartition(16).write.parquet(spread)
    housing.tuned_regression_job(spark, spread, f"{scratch}/model", {"linear": {"regParam": [0.1], "elasticNetParam": [0.0]}}, ("linear",))
    rows = housing.batch_scoring_job(spark, spread, f"{scratch}/model", f"{scratch}/scores")
    files = len(list(Path(f"{scratch}/scores").rglob("*.parquet")))
    assert files <= 1.2 * rows.select("district").distinct().count() + 8


def test_boosted_trees_are_a_further_family(spark, sf_small):
    got = housing.tuned_regression_job(spark, f"{sf_small}/housing_tracts.parquet", None, GRIDS, ("linear", "boosted")).collect()
    linear, boosted = got
    assert boosted.family == "boosted" and (linear.n_train, linear.n_test) == (boosted.n_train, boosted.n_test)
    assert math.isclose(linear.rmse**2 / (1 - linear.r2), boosted.rmse**2 / (1 - boosted.r2), rel_tol=1e-9)
    assert boosted.r2 > 0


def test_a_forest_of_one_tree_is_the_tree(spark, sf_small):
    rows = housing.labelled(housing.impute_all(housing.tracts(spark, sf_small)))
    data = assembler(housing.IMPUTED).transform(rows)
    one = R.random_forest(housing.LABEL, num_trees=1, max_depth=4, seed=3).setBootstrap(False).fit(data)
    tree = R.decision_tree(housing.LABEL, max_depth=4, seed=3).fit(data)
    both = one.transform(data).select("tract_id", F.col("prediction").alias("one"), "features")
    assert tree.transform(both).where(F.abs(F.col("one") - F.col("prediction")) > 1e-9).isEmpty()


def test_regression_summary(spark, sf_small):
    table = housing.tracts(spark, sf_small).toPandas().drop_duplicates()
    rows = table[table.median_value.notna()]
    x, y = _impute(rows, rows[housing.FEATURES].astype(float).mean()), rows.median_value.to_numpy(float)
    design = np.column_stack([np.ones(len(y)), x])
    b, beta = least_squares(x, y)
    s2 = ((y - b - x @ beta) ** 2).sum() / (len(y) - 14)
    errors = np.sqrt(s2 * np.diag(np.linalg.inv(design.T @ design)))
    got = housing.housing_regression_summary(spark, sf_small).orderBy("term_no").toPandas()
    np.testing.assert_allclose(got.coefficient, [b, *beta], rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(got.std_error, errors, rtol=1e-6)
    np.testing.assert_allclose(got.t_value, np.array([b, *beta]) / errors, rtol=1e-5, atol=1e-6)
    for j in range(13):
        others = np.delete(x, j, axis=1)
        c, gamma = least_squares(others, x[:, j])
        r2 = 1 - ((x[:, j] - c - others @ gamma) ** 2).sum() / ((x[:, j] - x[:, j].mean()) ** 2).sum()
        assert math.isclose(got.inflation[j + 1], 1 / (1 - r2), rel_tol=1e-6)


def _auc(label: np.ndarray, p: np.ndarray) -> float:
    return float((np.sign(p[label == 1][:, None] - p[label == 0]) + 1).mean() / 2)


def test_credit_holdout_and_backtest_values(spark, sf_small):
    rows = credit.usable_rows(credit.applications(spark, sf_small), "applied_at").toPandas()
    x, y = rows[credit.FEATURES].to_numpy(float), rows.defaulted.to_numpy()
    train = np.array([salted_hash("split42:", str(k)) % 100 < 70 for k in rows.application_id])

    def predict(fit: np.ndarray, held: np.ndarray) -> np.ndarray:
        b, beta = logistic(x[fit], y[fit])
        return 1 / (1 + np.exp(-(b + x[held] @ beta)))

    said = predict(train, ~train) > 0.5
    got = credit.credit_logistic_holdout(spark, sf_small).first()
    true = y[~train] == 1
    assert math.isclose(got.accuracy, (said == true).mean(), abs_tol=1.5 / len(true))
    assert math.isclose(got.pos_recall, (said & true).sum() / true.sum(), abs_tol=1.5 / true.sum())

    quarter = pd.to_datetime(rows.applied_at).dt.to_period("Q")
    for r in credit.credit_time_backtest(spark, sf_small).collect():
        this = pd.Period(r.quarter_start, "Q")
        before, held = (quarter < this).to_numpy(), (quarter == this).to_numpy()
        assert (r.n_train, r.n_test) == (before.sum(), held.sum())
        if before.any() and 0 < y[before].sum() < before.sum() and before.sum() > 60:
            p = predict(before, held)
            loss = -np.log(np.where(y[held] == 1, p, 1 - p)).mean()
            np.testing.assert_allclose([r.mean_probability, r.log_loss], [p.mean(), loss], rtol=1e-3)
            if r.auc is not None:
                assert abs(r.auc - _auc(y[held], p)) < 2e-3


def test_classifier_tuning_marks_the_best_point_and_reports_its_scores(spark, sf_small, scratch, monkeypatch):
    grids = {"logistic": {"regParam": [0.01, 1.0]}, "tree": {"maxDepth": [1, 3]}}
    monkeypatch.setattr(credit, "FAMILY_GRIDS", grids)
    points = credit.grid_search_cv_classification(spark, sf_small).toPandas()
    for _, part in points.groupby("family"):
        assert part.is_best.sum() == 1 and part.mean_auc[part.is_best].iloc[0] == part.mean_auc.max()
    job = credit.tuned_classification_job(spark, f"{sf_small}/credit_applications.parquet", f"{scratch}/m", grids).toPandas()
    best = job.loc[job.cv_auc.idxmax()]
    assert best.cv_auc == points.mean_auc.max()
    rows = credit.decided_rows(credit.applications(spark, sf_small))
    from pyspark.ml import PipelineModel

    scored = PipelineModel.load(f"{scratch}/m").transform(rows).select(
        "application_id", "defaulted", credit.C.positive_probability().alias("p")
    ).toPandas()
    held = scored[[salted_hash("split42:", str(k)) % 100 >= 70 for k in scored.application_id]]
    assert best.n_test == len(held)
    assert math.isclose(best.accuracy, ((held.p > 0.5) == (held.defaulted == 1)).mean(), rel_tol=1e-9)
    assert abs(best.auc - _auc(held.defaulted.to_numpy(), held.p.to_numpy())) < 5e-3


def test_any_number_of_employment_texts_keeps_the_feature_width(spark):
    # Made-up employment texts, as if typed by hand.
    from pyspark.ml import Pipeline

    rows = spark.range(3000).select(
        F.concat(F.lit("job "), "id").alias("employment_type"), *[F.rand(1).alias(c) for c in credit.FEATURES]
    )
    vector = Pipeline(stages=credit.feature_stages()).fit(rows).transform(rows).select("features").first()[0]
    assert len(vector) <= len(credit.FEATURES) + len(credit.EMPLOYMENT_TYPES) + 2


def _silhouette(x: np.ndarray, cluster: np.ndarray) -> float:
    """Mean silhouette under squared Euclidean distance, from all pairs."""
    distance = ((x[:, None] - x[None]) ** 2).sum(-1)
    scores = []
    for i, c in enumerate(cluster):
        means = {k: distance[i, cluster == k].sum() / ((cluster == k).sum() - (k == c)) for k in set(cluster)}
        inner, outer = means.pop(c), min(means.values())
        scores.append((outer - inner) / max(inner, outer))
    return float(np.mean(scores))


def test_cluster_scores_recompute_from_the_assignment(spark, sf_small):
    rows = flowers.complete(flowers.samples(spark, sf_small)).toPandas()
    got = flowers.kmeans(spark, sf_small).toPandas().merge(rows, on="sample_id")
    x, cluster = got[flowers.FEATURES].to_numpy(float), got.cluster.to_numpy()
    wcss = sum(((x[cluster == k] - x[cluster == k].mean(0)) ** 2).sum() for k in set(cluster))
    compared = flowers.flower_cluster_compare(spark, sf_small).toPandas()
    swept = flowers.kmeans_k_sweep(spark, sf_small, ks=range(3, 4)).first()
    kmeans = compared[compared.model == "kmeans"].iloc[0]
    for row in (kmeans, swept):
        assert math.isclose(row.wcss, wcss, rel_tol=1e-6)
        assert math.isclose(row.silhouette, _silhouette(x, cluster), rel_tol=1e-6)


def test_scaled_clusters_are_nearest_in_scaled_units(spark, sf_small):
    rows = flowers.complete(flowers.samples(spark, sf_small)).toPandas()
    got = flowers.kmeans_scaled(spark, sf_small).toPandas().merge(rows, on="sample_id")
    x = got[flowers.FEATURES].to_numpy(float)
    x = x / x.std(0, ddof=1)
    centres = np.stack([x[got.cluster == k].mean(0) for k in range(3)])
    nearest = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
    assert (nearest == got.cluster).mean() >= 0.98


def test_upload_yield_sums_to_the_clean_rows(spark, sf_small):
    got = airfoil.airfoil_upload_yield(spark, sf_small).toPandas()
    audit = airfoil.cleaning_audit(spark, sf_small).first()
    assert got.n_new.sum() == audit.rows_complete
    assert ((got.n_complete >= got.n_distinct) & (got.n_distinct >= got.n_new)).all()
    first = got.sort_values(["uploaded_at", "file_name"]).iloc[0]
    assert first.n_new == first.n_distinct


def test_flower_names_are_repaired_and_the_rest_set_aside(spark, scratch):
    # Made-up spellings of class names.
    names = ["Iris-alba", " iris_ALBA ", "Iris – media", "IRIS-grandis", "unknown", None, "Irisalba", "İris-alba"]
    rows = [(i, 1.0, 1.0, 1.0, 1.0, n) for i, n in enumerate(names)] + [(99, None, 1.0, 1.0, 1.0, "Iris-alba")]
    df = spark.createDataFrame(rows, flowers.SAMPLE_SCHEMA)
    clean = flowers.clean_to_parquet(df, f"{scratch}/clean", f"{scratch}/aside")
    assert {r.sample_id: r.species_code for r in clean.collect()} == {0: 0, 1: 0, 2: 1, 3: 2}
    aside = {r.sample_id: r.reason for r in spark.read.parquet(f"{scratch}/aside").collect()}
    assert aside == {4: "species", 5: "species", 6: "species", 7: "species", 99: "measurement"}


def test_csv_files_and_lines_give_equal_rows(spark, scratch):
    # Made-up cells that readers often disagree on.
    cells = ["1d", "2f", "0x1p3", "Infinity", "nan", "NaN", " 1.5 ", "", "-0.0", "1e3", "NA"]
    lines = ["a,b,c,d,e,f"] + [f"{c},1,2,3,4,5" for c in cells] + ["1,2,3", "1,2,3,4,5,6,7"]
    Path(f"{scratch}/up.csv").write_text("\n".join(lines) + "\n")
    table = spark.createDataFrame([("up.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    by_line = airfoil.parse_uploads(table).select(*airfoil.MEASUREMENTS)
    by_file = airfoil.read_measurements(spark, f"{scratch}/up.csv", "csv").select(*airfoil.MEASUREMENTS)
    assert sorted(map(str, by_line.collect())) == sorted(map(str, by_file.collect()))
    stored, counts = airfoil.clean_to_parquet(spark, f"{scratch}/up.csv", f"{scratch}/store", file_format="csv")
    assert counts["rows_complete"] == stored.count() == 4
