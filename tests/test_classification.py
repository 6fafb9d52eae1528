"""Classification queries against a Newton's-method reference and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sprig.operators.evaluation import classification_metrics
from sprig.plans import credit
from tests.reference_math import logistic, salted_hash


@pytest.fixture(scope="module")
def usable(spark, sf_small):
    return credit.usable_rows(credit.applications(spark, sf_small)).toPandas()


def test_logistic_matches_maximum_likelihood(spark, sf_small, usable):
    x = usable[credit.FEATURES].to_numpy(dtype=float)
    y = usable[credit.LABEL].to_numpy(dtype=float)
    b, beta = logistic(x, y)
    expected = dict(zip(usable.application_id, 1 / (1 + np.exp(-(b + x @ beta)))))
    got = credit.logistic_classification(spark, sf_small).collect()
    assert len(got) == len(usable) == len({r.application_id for r in got})
    for r in got:
        assert abs(r.probability - expected[r.application_id]) < 1e-4
        if abs(r.probability - 0.5) > 1e-4:
            assert r.prediction == int(r.probability > 0.5)


def test_holdout_trains_on_hashed_seventy_percent(spark, sf_small, usable):
    train = usable[[salted_hash("split42:", str(k)) % 100 < 70 for k in usable.application_id]]
    r = credit.credit_logistic_holdout(spark, sf_small).first()
    assert r.n_train == len(train) and r.n_train + r.n_test == len(usable)
    assert 0.0 <= r.accuracy <= 1.0


def test_tree_classification_laws(spark, sf_small):
    got = credit.tree_classification(spark, sf_small).toPandas()
    assert got.probability.nunique() <= 32
    for p, part in got.groupby("probability"):
        assert math.isclose(part.defaulted.mean(), p, rel_tol=1e-9, abs_tol=1e-12)
    accuracy = (got.prediction == got.defaulted).mean()
    assert accuracy >= max(got.defaulted.mean(), 1 - got.defaulted.mean()) - 1e-12


@pytest.mark.parametrize("query", [credit.forest_classification, credit.gbt_classification])
def test_ensembles_score_every_usable_row(spark, sf_small, usable, query):
    got = query(spark, sf_small).toPandas()
    assert len(got) == len(usable)
    assert got.probability.between(0, 1).all()
    assert ((got.probability > 0.5).astype(int) == got.prediction).all()


def test_metrics_agree_with_mllib_evaluator(spark):
    rows = [(1, 1)] * 30 + [(1, 0)] * 10 + [(0, 0)] * 50 + [(0, 1)] * 10
    df = spark.createDataFrame(rows, "label int, prediction int")
    m = classification_metrics(df, "label").first()
    assert (m.tp, m.fp, m.tn, m.fn) == (30, 10, 50, 10)
    assert math.isclose(m.pos_precision, 0.75) and math.isclose(m.pos_recall, 0.75)
    as_double = df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    for name, value in [("weightedPrecision", m.weighted_precision), ("weightedRecall", m.weighted_recall),
                        ("f1", m.weighted_f1), ("accuracy", m.accuracy)]:
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(as_double)
        assert math.isclose(value, expected, rel_tol=1e-12), name


def test_metrics_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    m = classification_metrics(df, "label").first()
    assert m.pos_precision is None and m.pos_recall == 0.0 and m.pos_f1 is None


def test_cleaning_counts_are_ordered(spark, odd_dir):
    r = credit.credit_cleaning_audit(spark, odd_dir).first()
    assert r.rows_raw >= r.rows_distinct >= r.rows_labelled >= r.rows_usable


def test_employment_type_normalises_spelling(spark):
    # Made-up spellings of the same employment type.
    df = spark.createDataFrame([("Self-Employed ",), ("self employed",), ("SELF_EMPLOYED",), ("",), (None,)], "employment string")
    got = [r.t for r in df.select(credit.employment_type().alias("t")).collect()]
    assert got == ["self employed"] * 3 + ["unknown"] * 2
