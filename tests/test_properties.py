"""Properties: idempotent cleaning, no leakage from held-out rows, planted signal recovered."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from sprig.operators.clustering import fit_kmeans
from sprig.operators.evaluation import regression_metrics
from sprig.operators.features import assembler, hash_split
from sprig.operators.regression import linear, scaled_linear_pipeline, staged_coefficients
from sprig.plans import airfoil, housing


def test_cleaning_is_idempotent(spark, sf_small):
    once = housing.dedup_rows(spark, sf_small)
    assert once.dropDuplicates().count() == once.count()
    complete = housing.drop_missing_rows(spark, sf_small)
    assert complete.na.drop().count() == complete.count()
    clean = airfoil.csv_to_parquet(spark, sf_small)
    assert clean.dropDuplicates().na.drop().count() == clean.count()


def test_held_out_rows_do_not_change_the_fit(spark, sf_small):
    rows = airfoil.keyed_clean_rows(spark, sf_small).withColumn("_train", airfoil.training_flag())
    # Scramble every held-out label: the fitted stages must not move.
    scrambled = rows.withColumn(
        airfoil.LABEL, F.when(F.col("_train"), F.col(airfoil.LABEL)).otherwise(F.lit(-1000.0).cast("float"))
    )
    a = staged_coefficients(airfoil.fit_scaled_model(rows.where("_train")), airfoil.FEATURES, spark).collect()
    b = staged_coefficients(airfoil.fit_scaled_model(scrambled.where("_train")), airfoil.FEATURES, spark).collect()
    assert a == b


def test_reloaded_model_predicts_identically(spark, sf_small, scratch):
    rows = airfoil.clean_rows(airfoil.csv_scan(spark, sf_small))
    model = scaled_linear_pipeline(airfoil.FEATURES, airfoil.LABEL).fit(rows)
    model.write().overwrite().save(f"{scratch}/m")
    before = model.transform(rows).select(*airfoil.CLEAN_COLUMNS, "prediction")
    after = PipelineModel.load(f"{scratch}/m").transform(rows).select(*airfoil.CLEAN_COLUMNS, "prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


# Planted-signal tables derived from lineitem (a known law plus noise of sd ~3).
PLANTED = """
SELECT l_orderkey AS k, l_quantity AS x1, l_discount AS x2, l_tax AS x3, l_linenumber AS x4,
       l_returnflag AS cls,
       100 + 2 * l_quantity - 150 * l_discount + 80 * l_tax + l_linenumber
           + (l_extendedprice - 53000) / 10000 AS y,
       l_quantity / 50 + CASE WHEN l_returnflag = 'A' THEN 10 ELSE 0 END AS b1,
       l_discount * 10 + CASE WHEN l_returnflag = 'N' THEN 10 ELSE 0 END AS b2,
       l_tax * 10 + CASE WHEN l_returnflag = 'R' THEN 10 ELSE 0 END AS b3,
       l_extendedprice / 100000 AS b4
FROM lineitem
"""


@pytest.fixture(scope="module")
def planted(spark, sf_small):
    spark.read.parquet(f"{sf_small}/lineitem.parquet").createOrReplaceTempView("lineitem")
    return spark.sql(PLANTED).select(
        "k", "cls", *[F.col(c).cast("double").alias(c) for c in ("x1", "x2", "x3", "x4", "y", "b1", "b2", "b3", "b4")]
    )


def test_least_squares_recovers_the_planted_law(spark, planted):
    train, test = hash_split(planted, ["k"], 70)
    data = assembler(["x1", "x2", "x3", "x4"]).transform(train)
    model = linear("y").fit(data)
    coef = model.coefficients.toArray()
    assert abs(coef[0] - 2) < 0.1 and abs(coef[1] + 150) < 15 and abs(coef[3] - 1) < 0.2
    m = regression_metrics(model.transform(assembler(["x1", "x2", "x3", "x4"]).transform(test)), "y").first()
    assert 2.0 < m.rmse < 4.5 and m.r2 > 0.95


def test_kmeans_recovers_the_planted_classes(spark, planted):
    fit = fit_kmeans(planted, ["b1", "b2", "b3", "b4"], ["b1"], k=3, seed=1)
    pairs = fit.assigned.groupBy("cls", "cluster").count().collect()
    assert len(pairs) == 3
    assert len({r.cls for r in pairs}) == 3 and len({r.cluster for r in pairs}) == 3
