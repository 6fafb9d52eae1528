"""Classifiers keep working in a session whose tables were observed while written."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sprig.plans import airfoil, credit

GRIDS = {"logistic": {"regParam": [0.01]}, "forest": {"numTrees": [3], "maxDepth": [2]}}


def _classifiers_run(spark, folder: str) -> None:
    n = credit.forest_classification(spark, folder).where("prediction is not null").count()
    assert n == credit.classification_metrics(spark, folder).first().n > 0
    job = credit.tuned_classification_job(spark, f"{folder}/credit_applications.parquet", None, GRIDS)
    assert {r.family for r in job.collect()} == set(GRIDS)


def test_classifiers_run_after_an_airfoil_write(spark, sf_small):
    assert airfoil.clean_fit_score(spark, sf_small).first().rows_train > 0
    _classifiers_run(spark, sf_small)


def test_classifiers_run_after_the_callers_own_observation(spark, sf_small):
    observed = spark.newSession()  # leaves the other tests' session as it was
    seen = Observation("callers")
    observed.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5
    _classifiers_run(observed, sf_small)


def test_the_observed_write_keeps_the_callers_settings(spark, sf_small, scratch):
    before = spark.conf.get("spark.sql.parquet.compression.codec")
    table, counts = airfoil.clean_to_parquet(spark, f"{sf_small}/noise_lines.parquet", f"{scratch}/store")
    assert table.count() == counts["rows_complete"] < counts["rows_raw"]
    assert spark.conf.get("spark.sql.parquet.compression.codec") == before
