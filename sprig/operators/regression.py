"""Regression models on MLlib: least squares, elastic net, trees, forests, boosting.

Least squares and elastic net use the normal-equation solver: one distributed
pass builds the (features x features) sums, and the solve (Cholesky, or OWL-QN
when there is an L1 term) runs on those model-sized sums. The penalty it
minimises is

    (1/2n) sum (y - b - x.beta)^2 + lambda * (alpha * sum s_j |beta_j|
                                              + (1 - alpha) / (2 s_y) * sum s_j^2 beta_j^2)

with population deviations s_j, s_y and an unpenalised intercept, the same for
every fold or row count. Trees bin each feature into at most ``max_bins``
candidate thresholds chosen from the data's quantiles. Trees and forests cache
each row's current node on the executors (``cacheNodeIds``) instead of shipping
every tree to them on each level, which is what makes deep trees affordable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from sprig.operators.features import assembler, scaler


def linear(
    label: str,
    features: str = "features",
    reg_param: float = 0.0,
    elastic_net_param: float = 0.0,
    prediction: str = "prediction",
) -> LinearRegression:
    """Least squares with intercept; ``reg_param`` > 0 adds the elastic-net penalty above."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        predictionCol=prediction,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        standardization=True,
        solver="normal",
        maxIter=1000,
        tol=1e-12,
    )


def robust(label: str, features: str = "features", epsilon: float = 1.35) -> LinearRegression:
    """Least squares for small errors, absolute errors beyond ``epsilon`` times a scale fitted along with them."""
    return LinearRegression(
        featuresCol=features, labelCol=label, loss="huber", epsilon=epsilon, solver="l-bfgs", maxIter=2000, tol=1e-13
    )


def decision_tree(label: str, features: str = "features", max_depth: int = 5, seed: int = 42, max_bins: int = 32) -> DecisionTreeRegressor:
    """One regression tree with variance impurity; leaves predict their mean label."""
    return DecisionTreeRegressor(
        featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins, seed=seed,
        impurity="variance", cacheNodeIds=True,
    )


def random_forest(
    label: str, features: str = "features", num_trees: int = 20, max_depth: int = 5, seed: int = 42
) -> RandomForestRegressor:
    """Mean of bootstrapped regression trees, each on a random third of the features per split."""
    return RandomForestRegressor(
        featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed,
        featureSubsetStrategy="auto", cacheNodeIds=True,
    )


def boosted_trees(
    label: str, features: str = "features", max_depth: int = 5, max_iter: int = 20, seed: int = 42
) -> GBTRegressor:
    """Gradient-boosted regression trees on squared loss with step size 0.1."""
    return GBTRegressor(
        featuresCol=features, labelCol=label, maxDepth=max_depth, maxIter=max_iter, seed=seed,
        lossType="squared", stepSize=0.1,
    )


def scaled_linear_pipeline(feature_columns: Sequence[str], label: str) -> Pipeline:
    """Pack features, divide by sample deviation (no centring), least squares."""
    return Pipeline(
        stages=[
            assembler(feature_columns, "vectorized"),
            scaler("vectorized", "features"),
            linear(label, "features"),
        ]
    )


def staged_coefficients(model: PipelineModel, feature_names: Sequence[str], spark=None) -> DataFrame:
    """Coefficients of a scaled linear pipeline per scaled unit and per original unit.

    Columns: term_no, feature, scale_std (the divisor; NULL for the intercept),
    coefficient_scaled and coefficient (scaled weight divided by the deviation, 0
    for a constant feature).
    """
    spark = spark or _active_spark()
    scaler_model = model.stages[1]
    lr_model = model.stages[-1]
    stds = scaler_model.std.toArray().tolist()
    coefs = lr_model.coefficients.toArray().tolist()
    rows = [(0, "intercept", None, float(lr_model.intercept), float(lr_model.intercept))]
    for i, (name, s, c) in enumerate(zip(feature_names, stds, coefs)):
        rows.append((i + 1, name, float(s), float(c), float(c) / float(s) if s != 0 else 0.0))
    schema = StructType(
        [
            StructField("term_no", IntegerType(), False),
            StructField("feature", StringType(), False),
            StructField("scale_std", DoubleType(), True),
            StructField("coefficient_scaled", DoubleType(), False),
            StructField("coefficient", DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _active_spark():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
