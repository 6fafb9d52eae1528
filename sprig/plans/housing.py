"""Census-style housing tracts: clean, impute, tune regressors, score every tract.

The regression job (``tuned_regression_job``) drops rows without a label,
assigns a reproducible 50/50 train/test split and three cross-validation folds
from salted hashes of ``tract_id``, tunes a linear model (ridge, elastic net and
lasso grid), a regression tree and a random forest by mean 3-fold RMSE, refits
each family's best point on all training rows and compares the families on the
same test rows. Mean imputation is part of every fitted pipeline, so it is
refitted on each fold's fitting rows and never sees held-out rows. The best
linear model is saved; ``batch_scoring_job`` loads it and scores every distinct
tract into Parquet partitioned by district.

Command line::

    python -m sprig.plans.housing tune  --input TRACTS --model DIR
    python -m sprig.plans.housing score --input TRACTS --model DIR --output OUT
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sprig.functions.missing import is_missing
from sprig.operators import regression as R
from sprig.operators.cleaning import cleaning_audit as audit_rows
from sprig.operators.cleaning import dedup_rows as distinct_rows
from sprig.operators.cleaning import drop_missing_rows as complete_rows
from sprig.operators.columns import rename_column as rename
from sprig.operators.columns import select_columns as keep_columns
from sprig.operators.evaluation import regression_metrics
from sprig.operators.features import (
    assembler,
    fold_of,
    imputer,
    is_train,
    vector_as_array,
)
from sprig.operators.fitting import fit_cached
from sprig.operators.ordering import sort_with_position
from sprig.operators.tuning import (
    best_point,
    describe,
    fold_scores,
    grid,
    map_parallel,
    mean_scores,
)
from sprig.sources import tables as store
from sprig.sources.csv_files import csv_scan
from sprig.sources.tables import read_table, table_path
from sprig.workspace import ensure_checkpoint_dir, job_session, scratch_path

# The 13 features in model order, and the label (median home value, thousands).
FEATURES = [
    "crime_rate",
    "zoned_pct",
    "industry_pct",
    "river_flag",
    "nox_ppm",
    "avg_rooms",
    "old_units_pct",
    "employment_dist",
    "highway_index",
    "tax_rate",
    "pupil_teacher",
    "green_pct",
    "low_income_pct",
]
LABEL = "median_value"
IMPUTED = [f"{c}_imp" for c in FEATURES]

# Tuning grids of the regression job: penalty strength x L1 share; tree depth;
# forest size x depth.
LINEAR_GRID = {"regParam": [0.01, 0.1, 0.5], "elasticNetParam": [0.0, 0.5, 1.0]}
TREE_GRID = {"maxDepth": [5, 10, 20]}
FOREST_GRID = {"numTrees": [20, 50, 100], "maxDepth": [5, 10, 20]}
BOOSTED_GRID = {"maxDepth": [5, 10, 20], "maxIter": [20, 50, 100]}
TRAIN_PERCENT = 50
FOLDS = 3
SEED = 42


def tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "housing_tracts")


# ---------------------------------------------------------------- table operators


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tract_id, district and median_value, in that order."""
    return keep_columns(tracts(spark, tables_dir), ["tract_id", "district", LABEL])


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label renamed ``median_value_k`` (the value is in thousands)."""
    return rename(tracts(spark, tables_dir), LABEL, "median_value_k")


def drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any float column."""
    return complete_rows(tracts(spark, tables_dir))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row distinct over all 16 columns."""
    return distinct_rows(tracts(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows raw, distinct, and distinct and complete, in one pass."""
    return audit_rows(tracts(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tract_id and is_train: a 70/30 split by salted hash of the tract id."""
    return tracts(spark, tables_dir).select(
        "tract_id", is_train("tract_id", train_percent=70).alias("is_train")
    )


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by district, then median_value (NULL first), then tract_id, numbered from 1."""
    rows = tracts(spark, tables_dir).select("tract_id", "district", LABEL)
    order = [F.col("district").asc(), F.col(LABEL).asc_nulls_first(), F.col("tract_id").asc()]
    return sort_with_position(rows, order, "row_no")


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table written as Snappy Parquet (replacing the target) and read back."""
    return store.parquet_sink(tracts(spark, tables_dir), scratch_path(spark, "housing-sink"))


TRACT_SCHEMA = StructType(
    [StructField("tract_id", LongType()), StructField("district", StringType())]
    + [StructField(c, IntegerType() if c in ("river_flag", "highway_index") else FloatType()) for c in FEATURES]
    + [StructField(LABEL, FloatType())]
)


def csv_to_parquet_job(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load CSV files of tracts, fields by position, into the Parquet table that the jobs read.

    District names may hold line breaks, so a file is read by one task; many files load
    in parallel.
    """
    return store.parquet_sink(csv_scan(spark, csv_path, TRACT_SCHEMA, multi_line=True), output_path)


# ---------------------------------------------------------------- features


def impute_all(df: DataFrame) -> DataFrame:
    """Features imputed with means over every row of ``df`` (labelled or not)."""
    return imputer(FEATURES).fit(df).transform(df)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tract_id, median_value and the 13 features with NULL and NaN replaced by the mean."""
    return impute_all(tracts(spark, tables_dir)).select("tract_id", LABEL, *IMPUTED)


def housing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tract_id, the 13 imputed features as one array, and the label."""
    imputed = impute_all(tracts(spark, tables_dir))
    vec = assembler(IMPUTED, "features").transform(imputed)
    return vec.select("tract_id", vector_as_array("features").alias("features"), LABEL)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


# ---------------------------------------------------------------- single fits


def least_squares_model(rows: DataFrame) -> PipelineModel:
    """Imputation means over all rows, then least squares fitted on the labelled rows."""
    imputer_model = imputer(FEATURES).fit(rows)
    vectors = assembler(IMPUTED)
    train = vectors.transform(imputer_model.transform(labelled(rows)))
    lr_model = fit_cached(R.linear(LABEL), train)
    return PipelineModel(stages=[imputer_model, vectors, lr_model])


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares fitted on labelled rows, applied to every row (labelled or not)."""
    rows = tracts(spark, tables_dir)
    model = least_squares_model(rows)
    return model.transform(rows).select("tract_id", LABEL, F.col("prediction").cast("double"))


def regression_summary(rows: DataFrame) -> DataFrame:
    """Least-squares coefficients with standard errors, t values and variance inflation.

    Distinct labelled tracts count, imputed by their own means. Inflation is the
    diagonal of the inverse correlation matrix of the features. What reaches the
    driver is that matrix and the coefficients.
    """
    distinct = rows.dropDuplicates()
    usable = distinct.where(~is_missing(LABEL, FloatType()))
    data = store.stored(assembler(IMPUTED).transform(impute_all(usable)).select("features", LABEL), "summary-rows")
    model = R.linear(LABEL).fit(data)
    errors = list(model.summary.coefficientStandardErrors)
    t_values = list(model.summary.tValues)
    inflation = np.diag(np.linalg.inv(Correlation.corr(data, "features").first()[0].toArray()))
    terms = [(0, "intercept", float(model.intercept), float(errors[-1]), float(t_values[-1]), None)]
    terms += [
        (i + 1, name, float(model.coefficients[i]), float(errors[i]), float(t_values[i]), float(inflation[i]))
        for i, name in enumerate(FEATURES)
    ]
    return rows.sparkSession.createDataFrame(
        terms, "term_no int, term string, coefficient double, std_error double, t_value double, inflation double"
    )


def housing_regression_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features matter for the median home value, and how surely."""
    return regression_summary(tracts(spark, tables_dir))


def robust_regression(rows: DataFrame, epsilon: float = 1.35) -> DataFrame:
    """Home values by a model that odd records cannot distort, and how well each tract's value fits it.

    Rows and imputation are those of :func:`regression_summary`. A tract has weight 1 while
    its error is within ``epsilon`` times the fitted scale, and less the further it is off.
    """
    usable = rows.dropDuplicates().where(~is_missing(LABEL, FloatType()))
    data = store.stored(assembler(IMPUTED).transform(impute_all(usable)).select("tract_id", "features", LABEL), "robust-rows")
    model = fit_cached(R.robust(LABEL, epsilon=epsilon), data)
    error, bound = F.abs(F.col(LABEL) - F.col("prediction")), F.lit(epsilon * model.scale)
    return model.transform(data).select(
        "tract_id", LABEL, "prediction", F.when(error <= bound, 1.0).otherwise(bound / error).alias("weight")
    )


def housing_robust_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tracts' recorded values do not fit their features."""
    return robust_regression(tracts(spark, tables_dir))


def residuals_by_district(predictions: DataFrame) -> DataFrame:
    """Per district: labelled tracts, mean residual, RMSE and mean absolute residual.

    ``predictions`` holds district, the label and a prediction per row. A few
    districts hold most tracts; every statistic is algebraic, so it is
    pre-aggregated in each task before the shuffle on the district.
    """
    e = F.col(LABEL).cast("double") - F.col("prediction")
    per = predictions.where(F.col(LABEL).isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(e).alias("mean_residual"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mean_abs_residual"),
    )
    return per.select("district", "n", "mean_residual", F.sqrt("_mse").alias("rmse"), "mean_abs_residual")


def housing_residuals_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the least-squares model of ``batch_predict`` errs, district by district."""
    rows = tracts(spark, tables_dir)
    return residuals_by_district(least_squares_model(rows).transform(rows))


def _imputed_labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    imputed = impute_all(tracts(spark, tables_dir))
    return assembler(IMPUTED).transform(labelled(imputed))


def elastic_net_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of each ridge / elastic-net / lasso grid point, per original unit."""
    data = _imputed_labelled_vectors(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)

    def coefficients(point):
        model = R.linear(LABEL, reg_param=point["regParam"], elastic_net_param=point["elasticNetParam"]).fit(data)
        terms = [("intercept", float(model.intercept))] + list(
            zip(FEATURES, (float(c) for c in model.coefficients.toArray()))
        )
        return [(float(point["regParam"]), float(point["elasticNetParam"]), t, c) for t, c in terms]

    try:
        rows = [row for part in map_parallel(coefficients, grid(**LINEAR_GRID)) for row in part]
    finally:
        data.unpersist()
    schema = StructType(
        [
            StructField("reg_param", DoubleType(), False),
            StructField("elastic_net_param", DoubleType(), False),
            StructField("term", StringType(), False),
            StructField("coefficient", DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-5 variance tree fitted and scored on all labelled rows."""
    data = _imputed_labelled_vectors(spark, tables_dir)
    model = fit_cached(R.decision_tree(LABEL, max_depth=5, seed=SEED), data)
    return model.transform(data).select("tract_id", LABEL, F.col("prediction").cast("double"))


# ---------------------------------------------------------------- split, folds, tuning


def split_rows(df: DataFrame) -> DataFrame:
    """Labelled rows with ``_train`` (50/50 by salted tract hash) and ``fold`` (0..2)."""
    return labelled(df).select(
        "*",
        is_train("tract_id", train_percent=TRAIN_PERCENT).alias("_train"),
        fold_of("tract_id", folds=FOLDS).alias("fold"),
    )


def feature_pipeline() -> Pipeline:
    """Mean imputation (fitted on the rows the pipeline is fitted on) and assembly."""
    return Pipeline(stages=[imputer(FEATURES), assembler(IMPUTED)])


def pipeline_for(model) -> Pipeline:
    """Impute (fitted on the rows the pipeline is fitted on), assemble, model."""
    return Pipeline(stages=[imputer(FEATURES), assembler(IMPUTED), model])


def linear_model(point: dict[str, Any], n_fit: int = 0, seed: int = SEED):
    return R.linear(LABEL, reg_param=point["regParam"], elastic_net_param=point["elasticNetParam"])


def tree_model(point: dict[str, Any], n_fit: int = 0, seed: int = SEED):
    return R.decision_tree(LABEL, max_depth=point["maxDepth"], seed=seed)


def forest_model(point: dict[str, Any], n_fit: int = 0, seed: int = SEED):
    return R.random_forest(LABEL, num_trees=point["numTrees"], max_depth=point["maxDepth"], seed=seed)


def boosted_model(point: dict[str, Any], n_fit: int = 0, seed: int = SEED):
    return R.boosted_trees(LABEL, max_depth=point["maxDepth"], max_iter=point["maxIter"], seed=seed)


def rmse_of(model, rows: DataFrame) -> float:
    return float(regression_metrics(model.transform(rows), LABEL).first()["rmse"])


def _linear_cv(spark: SparkSession, tables_dir: str, parallelism: int = 4):
    rows = split_rows(tracts(spark, tables_dir))
    train = rows.where("_train")
    points = grid(**LINEAR_GRID)
    scores = fold_scores(train, "fold", points, linear_model, rmse_of, FOLDS, parallelism, feature_pipeline())
    return points, scores


def cv_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid point and fold: rows fitted, rows scored and RMSE on the fold."""
    points, scores = _linear_cv(spark, tables_dir)
    schema = StructType(
        [
            StructField("reg_param", DoubleType(), False),
            StructField("elastic_net_param", DoubleType(), False),
            StructField("fold", LongType(), False),
            StructField("n_fit", LongType(), False),
            StructField("n_eval", LongType(), False),
            StructField("rmse", DoubleType(), False),
        ]
    )
    rows = [
        (float(points[s.point]["regParam"]), float(points[s.point]["elasticNetParam"]), s.fold, s.n_fit, s.n_eval, s.score)
        for s in scores
    ]
    return spark.createDataFrame(rows, schema).withColumn("fold", F.col("fold").cast("int"))


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold RMSE per elastic-net grid point; the best (earliest on ties) is marked."""
    points, scores = _linear_cv(spark, tables_dir)
    means = mean_scores(scores, len(points))
    best = best_point(means)
    schema = StructType(
        [
            StructField("reg_param", DoubleType(), False),
            StructField("elastic_net_param", DoubleType(), False),
            StructField("mean_rmse", DoubleType(), False),
        ]
    )
    rows = [(float(p["regParam"]), float(p["elasticNetParam"]), float(means[i])) for i, p in enumerate(points)]
    out = spark.createDataFrame(rows, schema)
    best_p = points[best]
    return out.withColumn(
        "is_best",
        (F.col("reg_param") == float(best_p["regParam"])) & (F.col("elastic_net_param") == float(best_p["elasticNetParam"])),
    )


def _grid_report(
    spark: SparkSession, tables_dir: str, points, make_model, names: Sequence[str], parallelism: int = 4
) -> DataFrame:
    """Each grid point fitted on the training half and scored on the test half.

    The imputer and assembler are fitted once on the training half; every grid
    point fits its model on the same prepared, persisted rows.
    """
    ensure_checkpoint_dir(spark)  # deep ensembles cut their lineage there
    rows = split_rows(tracts(spark, tables_dir))
    raw_train = rows.where("_train")
    prepared = feature_pipeline().fit(raw_train)
    train = prepared.transform(raw_train).persist(StorageLevel.MEMORY_AND_DISK)
    test = prepared.transform(rows.where(~F.col("_train"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()

        def fit_and_score(p):
            model = make_model(p).fit(train)
            m = regression_metrics(model.transform(test), LABEL).first()
            return (*[int(p[n]) for n in names], n_train, n_test, m["rmse"], m["mae"], m["r2"])

        out = map_parallel(fit_and_score, points, parallelism)
    finally:
        train.unpersist()
        test.unpersist()
    fields = [StructField(_snake(n), LongType(), False) for n in names] + [
        StructField("n_train", LongType(), False),
        StructField("n_test", LongType(), False),
        StructField("rmse", DoubleType(), True),
        StructField("mae", DoubleType(), True),
        StructField("r2", DoubleType(), True),
    ]
    df = spark.createDataFrame(out, StructType(fields))
    return df.select(*[F.col(_snake(n)).cast("int") for n in names], "n_train", "n_test", "rmse", "mae", "r2")


def _snake(name: str) -> str:
    return {"numTrees": "num_trees", "maxDepth": "max_depth", "maxIter": "max_iter"}[name]


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of random forests over tree count x depth, fitted on the training half."""
    return _grid_report(spark, tables_dir, grid(**FOREST_GRID), forest_model, ["numTrees", "maxDepth"])


def gbt_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of boosted regression trees over depth x rounds, fitted on the training half."""
    return _grid_report(spark, tables_dir, grid(**BOOSTED_GRID), boosted_model, ["maxDepth", "maxIter"])


# ---------------------------------------------------------------- the regression job

FAMILIES = {
    "linear": (LINEAR_GRID, linear_model),
    "tree": (TREE_GRID, tree_model),
    "forest": (FOREST_GRID, forest_model),
    "boosted": (BOOSTED_GRID, boosted_model),
}
DEFAULT_FAMILIES = ("linear", "tree", "forest")


def tuned_regression_job(
    spark: SparkSession,
    housing_path: str,
    model_path: str | None = None,
    grids: dict[str, dict[str, list]] | None = None,
    families: Sequence[str] = DEFAULT_FAMILIES,
    parallelism: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Tune each family by 3-fold CV on the training half; compare on the test half.

    Returns one row per family: best_params, n_train, n_test, n_unlabelled and
    test rmse, mae and r2. Saves the refitted best linear model to ``model_path``.
    ``seed`` seeds the trees' threshold sampling and the forests' bootstraps. Boosted
    trees are a further family, left out unless asked for because they take longest.
    """
    ensure_checkpoint_dir(spark)  # deep ensembles cut their lineage there
    grids = grids or {}
    raw = spark.read.parquet(housing_path)
    counted = raw.agg(F.count_if(F.col(LABEL).isNull()).alias("u")).first()
    n_unlabelled = int(counted["u"])
    rows = split_rows(raw)
    train = rows.where("_train").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(~F.col("_train")).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        n_train, n_test = train.count(), test.count()
        for family in families:
            default_grid, make_model = FAMILIES[family]
            make = partial(make_model, seed=seed)
            points = grid(**grids.get(family, default_grid))
            scores = fold_scores(train, "fold", points, make, rmse_of, FOLDS, parallelism, feature_pipeline())
            best = points[best_point(mean_scores(scores, len(points)))]
            model = pipeline_for(make(best, n_train)).fit(train)
            if family == "linear" and model_path:
                model.write().overwrite().save(model_path)
            m = regression_metrics(model.transform(test), LABEL).first()
            out.append((family, describe(best), n_train, n_test, n_unlabelled, m["rmse"], m["mae"], m["r2"]))
    finally:
        train.unpersist()
        test.unpersist()
    schema = StructType(
        [
            StructField("family", StringType(), False),
            StructField("best_params", StringType(), False),
            StructField("n_train", LongType(), False),
            StructField("n_test", LongType(), False),
            StructField("n_unlabelled", LongType(), False),
            StructField("rmse", DoubleType(), True),
            StructField("mae", DoubleType(), True),
            StructField("r2", DoubleType(), True),
        ]
    )
    return spark.createDataFrame(out, schema)


def housing_tuned_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuned_regression_job(
        spark, table_path(tables_dir, "housing_tracts"), scratch_path(spark, "housing-linear-model")
    )


def batch_scoring_job(spark: SparkSession, housing_path: str, model_path: str, output_path: str) -> DataFrame:
    """Score every distinct tract with the saved model; write Parquet partitioned by district.

    Repeated rows count once (a shuffle on whole rows, never on the skewed district).
    Before the write, rows are gathered by district into files of a sensible size;
    large districts are split over several. Returns the written table read back.
    """
    model = PipelineModel.load(model_path)
    rows = spark.read.parquet(housing_path).dropDuplicates()
    scored = model.transform(rows).select("tract_id", "district", F.col("prediction").cast("double"))
    gathered = scored.hint("rebalance", F.col("district"))
    return store.parquet_sink(gathered, output_path, partition_by=["district"])


def housing_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and save the linear model, then load it and score every distinct tract."""
    housing_path = table_path(tables_dir, "housing_tracts")
    model_path = scratch_path(spark, "housing-linear-model")
    tuned_regression_job(spark, housing_path, model_path, families=("linear",))
    return batch_scoring_job(spark, housing_path, model_path, scratch_path(spark, "housing-scores"))


# ---------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.plans.housing", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["load", "tune", "score"])
    parser.add_argument("--input", required=True, help="Parquet table of housing tracts (load: CSV files)")
    parser.add_argument("--model", help="folder of the best linear model (tune, score)")
    parser.add_argument("--output", help="folder for the scores (score) or the Parquet table (load)")
    parser.add_argument("--grids", help="JSON of grids per family, e.g. '{\"tree\": {\"maxDepth\": [3, 5]}}'")
    parser.add_argument("--families", nargs="+", choices=list(FAMILIES), default=list(DEFAULT_FAMILIES))
    parser.add_argument("--parallelism", type=int, default=4)
    parser.add_argument("--seed", type=int, default=SEED, help="seed of tree threshold sampling and forest bootstraps")
    args = parser.parse_args(argv)
    if args.job != "load" and not args.model:
        parser.error(f"--model is required for {args.job}")
    if args.job != "tune" and not args.output:
        parser.error(f"--output is required for {args.job}")
    spark = job_session(f"housing-{args.job}")
    if args.job == "load":
        print(json.dumps({"rows_loaded": csv_to_parquet_job(spark, args.input, args.output).count()}))
    elif args.job == "tune":
        grids = json.loads(args.grids) if args.grids else None
        job = tuned_regression_job(spark, args.input, args.model, grids, args.families, args.parallelism, args.seed)
        for row in job.collect():
            print(json.dumps(row.asDict()))
    else:
        print(json.dumps({"rows_written": batch_scoring_job(spark, args.input, args.model, args.output).count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
