"""Loan applications: profile, clean, classify default, tune and compare classifiers.

Records can be delivered twice (exact repeats) and the outcome ``defaulted`` is
NULL while a loan is pending. Model inputs are therefore the distinct decided
applications; the "usable" rows of the single-model queries also have all six
numeric features present.

The classification job (``tuned_classification_job``) prepares features (mean
imputation of the six numeric features and a one-hot employment type, both
fitted inside every pipeline), splits applications 70/30 by a salted hash of
``application_id``, tunes logistic regression, a decision tree, a random forest
and boosted trees by 3-fold cross-validated area under the ROC curve, refits the
best point of each family on all training rows and compares them on the same
held-out rows by accuracy, precision, recall and F1.

Command line::

    python -m sprig.plans.credit tune --input APPLICATIONS [--model DIR]
"""

from __future__ import annotations

import argparse
import json
import sys
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sprig.functions.missing import any_missing
from sprig.operators import classification as C
from sprig.operators.evaluation import classification_metrics as score_predictions
from sprig.operators.features import assembler, fold_of, imputer, is_train
from sprig.operators.fitting import fit_cached, without_summary
from sprig.operators.ordering import top_k
from sprig.operators.profiling import (
    approx_distinct_counts,
    contingency_counts as pair_counts,
    label_distribution as label_balance,
    missing_profile as column_missing,
    row_count as count_rows,
)
from sprig.operators.tuning import best_point, describe, fold_scores, grid, mean_scores
from sprig.sources.tables import read_table, stored, table_path
from sprig.workspace import ensure_checkpoint_dir, job_session

# The six numeric applicant features, in model order, and the outcome label.
FEATURES = ["age", "annual_income", "debt_ratio", "open_credit_lines", "late_payments_2y", "loan_amount"]
LABEL = "defaulted"
ID = "application_id"
TRAIN_PERCENT = 70
FOLDS = 3
SEED = 42
EMPLOYMENT_TYPES = ["salaried", "self employed", "contract", "retired", "student", "unemployed", "unknown"]

# Tuning grids of the classification job.
FAMILY_GRIDS = {
    "logistic": {"regParam": [0.0, 0.01, 0.1]},
    "tree": {"maxDepth": [3, 5]},
    "forest": {"numTrees": [20], "maxDepth": [3, 5]},
    "boosted": {"maxIter": [10, 20], "maxDepth": [3]},
}


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_applications")


# ---------------------------------------------------------------- profiles


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows, repeated deliveries included."""
    return count_rows(applications(spark, tables_dir))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as stored: stored schema, every row, every value."""
    return applications(spark, tables_dir)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, missing values (NULL, or NaN in double columns), any missing."""
    return column_missing(applications(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest loan amounts, ties broken by application id then receipt time."""
    rows = applications(spark, tables_dir).select(ID, "loan_amount", "applied_at", "received_at")
    order = [F.col("loan_amount").desc(), F.col(ID).asc(), F.col("received_at").asc()]
    return top_k(rows, order, 20, "place").select("place", ID, "loan_amount", "applied_at")


def contingency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (employment, defaulted) pair as stored."""
    return pair_counts(applications(spark, tables_dir), "employment", LABEL)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct applications and share per outcome value, pending included."""
    return label_balance(applications(spark, tables_dir), LABEL, ID)


def approx_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-missing values per column."""
    return approx_distinct_counts(applications(spark, tables_dir))


def cleaning_audit_counts(df: DataFrame) -> DataFrame:
    """rows_raw, rows_distinct, rows_labelled, rows_usable in one aggregate pass."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    labelled = F.col(LABEL).isNotNull()
    usable = labelled & ~any_missing(df, FEATURES)
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count(F.lit(1)).cast("bigint").alias("rows_distinct"),
        F.count_if(labelled).cast("bigint").alias("rows_labelled"),
        F.count_if(usable).cast("bigint").alias("rows_usable"),
    )


def credit_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_audit_counts(applications(spark, tables_dir))


def region_default_rates(df: DataFrame) -> DataFrame:
    """Per branch region: distinct applications, decided ones, defaults and the default rate.

    Repeated deliveries count once (distinct by application id, a shuffle on the
    well-spread id). Regions are strongly skewed, so the per-region counts are
    pre-aggregated in every task before the shuffle on the region.
    """
    apps = df.select(ID, "region", LABEL).dropDuplicates()
    per_region = apps.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.count(LABEL).cast("bigint").alias("n_decided"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("n_defaulted"),
    )
    return per_region.withColumn(
        "default_rate", F.when(F.col("n_decided") > 0, F.col("n_defaulted") / F.col("n_decided"))
    )


def credit_region_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_default_rates(applications(spark, tables_dir))


# ---------------------------------------------------------------- single models


def usable_rows(df: DataFrame, *more: str) -> DataFrame:
    """Distinct decided applications with all six features present, and ``more`` columns if named."""
    rows = df.select(ID, LABEL, *FEATURES, *more).dropDuplicates()
    return rows.where(F.col(LABEL).isNotNull() & ~any_missing(rows, FEATURES))


def _scored(model_stage, rows: DataFrame) -> DataFrame:
    """Fit assembler + ``model_stage`` on ``rows`` and score the same rows."""
    rows = stored(rows, "usable-applications")
    model = fit_cached(Pipeline(stages=[assembler(FEATURES), model_stage]), rows)
    p = C.positive_probability()
    return model.transform(rows).select(
        ID, F.col(LABEL).cast("int"), p.alias("probability"), C.predicted_class(p).alias("prediction")
    )


def logistic_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression, scored on the rows it was fitted on."""
    return _scored(C.logistic(LABEL), usable_rows(applications(spark, tables_dir)))


def tree_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-5 Gini tree, scored on the rows it was fitted on."""
    return _scored(C.decision_tree(LABEL, max_depth=5, seed=SEED), usable_rows(applications(spark, tables_dir)))


def forest_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random forest of 20 depth-5 trees, scored on the rows it was fitted on."""
    return _scored(C.random_forest(LABEL, num_trees=20, max_depth=5, seed=SEED), usable_rows(applications(spark, tables_dir)))


def gbt_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (20 rounds of depth 3), scored on the rows they were fitted on."""
    return _scored(C.boosted_trees(LABEL, max_depth=3, max_iter=20, seed=SEED), usable_rows(applications(spark, tables_dir)))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the logistic predictions."""
    return score_predictions(logistic_classification(spark, tables_dir), LABEL)


def credit_logistic_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on 70% of applications, scored on the other 30%."""
    usable = stored(usable_rows(applications(spark, tables_dir)), "usable-applications")
    rows = usable.withColumn("_train", is_train(ID, train_percent=TRAIN_PERCENT))
    train = rows.where("_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = without_summary(Pipeline(stages=[assembler(FEATURES), C.logistic(LABEL)]).fit(train))
        n_train = train.count()
    finally:
        train.unpersist()
    p = C.positive_probability()
    test = model.transform(rows.where(~F.col("_train"))).select(LABEL, C.predicted_class(p).alias("prediction"))
    m = score_predictions(test, LABEL)
    return m.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        "accuracy",
        "pos_precision",
        "pos_recall",
        "pos_f1",
    )


def time_backtest(rows: DataFrame) -> DataFrame:
    """For each quarter, how well a model fitted on earlier applications predicts its outcomes.

    ``rows`` are usable applications with ``applied_at``. One row per UTC quarter; the
    measures are NULL while earlier rows lack either outcome. One model is fitted per
    quarter, each over all earlier rows.
    """
    spark = rows.sparkSession
    quarter = F.date_trunc("quarter", F.convert_timezone(None, F.lit("UTC"), F.col("applied_at"))).cast("date")
    data = stored(assembler(FEATURES).transform(rows).select(quarter.alias("quarter"), "features", LABEL), "backtest")
    sizes = data.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("bad")).orderBy("quarter")
    out, n_before, bad_before = [], 0, 0
    for start, n, bad in sizes.collect():
        scores = (None, None, None)
        if 0 < bad_before < n_before:
            model = fit_cached(C.logistic(LABEL), data.where(F.col("quarter") < start))
            test = model.transform(data.where(F.col("quarter") == start)).withColumn("p", C.positive_probability())
            loss = -F.ln(F.when(F.col(LABEL) == 1, F.col("p")).otherwise(1 - F.col("p")))
            means = test.agg(F.avg("p"), F.avg(loss)).first()
            auc = None
            if 0 < bad < n:
                ranked = test.select("p", F.col(LABEL).cast("double").alias(LABEL))
                auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol=LABEL, numBins=0).evaluate(ranked)
            scores = (means[0], means[1], auc)
        out.append((start, n_before, n, bad / n, *scores))
        n_before, bad_before = n_before + n, bad_before + bad
    return spark.createDataFrame(
        out,
        "quarter_start date, n_train bigint, n_test bigint, default_rate double, mean_probability double, "
        "log_loss double, auc double",
    )


def credit_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model tested as it would be used, quarter by quarter."""
    return time_backtest(usable_rows(applications(spark, tables_dir), "applied_at"))


# ---------------------------------------------------------------- feature preparation and tuning


def employment_type(column: str = "employment") -> Column:
    """Employment as typed, normalised: lower case, '-' and '_' as spaces, single spaces.

    Empty or NULL becomes 'unknown', so 'Self-Employed ' and 'self employed' agree.
    """
    t = F.lower(F.col(column))
    t = F.regexp_replace(t, r"[-_\u2010-\u2015]", " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def decided_rows(df: DataFrame) -> DataFrame:
    """Distinct decided applications with the prepared employment type; features may be missing."""
    rows = df.select(ID, LABEL, "employment", *FEATURES).dropDuplicates()
    return rows.where(F.col(LABEL).isNotNull()).withColumn("employment_type", employment_type())


def feature_stages() -> list:
    """Impute the numeric features, one-hot the employment type, assemble.

    Imputation means are fitted on the rows the stages are fitted on. Employment is typed
    by hand, so its categories are declared; any other text shares one further slot.
    """
    imputed = [f"{c}_imp" for c in FEATURES]
    return [
        imputer(FEATURES),
        StringIndexerModel.from_labels(
            EMPLOYMENT_TYPES, inputCol="employment_type", outputCol="_emp_index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=["_emp_index"], outputCols=["_emp_onehot"], handleInvalid="keep"),
        assembler(imputed + ["_emp_onehot"]),
    ]


def prepared_pipeline(model_stage) -> Pipeline:
    """The feature stages followed by ``model_stage``."""
    return Pipeline(stages=[*feature_stages(), model_stage])


def _family_model(family: str, seed: int = SEED):
    def make(point: dict[str, Any], n_fit: int = 0):
        if family == "logistic":
            return C.logistic(LABEL, reg_param=point["regParam"])
        if family == "tree":
            return C.decision_tree(LABEL, max_depth=point["maxDepth"], seed=seed)
        if family == "forest":
            return C.random_forest(LABEL, num_trees=point["numTrees"], max_depth=point["maxDepth"], seed=seed)
        return C.boosted_trees(LABEL, max_depth=point["maxDepth"], max_iter=point["maxIter"], seed=seed)

    return make


def area_under_roc(model, rows: DataFrame) -> float:
    # Rank by the probability of class 1: trees' raw predictions are leaf counts,
    # which do not order rows by risk.
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="probability", metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(rows).withColumn(LABEL, F.col(LABEL).cast("double"))))


def _split(df: DataFrame) -> DataFrame:
    return decided_rows(df).select(
        "*",
        is_train(ID, train_percent=TRAIN_PERCENT).alias("_train"),
        fold_of(ID, folds=FOLDS).alias("fold"),
    )


def tune_families(train: DataFrame, grids: dict[str, dict[str, list]], parallelism: int = 4, seed: int = SEED):
    """Cross-validated AUC of every grid point of every family, and each family's best point."""
    ensure_checkpoint_dir(train.sparkSession)  # deep ensembles cut their lineage there
    results = {}
    for family, axes in grids.items():
        points = grid(**axes)
        scores = fold_scores(
            train, "fold", points, _family_model(family, seed), area_under_roc, FOLDS, parallelism,
            Pipeline(stages=feature_stages()),
        )
        means = mean_scores(scores, len(points))
        results[family] = (points, means, best_point(means, lower_is_better=False))
    return results


def grid_search_cv_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and grid point: mean 3-fold AUC on training applications; best marked."""
    rows = _split(applications(spark, tables_dir))
    train = rows.where("_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = tune_families(train, FAMILY_GRIDS)
    finally:
        train.unpersist()
    out = []
    for family, (points, means, best) in results.items():
        out += [(family, describe(p), float(means[i]), i == best) for i, p in enumerate(points)]
    schema = StructType(
        [
            StructField("family", StringType(), False),
            StructField("params", StringType(), False),
            StructField("mean_auc", DoubleType(), False),
            StructField("is_best", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(out, schema)


def tuned_classification_job(
    spark: SparkSession,
    applications_path: str,
    model_path: str | None = None,
    grids: dict[str, dict[str, list]] | None = None,
    parallelism: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Tune the four classifier families, refit each best point, compare on held-out rows.

    One row per family: best_params, cross-validated AUC, n_train, n_test and the
    test accuracy, positive-class and weighted precision, recall and F1, and AUC.
    The best family's pipeline (by test-independent CV AUC) is saved to ``model_path``.
    """
    grids = grids or FAMILY_GRIDS
    rows = _split(spark.read.parquet(applications_path))
    train = rows.where("_train").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(~F.col("_train")).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        n_train, n_test = train.count(), test.count()
        results = tune_families(train, grids, parallelism, seed)
        best_family = max(results, key=lambda f: results[f][1][results[f][2]])
        for family, (points, means, best) in results.items():
            model = without_summary(prepared_pipeline(_family_model(family, seed)(points[best], n_train)).fit(train))
            if model_path and family == best_family:
                model.write().overwrite().save(model_path)
            p = C.positive_probability()
            scored = model.transform(test).withColumn("prediction", C.predicted_class(p))
            m = score_predictions(scored, LABEL).first()
            auc = area_under_roc(model, test)
            out.append(
                (
                    family, describe(points[best]), float(means[best]), n_train, n_test,
                    m["accuracy"], m["pos_precision"], m["pos_recall"], m["pos_f1"],
                    m["weighted_precision"], m["weighted_recall"], m["weighted_f1"], auc,
                )
            )
    finally:
        train.unpersist()
        test.unpersist()
    schema = StructType(
        [StructField("family", StringType(), False), StructField("best_params", StringType(), False),
         StructField("cv_auc", DoubleType(), False), StructField("n_train", LongType(), False),
         StructField("n_test", LongType(), False)]
        + [StructField(n, DoubleType(), True) for n in (
            "accuracy", "pos_precision", "pos_recall", "pos_f1",
            "weighted_precision", "weighted_recall", "weighted_f1", "auc")]
    )
    return spark.createDataFrame(out, schema)


def credit_tuned_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuned_classification_job(spark, table_path(tables_dir, "credit_applications"))


# ---------------------------------------------------------------- scoring model for streams


def fit_scoring_model(df: DataFrame) -> PipelineModel:
    """Logistic regression on the usable rows, packaged to score any application.

    The assembler keeps incomplete rows (NaN in the vector) so a stream can pass
    every application through; callers blank the scores of incomplete rows.
    """
    fitted = fit_cached(Pipeline(stages=[assembler(FEATURES), C.logistic(LABEL)]), usable_rows(df))
    return PipelineModel(stages=[assembler(FEATURES, handle_invalid="keep"), fitted.stages[-1]])


def save_scoring_model(spark: SparkSession, applications_path: str, model_path: str) -> str:
    fit_scoring_model(spark.read.parquet(applications_path)).write().overwrite().save(model_path)
    return model_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.plans.credit", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["tune", "fit-scoring-model"])
    parser.add_argument("--input", required=True, help="Parquet table of loan applications")
    parser.add_argument("--model", help="folder for the saved model")
    parser.add_argument("--grids", help="JSON of grids per family")
    parser.add_argument("--parallelism", type=int, default=4)
    parser.add_argument("--seed", type=int, default=SEED, help="seed of tree sampling and bootstraps")
    args = parser.parse_args(argv)
    spark = job_session(f"credit-{args.job}")
    if args.job == "tune":
        grids = json.loads(args.grids) if args.grids else None
        for row in tuned_classification_job(spark, args.input, args.model, grids, args.parallelism, args.seed).collect():
            print(json.dumps(row.asDict()))
    else:
        if not args.model:
            parser.error("--model is required")
        print(json.dumps({"model": save_scoring_model(spark, args.input, args.model)}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
