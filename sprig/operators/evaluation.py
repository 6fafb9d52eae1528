"""Model evaluation as tables: regression errors, confusion-based scores, clustering quality.

Each metric set is one aggregate pass; the results are rows that can be joined,
written or compared, not printed floats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprig.operators.features import assembler


def _ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae and r2 = 1 - mse / population variance of the label.

    r2 is NULL when every label is equal.
    """
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    return stats.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_var") > 0, 1.0 - F.col("mse") / F.col("_var")).alias("r2"),
    )


def confusion_counts(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, tn, fn, with 1 as the positive class."""
    y = F.col(label)
    p = F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
    )


def _f1(precision: Column, recall: Column) -> Column:
    return F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))


def classification_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Accuracy, positive-class and class-weighted precision, recall and F1, with the counts.

    Positive-class ratios are NULL when their denominator is 0. Weighted values
    average the per-class values of classes 0 and 1, weighted by true class size;
    an undefined per-class value counts as 0 there.
    """
    c = confusion_counts(df, label, prediction)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)

    def weighted(v0: Column, v1: Column) -> Column:
        return w0 * F.coalesce(v0, F.lit(0.0)) + w1 * F.coalesce(v1, F.lit(0.0))

    return c.select(
        "n", "tp", "fp", "tn", "fn",
        _ratio(tp + tn, n).alias("accuracy"),
        p1.alias("pos_precision"),
        r1.alias("pos_recall"),
        _f1(p1, r1).alias("pos_f1"),
        weighted(p0, p1).alias("weighted_precision"),
        weighted(r0, r1).alias("weighted_recall"),
        weighted(_f1(p0, r0), _f1(p1, r1)).alias("weighted_f1"),
    )


def silhouette(df: DataFrame, feature_columns: Sequence[str], cluster: str) -> float:
    """Mean silhouette under squared Euclidean distance of rows grouped by ``cluster``.

    For a row x in cluster A, a is its mean squared distance to the other rows of
    A and b the smallest mean squared distance to the rows of another cluster;
    the row scores (b - a) / max(a, b), 0 when alone in A. MLlib computes it
    from per-cluster sums (size, mean, sum of squared norms), so the cost is two
    passes over the rows, never pairs of rows. Fewer than two clusters fails.
    """
    vec = assembler(feature_columns, "_silhouette_features").transform(df)
    evaluator = ClusteringEvaluator(
        featuresCol="_silhouette_features",
        predictionCol="_silhouette_cluster",
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    scored = vec.withColumn("_silhouette_cluster", F.col(cluster).cast("double"))
    return float(evaluator.evaluate(scored))


def wcss_by_cluster(df: DataFrame, feature_columns: Sequence[str], cluster: str) -> DataFrame:
    """Per cluster: n and the sum of squared Euclidean distances of its rows to its mean.

    That sum is n times the sum of the population variances of the features within
    the cluster; one aggregate computes it with numerically stable moments.
    """
    per = df.groupBy(cluster).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.var_pop(F.col(c).cast("double")).alias(f"_v{i}") for i, c in enumerate(feature_columns)],
    )
    total_var = sum((F.col(f"_v{i}") for i in range(len(feature_columns))), F.lit(0.0))
    return per.select(cluster, "n", (F.col("n") * total_var).alias("wcss"))


def wcss_total(per_cluster: DataFrame) -> DataFrame:
    """One row with the sums of n and wcss over a ``wcss_by_cluster`` table."""
    return per_cluster.agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("wcss").alias("wcss")
    )
