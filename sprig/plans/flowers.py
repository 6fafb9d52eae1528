"""Flower specimens: profile, encode classes, cluster with k-means and Gaussian mixtures.

The clustering job (``cluster_compare_job``) drops the specimen id, encodes the
recorded class as a fixed code, fits k-means and a Gaussian mixture on the same
complete rows (the class is never a feature), and reports each model's
silhouette, within-cluster sum of squares and the rows per (class, cluster).
Cluster ids are renumbered by ascending mean petal length, so they do not depend
on the engine's numbering.

Command line::

    python -m sprig.plans.flowers --input FLOWERS [--format csv]
    python -m sprig.plans.flowers clean --input FLOWERS --output CLEAN --aside ASIDE
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sprig.functions.missing import any_missing
from sprig.operators.clustering import (
    centres_in_order,
    fit_kmeans,
    fit_mixture,
    squared_distance_to,
)
from sprig.operators.columns import code_expression
from sprig.operators.columns import drop_columns as drop
from sprig.operators.evaluation import silhouette as silhouette_of
from sprig.operators.evaluation import wcss_by_cluster, wcss_total
from sprig.operators.features import assembler, scaler, vector_as_array
from sprig.operators.profiling import column_profile, distinct_counts
from sprig.operators.tuning import map_parallel
from sprig.sources.csv_files import csv_scan
from sprig.sources.tables import parquet_sink, read_table, table_path, write_parquet
from sprig.workspace import job_session, scratch_path

# The four measurements, in feature order.
FEATURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
# Fixed integer codes of the recorded class names (exact spelling only).
SPECIES_CODES = {"Iris-alba": 0, "Iris-media": 1, "Iris-grandis": 2}
# Clusters are numbered by ascending mean of these columns.
CLUSTER_ORDER = ["petal_length_cm", "sepal_length_cm"]
K = 3
SEED = 1


SAMPLE_SCHEMA = StructType(
    [StructField("sample_id", LongType()), *[StructField(c, FloatType()) for c in FEATURES]]
    + [StructField("species", StringType())]
)


def read_samples(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Flower samples from Parquet, or from CSV files with the fields in this order."""
    return spark.read.parquet(path) if file_format == "parquet" else csv_scan(spark, path, SAMPLE_SCHEMA)


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flower_samples")


def complete(df: DataFrame) -> DataFrame:
    """Rows whose four measurements are all present (not NULL, not NaN)."""
    return df.where(~any_missing(df, FEATURES))


def with_code(df: DataFrame) -> DataFrame:
    return df.withColumn("species_code", code_expression("species", SPECIES_CODES))


def repaired_species(species: Column) -> Column:
    """The class a miswritten name stands for, or NULL.

    Outer white space goes, each run of white space, underscores and dashes is one
    hyphen, and the case of A to Z does not matter.
    """
    inner = F.regexp_replace(species, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    joined = F.regexp_replace(inner, r"[\p{IsWhite_Space}_\p{Pd}]+", "-")
    lower = F.translate(joined, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    named = F.lit(None).cast("string")
    for name in SPECIES_CODES:
        named = F.when(lower == name.lower(), name).otherwise(named)
    return named


def clean_to_parquet(df: DataFrame, clean_path: str, aside_path: str) -> DataFrame:
    """Store usable specimens with repaired class names, and the others apart with the reason.

    Both tables replace earlier ones. Returns the clean table read back.
    """
    unmeasured = any_missing(df, FEATURES)
    marked = df.withColumn("_species", repaired_species(F.col("species")))
    reason = F.when(unmeasured, "measurement").when(F.col("_species").isNull(), "species")
    aside = marked.withColumn("reason", reason).where("reason is not null")
    write_parquet(aside.drop("_species"), aside_path)
    kept = marked.where(~unmeasured & F.col("_species").isNotNull())
    clean = with_code(kept.select("sample_id", *FEATURES, F.col("_species").alias("species")))
    return parquet_sink(clean, clean_path)


def flower_clean_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean flower table, stored and read back."""
    paths = [scratch_path(spark, f"flowers-{part}") for part in ("clean", "aside")]
    return clean_to_parquet(samples(spark, tables_dir), *paths)


# ---------------------------------------------------------------- table operators


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table without its specimen id."""
    return drop(samples(spark, tables_dir), "sample_id")


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id, species and its fixed code (NULL for any other spelling)."""
    return with_code(samples(spark, tables_dir)).select("sample_id", "species", "species_code")


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column."""
    return distinct_counts(samples(spark, tables_dir))


def flower_eda_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: position, type, distinct values, whether any value is missing."""
    return column_profile(samples(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id and the four measurements packed in order, for complete rows."""
    rows = complete(samples(spark, tables_dir))
    vec = assembler(FEATURES).transform(rows)
    return vec.select("sample_id", vector_as_array("features").alias("features"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement divided by its sample deviation over complete rows (no centring)."""
    rows = complete(samples(spark, tables_dir))
    vec = assembler(FEATURES, "_raw").transform(rows)
    scaled = scaler("_raw", "_scaled").fit(vec).transform(vec)
    arr = vector_to_array("_scaled", "float64")
    return scaled.select("sample_id", *[arr.getItem(i).alias(c) for i, c in enumerate(FEATURES)])


def _coded_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_code(complete(samples(spark, tables_dir))).where(F.col("species_code").isNotNull())


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-distance silhouette of complete rows grouped by their true class code."""
    rows = _coded_complete(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        value = silhouette_of(rows, FEATURES, "species_code")
    finally:
        rows.unpersist()
    schema = StructType([StructField("n", LongType(), False), StructField("silhouette", DoubleType(), False)])
    return spark.createDataFrame([(n, value)], schema)


def wcss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares per true class, plus a total row (species_code NULL)."""
    per = wcss_by_cluster(_coded_complete(spark, tables_dir), FEATURES, "species_code")
    total = wcss_total(per).select(F.lit(None).cast("int").alias("species_code"), "n", "wcss")
    return per.select(F.col("species_code").cast("int"), "n", "wcss").unionByName(total)


# ---------------------------------------------------------------- k-means


def _kmeans_fit(rows: DataFrame, k: int = K, features: str | None = None):
    return fit_kmeans(rows, FEATURES, CLUSTER_ORDER, k=k, seed=SEED, features=features)


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id and its k-means cluster (k = 3, seed 1, raw measurements)."""
    rows = complete(samples(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = _kmeans_fit(rows)
    finally:
        rows.unpersist()
    return fit.assigned.select("sample_id", "cluster")


def kmeans_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means on measurements divided by their sample deviation."""
    rows = complete(samples(spark, tables_dir))
    vec = assembler(FEATURES, "_raw").transform(rows)
    scaled = scaler("_raw", "_scaled").fit(vec).transform(vec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = _kmeans_fit(scaled, features="_scaled")
    finally:
        scaled.unpersist()
    return fit.assigned.select("sample_id", "cluster")


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per k-means cluster: rows assigned, centre, and squared distances to the centre."""
    rows = complete(samples(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = _kmeans_fit(rows)
    finally:
        rows.unpersist()
    centres = centres_in_order(fit)
    per = fit.assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(squared_distance_to(centres, FEATURES, "cluster")).alias("wcss"),
    )
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    return per.select("cluster", "n", F.get(table, F.col("cluster")).alias("centroid"), "wcss")


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Elbow table: wcss and silhouette of k-means for each k."""
    rows = complete(samples(spark, tables_dir))
    data = assembler(FEATURES, "_features").transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    def sweep_point(k: int):
        fit = _kmeans_fit(data, k=k, features="_features")
        total = wcss_total(wcss_by_cluster(fit.assigned, FEATURES, "cluster")).first()["wcss"]
        score = silhouette_of(fit.assigned, FEATURES, "cluster")
        return (k, float(total), float(score))

    try:
        out = map_parallel(sweep_point, list(ks))
    finally:
        data.unpersist()
    schema = StructType(
        [
            StructField("k", IntegerType(), False),
            StructField("wcss", DoubleType(), False),
            StructField("silhouette", DoubleType(), False),
        ]
    )
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- Gaussian mixtures


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id, likeliest component and the posterior probabilities of the 3 components."""
    rows = complete(samples(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, scored = fit_mixture(rows, FEATURES, "petal_length_cm", k=K, seed=SEED)
    finally:
        rows.unpersist()
    return scored.select("sample_id", "component", "probability")


def gaussian_mixture_best_of_seeds(spark: SparkSession, tables_dir: str, seeds=(1, 2, 3, 4)) -> DataFrame:
    """Every seed's fitted parameters and log-likelihood; the best seed is marked."""
    rows = complete(samples(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = map_parallel(
            lambda seed: (seed, fit_mixture(rows, FEATURES, "petal_length_cm", k=K, seed=seed)[0]), list(seeds)
        )
    finally:
        rows.unpersist()
    best_seed = max(fits, key=lambda sf: (sf[1].log_likelihood, -sf[0]))[0]
    out = []
    for seed, fit in fits:
        for c in range(K):
            out.append(
                (seed, c, fit.weights[c], fit.means[c], fit.covariances[c], fit.log_likelihood, seed == best_seed)
            )
    schema = StructType(
        [
            StructField("seed", IntegerType(), False),
            StructField("component", IntegerType(), False),
            StructField("weight", DoubleType(), False),
            StructField("mean", ArrayType(DoubleType(), False), False),
            StructField("covariance", ArrayType(DoubleType(), False), False),
            StructField("log_likelihood", DoubleType(), False),
            StructField("is_best", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- the clustering job


def cluster_compare_job(spark: SparkSession, flowers_path: str, file_format: str = "parquet") -> DataFrame:
    """Fit k-means and a Gaussian mixture on the same rows; score and cross-tabulate both.

    One row per model, class code and cluster that occur: n, and the model's
    silhouette and within-cluster sum of squares repeated on each of its rows,
    sorted by model, class, then cluster.
    """
    raw = read_samples(spark, flowers_path, file_format)
    rows = with_code(complete(raw.drop("sample_id"))).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    try:
        km = _kmeans_fit(rows)
        _, gm = fit_mixture(rows, FEATURES, "petal_length_cm", k=K, seed=SEED)
        gm = gm.withColumnRenamed("component", "cluster")
        for name, assigned in (("kmeans", km.assigned), ("gaussian_mixture", gm)):
            assigned = assigned.select("species_code", "cluster", *FEATURES)
            score = silhouette_of(assigned, FEATURES, "cluster")
            total = wcss_total(wcss_by_cluster(assigned, FEATURES, "cluster")).first()["wcss"]
            counts = assigned.groupBy("species_code", "cluster").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            parts.append(
                counts.select(
                    F.lit(name).alias("model"),
                    F.col("species_code").cast("int"),
                    F.col("cluster").cast("int"),
                    "n",
                    F.lit(score).alias("silhouette"),
                    F.lit(total).cast("double").alias("wcss"),
                )
            )
    finally:
        rows.unpersist()
    out = parts[0].unionByName(parts[1])
    return out.orderBy("model", F.col("species_code").asc_nulls_first(), "cluster")


def flower_cluster_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_compare_job(spark, table_path(tables_dir, "flower_samples"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.plans.flowers", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=["compare", "clean"], default="compare")
    parser.add_argument("--input", required=True, help="table of flower samples")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the input")
    parser.add_argument("--output", help="folder for the clean table (clean)")
    parser.add_argument("--aside", help="folder for the rows that cannot be used (clean)")
    args = parser.parse_args(argv)
    spark = job_session(f"flower-{args.job}")
    if args.job == "clean":
        if not (args.output and args.aside):
            parser.error("--output and --aside are required for clean")
        clean = clean_to_parquet(read_samples(spark, args.input, args.format), args.output, args.aside)
        print(json.dumps({"rows_kept": clean.count(), "rows_aside": spark.read.parquet(args.aside).count()}))
        return 0
    for row in cluster_compare_job(spark, args.input, args.format).collect():
        print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
