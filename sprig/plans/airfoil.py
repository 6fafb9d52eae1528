"""Wind-tunnel airfoil noise: parse uploaded CSV lines, clean, store, fit and score.

Uploads arrive as a table of lines (``file_name``, ``line_no``, ``line``,
``uploaded_at``). Each data line holds six comma-separated fields, read by
position: frequency (Hz), angle of attack (deg), chord length (m), free-stream
velocity (m/s), suction-side displacement thickness (m) and the sound pressure
level (dB), which is the label.

The end-to-end job (``clean_fit_score``) parses the uploads, drops duplicate and
incomplete rows, stores the clean table as Parquet, reads it back, splits it
70/30 by a salted hash of each row's first position, scales the features by
their deviation on the training rows, fits least squares and reports held-out
errors. The other functions expose its steps as queries of their own.

Command line::

    python -m sprig.plans.airfoil clean --input LINES --output STORE
    python -m sprig.plans.airfoil fit   --input LINES --output STORE [--model DIR]
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructField, StructType

from sprig.functions.hashing import salted_bucket
from sprig.functions.missing import any_missing
from sprig.operators.cleaning import first_occurrence
from sprig.operators.evaluation import regression_metrics
from sprig.operators.regression import (
    linear,
    scaled_linear_pipeline,
    staged_coefficients,
)
from sprig.operators.features import assembler
from sprig.operators.fitting import fit_cached
from sprig.sources import csv_files
from sprig.sources.csv_lines import field_cells, is_blank, is_header, parse_lines, trimmed_cells, typed_fields
from sprig.sources.tables import parquet_scan, read_table, stored, table_path, write_parquet
from sprig.workspace import job_session, scratch_path, session_apart

# The declared layout of a measurement line: six floats, bound by position.
MEASUREMENT_SCHEMA = StructType(
    [
        StructField("frequency_hz", FloatType(), True),
        StructField("angle_deg", FloatType(), True),
        StructField("chord_m", FloatType(), True),
        StructField("velocity_ms", FloatType(), True),
        StructField("suction_thickness_m", FloatType(), True),
        StructField("sound_db", FloatType(), True),
    ]
)
FEATURES = ["frequency_hz", "angle_deg", "chord_m", "velocity_ms", "suction_thickness_m"]
RAW_LABEL = "sound_db"
LABEL = "sound_level_db"
MEASUREMENTS = FEATURES + [RAW_LABEL]
CLEAN_COLUMNS = FEATURES + [LABEL]
KEY = ["file_name", "line_no"]
TRAIN_PERCENT = 70


# ---------------------------------------------------------------- parsing


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Typed measurement rows (with ``file_name``, ``line_no``) from upload lines."""
    return parse_lines(lines, MEASUREMENT_SCHEMA)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every upload as a typed row, keyed by file and line number."""
    return parse_uploads(read_table(spark, tables_dir, "noise_lines"))


def validation_report(lines: DataFrame) -> DataFrame:
    """Per uploaded file: line counts by kind and cell counts by problem.

    Header is line 1; blank lines (empty or white space) give no row; every other
    line is a row, which may be short or long (fewer or more than six fields) and
    carry NULL (missing or unparsable) or NaN cells. Each line is split once and
    parsed once; everything is then one aggregate per file, so a file holding a
    large share of all lines is pre-aggregated in every task before the single
    shuffle.
    """
    line = F.col("line")
    header = is_header(F.col("line_no"))
    marked = lines.select(
        "file_name",
        "uploaded_at",
        header.alias("_header"),
        (~header & is_blank(line)).alias("_blank"),
        (~header & ~is_blank(line)).alias("_row"),
        F.size(field_cells(line)).alias("_fields"),
        trimmed_cells(line).alias("_cells"),
    )
    typed = marked.select(
        "file_name", "uploaded_at", "_header", "_blank", "_row", "_fields",
        *typed_fields(F.col("_cells"), MEASUREMENT_SCHEMA),
    )
    null_cells = sum((F.col(c).isNull().cast("int") for c in MEASUREMENTS), F.lit(0))
    nan_cells = sum((F.coalesce(F.isnan(c), F.lit(False)).cast("int") for c in MEASUREMENTS), F.lit(0))
    counted = typed.select(
        "file_name", "uploaded_at", "_header", "_blank", "_row", "_fields",
        null_cells.alias("_null"), nan_cells.alias("_nan"),
    )
    row = F.col("_row")
    return counted.groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.max(F.col("_header").cast("int")).cast("boolean").alias("has_header"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(row).cast("bigint").alias("n_rows"),
        F.count_if("_blank").cast("bigint").alias("n_blank"),
        F.count_if(row & (F.col("_fields") < 6)).cast("bigint").alias("n_short"),
        F.count_if(row & (F.col("_fields") > 6)).cast("bigint").alias("n_long"),
        F.coalesce(F.sum(F.when(row, F.col("_null"))), F.lit(0)).cast("bigint").alias("n_null_cells"),
        F.coalesce(F.sum(F.when(row, F.col("_nan"))), F.lit(0)).cast("bigint").alias("n_nan_cells"),
        F.count_if(row & (F.col("_null") + F.col("_nan") == 0)).cast("bigint").alias("n_complete"),
    )


def csv_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: headers, blank, short and long lines, NULL and NaN cells."""
    return validation_report(read_table(spark, tables_dir, "noise_lines"))


def rig_quality(report: DataFrame) -> DataFrame:
    """Per rig (the folder of the file name) and UTC upload month (``yyyy-MM``), from a validation report.

    files, rows, complete rows, the share of rows that are complete, and the
    NULL and NaN cells per row: a rig whose uploads degrade shows a falling share.
    The report has one row per file, so this second aggregate is small.
    """
    rig = F.when(F.instr("file_name", "/") > 0, F.substring_index("file_name", "/", 1)).otherwise(F.lit(""))
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("uploaded_at")), "yyyy-MM")
    per = report.groupBy(rig.alias("rig"), month.alias("upload_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_complete").cast("bigint").alias("n_complete"),
        F.sum(F.col("n_null_cells") + F.col("n_nan_cells")).cast("bigint").alias("_bad"),
    )
    return per.select(
        "rig",
        "upload_month",
        "n_files",
        "n_rows",
        "n_complete",
        F.when(F.col("n_rows") > 0, F.col("n_complete") / F.col("n_rows")).alias("complete_share"),
        F.when(F.col("n_rows") > 0, F.col("_bad") / F.col("n_rows")).alias("bad_cells_per_row"),
    )


def airfoil_rig_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload quality per rig and month."""
    return rig_quality(csv_validation(spark, tables_dir))


def upload_yield(lines: DataFrame) -> DataFrame:
    """Per uploaded file: complete rows, distinct measurements, and those no earlier file holds.

    Files are in order of upload, then name. Rows are first counted per file and
    measurement, so a measurement that all files repeat sends one row per file on.
    """
    files = lines.groupBy("file_name").agg(F.min("uploaded_at").alias("uploaded_at"))
    parsed = parse_lines(lines, MEASUREMENT_SCHEMA, keep=("file_name",))
    complete = parsed.where(~any_missing(parsed, MEASUREMENTS))
    held = complete.groupBy("file_name", *MEASUREMENTS).agg(F.count(F.lit(1)).alias("copies"))
    first = held.join(files, "file_name").groupBy(*MEASUREMENTS).agg(
        F.min(F.struct("uploaded_at", "file_name")).alias("first")
    )
    new = first.groupBy(F.col("first.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("n_new"))
    counts = held.groupBy("file_name").agg(
        F.sum("copies").alias("n_complete"), F.count(F.lit(1)).alias("n_distinct")
    )
    joined = files.join(counts, "file_name", "left").join(new, "file_name", "left")
    return joined.select(
        "file_name", "uploaded_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_complete", "n_distinct", "n_new")],
    )


def airfoil_upload_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many measurements each upload was the first to bring."""
    return upload_yield(read_table(spark, tables_dir, "noise_lines"))


# ---------------------------------------------------------------- cleaning


def distinct_measurements(parsed: DataFrame, with_key: bool = False) -> DataFrame:
    """One row per distinct measurement (NULL = NULL, NaN = NaN, -0.0 = 0.0).

    Carries the repeat count and whether the row is complete, and with ``with_key``
    also the file name and line number of its first copy (smallest file name, then
    line number). One shuffle, with partial aggregation before it.
    """
    first = [F.min(F.struct(*KEY)).alias("_first")] if with_key else []
    per_row = parsed.groupBy(*MEASUREMENTS).agg(F.count(F.lit(1)).alias("copies"), *first)
    return per_row.select(
        *MEASUREMENTS,
        "copies",
        (~any_missing(parsed.select(*MEASUREMENTS), MEASUREMENTS)).alias("complete"),
        *([F.col(f"_first.{c}").alias(c) for c in KEY] if with_key else []),
    )


def cleaning_counts() -> list[Column]:
    """rows_raw, rows_distinct and rows_complete, as aggregates over ``distinct_measurements``."""
    return [
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count(F.lit(1)).cast("bigint").alias("rows_distinct"),
        F.count_if("complete").cast("bigint").alias("rows_complete"),
    ]


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows counted raw, distinct, and distinct and complete, in one pass."""
    return distinct_measurements(csv_scan(spark, tables_dir)).agg(*cleaning_counts())


def clean_rows(parsed: DataFrame, with_key: bool = False) -> DataFrame:
    """Distinct complete measurements with the label renamed ``sound_level_db``.

    With ``with_key`` the first copy's ``file_name`` and ``line_no`` are kept, as
    the row's stable identity for splitting.
    """
    complete = parsed.where(~any_missing(parsed, MEASUREMENTS))
    if with_key:
        rows = first_occurrence(complete, MEASUREMENTS, KEY)
        return rows.withColumnRenamed(RAW_LABEL, LABEL).select(*CLEAN_COLUMNS, *KEY)
    return complete.select(*MEASUREMENTS).dropDuplicates().withColumnRenamed(RAW_LABEL, LABEL)


def read_measurements(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Typed measurement rows with a key, from a Parquet table of upload lines or from CSV files.

    Spark does not number the lines of CSV files, so a hash of the values stands in
    for the line number there.
    """
    if file_format == "parquet":
        return parse_uploads(spark.read.parquet(path))
    rows = csv_files.csv_scan(spark, path, MEASUREMENT_SCHEMA, with_file_name=True)
    return rows.select("file_name", F.xxhash64(*MEASUREMENTS).alias("line_no"), *MEASUREMENTS)


def clean_to_parquet(
    spark: SparkSession, lines_path: str, output_path: str, with_key: bool = False, file_format: str = "parquet"
) -> tuple[DataFrame, dict]:
    """Clean the uploads at ``lines_path`` into Snappy Parquet at ``output_path``.

    Rows are made distinct, then incomplete ones are dropped and the label is
    renamed. Returns the stored table read back and the cleaning counts
    (rows_raw, rows_distinct, rows_complete), which are taken while the rows pass on
    their way to the store. With ``with_key`` each stored row keeps the file name and
    line number of its first copy.
    """
    counts = Observation("cleaning")
    distinct_rows = distinct_measurements(
        read_measurements(session_apart(spark), lines_path, file_format), with_key
    )
    columns = [*MEASUREMENTS, *KEY] if with_key else MEASUREMENTS
    clean = distinct_rows.observe(counts, *cleaning_counts()).where("complete").select(*columns)
    renamed = clean.withColumnRenamed(RAW_LABEL, LABEL)
    write_parquet(renamed, output_path)
    return parquet_scan(spark, output_path, renamed.schema), counts.get


def csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the uploads and return the stored Parquet table read back."""
    table, _ = clean_to_parquet(spark, table_path(tables_dir, "noise_lines"), scratch_path(spark, "airfoil-clean"))
    return table


# ---------------------------------------------------------------- fitting


def training_flag() -> F.Column:
    """True for training rows: salted MD5 of 'file_name#line_no', mod 100, below 70."""
    bucket = salted_bucket("split42:", 100, F.col("file_name"), F.lit("#"), F.col("line_no"))
    return bucket < F.lit(TRAIN_PERCENT)


def keyed_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_rows(csv_scan(spark, tables_dir), with_key=True)


def fit_scaled_model(train: DataFrame) -> PipelineModel:
    """Pack the five features, scale by sample deviation (no centring), least squares."""
    return fit_cached(scaled_linear_pipeline(FEATURES, LABEL), train)


def clean_fit_score_job(
    spark: SparkSession, lines_path: str, output_path: str, model_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """The notebook job end to end; returns one row of counts and held-out errors.

    The clean rows are stored (with their first-copy key) and read back before
    splitting, which also cuts the lineage of the parsing and cleaning stages.
    """
    table, counts = clean_to_parquet(spark, lines_path, output_path, with_key=True, file_format=file_format)
    flagged = table.withColumn("_train", training_flag())
    train = flagged.where("_train")
    test = flagged.where(~F.col("_train"))
    sizes = flagged.agg(
        F.count_if("_train").cast("bigint").alias("rows_train"),
        F.count_if(~F.col("_train")).cast("bigint").alias("rows_test"),
    ).first()
    model = fit_scaled_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    errors = regression_metrics(model.transform(test), LABEL).drop("n")
    return errors.select(
        F.lit(counts["rows_raw"]).cast("bigint").alias("rows_raw"),
        F.lit(counts["rows_distinct"]).cast("bigint").alias("rows_distinct"),
        F.lit(counts["rows_complete"]).cast("bigint").alias("rows_complete"),
        F.lit(sizes["rows_train"]).cast("bigint").alias("rows_train"),
        F.lit(sizes["rows_test"]).cast("bigint").alias("rows_test"),
        "mse",
        "rmse",
        "mae",
        "r2",
    )


def clean_fit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_fit_score_job(
        spark, table_path(tables_dir, "noise_lines"), scratch_path(spark, "airfoil-store")
    )


def saved_model_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on training rows, save the model, load it back and score the held-out rows."""
    rows = stored(keyed_clean_rows(spark, tables_dir), "airfoil-keyed").withColumn("_train", training_flag())
    model = fit_scaled_model(rows.where("_train"))
    path = scratch_path(spark, "airfoil-model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(rows.where(~F.col("_train"))).select(
        *CLEAN_COLUMNS, F.col("prediction").cast("double").alias("prediction")
    )


def staged_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three fitted stages on training rows: each feature's divisor and weights."""
    rows = keyed_clean_rows(spark, tables_dir).where(training_flag())
    model = fit_scaled_model(rows)
    return staged_coefficients(model, FEATURES, spark)


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares over all clean rows; each row with its fitted value."""
    rows = stored(clean_rows(csv_scan(spark, tables_dir)), "airfoil-clean")
    data = assembler(FEATURES).transform(rows)
    model = fit_cached(linear(LABEL), data)
    return model.transform(data).select(*CLEAN_COLUMNS, F.col("prediction").cast("double"))


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and per-feature coefficients, per unit and per sample deviation."""
    rows = clean_rows(csv_scan(spark, tables_dir))
    model = fit_scaled_model(rows)
    staged = staged_coefficients(model, FEATURES, spark)
    return staged.select(
        F.col("feature").alias("term"),
        "term_no",
        "coefficient",
        F.when(F.col("term_no") == 0, F.col("coefficient"))
        .otherwise(F.col("coefficient") * F.col("scale_std"))
        .alias("coefficient_scaled"),
    )


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mse, rmse, mae and r2 of the least-squares fit over all clean rows."""
    return regression_metrics(linear_regression(spark, tables_dir), LABEL)


# ---------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.plans.airfoil", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["clean", "fit"])
    parser.add_argument("--input", required=True, help="Parquet table of upload lines, or CSV files")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the input")
    parser.add_argument("--output", required=True, help="folder for the clean Parquet store")
    parser.add_argument("--model", help="folder to save the fitted model (fit only)")
    args = parser.parse_args(argv)
    spark = job_session(f"airfoil-{args.job}")
    if args.job == "clean":
        table, counts = clean_to_parquet(spark, args.input, args.output, file_format=args.format)
        counts["rows_stored"] = table.count()
        print(json.dumps(counts))
    else:
        row = clean_fit_score_job(spark, args.input, args.output, args.model, args.format).first()
        print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
