"""Score loan applications as they arrive, once per application.

Application records land as Parquet files in a folder, in receipt order; a
record may be delivered twice. The stream keeps the first delivery of each
``application_id`` (later copies are dropped), scores it with a saved
``PipelineModel`` (assembler + logistic regression) and appends
``application_id, applied_at, received_at, probability, prediction`` to a
Parquet table. Applications with a missing numeric feature get NULL scores.

Stops and restarts are safe: the file source, the deduplication state and the
file sink's commit log all live in the checkpoint folder, so a restart resumes
after the last committed batch without losing or repeating rows.

Every application id ever seen is remembered, so copies are found whatever the delay
between them, and no record is too late. For many ids, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the
first run, which keeps them on the executors' disks.

Command line::

    python -m sprig.streaming.scoring --source DIR --model DIR --checkpoint DIR --output DIR
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sprig.functions.missing import any_missing
from sprig.operators.classification import positive_probability, predicted_class
from sprig.sources.tables import ANY_AGE
from sprig.workspace import job_session

# Layout of an application record.
APPLICATION_SCHEMA = StructType(
    [
        StructField("application_id", LongType(), False),
        StructField("applied_at", TimestampType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("region", StringType(), False),
        StructField("employment", StringType(), True),
        StructField("age", IntegerType(), True),
        StructField("annual_income", DoubleType(), True),
        StructField("debt_ratio", DoubleType(), True),
        StructField("open_credit_lines", IntegerType(), True),
        StructField("late_payments_2y", IntegerType(), True),
        StructField("loan_amount", DoubleType(), False),
        StructField("note", StringType(), True),
        StructField("defaulted", IntegerType(), True),
    ]
)
SCORE_SCHEMA = StructType(
    [
        StructField("application_id", LongType(), True),
        StructField("applied_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("probability", DoubleType(), True),
        StructField("prediction", IntegerType(), True),
    ]
)


def read_applications(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(APPLICATION_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/*")


def first_deliveries(apps: DataFrame) -> DataFrame:
    """One record per application id: the first one received."""
    return apps.dropDuplicates(["application_id"])


def score(apps: DataFrame, model: PipelineModel, feature_columns: list[str]) -> DataFrame:
    """Probability of default and predicted class; NULL for incomplete applications."""
    scored = model.transform(apps)
    incomplete = any_missing(apps, feature_columns)
    p = positive_probability()
    return scored.select(
        "application_id",
        "applied_at",
        "received_at",
        F.when(~incomplete, p).alias("probability"),
        F.when(~incomplete, predicted_class(p)).alias("prediction"),
    )


def score_stream(
    spark: SparkSession,
    source_dir: str,
    model_path: str,
    checkpoint_dir: str,
    output_dir: str,
    feature_columns: list[str],
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it scores what has landed and stops."""
    model = PipelineModel.load(model_path)
    apps = first_deliveries(read_applications(spark, source_dir, files_per_batch))
    writer = (
        score(apps, model, feature_columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(spark: SparkSession, **kwargs) -> None:
    query = score_stream(spark, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(output_dir)


def main(argv: list[str] | None = None) -> int:
    from sprig.plans.credit import FEATURES

    parser = argparse.ArgumentParser(prog="python -m sprig.streaming.scoring", description=__doc__.split("\n")[0])
    parser.add_argument("--source", required=True, help="folder where application files land")
    parser.add_argument("--model", required=True, help="folder of the saved scoring model")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--output", required=True, help="folder of the scored Parquet table")
    parser.add_argument("--files-per-batch", type=int)
    args = parser.parse_args(argv)
    spark = job_session("credit-stream-scoring")
    run_until_caught_up(
        spark,
        source_dir=args.source,
        model_path=args.model,
        checkpoint_dir=args.checkpoint,
        output_dir=args.output,
        feature_columns=FEATURES,
        files_per_batch=args.files_per_batch,
    )
    print(json.dumps({"rows_scored": read_scores(spark, args.output).count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
