"""Incremental ingest of airfoil uploads into the clean Parquet store.

Upload files land in a folder as Parquet files of lines (``file_name``,
``line_no``, ``line``, ``uploaded_at``), each file complete when it lands. The
stream parses every new file's lines under the declared six-field schema, keeps
complete rows (no NULL, no NaN), and adds a row to the store only if an equal
row was never stored before, whichever upload it came from (re-sent files
included). The result equals the batch cleaning job over all uploads so far.

A file is read however old its modification time is; the stream remembers the
names of all files it has read.

Exactly-once across stops and restarts comes from Structured Streaming itself:

- the file source records in the checkpoint which files each micro-batch read;
- ``dropDuplicates`` on the six values keeps the rows already seen in the state
  store, checkpointed with the batch;
- the Parquet file sink commits each batch's files in its ``_spark_metadata``
  log, so a batch that is re-run after a failure replaces, never repeats, its
  output, and readers see only committed files.

The deduplication state holds one entry per distinct clean row, spread over the
shuffle partitions by the row's hash. At large scale set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before
the first run so the state lives on executor disks rather than in memory.

Command line::

    python -m sprig.streaming.ingest --source DIR --progress DIR --store DIR
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sprig.functions.missing import any_missing, canonical_zero
from sprig.plans.airfoil import LABEL, MEASUREMENT_SCHEMA, MEASUREMENTS, RAW_LABEL, parse_uploads
from sprig.sources.tables import ANY_AGE
from sprig.workspace import job_session

# Layout of an upload file: one row per line of the uploaded CSV text.
UPLOAD_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("uploaded_at", TimestampType(), False),
    ]
)


def read_uploads(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of upload lines from Parquet files landing under ``source_dir`` (one level deep)."""
    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/*")


def new_clean_rows(lines: DataFrame) -> DataFrame:
    """Distinct complete measurements, label renamed, -0.0 stored as 0.0."""
    parsed = parse_uploads(lines)
    complete = parsed.where(~any_missing(parsed, MEASUREMENTS))
    types = {f.name: f.dataType for f in MEASUREMENT_SCHEMA.fields}
    values = complete.select(*[canonical_zero(c, types[c]).alias(c) for c in MEASUREMENTS])
    return values.dropDuplicates(MEASUREMENTS).withColumnRenamed(RAW_LABEL, LABEL)


def ingest_uploads(
    spark: SparkSession,
    source_dir: str,
    progress_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what has landed and stops."""
    rows = new_clean_rows(read_uploads(spark, source_dir, files_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", progress_dir)
        .option("path", store_dir)
        .option("compression", "snappy")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession, source_dir: str, progress_dir: str, store_dir: str, files_per_batch: int | None = None
) -> None:
    """Process every file that has landed, then stop (resuming from ``progress_dir``)."""
    query = ingest_uploads(spark, source_dir, progress_dir, store_dir, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The committed rows of the store."""
    schema = StructType(
        [f if f.name != RAW_LABEL else StructField(LABEL, f.dataType, True) for f in MEASUREMENT_SCHEMA.fields]
    )
    return spark.read.schema(schema).parquet(store_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.streaming.ingest", description=__doc__.split("\n")[0])
    parser.add_argument("--source", required=True, help="folder where upload files land")
    parser.add_argument("--progress", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--store", required=True, help="folder of the clean Parquet store")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--continuous", metavar="INTERVAL", help="keep running, one batch per interval")
    args = parser.parse_args(argv)
    spark = job_session("airfoil-ingest")
    if args.continuous:
        ingest_uploads(
            spark, args.source, args.progress, args.store, args.files_per_batch,
            available_now=False, processing_time=args.continuous,
        ).awaitTermination()
    else:
        run_until_caught_up(spark, args.source, args.progress, args.store, args.files_per_batch)
        print(json.dumps({"rows_stored": read_store(spark, args.store).count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
