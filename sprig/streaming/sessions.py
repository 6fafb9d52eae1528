"""Active periods of wind-tunnel rigs, followed as their uploads arrive.

A rig is active while each of its uploads comes at most seven days after the one
before. Such a period is written once it has ended, that is, once any rig's upload
is more than seven days younger than its last one. A rig that falls silent sends
nothing more itself, so the uploads of the others serve as the clock.

Uploads land as for :mod:`sprig.streaming.ingest`, each complete when it lands. Every
micro-batch joins its uploads to the periods that were still open and writes the
result as one table: ended periods, and those still open, from which the next batch
goes on. So what is carried along is one row per active rig, whatever it has sent.

A batch that is run again after a failure finds its finished table, or writes a new
one beside what the failed attempt left; readers take one finished table per batch.
An upload that comes out of order may touch a period already written;
:func:`read_sessions` joins them, so its result does not depend on the order. The
progress and output folders belong together: take new ones for both or for neither.

Command line::

    python -m sprig.streaming.sessions --source DIR --progress DIR --output DIR
"""

from __future__ import annotations

import argparse
import json
import re
import sys
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.functions.missing import any_missing
from sprig.plans.airfoil import MEASUREMENT_SCHEMA, MEASUREMENTS
from sprig.sources.csv_lines import is_blank, is_header, trimmed_cells, typed_fields
from sprig.streaming.ingest import read_uploads
from sprig.workspace import job_session

GAP_MICROS = 7 * 24 * 3600 * 1_000_000
COUNTS = ("n_files", "n_rows", "n_complete")
SESSION_SCHEMA = (
    "rig string, session_start timestamp, session_end timestamp, n_files bigint, n_rows bigint, n_complete bigint"
)


def rig_of(file_name: Column) -> Column:
    """The folder of an upload: all before the last slash, or empty text."""
    return F.regexp_extract(file_name, "(?s)^(.*)/", 1)


def _summed(runs: DataFrame, *keys: str | Column) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
    )


def upload_runs(lines: DataFrame) -> DataFrame:
    """Uploads per rig and week, as first and last upload time and counts.

    Uploads of one fixed week are less than seven days apart, so they are one run
    without being put in order; a rig with very many uploads sends on a row a week.
    """
    cells = lines.select(
        "file_name",
        "uploaded_at",
        (~is_header(F.col("line_no")) & ~is_blank(F.col("line"))).alias("_row"),
        trimmed_cells(F.col("line")).alias("_cells"),
    )
    typed = cells.select("file_name", "uploaded_at", "_row", *typed_fields(F.col("_cells"), MEASUREMENT_SCHEMA))
    files = typed.groupBy("file_name").agg(
        F.min("uploaded_at").alias("session_start"),
        F.count_if("_row").alias("n_rows"),
        F.count_if(F.col("_row") & ~any_missing(typed, MEASUREMENTS)).alias("n_complete"),
    )
    runs = files.select(
        rig_of(F.col("file_name")).alias("rig"),
        "session_start",
        F.col("session_start").alias("session_end"),
        F.lit(1).alias("n_files"),
        "n_rows",
        "n_complete",
    )
    time = F.unix_micros("session_start")
    return _summed(runs, "rig", (time - F.pmod(time, F.lit(GAP_MICROS))).alias("_week")).drop("_week")


def join_runs(runs: DataFrame) -> DataFrame:
    """Sessions: runs of one rig joined where at most seven days lie between them."""
    in_order = Window.partitionBy("rig").orderBy("session_start")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) > GAP_MICROS)
    marked = runs.withColumn("_begins", begins.cast("int"))
    numbered = marked.withColumn(
        "_session", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return _summed(numbered, "rig", "_session").drop("_session")


def upload_sessions(lines: DataFrame) -> DataFrame:
    """Every rig's active periods from a table of all upload lines."""
    return join_runs(upload_runs(lines))


def _finished(spark: SparkSession, output_dir: str, batch: int | str = "*") -> dict[int, str]:
    """One finished table per batch."""
    context = spark.sparkContext
    pattern = context._jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}/batch-{batch}-*/_SUCCESS")
    found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern)
    tables = sorted((str(status.getPath().getParent().toString()) for status in found or []), reverse=True)
    return {int(re.search(r"/batch-(\d+)-\w+$", table)[1]): table for table in tables}


def _write_batch(lines: DataFrame, batch: int, output_dir: str) -> None:
    spark = lines.sparkSession
    if _finished(spark, output_dir, batch):
        return
    runs = upload_runs(lines)
    if batch > 0:
        earlier = spark.read.parquet(_finished(spark, output_dir, batch - 1)[batch - 1])
        runs = runs.unionByName(earlier.where("active").drop("active"))
    sessions = join_runs(runs)
    latest = sessions.agg(F.max("session_end").alias("_latest"))  # one row
    silent = F.unix_micros("_latest") - F.unix_micros("session_end") > GAP_MICROS
    marked = sessions.join(F.broadcast(latest)).withColumn("active", ~silent).drop("_latest")
    marked.write.parquet(f"{output_dir.rstrip('/')}/batch-{batch}-{uuid.uuid4().hex}")


def run_until_caught_up(
    spark: SparkSession, source_dir: str, progress_dir: str, output_dir: str, files_per_batch: int | None = None
) -> None:
    """Process every upload that has landed, then stop (resuming from ``progress_dir``)."""
    stream = read_uploads(spark, source_dir, files_per_batch).writeStream
    query = (
        stream.foreachBatch(lambda lines, batch: _write_batch(lines, batch, output_dir))
        .option("checkpointLocation", progress_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All sessions so far, those still open included."""
    tables = _finished(spark, output_dir)
    if not tables:
        return spark.createDataFrame([], SESSION_SCHEMA)
    ended = spark.read.parquet(*tables.values()).where(~F.col("active"))
    still_open = spark.read.parquet(tables[max(tables)]).where("active")
    return join_runs(ended.unionByName(still_open).drop("active"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sprig.streaming.sessions", description=__doc__.split("\n")[0])
    parser.add_argument("--source", required=True, help="folder where upload files land")
    parser.add_argument("--progress", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--output", required=True, help="folder of the sessions")
    parser.add_argument("--files-per-batch", type=int)
    args = parser.parse_args(argv)
    spark = job_session("airfoil-sessions")
    run_until_caught_up(spark, args.source, args.progress, args.output, args.files_per_batch)
    print(json.dumps({"sessions": read_sessions(spark, args.output).count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
