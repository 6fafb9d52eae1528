"""Parquet tables: read with the stored schema, write Snappy Parquet and read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sprig.workspace import scratch_path

# A file stream skips files older than this behind the newest; 100 years lets none go.
ANY_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its files (no inference pass)."""
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet at ``path``; with ``schema``, read under that schema instead."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Write ``df`` as Parquet, replacing whatever is at ``path``.

    ``overwrite`` replaces the folder as a whole, so writing twice leaves one copy.
    With ``partition_by`` each value gets its own sub-folder, which lets later reads
    that filter on those columns skip whole folders.
    """
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> DataFrame:
    """Write ``df`` as Parquet replacing ``path``, then return the table read back.

    The read-back uses the written schema explicitly, so partition columns keep
    their type (no inference from folder names) and the column order is ``df``'s.
    """
    write_parquet(df, path, partition_by, compression)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    For rows that are used several times, such as to fit a model and then to score
    them: what made the rows runs once, and a lost executor costs no more than its
    own tasks.
    """
    return parquet_sink(df, scratch_path(df.sparkSession, name), compression=compression)
