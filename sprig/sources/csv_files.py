"""CSV files on storage, read under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sprig.sources.csv_lines import WHITE_SPACE, parse_cell


def csv_scan(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, multi_line: bool = False,
    with_file_name: bool = False,
) -> DataFrame:
    """Read CSV files under ``schema``; columns bind by position, never by header name.

    Cells are read as text and parsed by the same rules as CSV lines held in a table: a
    cell that is not a value of its field's type becomes NULL and its row is kept. Text
    keeps every character; an empty field is NULL, a quoted empty one is empty text.
    Short rows are padded with NULL, long rows are cut. ``multi_line`` allows line breaks
    inside quotes, at the price of one task per file. ``with_file_name`` adds the path.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    cells = (
        spark.read.schema(text)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", "\0")  # what stands for an empty field while a quoted empty one stays text
        .csv(path)
    )
    typed = [
        F.col(f.name) if isinstance(f.dataType, StringType)
        else parse_cell(F.btrim(f.name, F.lit(WHITE_SPACE)), f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return cells.select(*([F.col("_metadata.file_path").alias("file_name")] if with_file_name else []), *typed)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV files with a header line, replacing ``path``.

    Text keeps every character, outer white space included, so the files read back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
