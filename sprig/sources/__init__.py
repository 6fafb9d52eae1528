"""Sources and sinks: Parquet tables, CSV files and CSV text lines."""

from sprig.sources.csv_files import csv_scan, write_csv
from sprig.sources.csv_lines import parse_lines
from sprig.sources.tables import (
    parquet_scan,
    parquet_sink,
    read_table,
    table_path,
    write_parquet,
)

__all__ = [
    "csv_scan",
    "parquet_scan",
    "parquet_sink",
    "parse_lines",
    "read_table",
    "table_path",
    "write_csv",
    "write_parquet",
]
