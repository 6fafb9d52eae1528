"""CSV text held as a table of lines, read under a declared schema.

Uploaded CSV files often land line by line in a table (file name, line number,
text). This module turns such lines into typed rows exactly as a CSV reader with
a declared schema and ``header=True`` is meant to:

- line 1 of every file is its header and gives no row, whatever it says;
- an empty or white-space-only line gives no row;
- every other line gives one row: fields are split at commas and bound **by
  position** to the schema's fields (header names are never used for binding);
  missing trailing fields are NULL, extra fields are ignored;
- a cell that is not a valid value of its field's type becomes NULL and the row
  is kept.

Everything is a projection and a filter on the lines, so it runs in the scan's
stage with no shuffle, and each line is parsed independently of its file's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from sprig.functions.numbers import parse_decimal

# White space as regular expressions' \s: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_cell(cell: Column, dtype: DataType) -> Column:
    """One trimmed cell as a value of ``dtype``; text that is not such a value gives NULL."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return parse_decimal(cell, dtype, trimmed=True)
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(cell.rlike(_INTEGER), cell.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))
    if isinstance(dtype, StringType):
        return cell
    return cell.try_cast(dtype)


def field_cells(line: Column, delimiter: str = ",") -> Column:
    """The line split at every delimiter, keeping empty trailing fields."""
    return F.split(line, delimiter, -1)


def trimmed_cells(line: Column, delimiter: str = ",") -> Column:
    """The line's cells with surrounding white space removed.

    The line's ends are trimmed with ``btrim`` (a plain character-set trim) and
    the line is split once at the delimiter together with any white space next
    to it; this is the same as trimming every cell, at a fraction of the cost.
    """
    d = _regex_quote(delimiter)
    return F.split(F.btrim(line, F.lit(WHITE_SPACE)), rf"\s*{d}\s*", -1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def is_blank(line: Column) -> Column:
    """Empty or only white space (a lone carriage return included)."""
    return F.btrim(line, F.lit(WHITE_SPACE)) == F.lit("")


def is_header(line_no: Column) -> Column:
    return line_no == F.lit(1)


def typed_fields(cells: Column, schema: StructType) -> list[Column]:
    """The schema's fields bound by position to an array of trimmed cells."""
    return [
        parse_cell(F.get(cells, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    line_col: str = "line",
    line_no_col: str = "line_no",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    delimiter: str = ",",
) -> DataFrame:
    """Typed rows from CSV lines: ``keep`` columns first, then the schema's fields.

    The cells are split once into an array column and each field reads its cell
    from it, so the text of a line is scanned a fixed number of times however many
    fields the schema has. The typed fields leave through a one-row generator:
    the optimizer does not push later filters on them (say, "no field missing")
    below a generator, so it cannot re-inline the parsing into such a filter,
    once per reference.
    """
    rows = lines.where(~is_header(F.col(line_no_col)) & ~is_blank(F.col(line_col)))
    split = rows.select(*[F.col(k) for k in keep], trimmed_cells(F.col(line_col), delimiter).alias("_cells"))
    typed = F.struct(*typed_fields(F.col("_cells"), schema))
    return split.select(*[F.col(k) for k in keep], F.inline(F.array(typed)))
