"""Strict parsing of decimal number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Nothing else (no inf, no hex, no suffixes).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, including a carriage return.
_EDGE_SPACE = r"^\s+|\s+$"


def parse_decimal(token: str | Column, dtype: DataType = FloatType(), trimmed: bool = False) -> Column:
    """Parse one text cell into ``dtype``.

    White space around the cell is ignored (``trimmed`` says it is already gone).
    A decimal number becomes that number,
    rounded once to the target type; the exact text ``NaN`` becomes NaN; anything
    else (empty, ``NA``, ``n/a``, ``?``, ``nan``, words) becomes NULL.
    """
    t = F.col(token) if isinstance(token, str) else token
    bare = t if trimmed else F.regexp_replace(t, _EDGE_SPACE, "")
    return (
        F.when(bare == "NaN", F.lit(float("nan")).cast(dtype))
        .when(bare.rlike(DECIMAL_PATTERN), bare.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )
