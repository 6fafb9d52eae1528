"""Column expressions shared by the operators; all run inside the JVM."""
from sprig.functions.missing import (
    any_missing,
    canonical_zero,
    is_floating,
    is_missing,
    nan_to_null,
)
from sprig.functions.numbers import parse_decimal

__all__ = [
    "any_missing",
    "canonical_zero",
    "is_floating",
    "is_missing",
    "nan_to_null",
    "parse_decimal",
]
