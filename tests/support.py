"""Helpers: run reference SQL in DuckDB over a folder of tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "sprig" / "plans"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def sql_rows(folder: str, sql_file: str):
    """The SQL's result as an Arrow table (keeps NULL and NaN apart)."""
    return duck(folder).execute((SQL_DIR / sql_file).read_text()).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, tuple):
            out.append((2, str(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, str(v)))
    return out


def _rows(table):
    names = table.column_names
    rows = [tuple(_norm(r[n]) for n in names) for r in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same_rows(spark_df, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same column names and the same bag of rows (floats within tolerance)."""
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close_row(x, y, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _close_row(x, y, rtol, atol) -> bool:
    return len(x) == len(y) and all(_close(p, q, rtol, atol) for p, q in zip(x, y))
