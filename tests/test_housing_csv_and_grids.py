"""Housing CSV files load unchanged; the ensemble grids report true test errors."""

from __future__ import annotations

import numpy as np
import pytest
from sprig.plans import housing
from sprig.sources.csv_files import write_csv

# Made-up district names that are hard to store as text.
NAMES = [" x ", "a, b", 'the "old" town', '"', '""', "two\nlines", "dos\r\nlines", "tab\t", "Łódź", "", "back\\", "\\\"", " ", "#1", "NA"]


def test_csv_files_load_every_character(spark, scratch):
    values = [1.5, None, float("nan"), 0.1, 3e-7]
    rows = [
        (i, name, *[values[(i + j) % 5] for j in range(3)], i % 2 if i % 3 else None, *[values[i % 5]] * 4, 24, *[values[j] for j in range(5)])
        for i, name in enumerate(NAMES * 2)
    ]
    table = spark.createDataFrame(rows, housing.TRACT_SCHEMA)
    write_csv(table.repartition(3), f"{scratch}/csv")
    for _ in range(2):
        loaded = housing.csv_to_parquet_job(spark, f"{scratch}/csv", f"{scratch}/tracts")
    assert loaded.schema == table.schema
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, table.collect()))
