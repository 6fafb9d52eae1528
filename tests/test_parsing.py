"""Reading CSV text under a declared schema: positional binding, bad cells, odd lines."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from sprig.plans.airfoil import MEASUREMENT_SCHEMA, parse_uploads, validation_report
from sprig.sources.csv_files import csv_scan, write_csv
from sprig.sources.csv_lines import parse_lines

T0 = dt.datetime(2025, 1, 1)

# Made-up upload lines covering headers, blanks, padding, short and long lines.
LINES = [
    ("a.csv", 1, "freq,angle,chord,vel,thick,db", T0),
    ("a.csv", 2, "800,1.5,0.3048,71.3,0.00266337,126.201", T0),
    ("a.csv", 3, " 800 , .5 ,0.30, 71.3 ,2.6e-03, 126.2\r", T0),
    ("a.csv", 4, "", T0),
    ("a.csv", 5, "   ", T0),
    ("a.csv", 6, "\r", T0),
    ("a.csv", 7, "NA,n/a,?,nan,NaN,", T0),
    ("a.csv", 8, "1000,2", T0),
    ("a.csv", 9, "1,2,3,4,5,6,extra comment",  T0),
    ("a.csv", 10, "# calibration pause", T0),
    ("a.csv", 11, "Infinity,-0.0,+1.5E2,1d,0x10,1e400", T0),
    ("a.csv", 12, ",,,,,", T0),
    ("b.csv", 2, "angle,freq,chord,vel,thick,db", T0),
    ("b.csv", 3, "800,1.5,0.3048,71.3,0.00266337,126.201", T0),
]
LINE_SCHEMA = "file_name string, line_no bigint, line string, uploaded_at timestamp"


def _parsed(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    return {(r.file_name, r.line_no): r for r in parse_uploads(lines).collect()}


def test_header_and_blank_lines_give_no_row(spark):
    rows = _parsed(spark)
    assert ("a.csv", 1) not in rows
    assert not {("a.csv", 4), ("a.csv", 5), ("a.csv", 6)} & set(rows)
    # b.csv has no line 1, so its header-looking line 2 is a row of NULLs.
    assert ("b.csv", 2) in rows and rows[("b.csv", 2)].frequency_hz is None
    assert len(rows) == 10


def test_cells_bind_by_position_and_trim(spark):
    rows = _parsed(spark)
    r = rows[("a.csv", 3)]
    assert r.frequency_hz == 800.0
    assert math.isclose(r.angle_deg, 0.5)
    assert math.isclose(r.suction_thickness_m, 2.6e-3, rel_tol=1e-6)
    assert math.isclose(r.sound_db, 126.2, rel_tol=1e-6)


def test_bad_cells_become_null_and_exact_nan_stays_nan(spark):
    r = _parsed(spark)[("a.csv", 7)]
    assert r.frequency_hz is None and r.angle_deg is None and r.chord_m is None
    assert r.velocity_ms is None  # lower-case nan is not a number
    assert math.isnan(r.suction_thickness_m)
    assert r.sound_db is None


def test_short_rows_pad_and_long_rows_cut(spark):
    rows = _parsed(spark)
    short = rows[("a.csv", 8)]
    assert (short.frequency_hz, short.angle_deg, short.chord_m) == (1000.0, 2.0, None)
    long = rows[("a.csv", 9)]
    assert [long.frequency_hz, long.sound_db] == [1.0, 6.0]


def test_only_plain_decimal_numbers_parse(spark):
    r = _parsed(spark)[("a.csv", 11)]
    assert r.frequency_hz is None  # Infinity
    assert r.angle_deg == 0.0
    assert r.chord_m == 150.0
    assert r.velocity_ms is None and r.suction_thickness_m is None  # 1d, 0x10
    assert r.sound_db == math.inf  # overflows the float range


def test_number_rounds_once_to_float(spark):
    lines = spark.createDataFrame([("c.csv", 2, "0.1,0.0900,.03,4.1e-03,1,2", T0)], LINE_SCHEMA)
    r = parse_uploads(lines).first()
    import numpy as np

    assert r.frequency_hz == float(np.float32(0.1))
    assert r.angle_deg == float(np.float32(0.09))
    assert r.suction_thickness_m == float(np.float32(1.0))


def test_validation_laws(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    report = {r.file_name: r for r in validation_report(lines).collect()}
    a = report["a.csv"]
    assert a.has_header and not report["b.csv"].has_header
    assert a.n_lines == a.n_rows + a.n_blank + 1
    assert (a.n_blank, a.n_short, a.n_long) == (3, 2, 1)  # "1000,2" and the comment line are short
    assert a.n_complete == 3
    assert a.n_nan_cells == 1
    total_rows = sum(r.n_rows for r in report.values())
    assert total_rows == parse_uploads(lines).count()


def test_integer_and_string_fields(spark):
    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType()), StructField("x", FloatType())])
    lines = spark.createDataFrame([("f", 2, " 7 ,abc, 1.5", T0), ("f", 3, "1.0,,x", T0)], LINE_SCHEMA)
    got = sorted(parse_lines(lines, schema).collect(), key=lambda r: r.line_no)
    assert (got[0].n, got[0].s, got[0].x) == (7, "abc", 1.5)
    assert (got[1].n, got[1].s, got[1].x) == (None, "", None)


def test_csv_files_bind_by_position(spark, scratch):
    # Made-up file whose header names are in a different order than the schema.
    df = spark.createDataFrame([("1", "2"), ("NA", "x"), ("3", None)], "b string, a string")
    write_csv(df, f"{scratch}/f")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    got = sorted(csv_scan(spark, f"{scratch}/f", schema).collect(), key=lambda r: (r.a is None, r.a or 0))
    assert [(r.a, r.b) for r in got] == [(1, "2"), (3, None), (None, "x")]


def test_measurement_schema_is_six_floats():
    assert [f.name for f in MEASUREMENT_SCHEMA.fields][-1] == "sound_db"
    assert all(isinstance(f.dataType, FloatType) for f in MEASUREMENT_SCHEMA.fields)


def test_rig_quality_sums_the_report(spark):
    from sprig.plans.airfoil import rig_quality

    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    report = validation_report(lines)
    got = rig_quality(report).collect()
    assert sum(r.n_files for r in got) == 2
    assert sum(r.n_rows for r in got) == parse_uploads(lines).count()
    for r in got:
        assert 0.0 <= r.complete_share <= 1.0
