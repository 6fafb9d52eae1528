"""Cleaning, profiling, ordering and column operators on small made-up tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sprig.operators.cleaning import cleaning_audit, dedup_rows, drop_missing_rows, first_occurrence
from sprig.operators.columns import drop_columns, encode_label, rename_column, select_columns
from sprig.operators.ordering import sort_with_position, top_k
from sprig.operators.profiling import (
    approx_distinct_counts,
    column_profile,
    contingency_counts,
    distinct_counts,
    label_distribution,
    missing_profile,
    row_count,
)

NAN = float("nan")


def test_dedup_treats_nan_equal_and_negative_zero_equal(spark):
    df = spark.createDataFrame([(NAN,), (NAN,), (0.0,), (-0.0,), (None,), (None,)], "x double")
    assert dedup_rows(df).count() == 3


def test_drop_missing_drops_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (NAN, "b"), (None, "c"), (2.0, None), (3.0, "")], "x double, s string")
    kept = drop_missing_rows(df).collect()
    assert sorted(r.x for r in kept) == [1.0, 3.0]  # the empty string is a value


def test_cleaning_audit_counts_in_one_pass(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (1.0, "a"), (NAN, "b"), (NAN, "b"), (None, "c"), (2.0, "d")], "x double, s string"
    )
    r = cleaning_audit(df).first()
    assert (r.rows_raw, r.rows_distinct, r.rows_complete) == (6, 4, 2)
    # distinct then complete equals complete then distinct
    assert drop_missing_rows(dedup_rows(df)).count() == dedup_rows(drop_missing_rows(df)).count()


def test_first_occurrence_keeps_smallest_key(spark):
    df = spark.createDataFrame([(1.0, "b", 1), (1.0, "a", 9), (1.0, "a", 3), (2.0, "c", 5)], "v double, f string, n int")
    got = {r.v: (r.f, r.n) for r in first_occurrence(df, ["v"], ["f", "n"]).collect()}
    assert got == {1.0: ("a", 3), 2.0: ("c", 5)}


def test_distinct_counts_skip_nan_and_null(spark):
    df = spark.createDataFrame([(NAN, "A"), (1.0, "a"), (None, " a"), (-0.0, "a"), (0.0, None)], "x double, s string")
    got = {r.column_name: r.n_distinct for r in distinct_counts(df).collect()}
    assert got == {"x": 2, "s": 3}


def test_column_profile_and_missing_profile(spark):
    df = spark.createDataFrame([(1, NAN, ""), (2, 1.0, None)], "id bigint, x double, s string")
    prof = {r.column_name: r for r in column_profile(df).collect()}
    assert prof["id"].col_no == 1 and prof["id"].data_type == "bigint" and not prof["id"].has_missing
    assert prof["x"].has_missing and prof["x"].n_distinct == 1
    assert prof["s"].has_missing and prof["s"].n_distinct == 1
    miss = {r.column_name: r.n_missing for r in missing_profile(df).collect()}
    assert miss == {"id": 0, "x": 1, "s": 1}


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 12345).alias("k"), F.col("id").cast("string").alias("s"))
    got = {r.column_name: r.approx_distinct for r in approx_distinct_counts(df).collect()}
    assert abs(got["k"] - 12345) / 12345 < 0.05
    assert abs(got["s"] - 20000) / 20000 < 0.05
    doubled = approx_distinct_counts(df.union(df).repartition(5)).collect()
    assert {r.column_name: r.approx_distinct for r in doubled} == got


def test_contingency_and_label_distribution(spark):
    df = spark.createDataFrame(
        [(1, "x", 0), (1, "x", 0), (2, "X", 1), (3, None, None), (4, "", None)], "id bigint, e string, y int"
    )
    pairs = {(r.e, r.y): r.n for r in contingency_counts(df, "e", "y").collect()}
    assert pairs == {("x", 0): 2, ("X", 1): 1, (None, None): 1, ("", None): 1}
    dist = {r.y: r for r in label_distribution(df, "y", "id").collect()}
    assert dist[0].n_rows == 2 and dist[0].n_applications == 1
    assert math.isclose(sum(r.share for r in dist.values()), 1.0)
    assert row_count(df).first().n == 5


def test_sort_with_position_is_global_and_gap_free(spark):
    rows = [(i % 7, None if i % 5 == 0 else float(i % 3), i) for i in range(200)]
    df = spark.createDataFrame(rows, "d int, m double, id int").repartition(6)
    order = [F.col("d").asc(), F.col("m").asc_nulls_first(), F.col("id").asc()]
    got = [(r.d, r.m, r.id) for r in sorted(sort_with_position(df, order).collect(), key=lambda r: r.row_no)]
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0.0, r[2]))
    assert got == expected
    positions = sorted(r.row_no for r in sort_with_position(df, order).collect())
    assert positions == list(range(1, 201))


def test_top_k_breaks_ties_and_numbers_places(spark):
    df = spark.createDataFrame([(i, float(i % 10)) for i in range(100)], "id int, v double").repartition(4)
    got = top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("place").collect()
    assert [(r.place, r.id) for r in got] == [(1, 9), (2, 19), (3, 29), (4, 39), (5, 49)]


def test_columns_select_drop_rename_encode(spark):
    df = spark.createDataFrame([(1, "Iris-a", 2.0), (2, "iris-a", None)], "id bigint, s string, v double")
    assert select_columns(df, ["v", "id"]).columns == ["v", "id"]
    assert drop_columns(df, "id", "missing").columns == ["s", "v"]
    assert rename_column(df, "v", "w").columns == ["id", "s", "w"]
    codes = {r.id: r.code for r in encode_label(df, "s", {"Iris-a": 0}, "code").collect()}
    assert codes == {1: 0, 2: None}


def test_encode_label_is_exact(spark):
    # Made-up misspellings of a class name.
    names = ["Iris-alba", "iris-alba", " Iris-alba", "Iris-alba ", "Iris alba", "Iris_alba", "Iris‐alba", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r.c for r in encode_label(df, "s", {"Iris-alba": 0}, "c").collect()]
    assert got == [0] + [None] * 7


@pytest.mark.parametrize("n_parts", [1, 3])
def test_row_count_independent_of_layout(spark, n_parts):
    df = spark.range(1000).repartition(n_parts)
    assert row_count(df).first().n == 1000


def test_sort_spreads_a_hot_key_over_partitions(spark):
    # A third of the rows share one key; no partition may end up with all of them.
    df = spark.range(90000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k")).repartition(6)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = sort_with_position(df, [F.col("k")])
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, old)
    assert sum(sizes) == 90000 and max(sizes) < 30000
