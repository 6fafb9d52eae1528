"""Scratch folders live under the session's checkpoint folder and are unique per call."""

from __future__ import annotations

import os

import pytest

from sprig.sources.tables import stored
from sprig.workspace import checkpoint_root, clear_scratch, scratch_path, shared_folder


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(root + "/sprig-work/x-") and b.startswith(root + "/sprig-work/x-")


def test_clearing_removes_what_this_run_made_and_nothing_else(spark, scratch):
    other = f"{scratch}/other"
    spark.range(3).write.parquet(other)
    made = stored(spark.range(3), "x").inputFiles()[0].removeprefix("file:")
    assert os.path.exists(made.removeprefix("//"))
    assert clear_scratch(spark) >= 1
    assert not os.path.exists(made.removeprefix("//")) and os.path.exists(other)
    assert clear_scratch(spark) == 0


def test_a_folder_of_one_machine_is_refused_on_a_cluster():
    with pytest.raises(RuntimeError):
        shared_folder("file:/tmp/x", "spark://host:7077")
    assert shared_folder("hdfs://name/x", "spark://host:7077") == "hdfs://name/x"
    assert shared_folder("file:/tmp/x", "local[2]") == "file:/tmp/x"
