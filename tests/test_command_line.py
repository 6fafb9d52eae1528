"""The command-line entry points take their paths as arguments and write where told."""

from __future__ import annotations

import json
import os
import shutil

from sprig.plans import airfoil, credit, flowers, housing
from sprig.streaming import ingest, scoring


def _land(src: str, folder: str) -> None:
    os.makedirs(folder)
    shutil.copy(src, os.path.join(folder, "part-0.parquet"))


def _last_json(capsys):
    lines = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    return [json.loads(line) for line in lines]


def test_airfoil_clean_and_fit(spark, sf_small, scratch, capsys):
    lines = f"{sf_small}/noise_lines.parquet"
    assert airfoil.main(["clean", "--input", lines, "--output", f"{scratch}/store"]) == 0
    counts = _last_json(capsys)[-1]
    assert counts["rows_stored"] == counts["rows_complete"] == spark.read.parquet(f"{scratch}/store").count()
    assert airfoil.main(["fit", "--input", lines, "--output", f"{scratch}/store2", "--model", f"{scratch}/m"]) == 0
    row = _last_json(capsys)[-1]
    assert row["rows_train"] + row["rows_test"] == row["rows_complete"]


def test_housing_tune_then_score(spark, sf_small, scratch, capsys):
    tracts = f"{sf_small}/housing_tracts.parquet"
    grids = json.dumps({"linear": {"regParam": [0.1], "elasticNetParam": [0.0]}, "tree": {"maxDepth": [2]},
                        "forest": {"numTrees": [3], "maxDepth": [2]}})
    assert housing.main(["tune", "--input", tracts, "--model", f"{scratch}/m", "--grids", grids, "--seed", "3"]) == 0
    assert {r["family"] for r in _last_json(capsys)} == {"linear", "tree", "forest"}
    assert housing.main(["score", "--input", tracts, "--model", f"{scratch}/m", "--output", f"{scratch}/out"]) == 0
    written = _last_json(capsys)[-1]["rows_written"]
    assert written == spark.read.parquet(tracts).select("tract_id").distinct().count()


def test_flowers_job(spark, sf_small, capsys):
    assert flowers.main(["--input", f"{sf_small}/flower_samples.parquet"]) == 0
    assert {r["model"] for r in _last_json(capsys)} == {"kmeans", "gaussian_mixture"}


def test_stream_entry_points(spark, sf_small, scratch, capsys):
    _land(f"{sf_small}/noise_lines.parquet", f"{scratch}/up/batch-0")
    args = ["--source", f"{scratch}/up", "--progress", f"{scratch}/pg", "--store", f"{scratch}/st"]
    assert ingest.main(args) == 0
    assert _last_json(capsys)[-1]["rows_stored"] == airfoil.csv_to_parquet(spark, sf_small).count()
    assert credit.main(["fit-scoring-model", "--input", f"{sf_small}/credit_applications.parquet", "--model", f"{scratch}/cm"]) == 0
    _land(f"{sf_small}/credit_applications.parquet", f"{scratch}/apps/batch-0")
    args = ["--source", f"{scratch}/apps", "--model", f"{scratch}/cm", "--checkpoint", f"{scratch}/ck", "--output", f"{scratch}/o"]
    assert scoring.main(args) == 0
    ids = spark.read.parquet(f"{sf_small}/credit_applications.parquet").select("application_id").distinct().count()
    assert _last_json(capsys)[-1]["rows_scored"] == ids
