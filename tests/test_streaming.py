"""Streaming jobs: results equal the batch jobs across stops, restarts and batch sizes."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from sprig.plans import airfoil, credit
from sprig.streaming import ingest, scoring

T0 = dt.datetime(2025, 3, 1)
LINE_SCHEMA = "file_name string, line_no bigint, line string, uploaded_at timestamp"

# Made-up uploads: a repeated row, a re-sent file, an incomplete row and -0.0.
UPLOADS = [
    [("u1.csv", 1, "h", T0), ("u1.csv", 2, "1,2,3,4,5,6", T0), ("u1.csv", 3, "1,2,3,4,5,6", T0),
     ("u1.csv", 4, "1,2,3,4,NA,6", T0)],
    [("u2.csv", 1, "h", T0), ("u2.csv", 2, "7,8,9,10,11,12", T0), ("u2.csv", 3, "-0.0,2,3,4,5,6", T0)],
    [("u1_resend.csv", 1, "h", T0), ("u1_resend.csv", 2, "1,2,3,4,5,6", T0),
     ("u1_resend.csv", 3, "0,2,3,4,5,6", T0), ("u1_resend.csv", 4, "2,2,3,4,5,6", T0)],
]


def test_ingest_resumes_and_stores_each_clean_row_once(spark, scratch):
    landing, progress, store = f"{scratch}/landing", f"{scratch}/progress", f"{scratch}/store"
    for i, upload in enumerate(UPLOADS):
        spark.createDataFrame(upload, LINE_SCHEMA).write.parquet(f"{landing}/upload-{i}")
        ingest.run_until_caught_up(spark, landing, progress, store, files_per_batch=1)
        # A second run with nothing new must add nothing.
        ingest.run_until_caught_up(spark, landing, progress, store)
    stored = ingest.read_store(spark, store)
    everything = spark.createDataFrame([line for u in UPLOADS for line in u], LINE_SCHEMA)
    batch = airfoil.clean_rows(airfoil.parse_uploads(everything))
    assert stored.count() == 4  # -0.0 and 0 in the first field are one row
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0
    assert stored.columns == airfoil.CLEAN_COLUMNS


def _applications(spark, sf_dir):
    return credit.applications(spark, sf_dir)


def test_scoring_stream_scores_each_application_once(spark, sf_small, scratch):
    apps = _applications(spark, sf_small)
    model_path = credit.save_scoring_model(spark, f"{sf_small}/credit_applications.parquet", f"{scratch}/model")
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    median = apps.approxQuantile("loan_amount", [0.5], 0.0)[0]
    halves = [apps.where(F.col("loan_amount") <= median), apps.where(F.col("loan_amount") > median)]
    # Deliver each half, then the whole table again: every record arrives at least twice.
    for i, part in enumerate(halves + [apps]):
        part.write.parquet(f"{landing}/delivery-{i}")
        scoring.run_until_caught_up(
            spark, source_dir=landing, model_path=model_path, checkpoint_dir=ckpt, output_dir=out,
            feature_columns=credit.FEATURES, files_per_batch=2,
        )
    scores = scoring.read_scores(spark, out)
    n_ids = apps.select("application_id").distinct().count()
    assert scores.count() == n_ids == scores.select("application_id").distinct().count()
    batch = {r.application_id: r.probability for r in credit.logistic_classification(spark, sf_small).collect()}
    for r in scores.collect():
        if r.application_id in batch:
            assert abs(r.probability - batch[r.application_id]) < 1e-9
        if r.probability is None:
            assert r.prediction is None


def _age(folder: str, days: int) -> None:
    """Set the files' modification time back, as copying with preserved times does."""
    for path in Path(folder).glob("*.parquet"):
        then = path.stat().st_mtime - days * 86400
        os.utime(path, (then, then))


def test_ingest_reads_an_upload_however_old_its_file_is(spark, scratch):
    landing, progress, store = f"{scratch}/landing", f"{scratch}/progress", f"{scratch}/store"
    for i, days in ((1, 0), (0, 10)):
        spark.createDataFrame(UPLOADS[i], LINE_SCHEMA).write.parquet(f"{landing}/upload-{i}")
        _age(f"{landing}/upload-{i}", days)
        ingest.run_until_caught_up(spark, landing, progress, store)
    assert ingest.read_store(spark, store).count() == 3


def test_scoring_scores_late_applications_in_old_files(spark, sf_small, scratch):
    apps = _applications(spark, sf_small)
    model_path = credit.save_scoring_model(spark, f"{sf_small}/credit_applications.parquet", f"{scratch}/model")
    landing = f"{scratch}/landing"
    middle = apps.select(F.percentile(F.unix_seconds("received_at"), 0.5)).first()[0]
    late = F.unix_seconds("received_at") < middle
    for i, (part, days) in enumerate(((apps.where(~late), 0), (apps.where(late), 10))):
        part.write.parquet(f"{landing}/delivery-{i}")
        _age(f"{landing}/delivery-{i}", days)
        scoring.run_until_caught_up(
            spark, source_dir=landing, model_path=model_path, checkpoint_dir=f"{scratch}/ckpt",
            output_dir=f"{scratch}/out", feature_columns=credit.FEATURES,
        )
    scored = scoring.read_scores(spark, f"{scratch}/out")
    assert scored.count() == apps.select("application_id").distinct().count()
