"""Active periods of rigs: batch and stream equal a plain walk through the uploads."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from sprig.sources.tables import read_table
from sprig.streaming import sessions
from tests.support import assert_same_rows, duck

T0 = dt.datetime(2025, 3, 1)
LINE_SCHEMA = "file_name string, line_no bigint, line string, uploaded_at timestamp"
WEEK = dt.timedelta(days=7)


def _plain(lines):
    files = {}
    for name, no, line, time in lines:
        entry = files.setdefault(name, [time, 0, 0])
        entry[0] = min(entry[0], time)
        entry[1] += no != 1 and bool(line.strip())
        entry[2] += no != 1 and line == "1,2,3,4,5,6"
    found = []
    by_rig = sorted((name.rpartition("/")[0], *entry) for name, entry in files.items())
    for rig, time, rows, complete in by_rig:
        if found and found[-1][0] == rig and time - found[-1][2] <= WEEK:
            last = found[-1]
            found[-1] = (rig, last[1], time, last[3] + 1, last[4] + rows, last[5] + complete)
        else:
            found.append((rig, time, time, 1, rows, complete))
    return found


def _uploads(seed: int, n: int = 60):
    """Made-up uploads: several rigs, gaps of exactly a week and just over, files without rows."""
    random = np.random.default_rng(seed)
    texts = ["1,2,3,4,5,6", "1,2,NA,4,5,6", " ", "1,2", "1,2,3,NaN,5,6"]
    time, uploads = T0, []
    for i in range(n):
        steps = [dt.timedelta(0), dt.timedelta(days=2), WEEK, WEEK + dt.timedelta(microseconds=1), dt.timedelta(days=20)]
        time += steps[random.choice(5, p=[0.3, 0.4, 0.1, 0.1, 0.1])]
        name = str(random.choice(["a/", "a/b/", "", " a/"])) + f"{i}.csv"
        body = [str(random.choice(texts)) for _ in range(random.integers(0, 4))]
        uploads.append([(name, k + 1, line, time) for k, line in enumerate(["h", *body])])
    return uploads


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_batch_sessions_equal_a_plain_walk(spark):
    for seed in range(3):
        lines = [line for upload in _uploads(seed) for line in upload]
        assert _rows(sessions.upload_sessions(spark.createDataFrame(lines, LINE_SCHEMA))) == _plain(lines)
    assert sessions.upload_sessions(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


def test_stream_writes_ended_sessions_and_survives_restarts(spark, scratch):
    landing, progress, output = f"{scratch}/landing", f"{scratch}/progress", f"{scratch}/output"
    uploads, seen = _uploads(7, 24), []
    assert sessions.read_sessions(spark, output).count() == 0
    for i in range(0, 24, 8):
        for j in range(i, i + 8, 2):
            part = [line for upload in uploads[j : j + 2] for line in upload]
            spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/upload-{j:02d}")
            seen += part
        sessions.run_until_caught_up(spark, landing, progress, output, files_per_batch=3)
        assert _rows(sessions.read_sessions(spark, output)) == _plain(seen)
    written = spark.read.parquet(f"{output}/*").where("not active").drop("active")
    latest = max(line[3] for line in seen)
    assert _rows(written) == [s for s in _plain(seen) if latest - s[2] > WEEK]


def test_a_batch_run_again_counts_once_and_late_uploads_join(spark, scratch):
    uploads = [spark.createDataFrame([(f"a/{day}", 1, "h", T0 + dt.timedelta(days=day))], LINE_SCHEMA) for day in (0, 12, 30, 6)]
    sessions._write_batch(uploads[0], 0, scratch)
    sessions._write_batch(uploads[0], 0, scratch)
    unfinished = Path(scratch) / "batch-1-0"
    unfinished.mkdir()
    (unfinished / "part-0.parquet").write_text("cut short")  # made-up remains of a failed attempt
    for batch in (1, 2, 3):
        sessions._write_batch(uploads[batch], batch, scratch)
    found = [(r.session_start, r.session_end, r.n_files) for r in sessions.read_sessions(spark, scratch).collect()]
    day = [T0 + dt.timedelta(days=d) for d in range(31)]
    assert sorted(found) == [(day[0], day[12], 3), (day[30], day[30], 1)]


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_sessions_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = Path(sessions.__file__).with_name("airfoil_upload_sessions.sql").read_text()
    expected = duck(folder).execute(sql).to_arrow_table()
    assert_same_rows(sessions.upload_sessions(read_table(spark, folder, "noise_lines")), expected)
