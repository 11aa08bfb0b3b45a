"""A folder of CSV files loads exactly like the landing table it was written from."""

from __future__ import annotations

import os

from starmart.plans.landing_jobs import parse_landing
from starmart.queries import landing
from starmart.sources.folders import landing_folder_stream, read_landing_folder
from starmart.streaming import landing as S


def _write_files(spark, data, folder):
    os.makedirs(folder)
    rows = landing(spark, data).collect()
    for r in rows:
        with open(os.path.join(folder, r.file_name), "w", encoding="utf-8", newline="") as f:
            f.write(r.body)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a landing file\n")
    return rows


def test_folder_round_trip(spark, small, workdir):
    folder = os.path.join(workdir, "drop")
    rows = _write_files(spark, small, folder)
    files = read_landing_folder(spark, folder)
    assert sorted((r.file_name, r.body) for r in files.collect()) == sorted((r.file_name, r.body) for r in rows)
    got = parse_landing(files).accepted.drop("arrived_at")
    want = parse_landing(landing(spark, small)).accepted.drop("arrived_at")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_folder_stream_ingest(spark, tiny, workdir):
    folder = os.path.join(workdir, "drop")
    _write_files(spark, tiny, folder)
    out, rej, ck = (os.path.join(workdir, n) for n in ("out", "rej", "ck"))
    for q in S.start_ingest(landing_folder_stream(spark, folder, max_files_per_trigger=2), out, rej, ck):
        q.awaitTermination()
    got = S.read_sink(spark, out).drop("arrived_at")
    want = parse_landing(landing(spark, tiny)).accepted.select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
