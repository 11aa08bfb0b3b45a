"""Runs of equal values against a plain walk over each key's rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from starmart.operators.runs import runs_history


def expected_runs(rows):
    """(key, run number, value, valid_from, valid_to, rows) of every run."""
    for key, own in groupby(sorted((r for r in rows if None not in r[:3]), key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[3])]
        for i, run in enumerate(runs):
            yield key, i + 1, run[0][3], run[0][1], runs[i + 1][0][1] if i + 1 < len(runs) else None, len(run)


@pytest.mark.parametrize("id_block", [1 << 20, 16])
def test_runs_cross_days_and_blocks(spark, id_block):
    pick = random.Random(3)
    rows = [
        (pick.choice([None, 1, 2, 3]), pick.choice([None, *(dt.date(2024, 1, d) for d in range(1, 9))]), i, pick.choice(["a", "a", "b", None]))
        for i in range(400)
    ] + [(4, dt.date(2024, 1, d), 400 + d, "a") for d in range(1, 6)]
    found = runs_history(spark.createDataFrame(rows, "k int, day date, id long, v string"), "k", "day", "id", ["v"], "run", id_block)
    found = found.select("k", "run", "v", "valid_from", "valid_to", "rows").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == list(expected_runs(rows))
