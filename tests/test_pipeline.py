"""Star and report builds, the rerunnable staged append, and the full refresh."""

from __future__ import annotations

import pytest
from starmart.plans import pipeline as P
from starmart.plans.quality import ValidationError
from starmart.queries import dim_date, fact_sales, landing, landing_ingest, staged


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counts_of_tables_need_no_python_worker(spark):
    counts = P.row_counts(spark, {"b": 2**40, "a": 0}, "table_name")
    assert "PythonRDD" not in counts._jdf.queryExecution().toRdd().toDebugString()
    assert counts.dtypes == [("table_name", "string"), ("row_count", "bigint")]
    assert [tuple(r) for r in counts.collect()] == [("b", 2**40), ("a", 0)]
