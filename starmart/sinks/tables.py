"""Writing tables, with their row counts observed during the write.

Tables are Parquet folders. Row counts come from an `Observation` attached to the
written DataFrame, so counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write `df` as Parquet at `path` and return the number of rows written."""
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])
