"""Reading a relational table in parallel ranges of a numeric key.

The bounds are asked of the database itself (one MIN/MAX query), and Spark splits
[lower, upper] into `partitions` ranges of the key. Spark's first and last ranges are
open-ended, so rows outside the bounds (added after the bounds were read) are still
read exactly once. A null key is read by the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of the key column, or None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                         partitions: int, properties: dict[str, str],
                         alias: str | None = None) -> DataFrame:
    """The whole table, read by `partitions` parallel range queries on `column`."""
    bounds = key_bounds(spark, url, table, column, properties)
    if bounds is None or partitions <= 1:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                             numPartitions=partitions, properties=properties)
    return df.alias(alias) if alias else df
