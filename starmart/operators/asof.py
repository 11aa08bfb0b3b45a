"""As-of joins: the version of a key that was valid on a day.

Versions meet each key and day once, however many rows ask for it, so a key with a large
part of all rows costs no more than one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import lookup
from starmart.session import materialize


def as_of(rows: DataFrame, versions: DataFrame, key: str, day: str, since: str, values: dict[str, str]) -> DataFrame:
    """`rows` with the `values` (old name: new name) of their key's version on their `day`.

    `versions` names the first day of each version in `since`; null means from the start.
    The first of `values` must rise from version to version: of several that begin on one
    day, the last one counts for the whole day. Rows without key or day, and those before
    the first version, get nulls. Every row is returned once.
    """
    start = F.coalesce(F.col(since), F.lit("0001-01-01").cast("date"))
    begins = versions.where(F.col(key).isNotNull()).select(
        key, start.alias(day), F.struct(*[F.col(a).alias(b) for a, b in values.items()]).alias("_version"), F.lit(False).alias("_asked")
    )
    asked = rows.select(key, day).dropna().distinct().select(
        key, day, F.lit(None).cast(begins.schema["_version"].dataType).alias("_version"), F.lit(True).alias("_asked")
    )
    days = begins.unionByName(asked).groupBy(key, day).agg(F.max("_version").alias("_version"), F.max("_asked").alias("_asked"))
    latest = days.withColumn("_version", F.max("_version").over(Window.partitionBy(key).orderBy(day)))
    known = materialize(latest.where(F.col("_asked") & F.col("_version").isNotNull()).select(key, day, "_version.*"))
    return lookup(rows, known, [key, day], "left")
