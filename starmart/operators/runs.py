"""Runs of equal values in an ordered sequence per key, without one task per key.

A history table (a customer's e-mail versions, a product's price periods) needs,
for each row, the row just before it in (key, order) and a running count of changes.
A plain window partitioned by key puts a hot key's rows in one task. Here the order
is cut into buckets (for example the sale date and a block of ids), windows run per
(key, bucket), and what crosses bucket borders (the last value of the previous bucket
and the number of runs started before it) is computed on a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs_history(
    df: DataFrame,
    key: str,
    date_col: str,
    tail: str,
    values: list[str],
    run_name: str,
    id_block: int = 1 << 20,
) -> DataFrame:
    """One row per run: key, run number, values, valid_from, valid_to, rows in the run.

    Order is (date_col, tail); buckets are the date and blocks of `id_block` tail
    values. valid_from is the date of the run's first row; valid_to is the next run's
    valid_from. The rows are shuffled and sorted once: only rows that differ from the one
    before them in their bucket, and each bucket's first, can begin a run, and whether a
    bucket's first row does is known from one row per bucket. Rows without a key, date or
    tail are left out.
    """
    bucket = [key, "_day", "_block"]
    rows = df.select(
        key, F.col(date_col).alias("_day"), F.floor(F.col(tail) / id_block).alias("_block"),
        F.col(tail).alias("_tail"), F.struct(*values).alias("_v"),
    ).where(F.col(key).isNotNull() & F.col("_day").isNotNull() & F.col("_block").isNotNull())
    inside = Window.partitionBy(*bucket).orderBy("_tail")
    rows = rows.select("*", F.row_number().over(inside).alias("_row"), F.lag("_v").over(inside).alias("_before"))
    changes = (F.col("_row") > 1) & ~F.col("_v").eqNullSafe(F.col("_before"))

    across = Window.partitionBy(key).orderBy("_day", "_block")
    so_far = across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = rows.groupBy(*bucket).agg(
        F.min_by("_v", "_row").alias("_first"), F.max_by("_v", "_row").alias("_last"), F.max("_row").alias("_rows"),
        F.count_if(changes).alias("_changes"), F.min(F.when(changes, F.col("_row"))).alias("_change"),
    ).withColumn("_previous", F.lag("_last").over(across))
    opens = F.col("_previous").isNull() | ~F.col("_first").eqNullSafe(F.col("_previous"))
    buckets = buckets.withColumn("_opens", opens.cast("int")).withColumn("_runs", F.col("_changes") + F.col("_opens")).select(
        *bucket, "_opens", "_runs",
        (F.sum("_runs").over(so_far) - F.col("_runs")).alias("_runs_before"),
        (F.sum("_rows").over(so_far) - F.col("_rows")).alias("_rows_before"),
        F.when(F.col("_opens") == 1, 1).otherwise(F.col("_change")).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(key)).alias("_all"),
    ).where(F.col("_runs") > 0)
    buckets = buckets.select(
        *bucket, "_opens", "_runs_before", "_rows_before", F.lead("_day").over(across).alias("_next_day"),
        F.coalesce(F.lead(F.col("_rows_before") + F.col("_start")).over(across), F.col("_all") + 1).alias("_next_start"),
    )

    starts = rows.where((F.col("_row") == 1) | changes).select(
        *bucket, "_v", "_row", F.row_number().over(inside).alias("_nth"), F.lead("_row").over(inside).alias("_next_row")
    )
    return starts.join(buckets, bucket).where((F.col("_row") > 1) | (F.col("_opens") == 1)).select(
        key, (F.col("_runs_before") + F.col("_nth") - 1 + F.col("_opens")).cast("int").alias(run_name),
        *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_day").alias("valid_from"),
        (F.coalesce(F.col("_rows_before") + F.col("_next_row"), F.col("_next_start")) - F.col("_rows_before") - F.col("_row")).alias("rows"),
        F.when(F.col("_next_row").isNotNull(), F.col("_day")).otherwise(F.col("_next_day")).alias("valid_to"),
    )
