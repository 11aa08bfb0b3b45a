"""Keys: first row per key, dense generated keys, and size-checked lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

# Lookup tables up to this size are broadcast; larger ones are shuffled.
BROADCAST_MAX_BYTES = 48 << 20

_POS_MASK = (1 << 33) - 1


def first_row_by(df: DataFrame, keys: list[str], order_col: str, values: list[str]) -> DataFrame:
    """One row per key holding `values` of the row with the smallest `order_col`.

    The whole winning row is kept (values never mix across rows). Runs as a partial
    aggregation, so a hot key is reduced on the map side before the shuffle.
    """
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order_col)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
    )


def _orders(order_cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def dense_index(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows start, start+1, ... without gaps in the given order.

    Rows are range-partitioned and sorted on the order, so no single task sees all
    rows. Each row's position inside its partition comes from the monotonic id; the
    rows are checkpointed so that the sampled range bounds cannot change between the
    count and the numbering, then per-partition counts (one row per partition) are
    turned into running offsets and broadcast back. The order must be total for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = _orders(order_cols)
    tagged = materialize(
        df.repartitionByRange(n, *orders)
        .sortWithinPartitions(*orders)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mono", 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(_POS_MASK))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mono", "_part", "_pos", "_offset")
    )


def _row_bytes(df: DataFrame) -> Column:
    """About how much memory one row takes: 16 bytes a column, and the text in it."""
    size = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(df[name]), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(df[name]))), F.lit(0))
    return size


def lookup(
    left: DataFrame,
    dim: DataFrame,
    on: list[str] | str,
    how: str = "left",
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join a lookup table, broadcasting it only when its measured size is within bounds.

    Larger lookup tables fall back to a shuffle join, where adaptive execution can
    still split skewed keys.
    """
    size = dim.select(F.sum(_row_bytes(dim).cast("long"))).first()[0] or 0
    return left.join(F.broadcast(dim) if size <= max_broadcast_bytes else dim, on, how)
