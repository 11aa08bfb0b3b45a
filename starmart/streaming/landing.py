"""Structured Streaming jobs over landing files as they arrive.

The source is a folder that receives landing tables (Parquet files with file_name,
arrived_at and body), read in arrival order. Each landing file stays one row until its
records are typed and it is accepted or rejected, so parsing is stateless and needs
no shuffle. Progress lives in each query's checkpoint folder:

* ingest appends accepted records to a Parquet sink whose commit log makes every
  micro-batch land exactly once, and rejected files to a second sink;
* daily revenue keeps running per-day totals whose state is dropped once no kept
  record can still reach that day (a 30-day lateness bound on the event time);
* the resend filter remembers each body's fingerprint for seven days only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from starmart.functions.scalar import utc_date
from starmart.plans.landing_jobs import body_digest
from starmart.schema import STAGED_COLUMNS
from starmart.sources.landing import (
    FILE_SPLIT_SCHEMA,
    _split_files,
    accepted_file_records,
    rejected_file_rows,
    split_files,
    type_files,
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

INGEST_COLUMNS = ["file_name", "arrived_at", "record_no", "id_csv"] + STAGED_COLUMNS

LATENESS_DAYS = 30
RESEND_WINDOW_SECONDS = 7 * 24 * 3600


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing files dropped into `folder`, as a stream (oldest dropped files first)."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------- ingest

def start_ingest(
    stream: DataFrame, sink: str, rejects: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append accepted records to `sink` and rejected files to `rejects`, exactly once.

    Both outputs are Parquet file sinks; their metadata logs record which micro-batch
    each file belongs to, so a restart never shows a batch twice or loses one.
    """
    typed = type_files(split_files(stream))
    rows = accepted_file_records(typed).select(*INGEST_COLUMNS)
    bad = rejected_file_rows(typed)
    return [
        _run(rows.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{checkpoint}/records").outputMode("append"), available_now),
        _run(bad.writeStream.format("parquet").option("path", rejects)
             .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append"), available_now),
    ]


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of a streaming Parquet sink (its metadata log filters out partial files)."""
    return spark.read.parquet(path)


# ---------------------------------------------------------------- daily revenue

def daily_revenue_updates(stream: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Running per-day totals of kept records, as a stream of updated rows.

    A record is kept when its sale date is known and at most `lateness_days` before
    its file's UTC arrival day. The state key pairs the sale day with the event time
    least(sale day, arrival day): for every kept record that event time is at most
    `lateness_days` behind the newest arrival seen, so the watermark never drops a
    kept record, while days further back leave the state. The watermark lies one day
    behind the bound, because Spark also drops rows that are exactly as old as it.
    """
    records = accepted_file_records(type_files(split_files(stream)))
    arrival_day = utc_date("arrived_at")
    kept = records.where(
        F.col("sale_date").isNotNull()
        & (F.datediff(arrival_day, F.col("sale_date")) <= lateness_days)
    ).withColumn(
        "event_day", F.to_timestamp(F.least(F.col("sale_date"), arrival_day))
    )
    return (
        kept.withWatermark("event_day", f"{lateness_days + 1} days")
        .groupBy("sale_date", "event_day")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
            F.sum(F.round("sale_total_price", 2).cast("decimal(20,2)")).alias("revenue"),
        )
    )


def start_daily_revenue(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    lateness_days: int = LATENESS_DAYS,
) -> StreamingQuery:
    """Maintain daily totals; each micro-batch's updated rows go to their own sink folder.

    The folder is named by the batch id, and a replayed batch overwrites it, so the
    log of updates is exactly once. The latest update of each key is its total.
    """
    updates = daily_revenue_updates(stream, lateness_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{sink}/batch_id={batch_id:012d}")

    return _run(
        updates.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint),
        available_now,
    )


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily totals: the latest update of every state key, summed per sale day."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("sale_date", "event_day").agg(
        F.max_by(F.struct("sales", "units", "revenue"), "batch_id").alias("t")
    )
    return latest.groupBy("sale_date").agg(
        F.sum("t.sales").cast("bigint").alias("sales"),
        F.sum("t.units").cast("bigint").alias("units"),
        F.sum("t.revenue").cast("decimal(22,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- resend filter

# Bodies pass through the state function in pieces of so many characters, since Spark hands
# Python thousands of rows at a time, however long they are.
PIECE = 2_000

_KEPT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
_PIECE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("piece", T.StringType()),
        T.StructField("is_last", T.BooleanType()),
    ]
)
_SEEN_SCHEMA = T.StructType([T.StructField("last_arrival_us", T.LongType())])


def _resend_filter(window_us: int):
    def step(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        # All copies have one body, which is held once; their names and times are put in order.
        pieces, copies = {}, []
        for pdf in frames:
            pieces.update(zip(pdf["place"].tolist(), pdf["piece"]))
            first = pdf[pdf["place"] == 0]
            copies += zip(first["_us"].tolist(), first["file_name"], first["arrived_at"])
        body = [pieces[i] for i in range(len(pieces))]
        for now, name, arrived in sorted(copies, key=lambda c: c[:2]):
            if last is None or now - last > window_us:
                yield pd.DataFrame({
                    "file_name": name, "arrived_at": arrived, "piece": body, "is_last": [False] * (len(body) - 1) + [True],
                })
            last = now
        state.update((last,))
        state.setTimeoutTimestamp(last // 1000 + window_us // 1000 + 1)

    return step


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole files from their pieces, which follow each other in order."""
    held = []
    for batch in batches:
        files = []
        for name, arrived, piece, is_last in zip(batch["file_name"], batch["arrived_at"], batch["piece"].to_pylist(), batch["is_last"].to_pylist()):
            held.append(piece)
            if is_last:
                files.append((name.as_py(), arrived, None if piece is None else "".join(held)))
                held = []
        if files:
            names, times, bodies = zip(*files)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(times, batch["arrived_at"].type), pa.array(bodies, pa.string())],
                names=_KEPT_SCHEMA.names,
            )


def _kept_pieces(stream: DataFrame, window_seconds: int, watermark: str) -> DataFrame:
    """The pieces of all files that are not skipped, each file's in one run of rows."""
    # An empty or missing body is one piece.
    pieces = F.when(F.length("body") > 0, F.regexp_extract_all("body", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    keyed = (
        stream.withColumn("_digest", body_digest())
        .withColumn("_us", F.unix_micros("arrived_at"))
        .withWatermark("arrived_at", watermark)
        .select("_digest", "_us", "file_name", "arrived_at", F.posexplode(F.coalesce(pieces, F.array("body"))).alias("place", "piece"))
    )
    return keyed.groupBy("_digest").applyInPandasWithState(
        _resend_filter(window_seconds * 1_000_000),
        _PIECE_SCHEMA,
        _SEEN_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def resend_filtered(
    stream: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS, watermark: str = "1 hour"
) -> DataFrame:
    """The stream without files whose body repeats, within the window, the previous copy.

    State holds one arrival time per body fingerprint and expires once the watermark
    passes that time plus the window, since no later copy can then be skipped. Files
    must arrive in order of arrival time, up to the watermark delay.
    """
    return _kept_pieces(stream, window_seconds, watermark).mapInArrow(_join_pieces, _KEPT_SCHEMA)


def resend_filtered_records(
    stream: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS, watermark: str = "1 hour"
) -> DataFrame:
    """`split_files` of the files that `resend_filtered` keeps, in one Python worker instead of two."""
    return _kept_pieces(stream, window_seconds, watermark).mapInArrow(
        lambda batches: _split_files(_join_pieces(batches)), FILE_SPLIT_SCHEMA
    )


def start_resend_filtered_ingest(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    window_seconds: int = RESEND_WINDOW_SECONDS,
) -> StreamingQuery:
    """Ingest accepted records of files that are not recent re-deliveries, exactly once."""
    kept = resend_filtered_records(stream, window_seconds)
    rows = accepted_file_records(type_files(kept)).select(
        "file_name", "record_no", "id_csv", *STAGED_COLUMNS
    )
    return _run(
        rows.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append"),
        available_now,
    )


# The state function runs in Python workers; ship it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
