"""Batch jobs over landing CSV files: ingest, rejects, per-file summary, late sales, resends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import utc_date
from starmart.session import stored
from starmart.sources.landing import (
    LANDING_OUTPUT_COLUMNS,
    file_and_record_rows,
    split_files,
    type_files,
)


@dataclass
class ParsedLanding:
    """Parsed landing files: the rows of `file_and_record_rows`."""

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """Every file and whether it was accepted."""
        first = F.col("record_no").isNull() | (F.col("record_no") == 1)
        return self.rows.where(first).select("file_name", "arrived_at", "accepted")

    @property
    def accepted(self) -> DataFrame:
        """Records of accepted files, one row each, with arrived_at."""
        return self.rows.where(F.col("record_no").isNotNull()).drop("accepted", "bad_record_no", "reason")

    @property
    def rejected(self) -> DataFrame:
        """Rejected files with the first bad record and its reason."""
        return self.rows.where(~F.col("accepted")).select(
            "file_name", "arrived_at", F.col("bad_record_no").alias("record_no"), "reason"
        )


def parse_landing(landing: DataFrame, checkpoint: bool = True) -> ParsedLanding:
    """Split and type every landing file once, accepting or rejecting each.

    Each file stays one row until then, so accepting or rejecting it needs no grouping and
    no join. Files are spread over the cluster first: a table's few large row groups, or one
    month of them, would leave the splitting to a handful of tasks. With `checkpoint`, the
    rows are stored by the checkpoint folder, so files are split once even though rejects,
    counts and accepted rows all read them.
    """
    files = landing.select("file_name", "arrived_at", "body").repartition("file_name")
    rows = file_and_record_rows(type_files(split_files(files)))
    return ParsedLanding(stored(rows, "landing") if checkpoint else rows)


def landing_ingest(parsed: ParsedLanding) -> DataFrame:
    """Typed sale records of accepted files, one row per record."""
    return parsed.accepted.select(*LANDING_OUTPUT_COLUMNS)


def landing_rejects(parsed: ParsedLanding) -> DataFrame:
    """Rejected files with the first bad record and the reason."""
    return parsed.rejected.select("file_name", "arrived_at", "record_no", "reason")


def landing_file_summary(landing: DataFrame, parsed: ParsedLanding) -> DataFrame:
    """Per file: accepted or not, and for accepted files records, sale date range, revenue."""
    stats = parsed.accepted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.sum(F.round("sale_total_price", 2)).cast("decimal(22,2)").alias("revenue"),
    )
    bad = parsed.rejected.select("file_name", F.lit(True).alias("_rejected"))
    files = landing.select("file_name", "arrived_at")
    joined = files.join(bad, "file_name", "left").join(stats, "file_name", "left")
    accepted = F.col("_rejected").isNull()
    return joined.select(
        "file_name",
        "arrived_at",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce("records", F.lit(0))).cast("bigint").alias("records"),
        F.when(accepted, F.col("first_sale_date")).alias("first_sale_date"),
        F.when(accepted, F.col("last_sale_date")).alias("last_sale_date"),
        F.when(accepted, F.col("revenue")).alias("revenue"),
    )


def late_sales(parsed: ParsedLanding, max_days: int = 7) -> DataFrame:
    """Accepted records whose sale date is more than `max_days` before the file's UTC arrival day."""
    days = F.datediff(utc_date("arrived_at"), F.col("sale_date"))
    return (
        parsed.accepted.where(F.col("sale_date").isNotNull())
        .withColumn("days_late", days.cast("int"))
        .where(F.col("days_late") > max_days)
        .select("file_name", "record_no", "sale_date", "arrived_at", "days_late")
    )


def body_digest(body: str = "body") -> F.Column:
    """SHA-256 of the body text: byte-identical bodies share it."""
    return F.sha2(F.col(body), 256)


def landing_resends(landing: DataFrame) -> DataFrame:
    """Files whose body repeats an earlier file's body, with the first such file.

    Bodies are compared by SHA-256 digest, so only digests (not bodies) are shuffled.
    The first file per digest is found with a min aggregation, which is skew-proof
    even when one body is delivered very many times.
    """
    files = landing.select("file_name", "arrived_at", body_digest().alias("_digest"))
    first = files.groupBy("_digest").agg(
        F.min(F.struct("arrived_at", "file_name")).alias("_first")
    )
    return (
        files.join(first, "_digest")
        .where(F.col("file_name") != F.col("_first.file_name"))
        .select(
            "file_name",
            "arrived_at",
            F.col("_first.file_name").alias("original_file_name"),
            F.col("_first.arrived_at").alias("original_arrived_at"),
            F.floor(
                (F.unix_micros("arrived_at") - F.unix_micros(F.col("_first.arrived_at"))) / 1_000_000
            ).cast("bigint").alias("delay_seconds"),
        )
    )


def skip_recent_resends(landing: DataFrame, window_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Files kept when bodies re-delivered within `window_seconds` of the previous copy are skipped.

    A file is skipped when the previous file with the same body (in arrival order,
    skipped or not) arrived at most `window_seconds` earlier. Only the previous copy
    matters: any earlier copy inside the window implies the previous one is too.
    """
    w = Window.partitionBy("_digest").orderBy("arrived_at", "file_name")
    with_prev = landing.withColumn("_digest", body_digest()).withColumn(
        "_prev", F.lag("arrived_at").over(w)
    )
    gap = F.unix_micros("arrived_at") - F.unix_micros("_prev")
    return with_prev.where(F.col("_prev").isNull() | (gap > window_seconds * 1_000_000)).drop(
        "_digest", "_prev"
    )


# Reference SQL (DuckDB, over a view named landing_files) of the resend listing.
LANDING_RESENDS_SQL = """
SELECT file_name, arrived_at, original_file_name, original_arrived_at,
       CAST(floor(epoch_us(arrived_at) - epoch_us(original_arrived_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM (
  SELECT file_name, arrived_at,
         first_value(file_name) OVER w AS original_file_name,
         first_value(arrived_at) OVER w AS original_arrived_at
  FROM landing_files
  WINDOW w AS (PARTITION BY body ORDER BY arrived_at, file_name))
WHERE file_name <> original_file_name
"""
