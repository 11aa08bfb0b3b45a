"""Landing files read straight from a folder of CSV files, in batch or as a stream.

Each file becomes one landing row: its name, its modification time as the arrival
time, and its whole text. Reading files whole keeps every byte of quoted fields
(Spark's CSV reader would turn CRLF inside quotes into LF), and the rows go through
the same parser as landing tables, so a folder and a table load identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_landing(files: DataFrame) -> DataFrame:
    return files.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"),
    )


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every file of `folder` matching `pattern` as a landing row (file_name, arrived_at, body)."""
    files = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    return _as_landing(files)


def landing_folder_stream(spark: SparkSession, folder: str, pattern: str = "*.csv",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in `folder` as a stream of landing rows, oldest first."""
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_landing(reader.text(folder, wholetext=True))
