"""Session helpers: checkpoint location and table paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster names in `spark.checkpoint.dir` (or one already set on
    the context). Only when neither is set does it fall back to `_checkpoints` under the
    session's warehouse folder, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so later actions see the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_warehouse(spark: SparkSession) -> str:
    """Folder where jobs store their tables when the caller names none."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint location, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once beside the checkpoints; later jobs read only the columns they need."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


# Settings the jobs are designed around on a large cluster: adaptive execution (to
# coalesce small shuffle partitions, split skewed join partitions such as a hot
# product or store, and turn joins into broadcasts once a side is measured small),
# input splits and shuffle blocks near 256 MB, and ANSI casts that fail loudly.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
}


def with_scale_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add `SCALE_SETTINGS` to a session builder; the caller's own settings come after."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
