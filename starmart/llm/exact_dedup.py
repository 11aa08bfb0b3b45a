"""Exact duplicates found by a stateful stream.

Documents arrive as small records (digest, identifier, content locator). A streaming
aggregation keeps one state entry per digest, on disk in RocksDB and without expiry: the
record that stays and the number of copies seen. New arrivals can be fed to the same
state later, as the state lives in the stream's checkpoint.

A digest only proposes a duplicate. The full normalised bytes of every copy are compared
with those of the record that stays, which its locator finds; texts that differ in spite
of equal digests are grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import lookup
from starmart.session import materialize, scratch_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else every partition's store reserves several megabytes of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Copies of one text compared with one replica of the text that stays.
COPIES_PER_REPLICA = 256

RECORD = "digest string, doc_id long, file string, row long"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ][\t-\r ]+|[\t-\r]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame) -> DataFrame:
    """Every row as (document, file, row): its columns, and a locator equal at every read.

    Rows that do not come straight from files are first written to the shared folder.
    """
    def placed(df: DataFrame) -> DataFrame:
        return df.select(
            F.struct(*[df[c] for c in df.columns]).alias("document"),
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        )

    try:
        return placed(docs)
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "documents")
        docs.write.parquet(path)
        return placed(docs.sparkSession.read.schema(docs.schema).parquet(path))


def arrivals(rows: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The records of `located` documents that the stream reads."""
    return rows.select(
        digest(normalised(F.col("document.text"))).alias("digest"),
        F.col("document.doc_id").cast("long").alias("doc_id"), "file", "row",
    )


def precedence() -> Column:
    """What decides which record of a group stays: the smallest doc_id, then the place."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "file", "row")


def watch(spark: SparkSession, inbox: str, checkpoint: str, out: str) -> None:
    """Feed all records in `inbox` that the state has not seen, then stop.

    Each micro-batch appends the entries it changed to `out`: digest, copies so far, and
    the record that stays. Running it again on the same folders continues from the stored
    state, and a batch that is repeated after a failure replaces its own entries.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        state = (
            spark.readStream.schema(RECORD).parquet(inbox)
            .groupBy("digest").agg(F.min(precedence()).alias("stays"), F.count(F.lit(1)).alias("copies"))
        )

        def store(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

        query = (
            state.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def entries(spark: SparkSession, out: str) -> DataFrame:
    """The latest state entry of every digest: digest, stays, copies."""
    changes = spark.read.schema(
        "digest string, stays struct<unknown: boolean, doc_id: long, file: string, row: long>, copies long, batch int"
    ).parquet(out)
    return changes.groupBy("digest").agg(
        F.max_by(F.struct("stays", "copies"), "batch").alias("last")
    ).select("digest", "last.*")


def differing(rows: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Places of rows whose bytes differ from those of the record that stays, with their text.

    `groups` holds the digests with more than one copy.
    Copies of a text that fills a large part of the table are dealt over replicas of the
    text that stays, so no task compares them all.
    """
    repeated = groups.select(
        "digest", F.col("stays.file").alias("first_file"), F.col("stays.row").alias("first_row"), "copies"
    )
    text = normalised(F.col("document.text"))
    members = lookup(rows.select(digest(text).alias("digest"), "file", "row", text.alias("bytes")), repeated, "digest", "inner")
    is_first = (F.col("file") == F.col("first_file")) & (F.col("row") == F.col("first_row"))
    replicas = F.floor(F.col("copies") / COPIES_PER_REPLICA).cast("int")
    stays = members.where(is_first).select(
        "digest", F.col("bytes").alias("kept"), F.explode(F.sequence(F.lit(0), replicas)).alias("replica")
    )
    copies = members.where(~is_first).withColumn("replica", F.pmod(F.xxhash64("file", "row"), replicas + 1).cast("int"))
    return copies.join(stays, ["digest", "replica"]).where("bytes != kept").select("file", "row", "bytes")


def regrouped(records: DataFrame, other: DataFrame) -> DataFrame:
    """The records with a digest of their own for the texts in `other`, one per text."""
    labels = other.groupBy("bytes").agg(F.min(F.struct("file", "row")).alias("label"))
    moved = other.join(labels, "bytes").select("file", "row", F.concat_ws("/", "label.file", "label.row").alias("own"))
    return records.join(moved, ["file", "row"], "left").select(
        F.concat_ws("/", "digest", "own").alias("digest"), "doc_id", "file", "row"
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of `docs` (doc_id, text) the row that stays of its group of equal texts.

    Texts are equal when identical after each run of ASCII white space becomes one
    space; null counts as empty. Returns doc_id, keep_id (the smallest doc_id of the
    group), group_size, kept, digest, and the row's locator (file, row). Rows without
    doc_id stay only when no row of the group has one. Of rows that repeat a doc_id and
    text, one is kept. An empty table gives an empty result; other columns are ignored.
    """
    return decisions(located(docs), digest)


def decisions(rows: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """`exact_duplicates` of rows that `located` returned."""
    spark = rows.sparkSession
    base = scratch_path(spark, "dedup")
    arrivals(rows, digest).write.parquet(f"{base}/inbox")
    watch(spark, f"{base}/inbox", f"{base}/state", f"{base}/entries")
    records = spark.read.schema(RECORD).parquet(f"{base}/inbox")
    groups = materialize(entries(spark, f"{base}/entries").where("copies > 1"))

    other = materialize(differing(rows, groups, digest))
    if not other.isEmpty():
        records = regrouped(records, other)
        groups = records.groupBy("digest").agg(F.min(precedence()).alias("stays"), F.count(F.lit(1)).alias("copies"))
        groups = materialize(groups.where("copies > 1"))
    # A text without copies has no group here and stays.
    alone = F.col("copies").isNull()
    stays = (F.col("file") == F.col("stays.file")) & (F.col("row") == F.col("stays.row"))
    return lookup(records, groups, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (alone | stays).alias("kept"), F.substring_index("digest", "/", 1).alias("digest"), "file", "row",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that `exact_duplicates` keeps."""
    rows = located(docs)
    repeats = materialize(decisions(rows).where(~F.col("kept")).select("file", "row"))
    return lookup(rows, repeats, ["file", "row"], "left_anti").select("document.*")
