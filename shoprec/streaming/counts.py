"""Running counts over event streams, kept in Spark's checkpointed state store.

A streaming ``groupBy(...).count()`` in update mode keeps one state row per key in
the state store, which is checkpointed with the query's offsets.  Every micro-batch
emits only the keys it changed; ``foreachBatch`` writes them, tagged with the batch
id, into a changelog table partitioned by batch id.  Writing a batch again (after a
failure or restart) overwrites the same partition, so the changelog is exactly once.
The current value of a key is its row with the highest batch id; :func:`compact`
writes snapshots of the current values so that reads stay bounded over time.

No watermark is set: the counts accept rows however late they arrive, so their state
grows with the number of distinct keys.  On large clusters configure the RocksDB
state store provider so that state lives on local disk rather than in the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from shoprec.sources.missing import raise_unless_missing
from shoprec.functions import exact_type, utc_day
from shoprec.schemas import VIEW


def write_changelog(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of changed keys into ``path/batch_id=<id>``, replacing a retry."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_running_count(
    stream: DataFrame,
    keys: Sequence[str],
    changelog: str,
    checkpoint: str,
    count_name: str = "n",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stateful count per key; changed keys go to the changelog every micro-batch."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changelog(batch, batch_id, changelog))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(
    spark: SparkSession,
    changelog: str,
    keys: Sequence[str],
    count_name: str = "n",
    schema: str | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """Current count per key: the value from the key's latest batch.

    ``max_by`` keeps one value per key in the partial aggregate, so this is a single
    shuffle with no per-key collection of rows.  With ``snapshots`` (see
    :func:`compact`), only the newest snapshot and the batches after it are read, so the
    read stays bounded however long the stream has run.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        log = reader.parquet(changelog).select(*keys, count_name, "batch_id")
    except AnalysisException as error:
        raise_unless_missing(error)
        if schema is None:
            raise
        # No batch has been written yet: every count is still empty.
        log = spark.createDataFrame([], schema).select(*keys, count_name, "batch_id")
    upto = newest_snapshot(spark, snapshots) if snapshots else None
    if upto is not None:
        base = spark.read.parquet(f"{snapshots}/upto={upto}").select(*keys, count_name, F.lit(upto).cast("long").alias("batch_id"))
        log = base.unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    return log.groupBy(*keys).agg(F.max_by(count_name, "batch_id").alias(count_name))


def newest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The batch id the newest snapshot covers, or None when there is none yet."""
    spark.catalog.refreshByPath(snapshots)
    try:
        folders = spark.read.format("binaryFile").load(snapshots).select("upto")
    except AnalysisException as error:
        raise_unless_missing(error)
        return None
    return folders.select(F.max("upto")).first()[0]


def compact(
    spark: SparkSession, changelog: str, snapshots: str, keys: Sequence[str], count_name: str = "n"
) -> int | None:
    """Write every key's current value, as of the newest committed batch, as a new snapshot.

    The snapshot goes to a new folder ``snapshots/upto=<batch id>``; nothing is
    deleted.  Returns the batch id it covers.
    """
    log = spark.read.parquet(changelog)
    upto = log.select(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = log.where(F.col("batch_id") <= F.lit(upto)).select(*keys, count_name, "batch_id")
    previous = newest_snapshot(spark, snapshots)
    if previous is not None:
        base = spark.read.parquet(f"{snapshots}/upto={previous}").select(
            *keys, count_name, F.lit(previous).cast("long").alias("batch_id")
        )
        current = base.unionByName(current.where(F.col("batch_id") > F.lit(previous)))
    snapshot = current.groupBy(*keys).agg(F.max_by(count_name, "batch_id").alias(count_name))
    snapshot.write.mode("errorifexists").parquet(f"{snapshots}/upto={upto}")
    return upto


def view_stream(events: DataFrame) -> DataFrame:
    """Views with both ids present."""
    return events.where(exact_type(VIEW) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id"
    )


def day_type_stream(events: DataFrame) -> DataFrame:
    """Events with a UTC day (rows with no time are left out), by raw event type."""
    return events.select(utc_day("event_time").alias("day"), "event_type").where(F.col("day").isNotNull())
