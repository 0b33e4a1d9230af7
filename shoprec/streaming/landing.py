"""Landing streams: raw events by month source, and day files of prepared ratings by day.

Both are exactly once across restarts: the query checkpoint records which input files
each micro-batch took, and the output of a batch is either committed by the file
sink's own log (month landing) or written to partitions named after the batch id,
which a replayed batch overwrites (day landing).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from shoprec.sources.missing import raise_unless_missing
from shoprec.operators.summary import with_day
from shoprec.schemas import RATING_HISTORY_SCHEMA

log = logging.getLogger(__name__)

# Longer than any file can be older than the newest: late-stamped files are always read.
NO_AGE_LIMIT = "1000000d"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
    max_file_age: str = NO_AGE_LIMIT,
) -> DataFrame:
    """A stream of the files under ``path`` (a folder or a glob), oldest first.

    ``files_per_batch`` bounds each micro-batch, so a backlog is worked off in steps
    and a file's rows always arrive together.  By default no file is too old, so
    a late one is still picked up after a restart.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def start_month_landing(
    events: DataFrame, landed: str, checkpoint: str, partitions: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Land streamed events as Parquet partitioned by ``source``.

    The file sink commits each batch's files in its ``_spark_metadata`` log; readers of
    ``landed`` see only committed files, so a restart neither loses nor repeats rows.
    """
    # A hash of the whole row spreads a month that holds most of a batch over all writers.
    out = events.repartition(partitions, F.xxhash64(*events.columns)) if partitions else events
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(landed)


def land_day_batch(batch: DataFrame, batch_id: int, landed: str, touched_log: str) -> list:
    """Write one micro-batch of prepared ratings into ``landed/day=<day>/batch_id=<id>``.

    Returns the days the batch touched (control data) and records them, with row
    counts, in ``touched_log/batch_id=<id>``.  A replayed batch overwrites both.
    """
    rows = with_day(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        (
            rows.hint("rebalance", "day").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(landed)
        )
        touched = rows.groupBy("batch_id", "day").agg(F.count(F.lit(1)).alias("n_rows"))
        (
            touched.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(touched_log)
        )
        days = [r["day"] for r in touched.select("day").collect()]
        log.info("batch %s touched days %s", batch_id, sorted(str(d) for d in days))
        return days
    finally:
        rows.unpersist()


def start_day_landing(
    stream: DataFrame,
    landed: str,
    touched_log: str,
    checkpoint: str,
    on_days: Callable[[int, list], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land arriving rating files by day; ``on_days(batch_id, days)`` runs after each batch lands.

    With ``processing_time`` the query keeps running on that schedule; otherwise it
    processes what is present and stops (``available_now``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = land_day_batch(batch, batch_id, landed, touched_log)
        if on_days is not None:
            on_days(batch_id, days)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed_months(spark: SparkSession, landed: str, schema: StructType) -> DataFrame:
    """The events landed so far, through the file sink's commit log, in ``schema``'s columns."""
    try:
        spark.read.parquet(landed).select(*schema.names)
        # Declared types keep a month such as 01 as it is.
        return spark.read.schema(schema).parquet(landed)
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], schema)


def read_landed_days(spark: SparkSession, landed: str) -> DataFrame:
    """The landed ratings with their ``day`` (the batch id folders are dropped)."""
    cols = [f.name for f in RATING_HISTORY_SCHEMA.fields] + ["day"]
    try:
        df = spark.read.option("basePath", landed).parquet(landed)
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], StructType([*RATING_HISTORY_SCHEMA.fields, StructField("day", DateType())]))
    return df.select(*cols)


def read_touched(spark: SparkSession, touched_log: str) -> DataFrame:
    """Which days each landed batch touched, with row counts."""
    return spark.read.parquet(touched_log)
