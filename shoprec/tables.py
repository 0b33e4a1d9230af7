"""Loading the shop's stored tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
RATING_HISTORY = "rating_history"
MONTH_MANIFEST = "month_manifest"
STORED_FILES = "stored_files"
SHARED_EVENTS = "events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SHOP_EVENTS)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, RATING_HISTORY)


def month_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MONTH_MANIFEST)


def stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, STORED_FILES)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """The stored table read as a stream of its files, at most ``files_per_batch`` per micro-batch.

    The file stream source takes a folder or a glob; a table stored as one file is
    named through a one-file glob (its last character as a character class).
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "1000000d")
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )
