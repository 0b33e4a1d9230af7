"""Checks on raw event logs before rating: bad rows, misspelt types, late and repeated rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoprec.sources.missing import raise_unless_missing
from shoprec.functions import utc_instant
from shoprec.schemas import EVENT_SCHEMA, KNOWN_EVENT_TYPES

# Month labels of the export files and the calendar month each stands for.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def rejection_reason(known_types=KNOWN_EVENT_TYPES) -> Column:
    """The first rule a raw event breaks, or null for a good row.

    Order: no time, no user, no product, then an event type that is not exactly one of
    the known types (case and spaces count; a null type is bad).
    """
    type_ok = F.col("event_type").isin(list(known_types))
    return (
        F.when(F.col("event_time").isNull(), F.lit("no_time"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(~F.coalesce(type_ok, F.lit(False)), F.lit("bad_type"))
    )


def with_reason(events: DataFrame) -> DataFrame:
    return events.withColumn("reason", rejection_reason())


def quarantined(events: DataFrame) -> DataFrame:
    """Bad rows, unchanged, with the reason they were rejected."""
    return with_reason(events).where(F.col("reason").isNotNull())


def clean(events: DataFrame) -> DataFrame:
    """Good rows, unchanged."""
    return with_reason(events).where(F.col("reason").isNull()).drop("reason")


def write_checked(events: DataFrame, path: str) -> None:
    """Write good rows to ``path/table=clean`` and bad rows, with reason, to ``path/table=quarantine``.

    One pass over the input writes both tables: the table name is a partition column.
    """
    checked = with_reason(events).withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    # Both tables are replaced, also one that gets no row this time.
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table").parquet(path)


def _read_part(spark, path: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/table={table}")
    except AnalysisException as error:
        raise_unless_missing(error)
        # No row went to this table, so the write left no folder for it.
        return spark.createDataFrame([], StructType([*EVENT_SCHEMA.fields, StructField("reason", StringType())]))


def read_clean(spark, path: str) -> DataFrame:
    return _read_part(spark, path, "clean").drop("reason")


def read_quarantine(spark, path: str) -> DataFrame:
    return _read_part(spark, path, "quarantine")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per reason ('ok' for good rows) from a frame with a ``reason`` column."""
    return checked.groupBy(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def event_type_profile(events: DataFrame) -> DataFrame:
    """Rows per source and raw event type exactly as stored (null and '' are their own groups)."""
    return events.groupBy("source", "event_type").agg(F.count(F.lit(1)).alias("n_rows"))


def late_event_report(events: DataFrame, year: int = 2030, labels=MONTH_LABELS) -> DataFrame:
    """Per source file: rows before its month, at or after the next month, and with no time.

    ``labels`` name the months of ``year`` in calendar order; a source whose label is not
    a month name has no bounds and counts no row as early or late.
    """
    start = F.lit(None).cast("timestamp")
    end = F.lit(None).cast("timestamp")
    for i, label in enumerate(labels):
        month = i + 1
        next_year, next_month = (year + 1, 1) if month == 12 else (year, month + 1)
        is_label = F.col("source") == F.lit(label)
        start = F.when(is_label, utc_instant(year, month)).otherwise(start)
        end = F.when(is_label, utc_instant(next_year, next_month)).otherwise(end)
    bounded = events.select("source", "event_time", start.alias("_start"), end.alias("_end"))
    return bounded.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_time") < F.col("_start")).alias("before_month"),
        F.count_if(F.col("event_time") >= F.col("_end")).alias("after_month"),
        F.count_if(F.col("event_time").isNull()).alias("null_time"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows (nulls equal to nulls) and how many are repeats.

    Distinct whole rows are found with one shuffle on all columns; the second aggregate
    only counts them per source.
    """
    per_row = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("n_rows") - F.col("distinct_rows"))
