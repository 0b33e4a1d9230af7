"""Summaries of prepared ratings and of their arriving day files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import utc_day, utc_instant

PREVIEW_ORDER = ["event_time", "user_id", "product_id", "rating", "category_id", "batch_file", "landed_at"]


def count_distinct_with_null(column: str):
    """Distinct values of a column where null, when present, counts as one more value.

    Wrapping the value in a struct makes a null value a non-null struct, which
    ``count(DISTINCT ...)`` then counts, as ``select(c).distinct().count()`` would.
    """
    return F.count_distinct(F.struct(F.col(column)))


def dataset_summary(ratings: DataFrame, user_col: str = "user_id", item_col: str = "product_id") -> DataFrame:
    """One row: ratings, distinct users and distinct items (null counting as one value)."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        count_distinct_with_null(user_col).alias("users"),
        count_distinct_with_null(item_col).alias("items"),
    )


def with_day(df: DataFrame, time_col: str = "event_time", name: str = "day") -> DataFrame:
    """Add the UTC calendar date of ``time_col``."""
    return df.withColumn(name, utc_day(time_col))


def day_slice(ratings: DataFrame, day, time_col: str = "event_time") -> DataFrame:
    """The rows whose UTC day equals ``day`` (a ``date`` or ISO string), whatever file brought them.

    The filter is a range of times, which the scan can skip files and row groups by.
    """
    first = date.fromisoformat(day) if isinstance(day, str) else day
    after = first + timedelta(days=1)
    time = F.col(time_col)
    return ratings.where((time >= utc_instant(first.year, first.month, first.day)) & (time < utc_instant(after.year, after.month, after.day)))


def distinct_days(ratings: DataFrame, time_col: str = "event_time", order_col: str | None = None) -> DataFrame:
    """Observed UTC days with their row counts, in date order.

    With ``order_col`` (e.g. a file name and row position, or an arrival time) the days
    come in order of their first appearance by that column instead, ties by date.
    """
    days = ratings.select(utc_day(time_col).alias("day"), *([F.col(order_col).alias("_o")] if order_col else []))
    days = days.where(F.col("day").isNotNull())
    if order_col is None:
        return days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("day")
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"), F.min("_o").alias("_first"))
    return per_day.orderBy(F.col("_first").asc_nulls_last(), "day").drop("_first")


def preview(ratings: DataFrame, n: int = 4, order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, nulls last); a distributed top-k."""
    return ratings.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def daily_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per UTC day: ratings, distinct users and items, rating sum and distinct day files."""
    return (
        with_day(ratings)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("items"),
            F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("rating_sum"),
            F.count_distinct("batch_file").alias("files"),
        )
    )


def history_file_audit(ratings: DataFrame) -> DataFrame:
    """Per arriving day file: rows, the days it covers, when it landed and how late.

    ``lag_hours`` runs from the end of the file's last day (the following midnight, UTC)
    to its latest ``landed_at``.
    """
    per_file = (
        with_day(ratings)
        .groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("days"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    day_end_micros = (F.unix_date(F.col("last_day")).cast("long") + F.lit(1)) * F.lit(86_400_000_000)
    lag = (F.unix_micros(F.col("landed_at")) - day_end_micros) / F.lit(3_600_000_000.0)
    return per_file.withColumn("lag_hours", lag.cast("double"))


def split_sizes(split: DataFrame) -> DataFrame:
    """Row counts per side of a split, always listing both 'train' and 'test'."""
    sides = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return sides.join(counts, on="split", how="left").select(
        "split", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )
