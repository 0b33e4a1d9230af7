"""Active users over any range of days, from one stored summary a day.

Distinct users of several days can't be added up, as many are active on more than one.  So a
day's summary holds a sketch of its users, a few kilobytes whatever their number, and the
sketches of any days unite to that of the whole range.  The raw events are read once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions import utc_day
from shoprec.sources.missing import raise_unless_missing

#: Registers of a sketch as a power of two: a standard error of 0.8%.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "day date, events bigint, users binary"


def day_summaries(events: DataFrame) -> DataFrame:
    """(day, events, users): rows of each UTC day and a sketch of its distinct users."""
    days = events.select(utc_day("event_time").alias("day"), "user_id").where(F.col("day").isNotNull())
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none before the first are written."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries in a folder for each day; days that are not among them stay as they are."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def add_events(events: DataFrame, path: str) -> None:
    """Add new rows to the stored summaries of their days, and to no others."""
    spark = events.sparkSession
    new = day_summaries(events).persist()
    earlier = read_summaries(spark, path).where(F.col("day").isin([r["day"] for r in new.select("day").collect()]))
    united = earlier.unionByName(new).groupBy("day").agg(F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"))
    # One small row a day: read in full before its folder is replaced.
    write_summaries(spark.createDataFrame(united.collect(), SUMMARY_SCHEMA), path)
    new.unpersist()


def active_users(summaries: DataFrame, first: str, last: str) -> int:
    """About how many users were active from the day ``first`` to the day ``last``."""
    chosen = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.select(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0))).first()[0]


def rolling_active_users(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """(day, events, users_<n> ...): for each day about how many users were active in the n days that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("later")
    counted = summaries.select("day", "events", "users", later).withColumn("day", F.date_add("day", F.col("later")))
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("users")))), F.lit(0)).alias(f"users_{n}") for n in lengths
    ]
    united = counted.groupBy("day").agg(F.sum(F.when(F.col("later") == 0, F.col("events"))).alias("events"), *estimates)
    return united.where(F.col("events").isNotNull())
