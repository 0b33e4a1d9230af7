"""Views per product and hour over a stream of raw events, to see what is trending.

Only the newest hours change all the time.  Their counts are the running state: every
micro-batch reads it, adds its views and writes it anew.  An hour leaves the state once
views of much later hours have come, and its counts are written for good.  A view of such
an hour that arrives after all is added beside them, and readers see the sum.  So the state
stays as small as a few hours of views, while no view is ever too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprec.functions import exact_type
from shoprec.schemas import VIEW
from shoprec.streaming.commits import commit, last_commit

COUNT_SCHEMA = "hour timestamp, product_id bigint, views bigint"
KEY = ["hour", "product_id"]
DEFAULT_HOURS = 6


def utc_hour(column: str) -> F.Column:
    """The start of a timestamp's UTC clock hour, whatever the session time zone."""
    hour = 3_600_000_000
    micros = F.unix_micros(column)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hour)))


def hourly_views(events: DataFrame) -> DataFrame:
    """Views per hour and product, of rows with both."""
    viewed = events.where(exact_type(VIEW) & F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    return viewed.groupBy(utc_hour("event_time").alias("hour"), "product_id").agg(F.count(F.lit(1)).alias("views"))


class HourlyViews:
    """``hours``: how long an hour stays in the running state, counted back from the newest one."""

    def __init__(self, spark: SparkSession, root: str, hours: int = DEFAULT_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hours = hours

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Count ``events``, a stream: until its end, or for good."""
        columns = events.select("event_time", "event_type", "product_id")
        writer = columns.writeStream.option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(self.update)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def update(self, events: DataFrame, batch: int) -> None:
        """Add one batch of events; a batch without views changes nothing."""
        earlier = self.recent(last_commit(self.spark, self.root, before=batch))
        total = earlier.unionByName(hourly_views(events)).groupBy(*KEY).agg(F.sum("views").alias("views")).persist()
        newest = total.select(F.max("hour")).first()[0]
        if newest is not None:
            stays = F.col("hour") > F.lit(newest) - F.make_dt_interval(hours=F.lit(self.hours))
            total.where(~stays).write.mode("overwrite").parquet(f"{self.root}/closed/batch={batch}")
            total.where(stays).write.mode("overwrite").parquet(f"{self.root}/recent/batch={batch}")
            commit(self.spark, self.root, batch, {0: batch})
        total.unpersist()

    def recent(self, batch: int | None) -> DataFrame:
        """The running state after ``batch``: counts of the newest hours."""
        if batch is None:
            return self.spark.createDataFrame([], COUNT_SCHEMA)
        return self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.root}/recent/batch={batch}")

    def views(self) -> DataFrame:
        """Views per hour and product of everything counted so far."""
        batch = last_commit(self.spark, self.root)
        if batch is None:
            return self.recent(None)
        closed = self.spark.read.schema(f"{COUNT_SCHEMA}, batch bigint").parquet(f"{self.root}/closed").where(F.col("batch") <= batch)
        return closed.select(*KEY, "views").unionByName(self.recent(batch)).groupBy(*KEY).agg(F.sum("views").alias("views"))
