"""The raw event log stored by user.

Rows go to numbered parts (buckets) by a hash of their user, inside a folder for each month.
So all events of a user lie in the same part in every month: counts and ratings per user
need no shuffle of the log, and the events of one user are found by reading one part.  A
month that is delivered anew replaces its folder and touches no other.

The files carry the layout, and a table in the session's catalog tells Spark about it;
another session registers the same folder again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import exact_type
from shoprec.schemas import EVENT_COLUMNS, EVENT_SCHEMA, PURCHASE, VIEW
from shoprec.sources.missing import exists

DEFAULT_PARTS = 32


class UserLog:
    """The log under ``root`` in ``parts`` parts a month, a number that stays the same for good.

    About 128 MB of a month's events to a part is a good size.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = DEFAULT_PARTS):
        if parts < 2:
            raise ValueError("a log by user needs two parts at least")
        self.spark = spark
        self.parts = parts
        self.table = f"events_by_user_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet PARTITIONED BY (source) "
            f"CLUSTERED BY (user_id) INTO {parts} BUCKETS LOCATION '{_quoted(root)}'"
        )
        if exists(spark, root):
            spark.sql(f"MSCK REPAIR TABLE {self.table}")  # finds the months that an earlier session has stored

    def load(self, events: DataFrame, source: str) -> None:
        """Store the rows of one month, replacing all earlier rows of that month."""
        columns = [c for c in EVENT_COLUMNS if c != "source"]
        # The same hash as for the parts, so that every part is one file.
        spread = events.where(F.col("source") == source).select(*columns).repartition(self.parts, "user_id")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (source = '{_quoted(source)}') SELECT * FROM {{rows}}", rows=spread)

    def events(self) -> DataFrame:
        """All stored events."""
        return self.spark.table(self.table).select(*EVENT_COLUMNS)

    def events_with_part(self) -> DataFrame:
        """All stored events with the number of the part that holds them."""
        return self.events().withColumn("part", F.pmod(F.hash("user_id"), F.lit(self.parts)))

    def events_of(self, user_id: int) -> DataFrame:
        """One user's events, from one part of each month."""
        return self.events().where(F.col("user_id") == user_id)

    def ratings(self) -> DataFrame:
        """Every purchase rated by its buyer's views of the product, without moving the log.

        A user's rows already lie together, so views are counted in place.
        """
        acted = self.events().where(exact_type(PURCHASE) | exact_type(VIEW))
        views = F.count_if(exact_type(VIEW)).over(Window.partitionBy("user_id", "product_id"))
        known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        rated = acted.withColumn("rating", F.when(known, views).otherwise(0).cast("int"))
        return rated.where(exact_type(PURCHASE)).select("event_time", "user_id", "product_id", "rating")


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
