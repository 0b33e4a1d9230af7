"""View-count ratings kept current as raw events stream in.

The ratings are a stored table, split into parts by user and product.  A micro-batch reads
the parts that its events fall into, adds its purchases, counts its views, and writes new
versions of those parts and no others.  So a view that arrives after its purchase raises
the stored rating, and readers find ratings ready, without a join.

Beside its purchases, a part keeps one row per viewed pair with the views so far, as a
purchase may follow its views by months.  See :mod:`shoprec.streaming.commits` for why a
repeated batch or a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprec.functions import exact_type
from shoprec.schemas import PURCHASE, VIEW
from shoprec.streaming.commits import commit, last_commit, read_parts, versions_at, write_parts

PAIR = ["user_id", "product_id"]
ROW_SCHEMA = "event_time timestamp, user_id bigint, product_id bigint, rating int, purchased boolean, part int"
ROW_COLUMNS = ["event_time", *PAIR, "rating", "purchased", "part"]
DEFAULT_PARTS = 32


class StreamingRatings:
    """``parts`` is fixed with the first batch; about one part per 128 MB of ratings keeps updates small."""

    def __init__(self, spark: SparkSession, root: str, parts: int = DEFAULT_PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/ratings"
        self.parts = parts

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Keep the table current from ``events``, a stream: until its end, or for good."""
        writer = events.select("event_time", "event_type", *PAIR).writeStream.option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(self.update)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def update(self, events: DataFrame, batch: int) -> None:
        """Add one batch of views and purchases to the ratings of the pairs in it."""
        part = F.pmod(F.xxhash64(*PAIR), F.lit(self.parts)).cast("int")
        is_purchase = exact_type(PURCHASE)
        known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        new = events.where(is_purchase | (exact_type(VIEW) & known)).withColumn("part", part).persist()
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        if touched:
            versions = versions_at(self.spark, self.root, last_commit(self.spark, self.root, before=batch))
            stored = read_parts(self.spark, self.table, ROW_SCHEMA, {p: versions[p] for p in touched if p in versions})
            arrived = new.select("event_time", *PAIR, F.lit(0).alias("rating"), is_purchase.alias("purchased"), "part").where("purchased")
            viewed = new.where(~is_purchase).groupBy("part", *PAIR).agg(F.count(F.lit(1)).alias("views"))
            write_parts(rated_rows(stored, arrived, viewed), self.table, batch)
            commit(self.spark, self.root, batch, versions | dict.fromkeys(touched, batch))
        new.unpersist()

    def ratings(self) -> DataFrame:
        """One row per purchase so far with its pair's views so far (0 when none)."""
        current = versions_at(self.spark, self.root, last_commit(self.spark, self.root))
        rows = read_parts(self.spark, self.table, ROW_SCHEMA, current)
        return rows.where("purchased").select("event_time", *PAIR, "rating")


def rated_rows(stored: DataFrame, arrived: DataFrame, viewed: DataFrame) -> DataFrame:
    """The stored rows with the purchases in ``arrived`` and the view counts in ``viewed`` added."""
    before = stored.where(~F.col("purchased")).select("part", *PAIR, F.col("rating").cast("long").alias("views"))
    views = before.unionByName(viewed).groupBy("part", *PAIR).agg(F.sum("views").cast("int").alias("views"))
    purchases = stored.where("purchased").select(*ROW_COLUMNS).unionByName(arrived)
    rated = purchases.drop("rating").join(views, ["part", *PAIR], "left").withColumn("rating", F.coalesce("views", F.lit(0)))
    pairs = views.select(F.lit(None).cast("timestamp").alias("event_time"), *PAIR, F.col("views").alias("rating"), F.lit(False).alias("purchased"), "part")
    return rated.select(*ROW_COLUMNS).unionByName(pairs)
