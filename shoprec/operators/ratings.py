"""Ratings from implicit feedback: each purchase is rated by how often its buyer viewed the product.

Rules (they define the rating):

* a view or purchase is a row whose ``event_type`` is exactly ``'view'`` or ``'purchase'``;
* a purchase's rating counts all view rows of the same user and product within the scope,
  before or after the purchase, repeated rows each counting;
* every purchase row gives one output row, so repeat purchases keep their own rows;
* a purchase with no views, or with a null user or product, is rated 0;
* views without a purchase give no row.

The scope is the whole input, or each group of the ``by`` columns (e.g. each month source).

Plan: the views are pre-aggregated to one row per (scope, user, product) -- a partial
hash aggregate before the shuffle, so a hot product or crawler account never ships its
raw views -- and the purchases are left-joined to those counts.  The join side grows with
the data, so no broadcast is forced: adaptive execution picks broadcast only when the
measured size allows, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions import exact_type
from shoprec.schemas import PURCHASE, VIEW

PAIR = ["user_id", "product_id"]


def filter_event_type(events: DataFrame, value: str = PURCHASE) -> DataFrame:
    """Rows whose event type equals ``value`` exactly; the filter reaches the Parquet scan."""
    return events.where(exact_type(value))


def view_counts(events: DataFrame, by: Sequence[str] = (), name: str = "views") -> DataFrame:
    """Views per (scope, user, product): one row per pair with at least one view."""
    keys = [*by, *PAIR]
    return (
        events.where(exact_type(VIEW) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def attach_view_counts(events: DataFrame, by: Sequence[str] = (), name: str = "views") -> DataFrame:
    """Every purchase row with the number of views of its pair within the scope (0 when none).

    A null user or product never matches in the equi-join, so it gets 0.
    """
    keys = [*by, *PAIR]
    counts = view_counts(events, by, name="_views")
    purchases = filter_event_type(events, PURCHASE)
    joined = purchases.join(counts, on=keys, how="left")
    return joined.withColumn(name, F.coalesce(F.col("_views"), F.lit(0)).cast("long")).drop("_views")


def ratings_from_views(
    events: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = ("event_time", "user_id", "product_id"),
) -> DataFrame:
    """One row per purchase row: the kept purchase columns plus an int ``rating``."""
    rated = attach_view_counts(events, by, name="_n")
    cols = [*dict.fromkeys([*by, *keep])]
    return rated.select(*cols, F.col("_n").cast("int").alias("rating"))


def purchaser_events(events: DataFrame) -> DataFrame:
    """All events, of any type, of users with at least one exact 'purchase' row.

    A left semi join keeps each event row once however many purchases its user made;
    the purchaser side is a distinct list of ids, so its duplicates never multiply rows.
    """
    buyers = (
        events.where(exact_type(PURCHASE) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )
    return events.join(buyers, on="user_id", how="left_semi").select(*events.columns)


def pair_activity(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (scope, user, product): ``events`` of any type, ``purchases``, and the ``rating`` each purchase gets.

    One scan and one aggregate give what joining purchases to view counts would, as long as
    only totals are wanted.  Without a scope, user or product, the rating is 0.
    """
    keys = [*by, *PAIR]
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    return (
        events.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(exact_type(PURCHASE)).alias("purchases"),
            F.count_if(exact_type(VIEW)).alias("_views"),
        )
        .select(*keys, "events", "purchases", F.when(known, F.col("_views")).otherwise(0).alias("rating"))
    )


def rating_distribution(events: DataFrame) -> DataFrame:
    """Number of purchase rows per rating value."""
    acted = events.where(exact_type(PURCHASE) | exact_type(VIEW))
    bought = pair_activity(acted).where(F.col("purchases") > 0)
    return bought.groupBy(F.col("rating").cast("int").alias("rating")).agg(F.sum("purchases").alias("purchases"))


def repeat_purchase_pairs(events: DataFrame) -> DataFrame:
    """Pairs bought two or more times, with the view count that rates each of those purchases."""
    acted = events.where((exact_type(PURCHASE) | exact_type(VIEW)) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return pair_activity(acted).where(F.col("purchases") >= 2).select(*PAIR, "purchases", F.col("rating").alias("views"))


def top_viewed_products(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed products (ties by smaller id) with their view and viewer counts.

    The ranking runs over one row per product after a partial aggregate; ``limit`` after
    ``orderBy`` is planned as a distributed top-k (each task keeps its own best ``n``).
    """
    per_product = (
        events.where(exact_type(VIEW) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    top = per_product.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(n)
    # The top-k result holds at most n rows, so numbering it in one window is bounded.
    order = Window.orderBy(F.col("views").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "views", "viewers"
    )


def category_summary(events: DataFrame) -> DataFrame:
    """Per category among purchases: purchase rows, distinct buyers and mean view-count rating."""
    rated = ratings_from_views(events, keep=("category_id", "user_id"))
    return (
        rated.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def source_summary(events: DataFrame) -> DataFrame:
    """Per month source: events, purchases, buyers, products bought and how its ratings fall.

    Events without a source are counted, but belong to no month whose purchases could be summed up.
    """
    bought = (F.col("purchases") > 0) & F.col("source").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(bought, value)), F.lit(0)).cast("long")
    return (
        pair_activity(events, by=["source"])
        .groupBy("source")
        .agg(
            F.sum("events").alias("events"),
            total(F.col("purchases")).alias("purchases"),
            F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers"),
            F.count_distinct(F.when(bought, F.col("product_id"))).alias("products"),
            total(F.when(F.col("rating") == 0, F.col("purchases"))).alias("zero_rated"),
            total(F.col("rating") * F.col("purchases")).alias("rating_sum"),
        )
    )
