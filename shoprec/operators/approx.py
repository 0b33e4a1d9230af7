"""Approximate summaries for very large inputs: sketches instead of exact distinct counts or sorts.

All of them are single aggregate passes whose partial state is a fixed-size sketch,
so they never shuffle raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import exact_type, utc_day
from shoprec.schemas import VIEW

# Relative standard deviation of the HyperLogLog++ distinct counts; 1% keeps the
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Rank accuracy of the quantile sketch: 10000 gives a relative rank error of 1/10000.
QUANTILE_ACCURACY = 10_000


def approx_dataset_summary(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count with approximate distinct non-null users and items."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("product_id", rsd).alias("items"),
    )


def approx_quantiles(
    df: DataFrame, column: str = "rating", probabilities: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability with a value from the data near that quantile (nulls ignored)."""
    probs = list(probabilities)
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))
    exploded = sketch.select(F.explode(pairs).alias("_e"))
    return exploded.select(F.col("_e.p").cast("double").alias("p"), F.col("_e.v").cast(df.schema[column].dataType).alias(column))


def approx_distinct_per_day(events: DataFrame, column: str = "user_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day with rows: approximate distinct non-null values of ``column``."""
    return (
        events.select(utc_day("event_time").alias("day"), column)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct(column, rsd).alias("users"))
    )


def view_heavy_hitters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all views, with their view counts.

    Views are pre-aggregated per product with a partial (map-side) aggregate, so even a
    product holding a third of all rows ships one partial count per task.  The total is
    a scalar subquery.  The counts reported are exact, which is within any error bound a
    sketch would need; the output holds at most ``1 / support`` products.
    """
    views = events.where(exact_type(VIEW) & F.col("product_id").isNotNull())
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    total = views.select(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("views") >= F.lit(support) * total)
