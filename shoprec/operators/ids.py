"""Compact ids for the recommender: minima, shifting, narrowing and dense numbering.

ALS needs 32-bit ids.  Raw ids are 64-bit with large, gappy values, so they are either
shifted by the column minimum (keeping gaps and differences) or numbered 1..n densely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions import exact_type, narrow_to_int
from shoprec.functions.columns import INT_MAX
from shoprec.schemas import PURCHASE

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def id_offsets(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), prefix: str = "min_") -> DataFrame:
    """Minimum non-null value of each column, per group of ``by`` (one aggregate pass)."""
    aggs = [F.min(c).alias(f"{prefix}{c}") for c in columns]
    return df.groupBy(*by).agg(*aggs)


def purchase_offsets(events: DataFrame, columns: Sequence[str], by: Sequence[str] = ("source",)) -> DataFrame:
    """Per group, the minimum of each id column over that group's exact 'purchase' rows."""
    return id_offsets(events.where(exact_type(PURCHASE)), columns, by)


def shift_by_global_min(df: DataFrame, columns: Sequence[str], basis: DataFrame | None = None) -> DataFrame:
    """Subtract from each column its minimum over ``basis`` (default ``df``), in 64 bits.

    Each minimum is a scalar subquery: Spark computes it once and uses it as a constant,
    with no join and no data on the driver.  Null stays null.
    """
    basis = df if basis is None else basis
    out = df
    for c in columns:
        minimum = basis.select(F.min(c)).scalar()
        out = out.withColumn(c, (F.col(c).cast("long") - minimum).cast("long"))
    return out


def shift_by_group_min(
    df: DataFrame, offsets: DataFrame, columns: Sequence[str], by: Sequence[str], prefix: str = "min_"
) -> DataFrame:
    """Subtract per-group minima (from :func:`id_offsets`) from each column.

    ``offsets`` holds one row per group of ``by`` (e.g. one per month source), a size the
    manifest bounds, so it is broadcast and the big side is never shuffled for this step.
    """
    joined = df.join(F.broadcast(offsets), on=list(by), how="left")
    for c in columns:
        joined = joined.withColumn(c, (F.col(c) - F.col(f"{prefix}{c}")).cast("long"))
    return joined.drop(*[f"{prefix}{c}" for c in columns])


def cast_ids(df: DataFrame, columns: Sequence[str] = ("user_id", "product_id")) -> DataFrame:
    """Narrow id columns to 32-bit ints; any out-of-range value fails the job."""
    out = df
    for c in columns:
        out = out.withColumn(c, narrow_to_int(c, c))
    return out


def id_range_check(df: DataFrame, columns: Sequence[str] = ("user_id", "product_id", "category_id")) -> DataFrame:
    """Per id column: min, max, nulls and whether the shifted range fits 32 bits.

    One aggregate pass computes every column's figures; the result is reshaped to one
    row per column with ``stack``.  The range test compares ``max - min`` as a decimal,
    so it cannot overflow even for ids near the 64-bit limits.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__min`, `{c}__max`, `{c}__nulls`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack_args}) as (column_name, min_value, max_value, null_count)")
    spread = F.col("max_value").cast("decimal(21,0)") - F.col("min_value").cast("decimal(21,0)")
    return long.select(
        "column_name",
        F.col("min_value").cast("long").alias("min_value"),
        F.col("max_value").cast("long").alias("max_value"),
        F.col("null_count").cast("long").alias("null_count"),
        F.coalesce(spread <= F.lit(INT_MAX), F.lit(False)).alias("fits_int"),
    )


def dense_numbering(keys: DataFrame, order: Sequence[Column], name: str = "dense_id") -> DataFrame:
    """Number the rows of ``keys`` 1..n in the given order, without a single-task window.

    The rows are range-partitioned and sorted by ``order``, then checkpointed so their
    partitioning is fixed.  Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits, position in the
    low 33 bits); the per-partition row counts -- one small row per partition -- give
    each partition's starting number.  Only the per-partition counts are broadcast.
    """
    spark = keys.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = keys.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # A reliable checkpoint fixes partition contents and in-partition order for both uses below.
    ordered = ordered.checkpoint(eager=True)
    mask = (1 << POSITION_BITS) - 1
    located = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(mask)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a running sum over it is tiny whatever the data size.
    starts = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    numbered = located.join(F.broadcast(starts), on="_part", how="inner")
    return numbered.withColumn(name, (F.col("_start") + F.col("_pos") + 1).cast("int")).drop(
        "_mid", "_part", "_pos", "_start"
    )


def dense_ids_by_first_seen(events: DataFrame, column: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """Map each distinct non-null id to 1..n by earliest non-null time, ties by smaller id.

    Ids seen only with null times come last, in id order.
    """
    first = events.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(time_col).alias("_first"))
    numbered = dense_numbering(first, [F.col("_first").asc_nulls_last(), F.col(column).asc()])
    return numbered.select(column, "dense_id")


def dense_ids_by_file_order(events: DataFrame, column: str = "user_id") -> DataFrame:
    """Map each distinct non-null id to 1..n by its first row in file order.

    File order is the file name, then the row's index inside its Parquet file, both
    read from the scan's hidden ``_metadata`` column, so it does not depend on how the
    scan splits files into tasks.
    """
    located = events.select(
        column, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    ).where(F.col(column).isNotNull())
    first = located.groupBy(column).agg(F.min(F.struct("_file", "_row")).alias("_first"))
    numbered = dense_numbering(first, [F.col("_first").asc(), F.col(column).asc()])
    return numbered.select(column, "dense_id")


def source_user_id_map(events: DataFrame) -> DataFrame:
    """Per source, each purchasing user's raw id and the shifted id the monthly job gives it."""
    buyers = events.where(exact_type(PURCHASE) & F.col("user_id").isNotNull()).select("source", "user_id").distinct()
    offsets = purchase_offsets(events, ["user_id"])
    shifted = buyers.join(F.broadcast(offsets), on="source", how="inner")
    return shifted.select("source", "user_id", (F.col("user_id") - F.col("min_user_id")).alias("shifted_user_id"))


def id_collisions_across_sources(events: DataFrame) -> DataFrame:
    """Shifted user ids that stand for two or more raw users across month sources."""
    mapping = source_user_id_map(events)
    return (
        mapping.groupBy("shifted_user_id")
        .agg(F.count_distinct("user_id").alias("raw_users"), F.count_distinct("source").alias("sources"))
        .where(F.col("raw_users") >= 2)
    )
