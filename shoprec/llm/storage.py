"""Intermediate tables in the cluster's shared folder, and small helpers for joins on them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import work_dir

BUCKETS = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps survive lost executors without repeating the work, and Spark knows the
    table's true size when it chooses between a broadcast and a shuffle.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def prefilter(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """Rows of ``df`` whose key may be in ``wanted``: an exact join still has to follow.

    Only hash buckets are broadcast, BUCKETS integers at most whatever the size of
    ``wanted``, so most rows without a partner are dropped before the join's shuffle.
    """
    buckets = wanted.select(bucket_of(wanted_key).alias("_bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket_of(key) == F.col("_bucket"), "left_semi")


#: Bits of the filter in without_rows: 16 MB whatever the size of the tables.
FILTER_BITS = 1 << 27


def without_rows(df: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``removed``.

    A bitmap of hashed keys, small enough for every executor, tells which rows can be among
    them at all.  Only those go through the exact join; all others stay where they are.
    """
    hashed = lambda rows: F.pmod(F.xxhash64(rows[key]), F.lit(FILTER_BITS))
    place = hashed(df)
    marked = removed.select(F.bitmap_bucket_number(hashed(removed)).alias("_bucket"), F.bitmap_bit_position(hashed(removed)).alias("_bit"))
    bitmap = F.broadcast(marked.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bitmap["_bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = (F.bitmap_bucket_number(place) == bitmap["_bucket"]) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    exactly = df.join(bitmap, possible, "left_semi").join(removed.select(key), key, "left_anti").select(df.columns)
    return df.join(bitmap, possible, "left_anti").unionByName(exactly)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for each row: its file and its place in it.

    The number is the same whenever and wherever the row is read.  A table that does not come
    straight from files is written down first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows")
    files = df.select(F.col("_metadata.file_path").alias("_file")).distinct()
    numbers = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_number"))  # one row a file
    located = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place"))
    key = F.shiftleft(numbers["_number"].cast("long"), 36) + located["_place"]
    return located.join(F.broadcast(numbers), located["_path"] == numbers["_file"]).select(*(located[c] for c in df.columns if c != name), key.alias(name))
