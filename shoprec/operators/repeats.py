"""Events that were logged twice, where the second log may have lost some values.

A row repeats another one at the same instant if all values that it has are the same there.
Rows are not compared in pairs.  Every row instead says what it would look like with the
values missing that other rows of the table miss, and a row that looks like that is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_repeats(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``events`` without rows that repeat a fuller row, and one of each set of equal rows.

    Rows without a time stay, as nothing says that they are the same event.  Values are equal
    if they are exactly the same text or number; NaN equals NaN.
    """
    values = [c for c in events.columns if c != time_col]
    # Rows move once, to those of the same instant; every step after that finds them together.
    timed = events.where(F.col(time_col).isNotNull()).repartition(time_col).distinct()
    # Which values a row lacks, as bits.
    missing = reduce(Column.bitwiseOR, (F.when(F.col(c).isNull(), 1 << i).otherwise(0).cast("long") for i, c in enumerate(values)))
    marked = timed.withColumn("_missing", missing)
    gaps = marked.groupBy(time_col).agg(F.collect_set("_missing").alias("_gaps"))
    own = F.col("_missing")
    larger = F.filter("_gaps", lambda g: (g != own) & (g.bitwiseAND(own) == own))
    looks = marked.join(gaps, time_col).select("*", F.explode(F.concat(F.array(own), larger)).alias("_gap"))
    blanked = [F.when(F.col("_gap").bitwiseAND(F.lit(1 << i)) == 0, F.col(c)).alias(c) for i, c in enumerate(values)]
    looks = looks.select(time_col, *blanked, (F.col("_gap") == own).alias("_itself"))
    kept = looks.groupBy(*events.columns).agg(F.every("_itself").alias("_fullest")).where("_fullest").select(events.columns)
    return kept.unionByName(events.where(F.col(time_col).isNull()))
