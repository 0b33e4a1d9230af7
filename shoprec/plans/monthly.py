"""Monthly preprocessing: rate each month from its own views, shift its ids, merge, list days.

All months run in one plan: the month ``source`` is simply part of every grouping
and join key, instead of one process per month.  Per-month outputs are written with
dynamic partition overwrite, so a rerun replaces exactly the months it processes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.ids import purchase_offsets, shift_by_group_min
from shoprec.operators.ratings import ratings_from_views
from shoprec.operators.summary import with_day
from shoprec.schemas import EVENT_SCHEMA, MONTHLY_RATING_SCHEMA
from shoprec.sources.catalog import list_storage
from shoprec.sources.delimited import (
    RATING_TIME_FORMAT,
    read_by_source,
    read_merged,
    write_by_source,
    write_lines,
    write_merged,
    writer,
)
from shoprec.sources.ingest import read_logs_with_source
from shoprec.sources.manifest import manifest_names, names_without_data, select_sources
from shoprec.sources.missing import exists

ID_COLUMNS = ["product_id", "category_id", "user_id"]
# Characters that partition folders carry as they are, besides letters and digits.
UNESCAPED = " !$&()+,-.;<>@_`|}~"
MONTHLY_COLUMNS = [f.name for f in MONTHLY_RATING_SCHEMA.fields]


def monthly_ratings(events: DataFrame) -> DataFrame:
    """Per source: purchases rated by that source's views, ids shifted by the source's purchase minima.

    Different months may give the same shifted id to different users; the offsets
    (:func:`shoprec.operators.ids.purchase_offsets`) restore the raw ids.
    """
    rated = ratings_from_views(events, by=["source"], keep=("event_time", "product_id", "category_id", "user_id"))
    offsets = purchase_offsets(events, ID_COLUMNS, by=["source"])
    shifted = shift_by_group_min(rated, offsets, ID_COLUMNS, by=["source"])
    return shifted.select(*MONTHLY_COLUMNS)


@dataclass(frozen=True)
class MonthlyOutputs:
    by_source: str
    merged: str
    days: str

    @classmethod
    def under(cls, root: str) -> MonthlyOutputs:
        root = root.rstrip("/")
        return cls(f"{root}/by_source", f"{root}/merged", f"{root}/days")


def day_list(ratings: DataFrame) -> DataFrame:
    """Distinct UTC days with ratings (null times have no day)."""
    return with_day(ratings).select("day").where(F.col("day").isNotNull()).distinct()


def monthly_preprocess(
    spark: SparkSession, events: DataFrame, manifest: DataFrame, out_root: str
) -> tuple[DataFrame, list[str]]:
    """Run the monthly job for every manifest month; return the merged ratings and empty names.

    Writes, under ``out_root``: ``by_source/source=<month>/`` (CSV with header, a rerun
    replacing that month only), ``merged/`` (one table with a single header, overwritten
    so reruns never duplicate rows) and ``days/`` (one ISO day per line, ascending).
    """
    names = manifest_names(manifest)
    missing = [r["source"] for r in names_without_data(events, names).collect()]
    outputs = MonthlyOutputs.under(out_root)
    write_months(select_sources(events, names), names, outputs.by_source)
    # The merged table and the day list are built from the written months, not recomputed.
    merged = merge_sources(spark, outputs.by_source, names, outputs.merged)
    write_lines(day_list(merged), "day", outputs.days)
    return merged, missing


def raw_monthly_ratings(events: DataFrame) -> DataFrame:
    """Per source: purchases rated by that source's views, under their raw ids."""
    return ratings_from_views(events, by=["source"], keep=("event_time", *ID_COLUMNS)).select(*MONTHLY_COLUMNS)


def write_months(events: DataFrame, names: DataFrame, path: str, rate: Callable[[DataFrame], DataFrame] = monthly_ratings) -> None:
    """Write the ratings of every named month to its folder, replacing all earlier rows of that month."""
    ratings = rate(events)
    # The months with ratings are noted during the write, as looking for them would read all events again.
    written = Observation()
    write_by_source(ratings.observe(written, F.collect_set("source").alias("months")), path)
    # A month without purchases has no row that would replace its folder.
    for month in {row["source"] for row in names.collect()} - set(written.get["months"]):
        writer(ratings.drop("source").limit(0), timestamp_format=RATING_TIME_FORMAT).mode("overwrite").csv(f"{path}/source={quote(month, safe=UNESCAPED)}")


def merge_sources(spark: SparkSession, by_source: str, names: DataFrame, merged: str, mode: str = "overwrite") -> DataFrame:
    """Union the named months' folders into one merged table with a single header; return it.

    Only months named in ``names`` are merged, so a stale month folder left by an
    earlier run never leaks in; repeated rows of a month are kept.  Overwrite (the
    default) makes a rerun replace the merged table instead of appending to it.
    """
    written = read_by_source(spark, by_source, MONTHLY_RATING_SCHEMA).join(
        F.broadcast(names), on="source", how="left_semi"
    )
    write_merged(written, merged, mode=mode)
    return read_merged(spark, merged, MONTHLY_RATING_SCHEMA)


def merge_with_common_ids(spark: SparkSession, events: DataFrame, names: DataFrame, out_root: str) -> DataFrame:
    """Rate the named months and merge them under ids that mean the same in every month.

    Months are kept with raw ids in ``by_source/``.  The merged table is made from them: each
    id column starts at 0, as its minimum over all named months is subtracted, and the
    minima go to ``minima/`` (see :func:`with_raw_ids`).  So a month that lowers a minimum
    shifts all others too.  ``days/`` lists the days with ratings.  A rerun replaces all of it.
    """
    outputs = MonthlyOutputs.under(out_root)
    write_months(select_sources(events, names), names, outputs.by_source, raw_monthly_ratings)
    months = read_by_source(spark, outputs.by_source, MONTHLY_RATING_SCHEMA).join(F.broadcast(names), "source", "left_semi")
    minima = months.agg(*(F.min(c).alias(c) for c in ID_COLUMNS))
    lowest = minima.first()
    spark.createDataFrame([lowest], minima.schema).coalesce(1).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/minima")
    shifted = {c: (F.col(c) - F.lit(lowest[c])).cast("long") for c in ID_COLUMNS}
    write_merged(months.withColumns(shifted).select(*MONTHLY_COLUMNS), outputs.merged)
    merged = read_merged(spark, outputs.merged, MONTHLY_RATING_SCHEMA)
    write_lines(day_list(merged), "day", outputs.days)
    return merged


def with_raw_ids(spark: SparkSession, merged: DataFrame, out_root: str) -> DataFrame:
    """Ratings merged under ``out_root`` with the shop's own ids again."""
    lowest = spark.read.parquet(f"{out_root.rstrip('/')}/minima").first()
    return merged.withColumns({c: F.col(c) + F.lit(lowest[c]) for c in ID_COLUMNS})


def exports_to_ratings(spark: SparkSession, exports: str, manifest: DataFrame, out_root: str) -> tuple[DataFrame, list[str]]:
    """Merged ratings of the manifest's months from export files ``<month>.csv.gz`` in the folder ``exports``.

    A row's month is its file's name, so the files need no source column.  Files of other
    months are not read.  Also returns the names without a file, which are all of them if there
    is no such folder.
    """
    listing = list_storage(spark, exports) if exists(spark, exports) else spark.createDataFrame([], "path string")
    files = listing.select(F.regexp_extract("path", r"([^/]+)\.csv\.gz\z", 1).alias("source"), "path")
    found = manifest_names(manifest).join(files, "source", "left").select("source", "path").collect()  # one row a month
    present = [r for r in found if r["path"] is not None]
    if present:
        events = read_logs_with_source(spark, [r["path"] for r in present])
    else:
        events = spark.createDataFrame([], EVENT_SCHEMA)
    names = spark.createDataFrame([(r["source"],) for r in present], "source string")
    return merge_with_common_ids(spark, events, names, out_root), sorted(r["source"] for r in found if r["path"] is None)


def upsert_month_ratings(events: DataFrame, manifest: DataFrame, table: str) -> None:
    """Load the manifest's months into a source-partitioned table, replacing each month's rows."""
    names = manifest_names(manifest)
    write_months(select_sources(events, names), names, table)


def restore_raw_ids(monthly: DataFrame, offsets: DataFrame) -> DataFrame:
    """Undo per-month shifting: add each month's minima back to its shifted ids.

    ``offsets`` is :func:`shoprec.operators.ids.purchase_offsets` over the same events
    (one row per month, so it is broadcast).  The result carries raw ids again, so users
    of different months no longer share an id.
    """
    joined = monthly.join(F.broadcast(offsets), on="source", how="left")
    restored = [(F.col(c) + F.col(f"min_{c}")).alias(c) for c in ID_COLUMNS]
    return joined.select("source", "event_time", *restored, "rating")


def read_month_table(spark: SparkSession, table: str) -> DataFrame:
    return read_by_source(spark, table, MONTHLY_RATING_SCHEMA)
