"""Storage listings: which stored files are logs, and which months still need landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.sources.manifest import manifest_names

# Log files: a '.csv' name, optionally gzipped; the whole path must match.
LOG_FILE_PATTERN = r".*\.csv(\.gz)?"
RAW_PREFIX = "raw/"
LANDED_PREFIX = "landed/"


def matching_files(listing: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Listing rows whose whole path matches ``pattern`` (case counts)."""
    return listing.where(F.col("path").rlike(rf"\A(?:{pattern})\z"))


def list_storage(spark: SparkSession, root: str) -> DataFrame:
    """A listing ``path, size_bytes, modified_at`` of every file under ``root``.

    Uses the binary-file source with only its metadata columns selected, so file
    contents are never read; the listing itself is distributed for large folders.
    """
    spark.catalog.refreshByPath(root)  # never answer from a listing cached earlier in the session
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


# A landed month: 'landed/<month>.csv', or a part file of the 'landed/source=<month>/' folder
# that landing writes.
_LANDED_MONTH = r"^landed/(?:([^/]+)\.csv|source=([^/]+)/part-[^/]+\.csv)$"


def landed_months(listing: DataFrame) -> DataFrame:
    """Distinct months the listing shows as landed in readable form (exact names only)."""
    one = F.regexp_extract("path", _LANDED_MONTH, 1)
    two = F.regexp_extract("path", _LANDED_MONTH, 2)
    month = F.when(one != "", one).otherwise(two)
    return listing.select(month.alias("source")).where(F.col("source") != "").distinct()


def plan_ingest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per distinct trimmed manifest name: its raw log path, if listed, and what to do.

    'landed' when the month is listed as landed ('landed/<source>.csv' or landing's own
    'landed/source=<source>/' part files); else 'ingest' when 'raw/<source>.csv.gz' is
    listed; else 'missing'.  Paths match exactly, so partial, temporary, backup or
    differently cased files never count.  The listing can be large, so it is joined,
    not broadcast; the manifest side holds a few names.
    """
    names = manifest_names(manifest)
    raw = listing.select(F.col("path").alias("raw_path")).distinct()
    landed = landed_months(listing).withColumn("_landed", F.lit(True))
    with_raw = names.join(
        raw, F.concat(F.lit(RAW_PREFIX), names["source"], F.lit(".csv.gz")) == raw["raw_path"], "left"
    )
    with_landed = with_raw.join(landed, on="source", how="left")
    action = (
        F.when(F.col("_landed").isNotNull(), F.lit("landed"))
        .when(F.col("raw_path").isNotNull(), F.lit("ingest"))
        .otherwise(F.lit("missing"))
    )
    return with_landed.select("source", "raw_path", action.alias("action"))


def relative_listing(spark: SparkSession, root: str) -> DataFrame:
    """:func:`list_storage` with paths relative to ``root`` (as the planning expects)."""
    listing = list_storage(spark, root)
    prefix = F.regexp_replace(F.col("path"), r"^.*?" + _quote_root(root) + "/?", "")
    return listing.withColumn("path", prefix)


def _quote_root(root: str) -> str:
    import re

    return re.escape(root.rstrip("/").replace("file:", ""))
