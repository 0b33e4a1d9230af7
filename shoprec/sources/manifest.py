"""The month manifest: which month sources a run processes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed(column: str = "source") -> Column:
    """The value without surrounding white space (spaces, tabs, line breaks); case is kept."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def manifest_names(manifest: DataFrame, column: str = "source") -> DataFrame:
    """Distinct trimmed month names; a name listed twice counts once, blank lines are skipped."""
    names = manifest.select(trimmed(column).alias("source")).where(F.col("source") != "")
    return names.distinct()


def read_manifest_text(spark, path: str) -> DataFrame:
    """A manifest kept as text, one month name per line (a missing final newline is fine)."""
    return manifest_names(spark.read.text(path).withColumnRenamed("value", "source"))


def select_sources(events: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of the listed sources, unchanged; a name listed twice adds its rows once.

    The name list is bounded by the manifest (a few lines per run), so it is broadcast
    and the event scan is filtered without a shuffle.
    """
    return events.join(F.broadcast(names), on="source", how="left_semi").select(*events.columns)


def names_without_data(events: DataFrame, names: DataFrame) -> DataFrame:
    """Manifest names that match no source in the events."""
    present = events.select("source").distinct()
    return names.join(present, on="source", how="left_anti")
